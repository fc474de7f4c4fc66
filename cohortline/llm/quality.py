"""Document quality grading with ordinal regression on hashed text features.

All grades share one weight per feature, and ordered thresholds map the linear score to grades. Each
document gets an expected grade and the probability of reaching a minimum grade, which is used for
filtering. The model is fitted on a bounded sample and applied without a shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    xxhash64,
)

from cohortline.llm.batches import to_list_array, iter_chunks, is_run_start, splitmix64
from cohortline.llm.frames import VALID_TEXT, texts, unique_column_name
from cohortline.llm.ordinal import fit_cumulative_logit, sigmoid
from cohortline.llm.words import Words
from cohortline.operators.ordered import top_n_per_group
from cohortline.sources.tables import require_columns
from cohortline.sources.workspace import scratch_scope, stored

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 1024
MAX_GRADES = 32

_BUCKET_BITS = 22
_MIN_EVIDENCE = 8.0
"""Minimum G-statistic per degree of freedom for a feature to be selected."""
_STEM_BYTES = (4, 5, 6, 7)
"""Stem lengths. Stemming groups word forms that may be too rare to learn individually."""
_SHARE_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8])
_LENGTH_STEPS = np.array([2, 4, 7, 12, 20, 40])
_BYTE_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    string.punctuation,
)
_GROUP_OF_BYTE = np.array(
    [
        next((n for n, group in enumerate(_BYTE_GROUPS, 1) if chr(b) in group), 0)
        for b in range(256)
    ]
)


def _style_ratios(words: Words) -> np.ndarray:
    """Return each text's word fractions by first/last character class, length and line ending."""
    raw = np.frombuffer(words.data, np.uint8)
    doc_idx = words.owners()
    n_groups = len(_BYTE_GROUPS) + 1
    n_length_bins = len(_LENGTH_STEPS) + 1
    shapes = (
        _GROUP_OF_BYTE[raw[words.starts]] * n_groups
        + _GROUP_OF_BYTE[raw[words.ends - 1]]
    )
    length_bins = np.searchsorted(_LENGTH_STEPS, words.ends - words.starts, "right")
    is_line_end = raw[words.ends] == ord("\n")
    n_words = np.maximum(words.counts(), 1)
    counts = [
        np.bincount(doc_idx * n_bins + bins, minlength=len(n_words) * n_bins).reshape(
            -1, n_bins
        )
        for bins, n_bins in (
            (shapes, n_groups**2),
            (length_bins, n_length_bins),
            (is_line_end, 2),
        )
    ]
    return np.hstack(counts) / n_words[:, None]


def _hash_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract sparse binary features as parallel arrays of text indices and hash buckets.

    Features are words, stems and threshold indicators for word style ratios, word repetition ratios
    and log-scaled text length. Texts with no words have no features.
    """
    words = Words.normalized(column)
    doc_idx = words.owners()
    buckets = _hash_bucket(words.hashes())
    pairs = np.sort(doc_idx << _BUCKET_BITS | buckets)
    pairs = pairs[is_run_start(pairs)]

    n_words = np.maximum(words.counts(), 1)
    dup_ratio = 1 - np.bincount(pairs >> _BUCKET_BITS, minlength=len(column)) / n_words
    adjacent_dup_ratio = (
        np.bincount(doc_idx[~is_run_start(doc_idx, buckets)], minlength=len(column))
        / n_words
    )
    style_ratios = _style_ratios(Words.between_spaces(column))
    ratios = np.column_stack(
        [style_ratios, dup_ratio, adjacent_dup_ratio, np.log2(n_words) / 16]
    )
    indicators = (ratios[:, :, None] >= _SHARE_STEPS).reshape(len(column), -1)
    rows, cols = np.nonzero(indicators & (words.counts() > 0)[:, None])
    indicator_pairs = rows << _BUCKET_BITS | _hash_bucket(
        splitmix64(cols.astype(np.uint64) + 1)
    )

    stem_pairs = (
        doc_idx[idx] << _BUCKET_BITS | _hash_bucket(stem)
        for idx, stem in words.stems(_STEM_BYTES)
    )
    pairs = np.sort(np.concatenate([pairs, indicator_pairs, *stem_pairs]))
    return np.divmod(pairs[is_run_start(pairs)], 1 << _BUCKET_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Fitted ordinal model: sorted grades, their thresholds, and weights for selected buckets."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column, min_grade: float) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= min_grade).

        Null texts and texts with no words get a null expected grade and probability 0. If the model
        was fitted without ratings, all other texts get a null expected grade and probability 1.
        """

        @arrow_udf("expected_grade double, tail_probability double")
        def assess_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_weights = np.zeros(1 << _BUCKET_BITS)
            bucket_weights[self.buckets] = self.weights
            for column in columns:
                chunks = iter_chunks([pa.record_batch({"text": column})])
                yield pa.concat_arrays(
                    [
                        self._assess_chunk(chunk["text"], bucket_weights, min_grade)
                        for chunk in chunks
                    ]
                )

        return assess_udf(text)

    def _assess_chunk(
        self, column: pa.Array, bucket_weights: np.ndarray, min_grade: float
    ) -> pa.Array:
        doc_idx, buckets = hashed_features(column)
        has_words = np.bincount(doc_idx, minlength=len(column)) > 0
        expected_grades = np.full(len(column), np.nan)
        tail_probs = has_words.astype(float)
        if len(self.grades):
            scores = np.bincount(doc_idx, bucket_weights[buckets], len(column))[
                has_words, None
            ]
            p_at_least = sigmoid(
                scores - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            )
            expected_grades[has_words] = (-np.diff(p_at_least) * self.grades).sum(
                axis=1
            )
            tail_probs[has_words] = p_at_least[
                :, np.searchsorted(self.grades, min_grade)
            ]
        fields = [pa.array(expected_grades, from_pandas=True), pa.array(tail_probs)]
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability"]
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on documents with a numeric ``grade`` in ``ratings``, joined on ``doc_id``.

    Samples up to ``max_rows`` documents by id hash and selects up to ``max_features`` of the most
    discriminative features. The product of these limits bounds the design matrix size in bytes.
    Rows with a null id, grade or text are ignored. Duplicate ids count once, using the lowest grade
    and the first text in sort order.
    """
    require_columns(ratings, ["doc_id", "grade"])
    valid_ratings = (
        ratings.where("abs(double(grade)) < double('inf')")
        .groupBy("doc_id")
        .agg(expr("double(min(grade)) AS grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    with scratch_scope(docs.sparkSession):
        sampled_ratings = stored(
            valid_ratings.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
        )
        rated_docs = (
            texts(docs).where("text <> ''").join(broadcast(sampled_ratings), "doc_id")
        )
        deduped = top_n_per_group(rated_docs, ["doc_id"], ["text"], 1).drop("rank")
        sample = stored(
            deduped.mapInArrow(
                _feature_batches, "doc_id bigint, grade double, buckets array<bigint>"
            )
        )
        grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
        if len(grade_counts) > MAX_GRADES:
            raise ValueError(
                f"there are over {MAX_GRADES} different grades; round them first"
            )
        grades = np.array(list(grade_counts))
        if len(grade_counts) < 2:
            return QualityModel(grades, np.empty(0), np.empty(0, int), np.empty(0))
        buckets = _select_feature_buckets(sample, grade_counts, max_features)
        features, row_grades = _build_design_matrix(sample, buckets)
    labels = np.searchsorted(grades, row_grades)
    weights, thresholds = fit_cumulative_logit(features, labels, penalty)
    return QualityModel(grades, thresholds, buckets, weights)


def _feature_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        doc_idx, buckets = hashed_features(chunk["text"])
        bucket_lists = to_list_array(
            buckets, np.bincount(doc_idx, minlength=len(chunk))
        )
        yield chunk.drop_columns("text").append_column("buckets", bucket_lists)


def _select_feature_buckets(
    sample: DataFrame, grade_counts: dict[float, int], limit: int
) -> np.ndarray:
    """Return the buckets most strongly associated with the grade by G-test, sorted by bucket."""
    n_rows = sum(grade_counts.values())
    bucket_counts = (
        sample.selectExpr("grade", "explode(buckets) AS bucket")
        .groupBy("bucket")
        .agg(
            expr(f"count(*) / {n_rows} AS share"),
            *(
                count_if(col("grade") == grade).alias(f"n{i}")
                for i, grade in enumerate(grade_counts)
            ),
        )
    )
    terms = (
        f"if({observed} = 0, 0, {observed} * ln({observed} / ({grade_count} * {rate})))"
        for i, grade_count in enumerate(grade_counts.values())
        for observed, rate in (
            (f"n{i}", "share"),
            (f"({grade_count} - n{i})", "(1 - share)"),
        )
    )
    top_buckets = (
        bucket_counts.selectExpr("bucket", f"2 * ({' + '.join(terms)}) AS evidence")
        .where(f"evidence >= {_MIN_EVIDENCE * (len(grade_counts) - 1)}")
        .orderBy(desc("evidence"), "bucket")
        .limit(limit)
    )
    return np.array(sorted(row.bucket for row in top_buckets.collect()), np.int64)


def _build_design_matrix(
    sample: DataFrame, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary design matrix for ``buckets`` and the grades, ordered by ``doc_id``."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch["buckets"].value_lengths())
            batch_buckets = batch["buckets"].flatten().to_numpy()
            is_selected = np.isin(batch_buckets, buckets)
            features = np.zeros((len(batch), len(buckets)), bool)
            features[
                rows[is_selected], np.searchsorted(buckets, batch_buckets[is_selected])
            ] = True
            feature_lists = to_list_array(
                features.ravel(), np.full(len(batch), len(buckets))
            )
            yield batch.drop_columns("buckets").append_column("marks", feature_lists)

    schema = "doc_id bigint, grade double, marks array<boolean>"
    table = sample.mapInArrow(encode_batches, schema).toArrow().sort_by("doc_id")
    features = table["marks"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return features.reshape(len(table), len(buckets)), table["grade"].to_numpy()


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``QualityModel.assess`` fields and a ``keep`` flag for every row.

    ``keep`` is true if the probability of reaching ``min_grade`` is at least ``min_probability``.
    Rows are scored independently on their full text, so null and duplicate ids are preserved. Empty
    input returns no rows, and other columns are ignored.
    """
    scored = texts(docs).select(
        "doc_id", model.assess(col("text"), min_grade).alias("found")
    )
    keep = col("found.tail_probability") >= min_probability
    return scored.select("doc_id", "found.*", keep.alias("keep"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that ``grade_documents`` flags as ``keep``."""
    score_col = unique_column_name(docs, "found")
    scored = docs.withColumn(score_col, model.assess(expr(VALID_TEXT), min_grade))
    return scored.where(col(score_col).tail_probability >= min_probability).drop(
        score_col
    )
