"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own partition into bounded-size segments, so postings are never shuffled and
frequent terms cause no hot keys. Document frequencies and lengths are summed over all segments. A
shard is a sequence of segments searched with block-max WAND, carrying the top-k thresholds from one
segment to the next. All shards score with global statistics, so merging their results gives the
exact global top k.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cohortline.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    iter_chunks,
    is_run_start,
    concat_ranges,
)
from cohortline.llm.frames import texts
from cohortline.llm.probes import scan_with_probe_blocks
from cohortline.llm.wand import Segment, TopK, balanced_block_order
from cohortline.llm.words import Words
from cohortline.operators.ordered import top_n_per_group
from cohortline.sources.workspace import new_scratch_path, stored

SEGMENT_WORDS = 4_000_000
"""Trades the fixed per-segment cost of each query against task memory (about 50 bytes per word)."""
QUERY_BLOCK_BYTES = 16 << 20
"""Bytes of query text per pass over the index."""

_SEGMENT_DOCS = 1 << 15
"""Flush a segment at this many documents, so local ids fit in 16 bits even with one more chunk."""
_IMPACT_SCALE = 1 << 26
"""Fixed-point scale for impact scores. Values are rounded up and fit in 32 bits for any corpus."""
_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, sizes array<int>,"
    " postings binary, frequencies binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters.

    Each term contributes ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``,
    where ``idf`` is ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Duplicate query terms count once.
    """

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index segments, with document frequencies, document count and mean length."""

    segments: DataFrame
    vocabulary: DataFrame
    n_docs: int
    mean_length: float

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        index_dir: str | None = None,
        segment_words: int = SEGMENT_WORDS,
    ) -> "SearchIndex":
        """Build and save an index, tokenizing full texts into lowercase alphanumeric runs.

        Every row with an id is a document, including duplicates. Null and empty texts have length 0
        and never match. Rows with a null id are dropped, since results could not identify them.
        Empty input produces an empty index. Other columns are ignored. If ``index_dir`` already
        contains an index, an error is raised and that index is left unchanged.
        """
        spark = docs.sparkSession
        index_dir = index_dir or new_scratch_path(spark)
        valid_docs = texts(docs).where("doc_id IS NOT NULL")
        inverted = valid_docs.mapInArrow(
            partial(_segment_batches, segment_words), _SEGMENT_SCHEMA
        )
        segments = stored(inverted, f"{index_dir}/segments")
        posting_counts = segments.selectExpr("inline(arrays_zip(terms, sizes))")
        doc_freqs = posting_counts.groupBy(col("terms").alias("term")).agg(
            F.sum("sizes").alias("df")
        )
        stored(doc_freqs, f"{index_dir}/vocabulary")
        return cls.load(spark, index_dir)

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> "SearchIndex":
        """Load an index saved by ``build``."""
        segments = spark.read.parquet(f"{index_dir}/segments")
        lengths = segments.selectExpr("explode(lengths) AS length")
        n_docs, n_words = lengths.selectExpr("count(*)", "sum(length)").first()
        mean_length = n_words / n_docs if n_words else 1.0
        return cls(
            segments, spark.read.parquet(f"{index_dir}/vocabulary"), n_docs, mean_length
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        shards: int | None = None,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the top ``k`` documents for each query, given as ``query_id`` and ``text``.

        Returns ``query_id``, ``rank``, ``doc_id`` and ``score``. Ties go to the smaller ``doc_id``.
        A match must contain a query term, so null and empty queries return no rows. Queries are
        deduplicated by id, keeping the maximum text, and null is a valid id. ``shards`` defaults to
        Spark's default parallelism and does not affect the results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        shards = shards or queries.sparkSession.sparkContext.defaultParallelism
        candidates = scan_with_probe_blocks(
            self.segments.coalesce(shards),
            texts(queries, key="query_id")
            .groupBy("query_id")
            .agg(F.max("text").alias("text")),
            block_bytes,
            self._query_block,
            partial(_search_shard, k, scoring),
            "query_id bigint, doc_id bigint, score double",
        )
        top_k = top_n_per_group(candidates, ["query_id"], ["score DESC", "doc_id"], k)
        return top_k.select("query_id", "rank", "doc_id", "score")

    def _query_block(self, queries: DataFrame) -> dict:
        """Collect a query block's sorted terms, their global IDF and each query's term indices."""
        tokenized = queries.mapInArrow(
            _query_batches, "query_id bigint, terms array<bigint>"
        )
        query_terms = broadcast(
            tokenized.selectExpr("explode(terms) AS term").distinct()
        )
        term_stats = self.vocabulary.join(query_terms, "term", "semi").toArrow()
        block = tokenized.toArrow()
        term_lists = block["terms"].combine_chunks()
        terms, term_idx = np.unique(
            term_lists.flatten().to_numpy(), return_inverse=True
        )
        doc_freqs = np.zeros(len(terms))
        doc_freqs[np.searchsorted(terms, term_stats["term"].to_numpy())] = term_stats[
            "df"
        ].to_numpy()
        return {
            "ids": block["query_id"].combine_chunks(),
            "numbers": term_idx.astype(np.int32),
            "cuts": np.cumsum(term_lists.value_lengths().to_numpy())[:-1],
            "terms": terms,
            "idf": np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
            "mean_length": self.mean_length,
        }


def _build_index_segment(ids: list, lengths: list, hashes: list) -> pa.RecordBatch:
    """Build an index segment from buffered document chunks. Clears ``hashes`` in place."""
    lengths = np.concatenate(lengths)
    order = balanced_block_order(lengths)
    postings, terms = pd.factorize(np.concatenate(hashes), sort=True)
    hashes.clear()
    postings <<= 16
    postings |= np.repeat(np.argsort(order).astype(np.uint16), lengths)
    postings.sort()
    run_starts = np.flatnonzero(is_run_start(postings))
    frequencies = zlib.compress(
        np.diff(run_starts, append=len(postings)).astype("<u4"), level=1
    )
    postings = postings[run_starts]
    columns = {
        "doc_ids": np.concatenate(ids)[order],
        "lengths": lengths[order],
        "terms": terms,
    }
    columns["sizes"] = np.bincount(postings >> 16).astype(np.int32)
    return pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in columns.items()}
        | {"postings": [postings.astype("<u2").tobytes()], "frequencies": [frequencies]}
    )


def _segment_batches(
    segment_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids, lengths, hashes = [], [], []
    for chunk in iter_chunks(batches, min(segment_words, CHUNK_BYTES)):
        words = Words.normalized(chunk["text"])
        ids.append(chunk["doc_id"].to_numpy().copy())
        lengths.append(words.counts())
        hashes.append(words.hashes().view(np.int64))
        if (
            sum(map(len, hashes)) >= segment_words
            or sum(map(len, ids)) >= _SEGMENT_DOCS
        ):
            yield _build_index_segment(ids, lengths, hashes)
            ids, lengths, hashes = [], [], []
    if ids:
        yield _build_index_segment(ids, lengths, hashes)


def _query_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.normalized(chunk["text"])
        query_hashes = np.split(words.hashes().view(np.int64), words.first[1:-1])
        terms = pa.array(
            [np.unique(hashes) for hashes in query_hashes], pa.list_(pa.int64())
        )
        yield pa.record_batch({"query_id": chunk["query_id"], "terms": terms})


def _score_postings(
    row: pa.RecordBatch, block: dict, scoring: Bm25
) -> tuple[np.ndarray, ...]:
    """Return a segment's posting lists for the block's terms, scored with global statistics."""
    lengths, terms, sizes = (
        row[n].flatten().to_numpy() for n in ("lengths", "terms", "sizes")
    )
    term_idx = np.searchsorted(terms, block["terms"]).clip(max=len(terms) - 1)
    posting_counts = sizes[term_idx] * (terms[term_idx] == block["terms"])
    posting_idx = concat_ranges((np.cumsum(sizes) - sizes)[term_idx], posting_counts)
    doc_idx = np.frombuffer(row["postings"][0].as_buffer(), "<u2")[posting_idx]
    tf = np.frombuffer(zlib.decompress(row["frequencies"][0].as_buffer()), "<u4")[
        posting_idx
    ]
    length_norm = scoring.k1 * (
        1 - scoring.b + scoring.b * lengths / block["mean_length"]
    )
    impacts = tf / (tf + length_norm[doc_idx])
    impacts *= np.repeat(block["idf"] * _IMPACT_SCALE, posting_counts)
    return posting_counts, doc_idx, np.ceil(impacts, out=impacts)


def _search_shard(
    k: int, scoring: Bm25, block: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = np.split(block["numbers"], block["cuts"])
    collectors = [TopK.empty(k) for _ in queries]

    def search_segment(row: pa.RecordBatch) -> None:
        segment = Segment(
            row["doc_ids"].flatten().to_numpy(), *_score_postings(row, block, scoring)
        )
        for terms, top_k in zip(queries, collectors):
            segment.search(terms, top_k)

    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if len(row["terms"][0]):
            search_segment(row)
    scores = np.array([top_k.scores for top_k in collectors])
    ids = np.array([top_k.ids for top_k in collectors])
    query_idx, rank = np.nonzero(scores)
    yield pa.record_batch(
        {
            "query_id": block["ids"].take(query_idx),
            "doc_id": ids[query_idx, rank],
            "score": scores[query_idx, rank] * ((scoring.k1 + 1) / _IMPACT_SCALE),
        }
    )
