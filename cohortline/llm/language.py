"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. A document is greedily
parsed into the longest phrases found in that reference. Each phrase costs the bits needed to encode
an offset into the reference, which normalizes for reference size. The language with the fewest bits
per byte is predicted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortline.llm.automaton import Parser, build_suffix_automaton
from cohortline.llm.batches import matrix_to_binary, iter_chunks, splitmix64
from cohortline.llm.frames import VALID_TEXT, texts
from cohortline.llm.words import LETTER, MARK, character_kinds, concat_utf8
from cohortline.operators.ordered import top_n_per_group
from cohortline.sources.tables import require_columns

UNDETERMINED = "und"
LANGUAGE_BYTES = 128 << 10
MODEL_BYTES = 2 << 20
SNIPPET_BYTES = 256
"""Texts are parsed in full, as parallel snippets of this length. Phrases never span snippets."""

_SNIPPET_SCHEMA = "lang string, lot bigint, piece binary"
_BYTE_VALUES = 256
_INVALID_UTF8_BYTE = b"\xff"


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and reference text length of each language, sorted by language name."""

    languages: list[str]
    transitions: list[np.ndarray]
    reference_bytes: np.ndarray


def _split_snippets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded byte matrix with one snippet per row, and each snippet's text index.

    Texts are normalized to lowercase letters and marks, with one space after each run. Texts with
    no letters produce no snippets.
    """
    data, offsets = concat_utf8(pc.utf8_lower(column))
    kinds = character_kinds(data)
    in_word = (kinds == LETTER) | (kinds == MARK)
    has_letter = np.logical_or.reduceat(kinds == LETTER, offsets[:-1])
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(
        has_letter, np.diff(offsets)
    )
    normalized = np.where(in_word, np.frombuffer(data, np.uint8), np.uint8(ord(" ")))[
        keep_mask
    ]

    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    n_snippets = -(-lengths // SNIPPET_BYTES)
    used_bytes = np.full(n_snippets.sum(), SNIPPET_BYTES)
    used_bytes[np.cumsum(n_snippets)[has_letter] - 1] = (
        lengths[has_letter] - 1
    ) % SNIPPET_BYTES + 1
    snippets = np.zeros((len(used_bytes), SNIPPET_BYTES), np.uint8)
    snippets[np.arange(SNIPPET_BYTES) < used_bytes[:, None]] = normalized
    return snippets, np.repeat(np.arange(len(column)), n_snippets)


def _sample_snippet_batches(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's ``count`` distinct snippets with the smallest hashes per language."""
    multipliers = splitmix64(np.arange(1, SNIPPET_BYTES // 8 + 1, dtype=np.uint64)) | 1
    samples: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for chunk in iter_chunks(batches):
        snippets, doc_idx = _split_snippets(chunk["text"])
        hashes = splitmix64(splitmix64(snippets.view("<u8")) @ multipliers).view(
            np.int64
        )
        labels = chunk["lang"].dictionary_encode()
        codes = labels.indices.to_numpy()[doc_idx]
        for code, language in enumerate(labels.dictionary.to_pylist()):
            prev_hashes, prev_snippets = samples.get(
                language, (hashes[:0], snippets[:0])
            )
            mask = codes == code
            unique_hashes, idx = np.unique(
                np.append(prev_hashes, hashes[mask]), return_index=True
            )
            samples[language] = (
                unique_hashes[:count],
                np.vstack([prev_snippets, snippets[mask]])[idx[:count]],
            )
    for language, (hashes, snippets) in samples.items():
        lang_column = pa.array([language] * len(hashes), pa.string())
        yield pa.record_batch(
            {"lang": lang_column, "lot": hashes, "piece": matrix_to_binary(snippets)}
        )


def _build_language_automaton(drawn: pa.Table) -> pa.Table:
    snippets = drawn.sort_by("lot")["piece"].to_pylist()
    reference = _INVALID_UTF8_BYTE.join(snippet.rstrip(b"\0") for snippet in snippets)
    transitions = build_suffix_automaton(reference).tobytes()
    return pa.table(
        {"lang": drawn["lang"][:1], "size": [len(reference)], "moves": [transitions]}
    )


def fit_language_model(
    labelled_docs: DataFrame,
    language_bytes: int = LANGUAGE_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    Reference text is capped at ``language_bytes`` per language and ``model_bytes`` in total; the
    automata take up to 36 times as much memory. Snippets are sampled across the full texts by
    content hash, so duplicates count once and ids have no effect. Rows with a null label or no
    letters contribute no snippets.
    """
    require_columns(labelled_docs, ["text", "lang"])
    training_docs = labelled_docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{VALID_TEXT} AS text"
    )
    n_languages = max(training_docs.select("lang").distinct().count(), 1)
    max_snippets = min(language_bytes, model_bytes // n_languages) // SNIPPET_BYTES
    if max_snippets == 0:
        raise ValueError(
            f"the limits leave no room for a piece of each of {n_languages} languages"
        )
    sample = training_docs.mapInArrow(
        partial(_sample_snippet_batches, max_snippets), _SNIPPET_SCHEMA
    )
    automata = (
        top_n_per_group(sample.distinct(), ["lang"], ["lot", "piece"], max_snippets)
        .groupBy("lang")
        .applyInArrow(
            _build_language_automaton, "lang string, size bigint, moves binary"
        )
        .toArrow()
        .sort_by("lang")
    )
    return LanguageModel(
        automata["lang"].to_pylist(),
        [
            np.frombuffer(raw, "<i4").reshape(-1, 3)
            for raw in automata["moves"].to_pylist()
        ],
        automata["size"].to_numpy(),
    )


def _predict_language_batches(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parsers = [Parser.of(transitions) for transitions in model.transitions]
    phrase_bits = np.log2(model.reference_bytes + _BYTE_VALUES)
    for chunk in iter_chunks(batches, 2 << 20):
        snippets, doc_idx = _split_snippets(chunk["text"])
        transposed, used_bytes = np.ascontiguousarray(snippets.T), np.count_nonzero(
            snippets, axis=1
        )
        lengths = np.bincount(doc_idx, used_bytes, len(chunk))
        # Subtract the padding: references contain no zero bytes, so each was counted as a phrase.
        snippet_phrases = (
            parser.count_phrases(transposed) - (SNIPPET_BYTES - used_bytes)
            for parser in parsers
        )
        doc_phrases = np.column_stack(
            [np.bincount(doc_idx, counts, len(chunk)) for counts in snippet_phrases]
        )
        entropies = doc_phrases * phrase_bits / np.maximum(lengths, 1)[:, None]
        min_entropy = entropies.min(axis=1)
        has_letter = lengths > 0
        odds = np.exp2((min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None])
        predictions = pa.array(model.languages).take(entropies.argmin(axis=1))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                "score": has_letter / odds.sum(axis=1),
                "bits_per_byte": pa.array(min_entropy, mask=~has_letter),
            }
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the prediction's ``bits_per_byte`` per row.

    The score is the predicted language's normalized likelihood, using the square root of the text
    length as the temperature; it approaches 1 as the margin or length grows. Ties are broken by
    language name. Null texts and texts with no letters get ``und`` with score 0, as do all texts if
    the model is empty. Rows are scored independently, so null and duplicate ids are preserved. Long
    texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    if not model.languages:
        defaults = (
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "double(NULL) AS bits_per_byte",
        )
        return texts(docs).selectExpr("doc_id", *defaults)
    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    return texts(docs).mapInArrow(partial(_predict_language_batches, model), schema)
