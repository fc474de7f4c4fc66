"""Test cross-parsing against substring search, and language ID accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from cohortline.llm import jobs
from cohortline.llm.automaton import Parser, build_suffix_automaton
from cohortline.llm.language import fit_language_model, identify_languages
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Synthetic languages. Two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ab": "ba de fi go lu",
    "ba": "abd eg ifl ou",
    "ru": "да не ки мо",
    "zh": "山 水 火 木",
}


def _count_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("alphabet", [1, 2, 5, 63, 64, 65, 200])
def test_phrase_counts_match_greedy_substring_search(alphabet):
    rng = np.random.default_rng(alphabet)
    reference = (
        bytes(range(alphabet)) + rng.integers(0, alphabet, 2000, np.uint8).tobytes()
    )
    sequences = rng.integers(0, alphabet + 1, (60, 40), np.uint8)
    sequences[:, 0] = list(reference[500:560])
    phrase_counts = Parser.of(build_suffix_automaton(reference)).count_phrases(
        sequences
    )
    assert phrase_counts.tolist() == [
        _count_phrases(sequence.tobytes(), reference) for sequence in sequences.T
    ]
    assert phrase_counts[0] == 1


def test_handles_imbalanced_languages_and_edge_cases(choppy):
    rng = random.Random(1)
    doc_counts = {"ab": 150, "ba": 1, "ru": 5, "zh": 1}
    train_rows = [
        (made_up.generate_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for _ in range(doc_counts[lang])
    ]
    train_rows += [train_rows[0]] * 80 + [
        (None, "xx"),
        ("123", "xx"),
        ("unlabelled", None),
    ]
    model = fit_language_model(
        made_up.table(choppy, train_rows, LABELLED_TEXT_SCHEMA), language_bytes=20_000
    )
    assert model.languages == list(SYLLABLES) and model.reference_bytes.max() < 20_100

    cases = [
        (made_up.generate_text(rng, 12, syllables).upper(), lang)
        for lang, syllables in [*SYLLABLES.items()] * 10
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 😀", "\u0301")]
    cases.append(
        (
            f"{train_rows[0][0]} {made_up.generate_text(rng, 30_000, SYLLABLES['ru'])}",
            "ru",
        )
    )
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    docs = made_up.table(
        choppy, [(doc_id, text) for doc_id, (text, _) in cases_with_ids]
    )
    predictions = collect_sorted_rows(identify_languages(docs, model))
    assert [row[:2] for row in predictions] == made_up.sort_rows(
        (doc_id, case[1]) for doc_id, case in cases_with_ids
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score, _ in predictions
    )
    assert identify_languages(docs.limit(0), model).collect() == []
    assert collect_sorted_rows(
        identify_languages(docs.where("text IS NULL"), model), "lang_pred"
    ) == [("und",)]


def test_empty_training_set_predicts_undetermined(choppy):
    model = fit_language_model(made_up.table(choppy, [], LABELLED_TEXT_SCHEMA))
    docs = made_up.table(choppy, [(1, "ba")])
    assert collect_sorted_rows(identify_languages(docs, model)) == [(1, "und", 0, None)]


def test_predicts_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = jobs.read_table(spark, data_dir, "documents").toPandas().set_index("doc_id")
    held_out = docs.index.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2)
    docs.assign(lang=docs.lang.mask(held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = jobs.document_languages(spark, str(tmp_path)).toPandas()
    predictions = predictions.set_index("doc_id").loc[docs.index]
    assert (predictions.held_out == held_out).all() and "xx" not in set(
        predictions.lang_pred
    )
    assert (predictions.lang_pred == docs.lang)[held_out].mean() > 0.97
