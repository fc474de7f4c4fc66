"""Test tokenization, prefix sums, salted joins and connected components against plain Python."""

import random
import re
import unicodedata
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm.arrays import exclusive_prefix_sums
from cohortline.llm.batches import iter_chunks
from cohortline.llm.components import connected_components
from cohortline.llm.frames import ROW_KEY, join_decisions
from cohortline.llm.words import Words
from cohortline.operators.skew import salted_lookup
from cohortline.sources.tables import create_local_df
from cohortline.sources.workspace import stored
from tests.comparison import collect_sorted_rows

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text() | st.text("ab É\n\u0301.1"), min_size=1, max_size=6
)


def _split_by_document(words: Words) -> list[list[str]]:
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.first, words.first[1:])]


@settings(deadline=None, database=None)
@given(TEXT_LISTS_STRATEGY)
def test_tokenization_matches_python_reference(texts):
    def tokenize_alphanumeric(text):
        runs = groupby(text, key=lambda char: unicodedata.category(char)[0] in "LMN")
        return ["".join(run) for is_word, run in runs if is_word]

    column = pa.array(["skipped", *texts], pa.string())[1:]
    lowercased = pc.utf8_lower(column).to_pylist()
    assert _split_by_document(Words.between_spaces(column)) == [
        re.findall(r"(?a)\S+", t or "") for t in texts
    ]
    assert _split_by_document(Words.normalized(column)) == [
        tokenize_alphanumeric(text or "") for text in lowercased
    ]


def test_word_hash_depends_on_every_byte():
    distinct_words = [
        "a" * i + "b" + "a" * (n - i - 1) for n in range(1, 80) for i in range(n)
    ]
    hashes = Words.between_spaces(
        pa.array([" ".join(distinct_words), "\n".join(distinct_words)])
    ).hashes()
    assert len(set(hashes)) == len(distinct_words)
    assert (hashes[: len(distinct_words)] == hashes[len(distinct_words) :]).all()


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 1)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 700)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 700 for chunk in chunks)


def test_exclusive_prefix_sums_across_block_boundaries(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 255, 256, 257, 700)]
    df = create_local_df(
        spark, [(numbers,) for numbers in arrays], "numbers array<int>"
    )
    for numbers, sums in df.selectExpr(
        "numbers", exclusive_prefix_sums("numbers")
    ).collect():
        assert sums == list(accumulate(numbers, initial=0))[:-1]


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(8000).selectExpr("id", "if(id < 7900, 0, id) AS key")
    lookup_df = session.range(7950).selectExpr("id AS key", "id + 1 AS value")
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], "id").selectExpr(
        "*", "spark_partition_id() task"
    )
    joined_df = joined_df.toPandas()
    assert len(joined_df) == 8000 and joined_df.value.isna().sum() == 50
    assert (joined_df.dropna().value == joined_df.dropna().key + 1).all()
    assert joined_df.task.value_counts().max() < 8000 / 3


def test_join_decisions_shuffles_documents_once(spark, capsys):
    docs = stored(spark.range(10).selectExpr("id AS doc_id", "string(id) AS text"))
    join_decisions(
        docs, ROW_KEY, stored(docs.selectExpr(f"{ROW_KEY} AS row")).hint("merge")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_connected_components_handles_chains_stars_and_cycles(choppy):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 560)),
        (7, 7),
        (-1, 3),
        (3, -1),
    ]
    expected = [
        (3, -1),
        *((n, 100) for n in range(101, 140)),
        *((n, 500) for n in range(501, 560)),
    ]
    components_df = connected_components(
        create_local_df(choppy, edges, "node bigint, root bigint")
    )
    assert collect_sorted_rows(components_df) == [*expected, (999, 500)]
