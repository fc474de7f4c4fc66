"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from cohortline.llm import jobs
from cohortline.llm.__main__ import main
from cohortline.llm.search import SearchIndex
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

FRESH, COPY, NEAR_COPY, LEAK, SECRET, JUNK = range(10**6, 10**6 + 6)


def _make_data_dir(spark, data_dir, target_dir, docs):
    schema = jobs.read_table(spark, data_dir, "documents").schema.toDDL()
    made_up.table(spark, docs, schema).write.parquet(f"{target_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        jobs.read_table(spark, data_dir, name).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def test_each_stage_affects_only_targeted_documents(spark, data_dir, tmp_path):
    docs = jobs.read_table(spark, data_dir, "documents")
    high_quality_df = docs.join(jobs.read_ratings(spark, data_dir), "doc_id").where(
        f"grade = {jobs.GOOD}"
    )
    english_rows = collect_sorted_rows(high_quality_df.where("lang = 'en'"), "text")
    lines = [line for (text,) in english_rows for line in text.split("\n")]
    rng = random.Random(1)
    plain_lines = [line for line in lines if re.fullmatch("[A-Za-z ,.]+", line)]
    clean_text, leak_prefix, secret_prefix = (
        "\n".join(rng.sample(plain_lines, 30)) for _ in range(3)
    )
    question = jobs.read_table(spark, data_dir, "benchmark").first().text
    injected_texts = {
        FRESH: clean_text,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} The",
        LEAK: f"{leak_prefix}\n{question}",
        SECRET: f"{secret_prefix} password: made-up-42",
        JUNK: "Buy$$$ now### " * 90,
    }
    edge_cases = [
        *zip(range(-4, 0), made_up.EDGE_CASE_TEXTS),
        (None, None),
        (FRESH, clean_text),
    ]
    injected_rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*injected_texts.items(), *edge_cases]
    ]
    input_dir = _make_data_dir(
        spark, data_dir, tmp_path, docs.collect() + injected_rows
    )

    mixed_df = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{input_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    retained_ids = [
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(df.where("source IS NULL"), "doc_id")
        ]
        for df in stage_dfs
    ]
    assert retained_ids[:2] == [
        [FRESH, FRESH, COPY, NEAR_COPY, LEAK, SECRET],
        [FRESH, LEAK, SECRET],
    ]
    assert retained_ids[2:] == [[FRESH, SECRET]] * 2
    input_dtypes = jobs.read_table(spark, input_dir, "documents").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)

    redacted_texts = dict(collect_sorted_rows(stage_dfs[-1], "doc_id", "text"))
    assert (redacted_texts[FRESH], redacted_texts[SECRET]) == (
        clean_text,
        f"{secret_prefix} password: [REDACTED]",
    )
    mixed_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert all(redacted_texts[doc_id].startswith(text) for doc_id, text in mixed_rows)
    assert max(Counter(doc_id for doc_id, _ in mixed_rows).values()) == 3
    expected_tokens = sum(len(text.split()) for text in redacted_texts.values())
    assert sum(len(text.split()) for _, text in mixed_rows) == pytest.approx(
        expected_tokens, abs=11
    )


def test_empty_input_returns_no_rows(choppy, data_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            choppy, _make_data_dir(choppy, data_dir, tmp_path, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job", [jobs.chat_examples, jobs.secret_report, jobs.source_mix]
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_cli_writes_output_under_job_name(spark, small_dir, tmp_path):
    main(["secret_report", "--data", small_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "secret_report"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        jobs.secret_report(spark, small_dir)
    )


def test_does_not_overwrite_existing_output(spark, small_dir, tmp_path):
    docs = jobs.read_table(spark, small_dir, "documents")
    output_dir = str(tmp_path)
    writers = {
        "secret_report": lambda: main(
            ["secret_report", "--data", small_dir, "--output", output_dir]
        ),
        "segments": lambda: SearchIndex.build(docs, output_dir),
        "quality": lambda: corpus_pipeline.run(spark, small_dir, output_dir),
    }
    for name, write in writers.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "earlier").touch()
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write()
        assert [path.name for path in (tmp_path / name).iterdir()] == ["earlier"]
