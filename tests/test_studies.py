"""End-to-end tests for studies and the CLI."""

import re
from dataclasses import replace

import pytest

from cohortline.__main__ import main
from cohortline.jobs import JOBS
from cohortline.operators.classifiers import NoTrainingRowsError
from cohortline.operators.reports import Measure, Report
from cohortline.plans import comparisons_sql, reports_sql, studies
from cohortline.sources.tables import MissingColumnsError
from cohortline.study.kidney import COLUMNS, STUDY
from cohortline.study.runner import run_study
from cohortline.study.tables import read_raw_table
from tests import brute_force
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql

OUTPUTS = {
    "exploratory_report",
    "subgroup_profile",
    "model_comparison",
    "top_predictors",
    "risk_stratification",
    "scored_export",
    "study_summary",
}

# A synthetic study from another domain, with string keys and a derived label.
PUMP_STUDY_TOML = """
key = "serial"
label = "failed"
features = ["hours", "heat"]
export = ["serial", "failed", "probability", "risk_tier"]
schema = { serial = "string", hours = "double", heat = "double", state = "string" }
stored_names = { heat = "Heat (C)" }
flags = { failed = "state = 'broken'" }
split = { seed = 1, train_share = 0.5 }
logistic = { penalty = 0.01 }
forest = { trees = 5, depth = 3, features_per_node = 6, seed = 1 }
tiers = { edges = [0.5], labels = ["keep", "replace"] }
"""


def test_kidney_study_publishes_consistent_outputs(
    spark, small_dir, data_dir, tmp_path
):
    studies.study_summary(spark, small_dir, str(tmp_path))
    (summary,) = studies.study_summary(spark, data_dir, str(tmp_path)).collect()
    output_dfs = {name: spark.read.parquet(str(tmp_path / name)) for name in OUTPUTS}
    assert {path.name for path in tmp_path.iterdir()} == {*OUTPUTS, "models"}
    assert_matches_sql(
        output_dfs["exploratory_report"], reports_sql.EXPLORATORY_REPORT, data_dir
    )
    assert_matches_sql(
        output_dfs["subgroup_profile"], comparisons_sql.SUBGROUP_PROFILE, data_dir
    )

    counts_pdf = (
        run_sql(comparisons_sql.SUBGROUP_COUNTS, data_dir)
        .to_pandas()
        .set_index("subgroup")
    )
    assert summary[:4] == (
        counts_pdf.n["all"],
        counts_pdf.pct.runners,
        counts_pdf.n.train,
        counts_pdf.n.test,
    )

    export_pdf = output_dfs["scored_export"].toArrow().to_pandas()
    probs = export_pdf.ckd_pred_prob
    labels = export_pdf.ckd_risk
    assert list(export_pdf.columns) == STUDY.export
    assert summary.rf_auc == round(brute_force.auc(labels, probs), 3) > 0.9
    assert summary.rf_accuracy == round(((probs > 0.5) == labels).mean(), 3)
    assert collect_sorted_rows(output_dfs["model_comparison"])[1] == (
        "Random Forest",
        len(export_pdf),
        *summary[4:6],
    )
    assert collect_sorted_rows(output_dfs["top_predictors"], "rank", "feature")[0] == (
        1,
        summary.top_predictor,
    )
    assert (
        dict(collect_sorted_rows(output_dfs["risk_stratification"], "risk_tier", "n"))[
            "Low"
        ]
        == (probs < 0.2).sum()
    )


def test_study_with_missing_column_fails_before_writing(spark, small_dir, tmp_path):
    with pytest.raises(MissingColumnsError, match="sugar_g"):
        run_study(
            read_raw_table(spark, small_dir, "subjects").drop("sugar_g"),
            STUDY,
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_failed_study_leaves_no_stale_summary(spark, small_dir, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "study_summary"))
    unlabelled_df = read_raw_table(spark, small_dir, "subjects").where(
        "ckd_risk IS NULL"
    )
    with pytest.raises(NoTrainingRowsError):
        run_study(unlabelled_df, replace(STUDY, reports={}), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "study_summary")).isEmpty()


def test_bundled_hypertension_study(spark, data_dir, tmp_path):
    (summary,) = studies.custom_study(spark, data_dir, str(tmp_path)).collect()
    report_df = spark.read.parquet(str(tmp_path / "exploratory_report"))
    assert summary.train_n / summary.total_records == pytest.approx(0.75, abs=0.02)
    assert summary.rf_auc > 0.6
    assert (
        report_df.where("report = 'by_body_mass' AND measure = 'htn_pct'").count() == 4
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"features": ["age", "shoe_size"]}, "shoe_size"),
        ({"features": ["age", "ckd_risk"]}, "cannot also be a feature"),
        (
            {"reports": {"r": Report([Measure("m", "mean", "height")], by=["town"])}},
            "height, town",
        ),
        ({"formulas": {**STUDY.formulas, "body mass": "bmi"}}, "plain names"),
    ],
)
def test_invalid_study_raises_on_construction(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(STUDY, **change)


def test_table_without_key_is_split_by_row_hash(spark, small_dir):
    formulas = {**STUDY.formulas, "record": f"xxhash64({', '.join(COLUMNS)})"}
    study = replace(STUDY, key="record", schema=COLUMNS, formulas=formulas)
    keyless_df = read_raw_table(spark, small_dir, "subjects").drop("subject_id")
    duplicated_df = study.load(keyless_df.union(keyless_df))
    train = collect_sorted_rows(study.training_rows(duplicated_df))
    test = collect_sorted_rows(study.held_out_rows(duplicated_df))
    assert not set(train) & set(test)
    assert len(train) / (len(train) + len(test)) == pytest.approx(0.8, abs=0.04)


def test_cli_runs_study_on_custom_table(spark, tmp_path):
    pumps_df = spark.range(600).selectExpr(
        "concat('pump-', id) AS serial",
        "id % 100 AS hours",
        "id % 7 AS `Heat (C)`",
        "if(id % 100 > 60, 'broken', 'fine') AS state",
    )
    input_path, config_path, output_dir = (
        str(tmp_path / name) for name in ("pumps", "pumps.toml", "out")
    )
    pumps_df.write.csv(input_path, header=True)
    (tmp_path / "pumps.toml").write_text(PUMP_STUDY_TOML)
    main(
        [
            "study",
            config_path,
            "--table",
            input_path,
            "--format",
            "csv",
            "--output",
            output_dir,
        ]
    )

    (summary,) = spark.read.parquet(f"{output_dir}/study_summary").collect()
    assert (summary.total_records, summary.top_predictor) == (600, "hours")
    assert summary.rf_auc > 0.95
    assert spark.read.parquet(f"{output_dir}/scored_export").count() == summary.test_n


def test_cli_writes_output_under_job_name(spark, small_dir, tmp_path):
    main(["run", "sample_overview", "--data", small_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "sample_overview"))
    assert_matches_sql(output_df, reports_sql.SAMPLE_OVERVIEW, small_dir)


def test_cli_prints_report_in_sorted_order(spark, small_dir, tmp_path, capsys):
    main(["run", "ordered_report", "--data", small_dir, "--output", str(tmp_path)])
    printed_rows = re.findall(
        r"^\|(\w+) *\|(\d)", capsys.readouterr().out, re.MULTILINE
    )
    assert len(printed_rows) == 20 and printed_rows == sorted(printed_rows)


def test_cli_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(JOBS)
