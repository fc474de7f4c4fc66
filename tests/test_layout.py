"""Test that results are independent of how input rows are partitioned across files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortline.plans import (
    comparisons,
    equations,
    features,
    ingest,
    monitoring,
    reports,
    scorers,
)
from cohortline.study.tables import SCHEMAS, table_path
from tests.comparison import (
    assert_same_rows,
    check_cases_concurrently,
    collect_sorted_rows,
)

CONSTANT_COLUMN_VALUES = {"sleep_hrs": 7.1, "bmi": 30.0, "dbp": 79.9}


@pytest.fixture(scope="module")
def layouts(data_dir, tmp_path_factory):
    """Write each sample table as one, four and eight files, with a few columns set to constants."""
    layout_dirs = {
        num_files: tmp_path_factory.mktemp(f"files{num_files}")
        for num_files in (1, 4, 8)
    }
    for name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        for column in CONSTANT_COLUMN_VALUES.keys() & table.column_names:
            constant = pa.repeat(CONSTANT_COLUMN_VALUES[column], len(table))
            table = table.set_column(table.column_names.index(column), column, constant)
        for num_files, layout_dir in layout_dirs.items():
            (table_dir := layout_dir / f"{name}.parquet").mkdir()
            for file_index in range(num_files):
                pq.write_table(
                    table[file_index::num_files], table_dir / f"{file_index}.parquet"
                )
    return {num_files: str(layout_dir) for num_files, layout_dir in layout_dirs.items()}


@pytest.mark.parametrize("files", [1, 4, 8])
def test_constant_columns_have_exact_mean_and_zero_variance(spark, layouts, files):
    scaled_df = features.standardize_features(spark, layouts[files])
    assert collect_sorted_rows(
        scaled_df.select(*CONSTANT_COLUMN_VALUES).distinct()
    ) == [(0, 0, 0)]
    balance_df = comparisons.subgroup_balance(spark, layouts[files])
    actual = collect_sorted_rows(
        balance_df,
        "column_name",
        "mean_high",
        "sd_high",
        "sd_sedentary",
        "std_difference",
    )
    assert {
        (name, value, 0, 0, None) for name, value in CONSTANT_COLUMN_VALUES.items()
    } <= set(actual)


def test_results_are_independent_of_file_count(spark, layouts):
    def check(job):
        assert_same_rows(
            *(job(spark, layouts[num_files]).toArrow() for num_files in (1, 8))
        )

    jobs = [
        comparisons.activity_trend,
        comparisons.diet_effect_by_activity,
        comparisons.diet_effect_by_experience,
        comparisons.flag_odds_ratios,
        comparisons.sleep_stress_interaction,
        comparisons.standardized_prevalence,
        comparisons.subgroup_balance,
        equations.lifestyle_scenarios,
        features.model_attrition,
        features.standardize_features,
        ingest.clean_subjects,
        ingest.merge_subject_updates,
        monitoring.disease_incidence,
        monitoring.feature_drift,
        reports.exploratory_report,
        reports.measure_correlations,
        reports.outcomes_by_site,
        scorers.calibration_deciles,
        scorers.score_recalibration,
        scorers.threshold_sweep,
        scorers.tier_reclassification,
    ]
    check_cases_concurrently(jobs, check)
