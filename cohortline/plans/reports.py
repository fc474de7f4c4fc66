"""Descriptive reporting jobs for the cohort."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.expressions import (
    exprs,
    over,
    element_at_index,
    text,
    with_exprs,
)
from cohortline.functions.numeric import percent, rounded
from cohortline.operators.correlation import correlations
from cohortline.operators.percentiles import percentiles
from cohortline.operators.quantiles import approximate_cuts, exposure_profiles
from cohortline.operators.reports import (
    Measure,
    sort_report,
    run_report,
    run_reports,
    subtotals,
)
from cohortline.study import kidney
from cohortline.study.kidney import COLUMNS, COUNT, REPORTS, STUDY
from cohortline.study.tables import read_cohort, read_subjects, read_table

EXPOSURES = (
    "weekly_km",
    "sleep_hrs",
    "stress_score",
    "sugar_g",
    "fiber_g",
    "sodium_mg",
)
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def sample_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort size and its mean age, BMI, weekly distance, sleep and stress."""
    return run_report(read_subjects(spark, data_dir), REPORTS["sample_overview"])


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of subjects across activity bands, largest band first."""
    return run_report(read_cohort(spark, data_dir), REPORTS["category_distribution"])


def disease_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each of the four outcomes, ignoring null labels."""
    return run_report(read_subjects(spark, data_dir), REPORTS["disease_prevalence"])


def runner_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of subjects flagged as runners and their percentage of all subjects."""
    return read_table(spark, data_dir, "subjects", "is_runner").selectExpr(
        "count(*) AS n",
        f"count_if({kidney.RUNNER}) AS runners",
        f"{rounded(percent('runners', 'n'), 1)} AS runner_prevalence_pct",
    )


def outcomes_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate body measures, sleep, stress and disease prevalence by activity band."""
    return run_report(read_cohort(spark, data_dir), REPORTS["outcomes_by_activity"])


def sleep_stress_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease prevalence grouped by the short-sleep and high-stress flags."""
    return run_report(read_cohort(spark, data_dir), REPORTS["sleep_stress_grid"])


def diet_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily calorie, protein, sugar, fibre and sodium intake by activity band."""
    return run_report(read_cohort(spark, data_dir), REPORTS["diet_by_activity"])


def dose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health measures by exact weekly distance quintile to show the trend in risk."""
    return run_report(
        STUDY.with_buckets(read_subjects(spark, data_dir)), REPORTS["dose_response"]
    )


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven exploratory reports as one long-format table with one row per cell."""
    return run_reports(STUDY.with_buckets(read_cohort(spark, data_dir)), REPORTS)


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups of the exploratory reports in display order, for tables and charts."""
    report_df = exploratory_report(spark, data_dir)
    groups_df = report_df.select("report", "position", "group_label").distinct()
    return sort_report(groups_df, "report", "position")


def lifestyle_dose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease prevalence by approximate decile for six lifestyle exposures."""
    subjects_df = read_subjects(spark, data_dir)
    measures = [
        COUNT,
        Measure("mean_exposure", "mean", "dose", digits=None),
        Measure("ckd_pct", "percent", "ckd_risk", digits=None),
        Measure("diabetes_pct", "percent", "diabetes_risk", digits=None),
        Measure("obesity_pct", "percent", "obese", digits=None),
    ]
    return exposure_profiles(
        subjects_df, approximate_cuts(subjects_df, EXPOSURES, 10), measures
    )


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate percentiles of each measure by activity band."""
    measure_columns = [name for name, dtype in COLUMNS.items() if dtype == "double"]
    bands = kidney.ACTIVITY_BANDS
    return percentiles(
        read_subjects(spark, data_dir),
        measure_columns,
        bands.level("weekly_km"),
        PERCENTILES,
    ).selectExpr(
        f"{element_at_index(map(text, bands.names), 'group')} AS runner_cat",
        "* EXCEPT (group)",
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of study columns to find related measures and collinear predictors."""
    return correlations(read_subjects(spark, data_dir), list(COLUMNS))


def outcome_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate disease prevalence by activity band, BMI band and sex, with all cube subtotals."""
    sex_label_expr = "CASE sex WHEN 0 THEN 'female' WHEN 1 THEN 'male' END"
    cohort_df = with_exprs(read_cohort(spark, data_dir), {"sex_label": sex_label_expr})
    measures = [COUNT, *kidney.UNROUNDED_PREVALENCES]
    return subtotals(cohort_df, measures, ["runner_cat", "bmi_cat", "sex_label"])


def outcomes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for each enrolment site, along with its area's CKD prevalence.

    Subjects are aggregated to one row per site before the join to avoid skew from large sites.
    """
    site_stats_df = (
        read_subjects(spark, data_dir, "site_id")
        .groupBy("site_id")
        .agg(
            *exprs(
                "count(*) AS n",
                f"count_if({kidney.RUNNER}) AS runners",
                "sum(ckd_risk) AS cases",
                "count(ckd_risk) AS labelled",
                f"100 * avg(ckd_risk) FILTER (WHERE {kidney.HIGH_RUNNER}) AS high_ckd_pct",
                f"100 * avg(ckd_risk) FILTER (WHERE {kidney.SEDENTARY}) AS sedentary_ckd_pct",
            )
        )
    )
    # Null areas need no total, so salt them with site_id to avoid a skewed window partition.
    area_window = over(["area", "if(area IS NULL, site_id, NULL)"])
    area_pct_expr = percent(f"sum(cases) {area_window}", f"sum(labelled) {area_window}")
    return site_stats_df.join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    ).selectExpr(
        "site_id",
        "site_name",
        "area",
        "n",
        f"{percent('runners', 'n')} AS runner_pct",
        f"{percent('cases', 'labelled')} AS ckd_pct",
        "high_ckd_pct",
        "sedentary_ckd_pct",
        "high_ckd_pct - sedentary_ckd_pct AS difference_pp",
        f"if(area IS NULL, NULL, {area_pct_expr}) AS area_ckd_pct",
    )
