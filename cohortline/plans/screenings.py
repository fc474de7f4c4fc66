"""Jobs that apply the study's row-level rules to raw screening records."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.expressions import with_exprs
from cohortline.operators.rules import apply_adjustments, cap_by_tenure, mask_by_flag
from cohortline.sources.tables import conform_to_schema, publish
from cohortline.sources.workspace import resolve_output_dir
from cohortline.study import row_rules
from cohortline.study.kidney import COLUMNS
from cohortline.study.tables import read_table


def _with_activity_volume(screenings_df: DataFrame) -> DataFrame:
    masked_df = mask_by_flag(screenings_df, "is_runner", row_rules.RUNNING_COLUMNS)
    return with_exprs(masked_df, {"weekly_km": row_rules.WEEKLY_KM})


def _with_capped_race_level(screenings_df: DataFrame) -> DataFrame:
    capped_df = cap_by_tenure(
        screenings_df, "race_level", "run_years", row_rules.YEARS_PER_RACE_LEVEL
    )
    return mask_by_flag(capped_df, "is_runner", ["race_level"])


def _apply_adjustments(screenings_df: DataFrame) -> DataFrame:
    adjusted_df = apply_adjustments(screenings_df, row_rules.ANSWER_ADJUSTMENTS)
    return apply_adjustments(
        _with_activity_volume(adjusted_df), row_rules.MEASURE_ADJUSTMENTS
    )


def activity_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the running columns to zero for non-runners and derive weekly distance."""
    screenings_df = _with_activity_volume(read_table(spark, data_dir, "screenings"))
    return screenings_df.selectExpr(
        "screening_id", "is_runner", *row_rules.RUNNING_COLUMNS, "weekly_km"
    )


def tenure_capped_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each self-reported race level at one level for every four full years of running."""
    screenings_df = read_table(spark, data_dir, "screenings")
    capped_df = _with_capped_race_level(
        with_exprs(screenings_df, {"claimed_level": "race_level + 0D"})
    )
    return capped_df.selectExpr("screening_id", "claimed_level", "race_level")


def clipped_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust raw measures for running and related measures, then clip them to valid ranges."""
    rules = (*row_rules.ANSWER_ADJUSTMENTS, *row_rules.MEASURE_ADJUSTMENTS)
    adjusted_df = _apply_adjustments(read_table(spark, data_dir, "screenings"))
    return adjusted_df.selectExpr("screening_id", *(rule.measure for rule in rules))


def clinical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive obesity and hypertension labels from each screening's raw BMI and blood pressure."""
    labelled_df = with_exprs(
        read_table(spark, data_dir, "screenings"), row_rules.CLINICAL_LABELS
    )
    return labelled_df.selectExpr("screening_id", *row_rules.CLINICAL_LABELS)


def to_study_records(screenings_df: DataFrame) -> DataFrame:
    """Apply all row-level rules in order to derive each screening's study columns and labels."""
    records_df = _with_capped_race_level(_apply_adjustments(screenings_df))
    diabetes_expr = row_rules.DIABETES_EQUATION.label(offset="diabetes_offset")
    records_df = with_exprs(
        records_df, {**row_rules.CLINICAL_LABELS, "diabetes_risk": diabetes_expr}
    )
    # The CKD equation depends on two of the labels derived above.
    records_df = with_exprs(
        records_df, {"ckd_risk": row_rules.CKD_EQUATION.label(offset="ckd_offset")}
    )
    return conform_to_schema(records_df, {"screening_id": "bigint", **COLUMNS})


def screenings_to_subjects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform screenings into labelled study records and write ``screened_subjects``."""
    records_df = to_study_records(read_table(spark, data_dir, "screenings"))
    return publish(
        records_df, resolve_output_dir(spark, output_dir), "screened_subjects"
    )
