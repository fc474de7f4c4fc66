"""Jobs that compare cohort subgroups and test the study's hypotheses."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.bands import Bands
from cohortline.functions.expressions import with_exprs
from cohortline.functions.numeric import is_binary
from cohortline.operators import association, subgroups
from cohortline.operators.inference import adjusted_odds, ipw_prevalence_difference
from cohortline.operators.reports import Measure
from cohortline.study import kidney
from cohortline.study.kidney import (
    ACTIVITY_GROUPS,
    FLAGS,
    PRIMARY_OUTCOMES,
    OUTCOMES,
    STUDY,
)
from cohortline.study.tables import (
    read_cohort,
    read_prefiltered_subjects,
    read_subjects,
)

SUBGROUPS = {
    "runners": kidney.RUNNER,
    "high_runners": kidney.HIGH_RUNNER,
    "sedentary": kidney.SEDENTARY,
}
AGE_STRATA = Bands(
    [30, 40, 50, 60], ["under 30", "30-39", "40-49", "50-59", "60 and over"]
)
EXPERIENCE_BANDS = Bands(
    [5, 10], ["Under 5 years", "5-9 years", "10+ years"], zero_label="No years"
)
NUM_RESAMPLES = 500

# Exposures and adjustment covariates for the adjusted odds ratio model.
LIFESTYLE_FACTORS = (
    "weekly_km",
    "sleep_hrs",
    "stress_score",
    "sugar_g",
    "fiber_g",
    "sodium_mg",
)
COVARIATES = ("age", "sex", "bmi", "htn", "diabetes_risk")


def subgroup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full records of runners, high runners and sedentary subjects for follow-up."""
    return subgroups.explode_subgroups(
        read_prefiltered_subjects(spark, data_dir, SUBGROUPS.values()), SUBGROUPS
    )


def subgroup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and percentages for the cohort, its subgroups and the train/test split."""
    split_exprs = {"in_train": STUDY.split.is_train("subject_id")}
    predicates = {
        "all": "true",
        **SUBGROUPS,
        "train": "in_train",
        "test": "NOT in_train",
    }
    subjects_df = with_exprs(read_subjects(spark, data_dir), split_exprs)
    return subgroups.summarize_subgroups(
        subjects_df, predicates, [kidney.COUNT, Measure("pct", "share")]
    )


def subgroup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high runners with sedentary subjects on body mass, sleep, stress and disease."""
    subjects_df = read_subjects(spark, data_dir)
    return subgroups.summarize_subgroups(
        subjects_df, STUDY.subgroups, STUDY.subgroup_measures
    )


def subgroup_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's standardised mean difference, high runners vs. sedentary subjects."""
    subjects_df = read_prefiltered_subjects(spark, data_dir, ACTIVITY_GROUPS.values())
    return subgroups.compute_covariate_balance(
        subjects_df, ACTIVITY_GROUPS, list(kidney.COLUMNS)
    )


def subgroup_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute primary prevalence differences by activity and by short sleep with high stress."""
    short_sleep = FLAGS["flag_short_sleep"]
    high_stress = FLAGS["flag_high_stress"]
    both = f"{short_sleep} AND {high_stress}"
    neither = f"NOT ({short_sleep} OR {high_stress})"
    contrasts = {
        "activity": (kidney.HIGH_RUNNER, kidney.SEDENTARY),
        "sleep_stress": (both, neither),
    }
    return association.prevalence_contrasts(
        read_subjects(spark, data_dir), contrasts, PRIMARY_OUTCOMES
    )


def contrast_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% CIs for prevalence differences between high runners and sedentary subjects."""
    return association.bootstrap_contrast(
        read_subjects(spark, data_dir),
        ACTIVITY_GROUPS,
        PRIMARY_OUTCOMES,
        NUM_RESAMPLES,
        kidney.SEED,
    )


def weighted_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prevalence differences by activity, using IPW to balance age, sex and income."""
    subjects_df = read_prefiltered_subjects(spark, data_dir, ACTIVITY_GROUPS.values())
    return ipw_prevalence_difference(
        subjects_df, ACTIVITY_GROUPS, kidney.DEMOGRAPHIC_FEATURES, OUTCOMES
    )


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Cochran-Armitage trend test for each outcome across the activity bands."""
    subjects_df = read_subjects(spark, data_dir)
    return association.cochran_armitage_trend(
        subjects_df, "weekly_km", kidney.ACTIVITY_BANDS, OUTCOMES
    )


def sleep_stress_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for additive interaction between short sleep and high stress."""
    factors = {"sleep": FLAGS["flag_short_sleep"], "stress": FLAGS["flag_high_stress"]}
    return association.additive_interaction(
        read_subjects(spark, data_dir), factors, OUTCOMES
    )


def _compute_diet_effects(
    cohort_df: DataFrame, band_col: str, reference_band: str
) -> DataFrame:
    diet_flags = ["flag_high_sugar", "flag_low_fiber"]
    effects_df = association.effect_modification(
        cohort_df, band_col, reference_band, diet_flags, OUTCOMES
    )
    return effects_df.withColumnRenamed("flag", "diet_flag")


def diet_effect_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prevalence differences for poor diet, stratified by weekly running distance."""
    sedentary_label = kidney.ACTIVITY_BANDS.zero_label
    return _compute_diet_effects(
        read_cohort(spark, data_dir), "runner_cat", sedentary_label
    )


def diet_effect_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prevalence differences for poor diet, stratified by years of running."""
    cohort_df = with_exprs(
        read_cohort(spark, data_dir),
        {"experience": EXPERIENCE_BANDS.label("run_years")},
    )
    return _compute_diet_effects(cohort_df, "experience", EXPERIENCE_BANDS.zero_label)


def flag_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate crude and site-stratified odds ratios for each lifestyle flag and outcome."""
    cohort_df = read_cohort(spark, data_dir, "site_id")
    ratios_df = association.odds_ratios(cohort_df, "site_id", list(FLAGS), OUTCOMES)
    return ratios_df.withColumnRenamed("stratified_or", "site_or")


def standardized_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence by activity band, standardised to the cohort's age-sex distribution."""
    cohort_df = read_cohort(spark, data_dir).filter(is_binary("sex"))
    cohort_df = with_exprs(cohort_df, {"age_stratum": AGE_STRATA.level("age")})
    strata_cols = ["sex", "age_stratum"]
    return association.standardize_prevalence(
        cohort_df, "runner_cat", strata_cols, OUTCOMES
    )


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lifestyle factor's odds ratio for CKD risk, adjusted for clinical covariates."""
    predictors = [*LIFESTYLE_FACTORS, *COVARIATES]
    return adjusted_odds(read_subjects(spark, data_dir), predictors, "ckd_risk")
