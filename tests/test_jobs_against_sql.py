"""Test that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from cohortline.plans import (
    comparisons,
    comparisons_sql,
    equations,
    equations_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    reports,
    reports_sql,
    scorers,
    scorers_sql,
    screenings,
    screenings_sql,
)
from cohortline.streaming import scores, scores_sql, updates, updates_sql
from tests.comparison import assert_matches_sql, check_cases_concurrently

REFERENCE_SQL_BY_JOB = {
    ingest.typed_ingest: ingest_sql.TYPED_INGEST,
    ingest.text_ingest: ingest_sql.TEXT_INGEST,
    ingest.range_audit: ingest_sql.RANGE_AUDIT,
    ingest.rule_audit: ingest_sql.RULE_AUDIT,
    ingest.clean_subjects: ingest_sql.CLEAN_SUBJECTS,
    ingest.merge_subject_updates: ingest_sql.MERGE_SUBJECT_UPDATES,
    screenings.activity_volume: screenings_sql.ACTIVITY_VOLUME,
    screenings.tenure_capped_level: screenings_sql.TENURE_CAPPED_LEVEL,
    screenings.clipped_adjustment: screenings_sql.CLIPPED_ADJUSTMENT,
    screenings.clinical_labels: screenings_sql.CLINICAL_LABELS,
    screenings.screenings_to_subjects: screenings_sql.SCREENINGS_TO_SUBJECTS,
    features.enrich_subjects: features_sql.ENRICH_SUBJECTS,
    features.activity_band: features_sql.ACTIVITY_BAND,
    features.bmi_band: features_sql.BMI_BAND,
    features.threshold_flags: features_sql.THRESHOLD_FLAGS,
    features.lifestyle_score: features_sql.LIFESTYLE_SCORE,
    features.log_features: features_sql.LOG_FEATURES,
    features.train_test_split: features_sql.TRAIN_TEST_SPLIT,
    features.assemble_features: features_sql.ASSEMBLE_FEATURES,
    features.model_attrition: features_sql.MODEL_ATTRITION,
    features.standardize_features: features_sql.STANDARDIZE_FEATURES,
    equations.diabetes_score: equations_sql.DIABETES_SCORE,
    equations.ckd_score: equations_sql.CKD_SCORE,
    equations.equation_evaluation: equations_sql.EQUATION_EVALUATION,
    equations.lifestyle_scenarios: equations_sql.LIFESTYLE_SCENARIOS,
    reports.sample_overview: reports_sql.SAMPLE_OVERVIEW,
    reports.category_distribution: reports_sql.CATEGORY_DISTRIBUTION,
    reports.disease_prevalence: reports_sql.DISEASE_PREVALENCE,
    reports.runner_prevalence: reports_sql.RUNNER_PREVALENCE,
    reports.outcomes_by_activity: reports_sql.OUTCOMES_BY_ACTIVITY,
    reports.sleep_stress_grid: reports_sql.SLEEP_STRESS_GRID,
    reports.diet_by_activity: reports_sql.DIET_BY_ACTIVITY,
    reports.dose_response: reports_sql.DOSE_RESPONSE,
    reports.exploratory_report: reports_sql.EXPLORATORY_REPORT,
    reports.ordered_report: reports_sql.ORDERED_REPORT,
    reports.measure_correlations: reports_sql.MEASURE_CORRELATIONS,
    reports.outcome_subtotals: reports_sql.OUTCOME_SUBTOTALS,
    reports.outcomes_by_site: reports_sql.OUTCOMES_BY_SITE,
    comparisons.subgroup_filter: comparisons_sql.SUBGROUP_FILTER,
    comparisons.subgroup_counts: comparisons_sql.SUBGROUP_COUNTS,
    comparisons.subgroup_profile: comparisons_sql.SUBGROUP_PROFILE,
    comparisons.subgroup_balance: comparisons_sql.SUBGROUP_BALANCE,
    comparisons.subgroup_contrast: comparisons_sql.SUBGROUP_CONTRAST,
    comparisons.activity_trend: comparisons_sql.ACTIVITY_TREND,
    comparisons.sleep_stress_interaction: comparisons_sql.SLEEP_STRESS_INTERACTION,
    comparisons.diet_effect_by_activity: comparisons_sql.DIET_EFFECT_BY_ACTIVITY,
    comparisons.diet_effect_by_experience: comparisons_sql.DIET_EFFECT_BY_EXPERIENCE,
    comparisons.flag_odds_ratios: comparisons_sql.FLAG_ODDS_RATIOS,
    comparisons.standardized_prevalence: comparisons_sql.STANDARDIZED_PREVALENCE,
    monitoring.disease_incidence: monitoring_sql.DISEASE_INCIDENCE,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    scorers.risk_tier: scorers_sql.RISK_TIER,
    scorers.tier_calibration: scorers_sql.TIER_CALIBRATION,
    scorers.roc_auc: scorers_sql.ROC_AUC,
    scorers.accuracy: scorers_sql.ACCURACY,
    scorers.threshold_sweep: scorers_sql.THRESHOLD_SWEEP,
    scorers.calibration_deciles: scorers_sql.CALIBRATION_DECILES,
    scorers.subgroup_performance: scorers_sql.SUBGROUP_PERFORMANCE,
    scorers.tier_reclassification: scorers_sql.TIER_RECLASSIFICATION,
    scorers.highest_risk_by_site: scorers_sql.HIGHEST_RISK_BY_SITE,
    updates.stream_enrich_updates: updates_sql.ENRICHED_UPDATES,
    updates.stream_monthly_prevalence: updates_sql.MONTHLY_PREVALENCE,
    updates.stream_activity_outcomes: updates_sql.ACTIVITY_OUTCOMES,
    scores.stream_tier_changes: scores_sql.TIER_CHANGES,
    scores.stream_calibration_monitor: scores_sql.MONTHLY_CALIBRATION,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_matches_sql_on_sample_adversarial_and_empty_data(
    spark, data_dir, hostile_dir, empty_dir, job
):
    def check(input_dir):
        assert_matches_sql(job(spark, input_dir), REFERENCE_SQL_BY_JOB[job], input_dir)

    check_cases_concurrently([data_dir, hostile_dir, empty_dir], check)
