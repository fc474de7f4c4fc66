"""Tests that check jobs against hand-computed results on small, fully synthetic tables."""

from datetime import datetime, timedelta
from math import exp, nan, sqrt

import pytest
from pytest import approx

from cohortline.plans import (
    comparisons,
    equations,
    features,
    ingest,
    monitoring,
    reports,
    scorers,
)
from cohortline.study.kidney import COLUMNS, STUDY
from cohortline.study.row_rules import DOMAINS
from tests import made_up
from tests.comparison import collect_sorted_rows

LOW, HIGH = "Low (<20km/wk)", "High (40+km/wk)"
COMPLETE_RECORD = {name: DOMAINS[name].low for name in COLUMNS}
START = datetime(2024, 3, 1)

# Four profiles with four subjects each. The last value is the number of subjects with ckd_risk = 1.
PROFILE_COLUMNS = (
    "weekly_km",
    "run_years",
    "sleep_hrs",
    "stress_score",
    "sugar_g",
    "age",
)
SUBJECT_PROFILES = [
    (0, 0, 6, 8, 150, 65, 4),
    (0, 0, 6, 3, 50, 25, 2),
    (50, 12, 8, 8, 150, 65, 2),
    (50, 12, 8, 3, 50, 65, 1),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    subjects = [
        COMPLETE_RECORD
        | dict(zip(PROFILE_COLUMNS, profile))
        | {
            "subject_id": 4 * profile_index + n,
            "site_id": 1,
            "ckd_risk": int(n < profile[-1]),
        }
        for profile_index, profile in enumerate(SUBJECT_PROFILES)
        for n in range(4)
    ]
    # Subjects 4 and 5 are cases, and 6 and 7 are not.
    scores_by_scorer = {"a": [0.9, 0.3, 0.5, 0.1], "b": [0.5, 0.1, 0.45]}
    scores = [
        {"scorer": scorer, "subject_id": subject_id, "score": score, "scored_at": START}
        for scorer, score_values in scores_by_scorer.items()
        for subject_id, score in enumerate(score_values, start=4)
    ]
    scores = [row | {"score_id": score_id} for score_id, row in enumerate(scores)]
    tables = {"subjects": subjects, "outside_scores": scores}
    return made_up.write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def sides(spark):
    """Return sample subject IDs grouped by split, as [train_ids, test_ids]."""
    assignments = collect_sorted_rows(
        spark.range(40).selectExpr("id", STUDY.split.is_train("id"))
    )
    return [
        [key for key, is_train in assignments if is_train == train_flag]
        for train_flag in (True, False)
    ]


def _collect_ckd_rows(df):
    return collect_sorted_rows(df.filter("outcome = 'ckd_risk'").drop("outcome"))


def test_activity_trend(spark, folder):
    correlation = (3 * 2 - 5 * 6) / sqrt(8 * 8 * 9 * 7)
    expected = (16, approx(-37.5 / 3), approx(4 * correlation), True)
    assert _collect_ckd_rows(comparisons.activity_trend(spark, folder)) == [expected]


def test_crude_and_adjusted_odds_ratios_match_for_single_site(spark, folder):
    rows = _collect_ckd_rows(comparisons.flag_odds_ratios(spark, folder))
    assert rows[1] == ("flag_high_sugar", 6, 2, 3, 5, 5, approx(5))
    assert rows[2] == ("flag_low_fiber", 9, 7, 0, 0, None, None)


def test_standardized_prevalence_weights_strata_by_full_cohort(spark, folder):
    expected_sedentary = ("Sedentary", 8, 2, 75, approx((12 * 100 + 4 * 50) / 16))
    rows = _collect_ckd_rows(comparisons.standardized_prevalence(spark, folder))
    assert rows == [(HIGH, 8, 1, 37.5, approx(37.5)), expected_sedentary]


def test_sleep_stress_interaction(spark, folder):
    standard_error = 100 * sqrt((3 / 16 + 1 / 4 + 1 / 4 + 0) / 4)
    rows = _collect_ckd_rows(comparisons.sleep_stress_interaction(spark, folder))
    assert rows == [approx((16, 25, 50, 50, 100, 25, standard_error))]


@pytest.mark.parametrize(
    ("job", "most", "none"),
    [
        (comparisons.diet_effect_by_activity, HIGH, "Sedentary"),
        (comparisons.diet_effect_by_experience, "10+ years", "No years"),
    ],
)
def test_diet_effects(spark, folder, job, most, none):
    rows = _collect_ckd_rows(
        job(spark, folder).filter("diet_flag = 'flag_high_sugar'").drop("diet_flag")
    )
    assert rows == [(most, 4, 4, 50, 25, 25, -25), (none, 4, 4, 100, 50, 50, 0)]


def test_threshold_sweep(spark, folder):
    rows = collect_sorted_rows(
        scorers.threshold_sweep(spark, folder).filter("scorer = 'a'").drop("scorer")
    )
    expected_tp_fp = (
        [(2, 2)] * 10 + [(2, 1)] * 20 + [(1, 1)] * 20 + [(1, 0)] * 40 + [(0, 0)] * 11
    )
    assert [row[1:3] for row in rows] == expected_tp_fp
    assert rows[29] == approx((29, 2, 1, 0, 1, 1, 0.5, 2 / 3, 0.75))
    assert rows[100] == (100, 0, 0, 2, 2, 0, 1, None, 0.5)


def test_calibration_deciles_with_four_scores(spark, folder):
    rows = collect_sorted_rows(
        scorers.calibration_deciles(spark, folder).filter("scorer = 'a'").drop("scorer")
    )
    assert rows == [
        approx((1, 1, 0, 0.1, 0, 0.01, 1)),
        approx((2, 1, 1, 0.3, 1, 0.49, 1)),
        approx((3, 1, 0, 0.5, 0, 0.25, 0.5)),
        approx((4, 1, 1, 0.9, 1, 0.01, 0.5)),
    ]


def test_reclassification_proportions_sum_to_one(spark, folder):
    assert collect_sorted_rows(scorers.tier_reclassification(spark, folder)) == [
        ("a", "b", "High", "High", 2, 1, 2 / 3),
        ("a", "b", "Moderate", "Low", 1, 1, 1 / 3),
    ]


def test_reports_are_sorted_in_display_order(spark, hostile_dir, folder):
    assert reports.ordered_report(spark, folder).collect() == [
        ("category_distribution", 1, HIGH),
        ("category_distribution", 2, "Sedentary"),
        ("diet_by_activity", 1, HIGH),
        ("diet_by_activity", 2, "Sedentary"),
        ("disease_prevalence", 1, "all"),
        ("dose_response", 1, "1"),
        ("dose_response", 2, "2"),
        ("outcomes_by_activity", 1, HIGH),
        ("outcomes_by_activity", 2, "Sedentary"),
        ("sample_overview", 1, "all"),
        ("sleep_stress_grid", 1, "0/0"),
        ("sleep_stress_grid", 2, "0/1"),
        ("sleep_stress_grid", 3, "1/0"),
        ("sleep_stress_grid", 4, "1/1"),
    ]
    distribution = reports.category_distribution(spark, hostile_dir).collect()
    assert [row.position for row in distribution] == [1, 2, 3, 4, 5]
    for job in (reports.exploratory_report, scorers.tier_calibration):
        sort_keys = [
            (row[0], row.position) for row in job(spark, hostile_dir).collect()
        ]
        assert sort_keys == sorted(sort_keys)


def test_outcomes_by_site_include_area_prevalence(spark, tmp_path):
    columns = ("site_id", "is_runner", "weekly_km", "ckd_risk")
    subject_rows = [
        (1, 1, 40, 0),
        (1, 0, 0, 1),
        *[(2, 1, 5, 1)] * 2,
        (2, 0, 0, None),
        (9, 0, 0, 0),
    ]
    subjects = [
        dict(zip(columns, row), subject_id=key) for key, row in enumerate(subject_rows)
    ]
    sites = [
        {"site_id": key, "site_name": "Twin", "area": "North"} for key in (1, 2, 3)
    ]
    input_dir = made_up.write_tables(tmp_path, {"subjects": subjects, "sites": sites})
    assert collect_sorted_rows(reports.outcomes_by_site(spark, input_dir)) == [
        (1, "Twin", "North", 2, 50, 50, 0, 100, -100, 75),
        (2, "Twin", "North", 3, approx(200 / 3), 100, None, None, None, 75),
        (9, None, None, 1, 0, 0, None, 0, None, None),
    ]


def test_lifestyle_scenarios_for_subject_near_both_thresholds(spark, tmp_path):
    subject = {
        "subject_id": 1,
        "bmi": 25,
        "age": 30,
        "sugar_g": 100,
        "fiber_g": 10,
        "htn": 0,
    }
    subject |= {"weekly_km": 0, "stress_score": 2, "sleep_hrs": 6, "sodium_mg": 2000}
    input_dir = made_up.write_tables(tmp_path, {"subjects": [subject]})
    result_df = equations.lifestyle_scenarios(spark, input_dir)
    # The diabetes logit is -0.58, and every intervention lowers it below the -0.619 threshold.
    logits = {
        "all": -1.7,
        "diet": -1.48,
        "observed": -0.38,
        "running": -1.64,
        "sleep": -1.54,
    }
    assert collect_sorted_rows(result_df) == [
        (
            scenario,
            1,
            at_risk := int(scenario == "observed"),
            at_risk,
            1 - at_risk,
            approx(1 / (1 + exp(-logit))),
        )
        for scenario, logit in logits.items()
    ]


def test_model_attrition(spark, tmp_path):
    overrides = [{}, {"pir": None}, {"pir": nan, "calories": 0}, {"ckd_risk": 9}]
    subjects = [
        COMPLETE_RECORD | override | {"subject_id": key}
        for key, override in enumerate(overrides)
    ]
    result_df = features.model_attrition(
        spark, made_up.write_tables(tmp_path, {"subjects": subjects})
    )
    failure_counts = collect_sorted_rows(
        result_df.filter("n_failing > 0"), "requirement", "n_failing", "n_only"
    )
    assert failure_counts == [("ckd_risk", 1, 1), ("log_calories", 1, 0), ("pir", 2, 1)]


def test_missing_values_are_imputed_with_training_group_lower_median(
    spark, sides, tmp_path
):
    (*train_ids, incomplete_id), test_ids = sides[0][:6], sides[1][:2]
    overrides = [{"bmi": bmi} for bmi in (20, 31, 35, 40)] + [
        {"bmi": 22, "is_runner": 1}
    ]
    overrides += [{"bmi": 50}, {"is_runner": 9, "age": 17}]
    overrides.append({"bmi": 99, "obese": None, "ckd_risk": 7, "run_years": 2.5})
    subject_ids = [*train_ids, *test_ids, incomplete_id]
    subjects = [
        COMPLETE_RECORD | override | {"subject_id": key}
        for key, override in zip(subject_ids, overrides)
    ]
    cleaned_df = ingest.clean_subjects(
        spark, made_up.write_tables(tmp_path, {"subjects": subjects})
    )
    rows_by_id = {row["subject_id"]: row for row in cleaned_df.toArrow().to_pylist()}

    assert rows_by_id[test_ids[0]] == subjects[5] | {"n_gaps": 0, "n_filled": 0}
    expected_unimputed = {"is_runner": None, "age": None, "n_gaps": 2, "n_filled": 0}
    assert rows_by_id[test_ids[1]] == subjects[6] | expected_unimputed
    expected_imputed = {
        "bmi": 31,
        "obese": 1,
        "ckd_risk": None,
        "run_years": 0,
        "n_gaps": 4,
        "n_filled": 3,
    }
    assert rows_by_id[incomplete_id] == subjects[7] | expected_imputed
    cleaned_dir = made_up.write_tables(
        tmp_path / "again", {"subjects": list(rows_by_id.values())}
    )
    assert collect_sorted_rows(
        ingest.clean_subjects(spark, cleaned_dir), *STUDY.schema
    ) == collect_sorted_rows(cleaned_df, *STUDY.schema)


def test_disease_incidence(spark, tmp_path):
    # Each subject's visits as (years since baseline, ckd_risk). None marks a withdrawal.
    histories = [
        [(-1, None), (0, 1), (0.5, 1), (3, 0)],
        [(0.5, 1), (0.5, 0), (1, None), (2, 1)],
        [(0.25, 9), (1, 1)],
        [(2, 1)],
        [(1, 9)],
        [(0.5, 1)],
    ]
    subjects = [
        {
            "subject_id": subject_id,
            "recorded_at": START,
            "weekly_km": 5 * (subject_id == 5),
            "ckd_risk": 0,
        }
        for subject_id in range(len(histories))
    ]
    visits = [
        {
            "subject_id": subject_id,
            "recorded_at": START + timedelta(days=365.25 * years),
        }
        | {
            "update_id": 10 * subject_id + visit_index,
            "withdrawn": ckd_risk is None,
            "ckd_risk": ckd_risk,
        }
        for subject_id, history in enumerate(histories)
        for visit_index, (years, ckd_risk) in enumerate(history)
    ]
    input_dir = made_up.write_tables(
        tmp_path, {"subjects": subjects, "subject_updates": visits * 2}
    )
    assert monitoring.disease_incidence(spark, input_dir).collect() == [
        ("ckd_risk", LOW, 1, 1, 0.5, 200, approx(200 / 75), 1),
        ("ckd_risk", "Sedentary", 4, 3, 4, 75, 1, approx(1 - 3 / 4 * 1 / 2)),
    ]


def test_feature_drift(spark, sides, tmp_path):
    subject_ids = [*sides[0][:3], sides[1][0]]
    subjects = [
        COMPLETE_RECORD | {"subject_id": key, "age": age}
        for key, age in zip(subject_ids, (20, 30, 40, 80))
    ]
    month_age_pairs = [(1, 30), (1, 50), (1, None), (2, 10), (3, None)]
    updates = [
        {
            "update_id": update_id,
            "received_at": datetime(2025, month, 1),
            "withdrawn": False,
        }
        | {"age": age, "pir": 0.5}
        for update_id, (month, age) in enumerate(month_age_pairs)
    ]
    input_dir = made_up.write_tables(
        tmp_path, {"subjects": subjects, "subject_updates": updates * 2}
    )
    rows = monitoring.feature_drift(spark, input_dir).collect()
    assert len(rows) == 3 * 29 and rows == sorted(rows)
    assert ("2025-01", "pir", 3, 0, None, 0) in rows
    assert [row for row in rows if row.feature == "age"] == [
        ("2025-01", "age", 2, 1, 1, 0.5),
        ("2025-02", "age", 1, 0, -2, 1),
        ("2025-03", "age", 0, 1, None, None),
    ]
