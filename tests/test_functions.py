"""Test row-level expressions and rules at, near and beyond their boundary values."""

import hashlib
from math import copysign, inf, nan

import pytest

from cohortline.functions.bands import Bands
from cohortline.functions.expressions import double, text
from cohortline.functions.numeric import (
    clip,
    finite_or_null,
    log_loss,
    rounded,
    truncated,
)
from cohortline.functions.split import HASH_RANGE, HashSplit
from cohortline.operators.rules import (
    apply_adjustments,
    apply_equation,
    cap_by_tenure,
    mask_by_flag,
)
from cohortline.sources.tables import create_local_df
from cohortline.study import kidney, row_rules


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, schema="x double"):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row[0]
            for row in create_local_df(spark, rows, schema)
            .selectExpr(expression)
            .collect()
        ]

    return evaluate_expression


def test_literals_round_trip_through_sql_parser(evaluate):
    special_chars = "it's 100% \\ <20km/wk"
    assert evaluate(text(special_chars), [0]) == [special_chars]
    for value in (0.1 + 0.2, -1e-300, 1e22, -inf):
        assert evaluate(f"x - {double(value)}", [0]) == [-value]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(finite_or_null("x"), [1e308, -0.5, nan, inf, -inf, None]) == [
        1e308,
        -0.5,
        *[None] * 4,
    ]


def test_clip_preserves_nulls_and_avoids_negative_zero(evaluate):
    clipped = evaluate(clip("x", 0, 10), [-2.8, 0, 6, 10, 20.8, inf, None])
    assert clipped == [0, 0, 6, 10, 10, 10, None]
    assert copysign(1, clipped[0]) == 1


def test_truncates_toward_zero(evaluate):
    assert evaluate(truncated("x"), [2.75, -2.75, 1e300]) == [2, -2, 1e300]


def test_rounds_half_away_from_zero_within_tolerance(evaluate):
    values = [0.25, 0.25 - 1e-12, 0.25 - 1e-8, -0.25 + 1e-12, -0.04, None]
    assert evaluate(rounded("x", 1), values) == [0.3, 0.3, 0.2, -0.3, 0, None]


def test_log_loss_stays_finite_for_extreme_logits(evaluate):
    assert evaluate(log_loss("1", "x"), [-2000, 2000]) == [2000, 0]


@pytest.mark.parametrize(
    ("bands", "values", "levels"),
    [
        (
            kidney.ACTIVITY_BANDS,
            [0, -1, 0.1, 19.99, 20, 39.99, 40],
            [0, 1, 1, 1, 2, 2, 3],
        ),
        (kidney.BMI_BANDS, [18.49, 18.5, 24.99, 25, 29.99, 30], [0, 1, 1, 2, 2, 3]),
        (kidney.RISK_TIERS, [0, 0.1999, 0.2, 0.4499, 0.45], [0, 0, 1, 1, 2]),
    ],
)
def test_band_lower_bounds_are_inclusive(evaluate, bands, values, levels):
    assert evaluate(bands.level("x"), [*values, None]) == [*levels, None]
    assert evaluate(bands.label("x"), values) == [
        bands.names[level] for level in levels
    ]


@pytest.mark.parametrize(("edges", "labels"), [([1, 1], ["a", "b", "c"]), ([1], ["a"])])
def test_malformed_bands_are_rejected(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)


def test_lifestyle_score_clips_only_the_total(evaluate):
    rows = [(40, 8, 20, 5), (0, 4, 2, 10), (200, 10, 60, 1), (40, None, 20, 5)]
    schema = "weekly_km double, sleep_hrs double, fiber_g double, stress_score double"
    assert evaluate(kidney.LIFESTYLE_SCORE, rows, schema) == [6, 0, 10, None]


def test_split_is_determined_by_key_hash(evaluate):
    keys = [0, -1, 2**63 - 1, *range(500)]
    hashes = [
        int(hashlib.md5(f"11:{key}".encode()).hexdigest()[:8], 16) for key in keys
    ]
    assert evaluate(HashSplit(11).draw("x"), keys, "x bigint") == hashes
    for train_fraction in (
        0.8,
        0.001,
        hashes[0] / HASH_RANGE,
        (hashes[0] + 0.5) / HASH_RANGE,
    ):
        train_flags = evaluate(
            HashSplit(11, train_fraction).is_train("x"), keys, "x bigint"
        )
        assert train_flags == [
            key_hash / HASH_RANGE < train_fraction for key_hash in hashes
        ]


def test_mask_by_flag_zeroes_non_runners_and_returns_null_for_invalid_flags(spark):
    rows = [(1, 5), (1, None), (0, 5), (0, None), (9, 5), (None, 5)]
    masked_df = mask_by_flag(
        create_local_df(spark, rows, "runs int, km double"), "runs", ["km"]
    )
    assert [row.km for row in masked_df.collect()] == [5, None, 0, 0, None, None]


def test_cap_by_tenure_never_increases_level(spark):
    rows = [(4, 3), (4, 11), (1, 19), (None, 8), (2, None)]
    df = create_local_df(spark, rows, "level double, years double")
    capped_df = cap_by_tenure(df, "level", "years", 4)
    assert [row.level for row in capped_df.collect()] == [0, 2, 1, None, None]


def test_pace_is_clipped_before_adjustment_and_sleep_after(spark):
    schema = "pace_min_km double, sleep_hrs double, run_days_wk double"
    rules = [row_rules.ANSWER_ADJUSTMENTS[-1], row_rules.MEASURE_ADJUSTMENTS[0]]
    assert apply_adjustments(
        create_local_df(spark, [(3, 9.8, 6)], schema), rules
    ).first() == (3.2, 10, 6)


def test_risk_equations_match_worked_examples(spark):
    columns = "age bmi sugar_g fiber_g weekly_km stress_score sleep_hrs sodium_mg htn diabetes_risk"
    rows = [
        (50, 30, 100, 15, 0, 7, 6, 3000, 1, 1),
        (25, 20, 50, 30, 50, 2, 8, 2000, 0, 0),
    ]
    df = create_local_df(
        spark, rows, ", ".join(f"{name} double" for name in columns.split())
    )
    scored_df = apply_equation(df, row_rules.DIABETES_EQUATION, "diabetes")
    high_risk, low_risk = apply_equation(
        scored_df, row_rules.CKD_EQUATION, "ckd"
    ).collect()
    assert high_risk[10:] == pytest.approx((0.67, 0.6615, 1, 2.22, 0.9020, 1), abs=1e-4)
    assert low_risk[10:] == pytest.approx(
        (-3.29, 0.0359, 0, -2.60, 0.0691, 0), abs=1e-4
    )
