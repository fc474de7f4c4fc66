"""Test physical plans for performance problems that would only show up at scale."""

import re
from dataclasses import replace
from unittest.mock import patch

import pytest

from cohortline.operators import merge
from cohortline.plans import (
    comparisons,
    equations,
    features,
    ingest,
    reports,
    scorers,
    screenings,
)
from cohortline.sources.delimited import parse_lines
from cohortline.streaming import updates
from cohortline.streaming.feeds import first_deliveries
from cohortline.study.kidney import COLUMNS, STUDY
from cohortline.study.tables import read_cohort, read_table

JIT_LIMIT_BYTES = 8000


def _named(job):
    return job.__name__


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with AQE and auto-broadcast disabled, to get static large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "job",
    [
        ingest.typed_ingest,
        ingest.rule_audit,
        features.enrich_subjects,
        features.assemble_features,
        features.standardize_features,
        features.quantile_buckets,
        screenings.clipped_adjustment,
        comparisons.subgroup_filter,
    ],
    ids=_named,
)
def test_row_level_jobs_avoid_shuffle_and_stay_under_jit_limit(
    large, small_dir, explain, job
):
    result_df = job(large, small_dir)
    assert not re.search("Exchange|Python|Arrow", explain(result_df))
    assert _get_max_method_size(explain(result_df, "codegen")) < JIT_LIMIT_BYTES


def _get_max_method_size(generated_code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


def test_scoring_stays_under_jit_limit(large, small_dir, explain):
    cohort_df = read_cohort(large, small_dir)
    stump = replace(STUDY, forest=replace(STUDY.forest, trees=1, depth=1)).fit_forest(
        cohort_df
    )
    for subjects_df in (cohort_df, STUDY.held_out_rows(cohort_df)):
        scored_df = STUDY.score(subjects_df, stump).select(*STUDY.export, "risk_tier")
        assert _get_max_method_size(explain(scored_df, "codegen")) < JIT_LIMIT_BYTES


def test_parsing_labeling_and_cleaning_stay_under_jit_limit(large, small_dir, explain):
    parsed_df = parse_lines(
        read_table(large, small_dir, "intake_lines"), "raw_line", COLUMNS
    )
    with patch.object(screenings, "publish", lambda df, *_: df):
        labeled_df = screenings.screenings_to_subjects(large, small_dir)
    with patch.object(ingest, "publish", lambda df, *_: df):
        cleaned_df = ingest.clean_subjects(large, small_dir)
    for df in (parsed_df, labeled_df, cleaned_df):
        assert _get_max_method_size(explain(df, "codegen")) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "job",
    [
        ingest.range_audit,
        equations.equation_evaluation,
        equations.lifestyle_scenarios,
        reports.outcomes_by_activity,
        reports.exploratory_report,
        reports.outcome_subtotals,
        comparisons.subgroup_counts,
        comparisons.subgroup_balance,
        comparisons.flag_odds_ratios,
        comparisons.standardized_prevalence,
    ],
    ids=_named,
)
def test_summaries_use_single_scan_and_partial_aggregation(
    large, small_dir, explain, job
):
    plan = explain(job(large, small_dir))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rsplit("Exchange", 1)[1]
    assert not re.search("Join|Python|Arrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(large, small_dir, explain):
    plan = explain(scorers.accuracy(large, small_dir), "formatted")
    assert "ReadSchema: struct<subject_id:bigint,ckd_risk:int>" in plan
    assert "In(ckd_risk, [0,1])" in plan and "LessThanOrEqual(score,1.0)" in plan
    assert "struct<weekly_km:double>" in explain(
        reports.category_distribution(large, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        comparisons.subgroup_filter,
        comparisons.subgroup_balance,
        comparisons.weighted_contrast,
    ],
    ids=_named,
)
def test_subgroup_filters_are_pushed_down(large, small_dir, explain, job):
    plan = explain(job(large, small_dir), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(weekly_km,40.0\)", plan)


def test_subject_and_site_window_limits_apply_before_shuffle(large, small_dir, explain):
    plan = explain(scorers.highest_risk_by_site(large, small_dir))
    assert set(re.findall(r"row_number\(\), (\d+), Partial", plan)) == {"1", "10"}


def test_deduplication_uses_partial_aggregation(large, small_dir, explain):
    feed_df = read_table(large, small_dir, "outside_scores")
    with first_deliveries(feed_df, "score_id", delivered=None) as deduplicated_df:
        assert "partial_" in explain(deduplicated_df).rsplit("Exchange", 1)[1]


def test_adjacent_history_returns_only_recent_rows_for_hot_key(large):
    history_df = large.range(1000).selectExpr("id % 2 AS key", "id AS time")
    incoming_df = large.range(1).selectExpr("0L AS key", "995L AS time")
    adjacent_df = merge.get_adjacent_history(history_df, incoming_df, ["key"], ["time"])
    assert sorted(row.time for row in adjacent_df.collect()) == [994, 996, 998]


@pytest.mark.parametrize(("limit", "broadcasts"), [(10, True), (9, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    large, explain, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", limit)
    target_df, incoming_df = (
        large.range(n).selectExpr("id", f"{n} AS version") for n in (100, 10)
    )
    merged_df = merge.merge_versions(target_df, incoming_df, "id", ["version"])
    assert ("Broadcast" in explain(merged_df)) == broadcasts


@pytest.mark.parametrize(
    "job",
    [
        ingest.text_ingest,
        ingest.merge_subject_updates,
        comparisons.weighted_contrast,
        updates.stream_monthly_prevalence,
    ],
    ids=_named,
)
def test_jobs_leave_nothing_cached(spark, small_dir, job):
    job(spark, small_dir).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
