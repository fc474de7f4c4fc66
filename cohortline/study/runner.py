"""Run a study end to end, from the subject table to its published outputs."""

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cohortline.functions.numeric import percent, rounded
from cohortline.operators import classifiers
from cohortline.operators.reports import measured_columns, run_report, run_reports
from cohortline.operators.subgroups import finalize_comparison, subgroup_totals
from cohortline.session import run_concurrently
from cohortline.sources.tables import schema_to_ddl, publish, create_local_df
from cohortline.sources.workspace import persisted, scratch_scope
from cohortline.study.saved_models import FOREST, LOGISTIC, save_models
from cohortline.study.spec import TIER_COLUMN, Study


def run_study(table: DataFrame, study: Study, output_dir: str) -> DataFrame:
    """Run a study on a table with one row per subject, and return its one-row summary.

    These Parquet tables are written under ``output_dir``: ``exploratory_report``,
    ``subgroup_profile``, ``model_comparison``, ``top_predictors``, ``risk_stratification``,
    ``scored_export`` and ``study_summary``. Both classifiers are saved in ``models`` for use by
    ``score_table``. Existing outputs are overwritten. The summary acts as a completion marker: it
    is truncated first and written last, so it has a row only when all outputs are complete.
    """
    spark = table.sparkSession
    cohort = study.load(table)
    summary_schema = {
        "total_records": "bigint",
        **dict.fromkeys(study.summary_shares, "double"),
        "train_n": "bigint",
        "test_n": "bigint",
        "rf_auc": "double",
        "rf_accuracy": "double",
        "top_predictor": "string",
    }
    publish(
        create_local_df(spark, [], schema_to_ddl(summary_schema)),
        output_dir,
        "study_summary",
    )
    with scratch_scope(spark):
        model_metrics, cohort_stats = run_concurrently(
            spark,
            lambda: _fit_and_publish_models(cohort, study, output_dir),
            lambda: _publish_descriptive_reports(cohort, study, output_dir),
        )
    summary = [(cohort_stats | model_metrics)[name] for name in summary_schema]
    return publish(
        create_local_df(spark, [summary], schema_to_ddl(summary_schema)),
        output_dir,
        "study_summary",
    )


def _publish_descriptive_reports(
    cohort: DataFrame, study: Study, output_dir: str
) -> dict[str, Any]:
    """Publish the reports and subgroup profile, and return the summary counts and percentages."""
    if study.reports:
        reports = run_reports(study.with_buckets(cohort), study.reports)
        publish(reports, output_dir, "exploratory_report")
    totals = subgroup_totals(
        cohort,
        study.subgroups or {"all": "true"},
        study.subgroup_measures,
        "count(*) AS total_records",
        f"count_if({study.split.is_train(study.key)}) AS train_n",
        "total_records - train_n AS test_n",
        *(
            f"{rounded(percent(f'count_if({condition})', 'count(*)'), 1)} AS {name}"
            for name, condition in study.summary_shares.items()
        ),
    ).toArrow()
    if study.subgroups:
        totals_df = cohort.sparkSession.createDataFrame(totals)
        publish(
            finalize_comparison(totals_df, study.subgroup_measures),
            output_dir,
            "subgroup_profile",
        )
    return totals.to_pylist()[0]


def _fit_and_publish_models(
    cohort: DataFrame, study: Study, output_dir: str
) -> dict[str, Any]:
    """Fit and save both models, publish their results, and return the forest's summary metrics."""
    spark = cohort.sparkSession
    logistic, forest = study.fit(cohort, study.logistic, study.forest).models
    importances = classifiers.get_feature_importances(spark, forest)
    ranking = classifiers.top_features(importances, study.top_predictors)
    comparison, predictors, _ = run_concurrently(
        spark,
        lambda: _publish_test_results(
            cohort, study, logistic, forest, output_dir
        ).collect(),
        lambda: publish(ranking, output_dir, "top_predictors").collect(),
        lambda: save_models(
            spark, {LOGISTIC: logistic, FOREST: forest}, f"{output_dir}/models"
        ),
    )
    (metrics,) = (row for row in comparison if row.model == FOREST)
    (top_predictor,) = (row for row in predictors if row.rank == 1)
    return {
        "rf_auc": metrics.auc,
        "rf_accuracy": metrics.accuracy,
        "top_predictor": top_predictor.feature,
    }


def _publish_test_results(
    cohort: DataFrame,
    study: Study,
    logistic: PipelineModel,
    forest: PipelineModel,
    output_dir: str,
) -> DataFrame:
    """Score the test set once and publish the export, tier report and model comparison.

    Return the model comparison.
    """
    probability_columns = {LOGISTIC: "_logistic_probability", FOREST: study.probability}
    test_df = study.score(study.held_out_rows(cohort), forest)
    test_df = classifiers.with_probability(
        test_df, logistic, probability_columns[LOGISTIC]
    )
    required_columns = [
        study.label,
        TIER_COLUMN,
        *probability_columns.values(),
        *measured_columns(study.tier_measures),
    ]

    with persisted(
        test_df.selectExpr(*dict.fromkeys([*study.export, *required_columns]))
    ) as scored_df:
        scores = classifiers.unpivot_by_model(
            scored_df, probability_columns, "_score", [study.label]
        )
        tier_report_df = run_report(scored_df, study.tier_report)
        comparison, _, _ = run_concurrently(
            cohort.sparkSession,
            lambda: classifiers.compare_models(
                scores, list(probability_columns), study.label, "_score"
            ),
            lambda: publish(tier_report_df, output_dir, "risk_stratification"),
            lambda: publish(
                scored_df.selectExpr(*study.export), output_dir, "scored_export"
            ),
        )
    return publish(comparison, output_dir, "model_comparison")
