"""Jobs that train, apply and evaluate classifiers. Models are fitted on the training set only."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortline.functions.expressions import codegen_barrier
from cohortline.operators import classifiers
from cohortline.operators.evaluation import area_under_roc, prediction
from cohortline.operators.explanations import explain_forest
from cohortline.operators.group_models import fit_by_group
from cohortline.operators.model_selection import compare_feature_sets, cross_validate
from cohortline.operators.reports import run_report
from cohortline.plans.screenings import to_study_records
from cohortline.sources.tables import publish
from cohortline.sources.workspace import resolve_output_dir
from cohortline.study import kidney
from cohortline.study.kidney import FEATURES, STUDY
from cohortline.study.saved_models import (
    FOREST,
    LOGISTIC,
    load_model,
    save_models,
    score_table,
)
from cohortline.study.tables import read_cohort, read_subjects, read_table

FEATURE_SETS = {
    "all": FEATURES,
    "lifestyle_demographic": kidney.NON_CLINICAL_FEATURES,
    "clinical_demographic": (*kidney.CLINICAL_FEATURES, *kidney.DEMOGRAPHIC_FEATURES),
    "without_running": [
        name for name in FEATURES if name not in kidney.RUNNING_FEATURES
    ],
}
PENALTIES = (0.001, 0.01, 0.1)
NUM_FOLDS = 5
SITE_FEATURES = ("weekly_km", "age", "bmi")
SITE_REGRESSION = classifiers.Logistic(penalty=0.01)


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net regression for CKD risk and return its standardised coefficients."""
    train = STUDY.training_rows(read_cohort(spark, data_dir))
    return classifiers.regression_terms(train, FEATURES, STUDY.label, STUDY.logistic)


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest for CKD risk and return one row per tree node."""
    return classifiers.forest_nodes(
        spark, STUDY.fit_forest(read_cohort(spark, data_dir))
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with both classifiers, returning probabilities and predicted classes."""
    cohort = read_cohort(spark, data_dir)
    models = dict(
        zip((LOGISTIC, FOREST), STUDY.fit(cohort, STUDY.logistic, STUDY.forest).models)
    )
    scores = classifiers.score_models(
        STUDY.held_out_rows(cohort),
        models,
        STUDY.probability,
        ["subject_id", STUDY.label],
    )
    return scores.selectExpr("*", f"{prediction(STUDY.probability)} AS prediction")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regression and the forest by AUC and accuracy on the same test set."""
    scores = batch_score(spark, data_dir)
    return classifiers.compare_models(
        scores, [LOGISTIC, FOREST], STUDY.label, STUDY.probability
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's impurity-based feature importances."""
    return classifiers.get_feature_importances(
        spark, STUDY.fit_forest(read_cohort(spark, data_dir))
    )


def top_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten predictors of CKD risk by random forest feature importance."""
    return classifiers.top_features(
        feature_importance(spark, data_dir), STUDY.top_predictors
    )


def _score_test_set_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = read_cohort(spark, data_dir)
    return STUDY.score(STUDY.held_out_rows(cohort), STUDY.fit_forest(cohort))


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's CKD probability and risk tier for each test subject, keyed by ID."""
    scored = _score_test_set_with_forest(spark, data_dir)
    return scored.selectExpr("subject_id", STUDY.label, STUDY.probability, "risk_tier")


def risk_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the test set by the forest's risk tier and compare observed with predicted risk."""
    return run_report(_score_test_set_with_forest(spark, data_dir), STUDY.tier_report)


def scored_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the test set and the forest's probabilities as Parquet, excluding IDs."""
    export = _score_test_set_with_forest(spark, data_dir).selectExpr(*STUDY.export)
    return publish(export, resolve_output_dir(spark, output_dir), "scored_export")


def score_all_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score every subject with a saved random forest and publish ``scored_subjects``.

    ``models_dir`` points to models from an earlier job or study. If omitted, a forest is fitted
    and saved in ``models``. Subjects with a missing feature are kept with a null probability.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    cohort = read_cohort(spark, data_dir)
    if models_dir is None:
        models_dir = f"{target_dir}/models"
        save_models(spark, {FOREST: STUDY.fit_forest(cohort)}, models_dir)
    scored = STUDY.score(cohort, load_model(spark, models_dir, FOREST)).selectExpr(
        "subject_id",
        f"{STUDY.split.side('subject_id')} AS split",
        STUDY.label,
        f"{STUDY.probability} IS NOT NULL AS scorable",
        STUDY.probability,
        "risk_tier",
    )
    return publish(scored, target_dir, "scored_subjects")


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score raw screenings with both saved models and publish their risk and tier as ``scores``.

    ``models_dir`` points to models from an earlier job or study; when set, ``subjects`` is not
    read. If omitted, both models are fitted and saved in ``models``.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    screenings = codegen_barrier(
        to_study_records(read_table(spark, data_dir, "screenings"))
    )
    if models_dir is None:
        models_dir = f"{target_dir}/models"
        fitted = STUDY.fit(read_cohort(spark, data_dir), STUDY.logistic, STUDY.forest)
        save_models(spark, dict(zip((LOGISTIC, FOREST), fitted.models)), models_dir)
    return score_table(screenings, STUDY, models_dir, target_dir, key="screening_id")


def risk_explanations(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Decompose each subject's random forest prediction into per-feature contributions.

    Loads the forest from ``models_dir`` if set; otherwise fits a new one.
    """
    cohort = read_cohort(spark, data_dir)
    forest = (
        load_model(spark, models_dir, FOREST)
        if models_dir
        else STUDY.fit_forest(cohort)
    )
    return explain_forest(cohort, forest, "subject_id", STUDY.probability)


def obesity_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for obesity from a forest fitted on non-clinical features."""
    study = replace(STUDY, label="obese", features=kidney.NON_CLINICAL_FEATURES)
    cohort = read_cohort(spark, data_dir)
    (forest,), n_train = study.fit(cohort, study.forest)
    scored = classifiers.with_probability(
        study.held_out_rows(cohort), forest, "probability"
    )
    test_metrics = area_under_roc(scored, study.label, "probability").first()
    return classifiers.get_feature_importances(spark, forest).withColumns(
        {
            "n_train": lit(n_train).cast("bigint"),
            "n_test": lit(test_metrics.positives + test_metrics.negatives).cast(
                "bigint"
            ),
            "test_auc": lit(test_metrics.auc).cast("double"),
        }
    )


def feature_group_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well lifestyle alone predicts CKD risk, and the gain from running features."""
    is_train = STUDY.split.is_train("subject_id")
    cohort = read_cohort(spark, data_dir)
    return compare_feature_sets(
        cohort, FEATURE_SETS, STUDY.label, is_train, STUDY.logistic
    )


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default penalty against weaker and stronger ones on 5 training folds."""
    train = read_cohort(spark, data_dir).filter(STUDY.split.is_train("subject_id"))
    grid = {
        str(penalty): replace(STUDY.logistic, penalty=penalty) for penalty in PENALTIES
    }
    split_hash = STUDY.split.draw("subject_id")
    cv_results = cross_validate(
        train, FEATURES, STUDY.label, split_hash, NUM_FOLDS, grid
    )
    return cv_results.withColumnRenamed("setting", "penalty")


def site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small ridge regression per site to show how the effect of distance varies."""
    subjects = read_subjects(spark, data_dir, "site_id")
    return fit_by_group(
        subjects, "site_id", SITE_FEATURES, STUDY.label, SITE_REGRESSION
    )
