"""Save and load a study's fitted models, and use them for batch scoring."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cohortline.operators.classifiers import score_models
from cohortline.session import run_concurrently
from cohortline.sources.tables import publish
from cohortline.sources.versions import is_marked_complete, mark_complete
from cohortline.study.spec import TIER_COLUMN, Study

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
_MODEL_SUBDIRS = {LOGISTIC: "logistic_regression", FOREST: "random_forest"}


class MissingModelError(FileNotFoundError):
    """Raised when the requested saved model is missing or incomplete."""


def has_model(spark: SparkSession, models_dir: str, name: str) -> bool:
    """Return whether the model ``name`` (``LOGISTIC`` or ``FOREST``) has a completion marker."""
    return is_marked_complete(spark, f"{models_dir}/{_MODEL_SUBDIRS[name]}")


def save_models(
    spark: SparkSession, models: Mapping[str, PipelineModel], models_dir: str
) -> None:
    """Save each model with its feature order and scaling, overwriting any existing copy."""

    def save_model(name: str) -> None:
        models[name].write().overwrite().save(f"{models_dir}/{_MODEL_SUBDIRS[name]}")
        mark_complete(spark, f"{models_dir}/{_MODEL_SUBDIRS[name]}")

    run_concurrently(spark, *(partial(save_model, name) for name in models))


def load_model(spark: SparkSession, models_dir: str, name: str) -> PipelineModel:
    """Load a model written by ``save_models``."""
    if not has_model(spark, models_dir, name):
        raise MissingModelError(
            f"no saved {name} model in {models_dir}/{_MODEL_SUBDIRS[name]}"
        )
    return PipelineModel.load(f"{models_dir}/{_MODEL_SUBDIRS[name]}")


def score_table(
    table: DataFrame,
    study: Study,
    models_dir: str,
    output_dir: str,
    key: str | None = None,
) -> DataFrame:
    """Score each row with both saved models and publish its probability and tier to ``scores``.

    ``table`` must have the study's columns, except for the label. ``key``, if given, overrides the
    study's key column. The models are neither refitted nor modified. A row with a missing feature
    is not ``scorable`` and has a null probability. A missing model or column raises an error that
    names it.
    """
    spark, key = table.sparkSession, key or study.key
    cohort = study.load_unlabelled(table, key)
    models = run_concurrently(
        spark,
        *(partial(load_model, spark, models_dir, name) for name in _MODEL_SUBDIRS),
    )
    scores = score_models(
        cohort, dict(zip(_MODEL_SUBDIRS, models)), study.probability, [key]
    )
    scores = scores.selectExpr(
        "model",
        key,
        f"{study.probability} IS NOT NULL AS scorable",
        study.probability,
        f"{study.tiers.label(study.probability)} AS {TIER_COLUMN}",
    )
    return publish(scores, output_dir, "scores")
