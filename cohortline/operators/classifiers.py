"""Training, scoring and inspection of MLlib binary classifiers.

A model is a plain ``PipelineModel`` with an assembler, a scaler and a classifier. It stores its own
feature order and scaling, so any Spark application can load it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from cohortline.functions.expressions import (
    double,
    double_array,
    codegen_barrier,
    struct_array,
    text,
)
from cohortline.functions.numeric import rounded
from cohortline.operators.evaluation import area_under_roc, is_correct
from cohortline.operators.features import is_complete
from cohortline.session import run_concurrently
from cohortline.sources.tables import create_local_df
from cohortline.sources.workspace import persisted, new_scratch_path, scratch_scope

_RAW = "_features_raw"
_SCALED = "_features"
_PROBABILITIES = "_probabilities"
_COLUMNS = {
    "featuresCol": _SCALED,
    "labelCol": "_label",
    "rawPredictionCol": "_margins",
    "probabilityCol": _PROBABILITIES,
    "predictionCol": "_prediction",
}

# Random forest training shuffles statistics for all active nodes from every partition to every
# other, so the partition count is capped and partitions grow in size beyond that point.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS, MAX_PARTITIONS = 8, 32_768


class NoTrainingRowsError(ValueError):
    """Raised when no row has all features and a 0/1 label."""


@dataclass(frozen=True)
class Logistic:
    """Hyperparameters for elastic-net logistic regression on standardized features."""

    penalty: float = 0.0
    l1_share: float = 0.0
    iterations: int = 100

    def fit(self, scaled_df: DataFrame) -> Model:
        """Fit the classifier stage of the pipeline."""
        return LogisticRegression(
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
            maxIter=self.iterations,
            **_COLUMNS,
        ).fit(scaled_df)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest with bootstrap resampling and Gini splits.

    MLlib seeds its bootstrap per partition and samples in row order. Training rows are therefore
    hash-partitioned and sorted by key, and ``partitions`` affects the model just as the seed does.
    The default is one partition per ``ROWS_PER_PARTITION`` usable training rows, clamped between
    ``MIN_PARTITIONS`` and ``MAX_PARTITIONS``. The result does not depend on rows excluded from
    training, the file layout or the cluster.
    """

    trees: int
    depth: int
    features_per_node: int
    seed: int
    bins: int = 32
    partitions: int | None = None

    def arrange(self, train: DataFrame, key: str) -> DataFrame:
        """Repartition and sort usable training rows so recomputed partitions sample identically."""
        n_partitions = self.partitions or min(
            max(math.ceil(train.count() / ROWS_PER_PARTITION), MIN_PARTITIONS),
            MAX_PARTITIONS,
        )
        return train.repartition(n_partitions, key).sortWithinPartitions(key)

    def fit(self, scaled_df: DataFrame) -> Model:
        """Fit the classifier stage of the pipeline."""
        # Declaring both classes saves a pass and keeps class 1 scorable if training data lacks it.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(self.features_per_node),
            maxBins=self.bins,
            seed=self.seed,
            **_COLUMNS,
        ).fit(scaled_df.withMetadata("_label", label_metadata))


class TrainingResult(NamedTuple):
    """Fitted models and their training row count."""

    models: list[PipelineModel]
    n_rows: int


def fit_models(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    configs: Sequence[Logistic | ForestSettings],
) -> TrainingResult:
    """Fit one model per entry in ``configs``. Rows must have all features and a 0/1 label.

    The data is read, cached and scaled once, and the models are then trained concurrently.
    """
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=_RAW, handleInvalid="keep"
    )
    assembled_df = assembler.transform(train).selectExpr(
        f"double({label}) AS _label", _RAW
    )
    with persisted(assembled_df) as cached_df:
        n_rows = cached_df.count()
        if n_rows == 0:
            raise NoTrainingRowsError(
                f"no training row has all features and {label} 0 or 1"
            )
        scaler = StandardScaler(inputCol=_RAW, outputCol=_SCALED, withMean=True).fit(
            cached_df
        )
        scaled_df = scaler.transform(cached_df)
        fitted = run_concurrently(
            train.sparkSession, *(partial(config.fit, scaled_df) for config in configs)
        )
    return TrainingResult(
        [PipelineModel([assembler, scaler, model]) for model in fitted], n_rows
    )


def feature_names(model: PipelineModel) -> list[str]:
    """Return the model's feature names in input order."""
    return model.stages[0].getInputCols()


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add a column with the probability of class 1, or null if any feature is missing."""
    probability = vector_to_array(col(_PROBABILITIES))[1]
    is_scorable = expr(is_complete(feature_names(model)))
    scored_df = model.transform(codegen_barrier(df)).withColumn(
        output_col, when(is_scorable, probability)
    )
    return scored_df.drop(_RAW, *_COLUMNS.values())


def scaled_features(df: DataFrame, model: PipelineModel, key: str) -> DataFrame:
    """Return the key and an array of features scaled as in the model. Expects complete rows.

    SQL expressions avoid the two vectors that the pipeline stages allocate per row. Like the scaler,
    they multiply by the reciprocal of the standard deviation: dividing would round differently and
    could move a value across a tree's split threshold.
    """
    scaler, scaled_exprs = model.stages[1], []
    for name, mean, sd in zip(
        feature_names(model), scaler.mean, scaler.std, strict=True
    ):
        shift = mean if scaler.getWithMean() else 0
        scale = (1 / sd if sd else 0) if scaler.getWithStd() else 1
        scaled_exprs.append(f"(double({name}) - {double(shift)}) * {double(scale)}")
    return df.select(key, expr(double_array(scaled_exprs)).alias(_SCALED))


def unpivot_by_model(
    df: DataFrame, columns: Mapping[str, str], probability: str, keep: Sequence[str]
) -> DataFrame:
    """Unpivot per-model probability columns into one row per input row and ``model``."""
    scores_expr = struct_array(
        {"model": text(name), probability: column} for name, column in columns.items()
    )
    return df.selectExpr(*keep, f"inline({scores_expr})").select(
        "model", *keep, probability
    )


def score_models(
    df: DataFrame,
    models: Mapping[str, PipelineModel],
    probability: str,
    keep: Sequence[str],
) -> DataFrame:
    """Predict each row's probability with every named ``model`` in a single scan."""
    columns = {name: f"_probability_{index}" for index, name in enumerate(models)}
    for name, model in models.items():
        df = with_probability(df, model, columns[name])
    return unpivot_by_model(df, columns, probability, keep)


def compare_models(
    scores_df: DataFrame,
    models: Sequence[str],
    label: str,
    probability: str,
    digits: int | None = 3,
) -> DataFrame:
    """Return ``n_test``, exact ``auc`` and ``accuracy`` per ``model``, even if it has no rows."""
    metrics_df = area_under_roc(
        scores_df,
        label,
        probability,
        ["model"],
        {"correct": is_correct(label, probability)},
    ).selectExpr(
        "model",
        "positives + negatives AS n_test",
        f"{rounded('auc', digits)} AS auc",
        f"{rounded('try_divide(correct, n_test)', digits)} AS accuracy",
    )
    metrics_by_model = {row.model: row for row in metrics_df.collect()}
    return create_local_df(
        scores_df.sparkSession,
        [metrics_by_model.get(name, (name, 0, None, None)) for name in models],
        "model string, n_test bigint, auc double, accuracy double",
    )


def regression_terms(
    train: DataFrame, features: Sequence[str], label: str, config: Logistic
) -> DataFrame:
    """Fit a logistic regression and return each term's scaling and standardized coefficient.

    If there are no training rows, the terms are returned with null statistics.
    """
    terms = ["intercept", *features]
    try:
        (model,), n_train = fit_models(train, features, label, [config])
    except NoTrainingRowsError:
        n_train, term_stats = 0, [(None, None, None)] * len(terms)
    else:
        _, scaler, regression = model.stages
        feature_stats = zip(scaler.mean, scaler.std, regression.coefficients.toArray())
        term_stats = [(None, None, regression.intercept), *feature_stats]
    return create_local_df(
        train.sparkSession,
        [
            (term, position, n_train, *term_stats[position])
            for position, term in enumerate(terms)
        ],
        "term string, position int, n_train bigint, "
        "train_mean double, train_sd double, coefficient double",
    )


def get_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a forest's impurity-based feature importances. These are not adjusted effects."""
    importances = zip(
        feature_names(model), model.stages[-1].featureImportances.toArray()
    )
    return create_local_df(
        spark,
        [
            (name, position, value)
            for position, (name, value) in enumerate(importances, start=1)
        ],
        "feature string, position int, importance double",
    )


def top_features(importances_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` features by importance, with ``rank``. Ties keep feature order."""
    ranked_df = importances_df.selectExpr(
        "row_number() OVER (ORDER BY importance DESC, position) AS rank", "*"
    )
    return ranked_df.filter(f"rank <= {count}")


def forest_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per forest node. Node k has children 2k (feature <= threshold) and 2k + 1.

    PySpark does not expose the nodes of a fitted forest, so the model is saved to a scratch
    directory and the nodes are read back from it.
    """
    columns = (
        "treeID",
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.impurityStats[0] + nodeData.impurityStats[1] AS weight",
        "coalesce(try_divide(nodeData.impurityStats[1], weight), 0)",
    )
    with scratch_scope(spark):
        model.stages[-1].save(model_path := new_scratch_path(spark))
        saved_nodes = (
            spark.read.parquet(f"{model_path}/data").selectExpr(*columns).collect()
        )
    names = feature_names(model)
    heap_indices = {}
    rows = []
    # Saved nodes are numbered depth first, so every parent comes before its children.
    for tree, node, left, right, feature, *stats in sorted(saved_nodes):
        heap_index = heap_indices.get((tree, node), 1)
        heap_indices |= {
            (tree, left): 2 * heap_index,
            (tree, right): 2 * heap_index + 1,
        }
        rows.append((tree, heap_index, names[feature] if left >= 0 else None, *stats))
    return create_local_df(
        spark,
        rows,
        "tree int, node int, feature string, "
        "threshold double, weight double, positive_share double",
    )
