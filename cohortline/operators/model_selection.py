"""Compare logistic regressions on held-out data, fitting all candidates in shared passes."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.functions.numeric import is_binary, log_loss
from cohortline.operators.blocks import moments_by_part, pack_blocks, unpack_blocks
from cohortline.operators.classifiers import Logistic
from cohortline.operators.evaluation import area_under_roc
from cohortline.operators.features import Moments, drop_incomplete
from cohortline.operators.shared_fits import (
    NewtonFit,
    design_and_labels,
    fit_in_shared_passes,
)
from cohortline.sources.tables import create_local_df
from cohortline.sources.workspace import persisted


@dataclass(frozen=True)
class Candidate:
    """A model to train on every fold except ``held_out`` and evaluate on that fold."""

    features: Sequence[str]
    settings: Logistic
    held_out: int


class HeldOutResult(NamedTuple):
    """A candidate's row counts and held-out metrics.

    Metrics are None if there are no held-out rows or the training rows lack a class.
    """

    n_fit: int
    n_held: int
    auc: float | None = None
    log_loss: float | None = None


def evaluate_candidates(
    df: DataFrame, label: str, fold_expr: str, candidates: Sequence[Candidate]
) -> list[HeldOutResult]:
    """Fit and evaluate candidates on the rows that have a 0/1 label and every candidate's features.

    ``fold_expr`` is a SQL expression that assigns each row to one of a few numbered folds.
    """
    features = list(
        dict.fromkeys(name for candidate in candidates for name in candidate.features)
    )
    complete_df = drop_incomplete(df.filter(is_binary(label)), features)
    columns = [label, *features]
    with persisted(pack_blocks(complete_df, fold_expr, columns)) as blocks:
        fold_stats = moments_by_part(blocks)
        overall_stats = Moments.pooled(fold_stats.values(), len(columns))
        sizes, fits = [], {}
        for index, candidate in enumerate(candidates):
            train_folds = [fold for fold in fold_stats if fold != candidate.held_out]
            train_stats = Moments.pooled(
                (fold_stats[fold] for fold in train_folds), len(columns)
            )
            sizes.append((train_stats.n, overall_stats.n - train_stats.n))
            has_both_classes = train_stats.squares[0] > 0
            if has_both_classes and candidate.held_out in fold_stats:
                feature_indices = [columns.index(name) for name in candidate.features]
                basis = _standardized_basis(
                    feature_indices, overall_stats.mean, train_stats
                )
                fits[index] = NewtonFit(candidate.settings, basis, train_folds)

        fit_in_shared_passes(blocks, overall_stats.mean, list(fits.values()))
        models = {
            index: (candidates[index].held_out, fit.weights)
            for index, fit in fits.items()
        }
        metrics = _evaluate_held_out(blocks, overall_stats.mean, models)
    return [
        HeldOutResult(*size, *metrics.get(index, ()))
        for index, size in enumerate(sizes)
    ]


def _standardized_basis(
    indices: Sequence[int], origin: np.ndarray, stats: Moments
) -> np.ndarray:
    """Build a basis that maps the shared design matrix to a candidate's own design matrix.

    It selects the intercept and the columns at ``indices``, standardised using ``stats``.
    """
    basis = np.diag(stats.scale)
    basis[0] = (origin - stats.mean) * stats.scale
    basis[0, 0] = 1
    return basis[:, [0, *indices]]


def _evaluate_held_out(
    blocks: DataFrame, origin: np.ndarray, models: Mapping[int, tuple[int, np.ndarray]]
) -> dict[int, tuple[float | None, float]]:
    """Compute each model's AUC and mean log loss on its held-out fold."""

    def predict_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, matrix in unpack_blocks(batches):
            design, labels = design_and_labels(matrix, origin)
            for index, (held_out, weights) in models.items():
                if fold == held_out:
                    # Unlike a matrix product, this gives identical rows bitwise-identical logits.
                    logits = (weights[:, None] * design).sum(axis=0)
                    columns = [np.full(len(labels), index), labels, logits]
                    yield pa.record_batch(columns, ["model", "label", "logit"])

    logits_df = blocks.mapInArrow(
        predict_logits, "model bigint, label double, logit double"
    )
    loss_exprs = {"loss": log_loss("label", "logit")}
    metrics_df = area_under_roc(logits_df, "label", "logit", ["model"], loss_exprs)
    return {
        r.model: (r.auc, r.loss / (r.positives + r.negatives))
        for r in metrics_df.collect()
    }


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    split_key: str,
    num_folds: int,
    param_grid: Mapping[str, Logistic],
) -> DataFrame:
    """Evaluate each named ``setting`` in ``param_grid`` with k-fold cross-validation.

    A row's fold is its ``split_key`` modulo ``num_folds``. Each model is scaled using only its own
    training rows, which prevents leakage from the held-out fold.
    """
    trials = [(name, fold) for name in param_grid for fold in range(num_folds)]
    candidates = [Candidate(features, param_grid[name], fold) for name, fold in trials]
    results = evaluate_candidates(
        df, label, f"pmod({split_key}, {num_folds})", candidates
    )
    return create_local_df(
        df.sparkSession,
        [(*trial, *result) for trial, result in zip(trials, results)],
        "setting string, fold int, n_fit bigint, n_held bigint, auc double, log_loss double",
    )


def compare_feature_sets(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    label: str,
    is_train: str,
    settings: Logistic,
) -> DataFrame:
    """Evaluate each named feature set on the same train/test split."""
    candidates = [
        Candidate(features, settings, held_out=0) for features in feature_sets.values()
    ]
    results = evaluate_candidates(df, label, is_train, candidates)
    return create_local_df(
        df.sparkSession,
        [
            (name, len(features), result.n_held, result.auc, result.log_loss)
            for (name, features), result in zip(feature_sets.items(), results)
        ],
        "feature_set string, n_features int, n_test bigint, auc double, log_loss double",
    )
