"""Fit multiple logistic regressions using shared passes over the data.

MLlib fits one model at a time, in about forty passes each. For a cross-validation grid or one model
per site, that means hundreds or thousands of passes. Here each task accumulates the loss, gradient
and Hessian of all models at once, so Newton's method fits them all in about eight passes.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.operators.blocks import unpack_blocks
from cohortline.operators.classifiers import Logistic

MAX_SHARED_VALUES = 4_000_000
"""Maximum number of values that a single pass may send to or collect from the tasks."""

# Newton's method converges quadratically, so the final error is roughly this tolerance squared.
_STEP_TOLERANCE = 1e-4
_INNER_TOLERANCE = 1e-9
_INNER_ITERATIONS = 10_000


class NotConvergedError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


def max_shared_fits(num_terms: int) -> int:
    """Return the maximum number of models per pass for a design matrix with ``num_terms`` terms."""
    return MAX_SHARED_VALUES // (num_terms + 1) ** 2


def loss_sums(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the sample count, logistic loss, gradient and flattened Hessian as one vector.

    ``design`` has one row per term and one column per sample.
    """
    logits = weights @ design
    softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    probs = np.exp(logits - softplus)
    weighted_design = design * np.sqrt(probs * (1 - probs))
    count_and_loss = [len(labels), softplus.sum() - labels @ logits]
    return np.concatenate(
        [
            count_and_loss,
            design @ (probs - labels),
            (weighted_design @ weighted_design.T).ravel(),
        ]
    )


def design_and_labels(
    matrix: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split a matrix of labels and features into a design matrix and a label vector.

    The design matrix has an intercept row of ones, followed by the features centred at ``origin``.
    """
    design = matrix - origin[:, None]
    design[0] = 1
    return design, matrix[0]


class NewtonFit:
    """Newton solver state for one model, minimising mean loss plus an elastic net penalty.

    The intercept is not penalised. ``basis`` maps the model's coefficients to weights on the shared
    design matrix, so models with different features or scaling can read the same rows.
    """

    def __init__(
        self, config: Logistic, basis: np.ndarray, parts: Collection[int] = ()
    ) -> None:
        self.basis = basis
        self.parts = parts
        self.done = False
        self.coefficients = self._best = np.zeros(basis.shape[1])
        penalties = config.penalty * (np.arange(basis.shape[1]) > 0)
        self._l1 = penalties * config.l1_share
        self._l2 = penalties * (1 - config.l1_share)
        self._best_objective = np.inf
        self._steps_left = config.iterations

    @property
    def weights(self) -> np.ndarray:
        """The current coefficients, expressed as weights on the shared design matrix."""
        return self.basis @ self.coefficients

    def advance(self, sums: np.ndarray) -> None:
        """Run one solver iteration, given the ``loss_sums`` at the current weights."""
        coef = self.coefficients
        num_terms = len(self.basis)
        means = sums[1:] / sums[0]
        objective = means[0] + self._l1 @ np.abs(coef) + self._l2 @ (coef * coef) / 2
        self._steps_left -= 1
        if objective > self._best_objective:
            self.coefficients = (coef + self._best) / 2
        else:
            self._best, self._best_objective = coef, objective
            gradient = self.basis.T @ means[1 : num_terms + 1] + self._l2 * coef
            loss_hessian = means[num_terms + 1 :].reshape(num_terms, num_terms)
            hessian = self.basis.T @ loss_hessian @ self.basis + np.diag(self._l2)
            self.coefficients = _minimize_quadratic_l1(
                coef, gradient, hessian, self._l1
            )
        step = np.abs(self.coefficients - coef).max()
        self.done = step < _STEP_TOLERANCE
        if not self.done and self._steps_left <= 0:
            raise NotConvergedError(
                f"a regression still moved by {step:.3g} in its last iteration"
            )


def _minimize_quadratic_l1(
    coef: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic around ``coef`` plus an L1 term using accelerated proximal gradient."""
    if not l1.any():
        return coef - np.linalg.lstsq(hessian, gradient, rcond=None)[0]
    min_eigval, max_eigval = np.maximum(np.linalg.eigvalsh(hessian)[[0, -1]], 1e-6)
    momentum = (max_eigval**0.5 - min_eigval**0.5) / (max_eigval**0.5 + min_eigval**0.5)
    threshold = l1 / max_eigval
    current = lookahead = coef
    for _ in range(_INNER_ITERATIONS):
        candidate = lookahead - (gradient + hessian @ (lookahead - coef)) / max_eigval
        previous = current
        current = candidate - np.minimum(np.maximum(candidate, -threshold), threshold)
        if np.abs(current - lookahead).max() < _INNER_TOLERANCE:
            break
        lookahead = current + momentum * (current - previous)
    return current


def fit_in_shared_passes(
    blocks_df: DataFrame, origin: np.ndarray, fits: Sequence[NewtonFit]
) -> None:
    """Run all fits to convergence, each on the blocks in its own ``parts``.

    ``blocks_df`` should be cached. Each block holds the label followed by the features, which are
    centred at ``origin`` during fitting.
    """
    if len(fits) > max_shared_fits(len(origin)):
        raise ValueError(
            f"{len(fits)} models of this width are too many to share a pass"
        )
    while active_fits := {index: fit for index, fit in enumerate(fits) if not fit.done}:
        for fit, sums in zip(
            active_fits.values(),
            _aggregate_loss_sums(blocks_df, origin, active_fits),
            strict=True,
        ):
            fit.advance(sums)


def _aggregate_loss_sums(
    blocks_df: DataFrame, origin: np.ndarray, fits: Mapping[int, NewtonFit]
) -> np.ndarray:
    weights_by_part = defaultdict(list)
    for index, fit in fits.items():
        for part in fit.parts:
            weights_by_part[part].append((index, fit.weights))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_fit = defaultdict(float)
        for part, matrix in unpack_blocks(batches):
            design, labels = design_and_labels(matrix, origin)
            for index, weights in weights_by_part[part]:
                sums_by_fit[index] += loss_sums(design, labels, weights)
        for index, sums in sums_by_fit.items():
            columns = [np.full(len(sums), index), np.arange(len(sums)), sums]
            yield pa.record_batch(columns, ["fit", "slot", "value"])

    partial_sums_df = blocks_df.mapInArrow(
        compute_partial_sums, "fit bigint, slot bigint, value double"
    )
    sums = partial_sums_df.groupBy("fit", "slot").sum("value").toArrow()
    sorted_sums = sums.sort_by([("fit", "ascending"), ("slot", "ascending")])
    return sorted_sums["sum(value)"].to_numpy().reshape(len(fits), -1)
