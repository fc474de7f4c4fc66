"""Row-level rules that derive measures and labels from raw responses. None requires a shuffle."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cohortline.functions.expressions import double, codegen_barrier, with_exprs
from cohortline.functions.numeric import (
    clip,
    indicator,
    logistic,
    truncated,
    weighted_sum,
)


def mask_by_flag(
    df: DataFrame, flag_col: str, measure_cols: Iterable[str]
) -> DataFrame:
    """Keep measures where ``flag_col`` is 1; set them to 0 where it is 0 and to null otherwise."""
    return with_exprs(
        df,
        {
            name: f"CASE {flag_col} WHEN 1 THEN {name} WHEN 0 THEN 0D END"
            for name in measure_cols
        },
    )


def cap_by_tenure(
    df: DataFrame, level_col: str, years_col: str, years_per_level: float
) -> DataFrame:
    """Cap ``level_col`` at one level per full ``years_per_level`` of experience."""
    cap = truncated(f"{years_col} / {double(years_per_level)}")
    capped_level = f"CASE WHEN {level_col} <= {cap} THEN {level_col} WHEN {level_col} > {cap} THEN {cap} END"
    # Adding zero normalises -0.0 to 0.0.
    return with_exprs(df, {level_col: f"{capped_level} + 0D"})


@dataclass(frozen=True)
class Adjustment:
    """Sets ``measure`` to a base plus a weighted sum of other measures, clipped to ``[low, high]``.

    The base is the measure's own value unless ``base`` names another column. With ``clip_first``,
    the base is clipped instead of the result.
    """

    measure: str
    low: float
    high: float
    weights: Mapping[str, float] = field(default_factory=dict)
    base: str | None = None
    clip_first: bool = False

    def expression(self) -> str:
        """Return a SQL expression for the adjusted value."""
        base_col = self.base or self.measure
        if self.clip_first:
            return weighted_sum(clip(base_col, self.low, self.high), self.weights)
        return clip(weighted_sum(base_col, self.weights), self.low, self.high)


def apply_adjustments(df: DataFrame, adjustments: Iterable[Adjustment]) -> DataFrame:
    """Apply adjustments in order, so that each reads the results of the earlier ones.

    Consecutive independent adjustments are batched into a single projection.
    """
    pending_exprs: dict[str, str] = {}
    for rule in adjustments:
        if pending_exprs.keys() & {rule.measure, rule.base, *rule.weights}:
            df = with_exprs(df, pending_exprs)
            pending_exprs = {}
        pending_exprs[rule.measure] = rule.expression()
    return codegen_barrier(with_exprs(df, pending_exprs))


@dataclass(frozen=True)
class RiskEquation:
    """A logistic risk model with fixed coefficients and a classification threshold."""

    intercept: float
    weights: Mapping[str, float]
    cutoff: float

    def logit(self, offset: str | None = None) -> str:
        """Return SQL for the linear predictor. An ``offset`` column is added last, nulls as 0."""
        score = weighted_sum(double(self.intercept), self.weights)
        return f"({score})" if offset is None else f"({score} + coalesce({offset}, 0D))"

    def probability(self, offset: str | None = None) -> str:
        """Return SQL for the predicted probability."""
        return logistic(self.logit(offset))

    def label(self, offset: str | None = None) -> str:
        """Return SQL for the predicted label: 1 if the probability exceeds the cutoff, else 0."""
        return indicator(f"{self.probability(offset)} > {double(self.cutoff)}")


def apply_equation(df: DataFrame, equation: RiskEquation, prefix: str) -> DataFrame:
    """Add ``<prefix>_logit``, ``<prefix>_prob`` and ``<prefix>_label``."""
    return with_exprs(
        df,
        {
            f"{prefix}_logit": equation.logit(),
            f"{prefix}_prob": equation.probability(),
            f"{prefix}_label": equation.label(),
        },
    )
