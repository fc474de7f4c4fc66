"""SQL expressions for arithmetic on measurements. Null inputs always produce null results."""

from collections.abc import Mapping

from cohortline.functions.expressions import double

HALF_TOLERANCE = 1e-9


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so this also rejects NaN."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def is_binary(value: str) -> str:
    """Check that a value is 0 or 1."""
    return f"{value} IN (0, 1)"


def indicator(condition: str) -> str:
    """Cast a condition to 1 if true or 0 if false, preserving nulls."""
    return f"int({condition})"


def clip_lower(value: str, bound: float) -> str:
    """Clip a value to a lower bound. ``greatest`` skips nulls, so they pass through it as NaN."""
    return f"nanvl(greatest(coalesce({value}, double('nan')), {double(bound)}), NULL)"


def clip_upper(value: str, bound: float) -> str:
    """Clip a value to an upper bound."""
    return f"(-{clip_lower(f'-({value})', -float(bound))})"


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to the range ``[low, high]``."""
    return clip_upper(clip_lower(value, low), high)


def truncated(value: str) -> str:
    """Truncate toward zero. The result stays a double, so it cannot overflow."""
    return f"(({value}) - ({value}) % 1)"


def weighted_sum(intercept: str, weights: Mapping[str, float]) -> str:
    """Add each weighted term to ``intercept``, left to right so that results are deterministic."""
    terms = [f"{double(weight)} * ({term})" for term, weight in weights.items()]
    return " + ".join([intercept, *terms])


def logistic(logit: str) -> str:
    """Convert a logit to a probability."""
    return f"(1 / (1 + exp(-({logit}))))"


def log_loss(label: str, logit: str) -> str:
    """Compute the negative log-likelihood of the label from a logit, avoiding overflow."""
    return f"(greatest({logit}, 0) - {label} * {logit} + log1p(exp(-abs({logit}))))"


def percent(value: str, total: str) -> str:
    """Compute ``value`` as a percentage of ``total``, or null if ``total`` is 0."""
    return f"(100 * try_divide({value}, {total}))"


def rounded(value: str, digits: int | None) -> str:
    """Round half away from zero, or return the value unchanged if ``digits`` is None.

    Floating-point error can put a mean just above or below an exact tie, depending on how the rows
    were partitioned. Values within ``HALF_TOLERANCE`` of a tie are therefore treated as ties.
    """
    if digits is None:
        return value
    return f"round(({value}) + signum({value}) * {double(HALF_TOLERANCE)}, {digits})"
