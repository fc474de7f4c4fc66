"""Binning of measurements into labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from cohortline.functions.expressions import double, text


@dataclass(frozen=True)
class Bands:
    """Labelled bins defined by ascending edges. Each band includes its lower edge.

    If ``zero_label`` is set, values of exactly 0 go in a separate band that is ordered first.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    zero_label: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                f"{len(self.edges)} edges need {len(self.edges) + 1} labels"
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"edges must rise strictly: {list(self.edges)}")

    @property
    def names(self) -> list[str]:
        """All labels, from the lowest band to the highest."""
        return [*([] if self.zero_label is None else [self.zero_label]), *self.labels]

    def label(self, value: str) -> str:
        """Return SQL for the value's band label, or null if the value is null."""
        return self._first_match(value, [text(name) for name in self.names])

    def level(self, value: str) -> str:
        """Return SQL for the band's zero-based index in ``names``, or null if the value is null."""
        return self._first_match(
            value, [str(level) for level in range(len(self.names))]
        )

    def _first_match(self, value: str, results: Sequence[str]) -> str:
        conds = [] if self.zero_label is None else ["= 0"]
        conds += [f"< {double(edge)}" for edge in self.edges] + ["IS NOT NULL"]
        branches = (
            f"WHEN ({value}) {cond} THEN {result}"
            for cond, result in zip(conds, results)
        )
        return f"CASE {' '.join(branches)} END"


def group_label(value: str) -> str:
    """Cast a group value to a string, replacing null with 'unknown'."""
    return f"coalesce(string({value}), 'unknown')"


def month_label(timestamp: str) -> str:
    """Format a TIMESTAMP_NTZ as 'YYYY-MM', regardless of the session time zone."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"
