"""Data quality checks for column domains and cross-column consistency."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortline.functions.expressions import (
    all_of,
    double,
    double_array,
    exprs,
    codegen_barrier,
    element_at_index,
    struct_array,
    text,
)
from cohortline.functions.numeric import finite_or_null
from cohortline.sources.tables import require_columns, append_null_row


@dataclass(frozen=True)
class Domain:
    """A column's inclusive valid range. ``whole`` requires integers; ``or_zero`` also allows 0."""

    low: float
    high: float
    whole: bool = False
    or_zero: bool = False

    def holds(self, value: str) -> str:
        """Return a SQL predicate that is true when the value is in the domain."""
        in_range = f"{value} >= {double(self.low)} AND {value} <= {double(self.high)}"
        integer_check = f" AND {value} = rint({value})" if self.whole else ""
        return (
            f"({in_range}{integer_check}{f' OR {value} = 0' if self.or_zero else ''})"
        )


def audit_domains(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Report each column's null, non-finite, valid and invalid counts, along with its min and max.

    Values are unpivoted and grouped by column position, so the aggregation stays narrow regardless
    of table width.
    """
    require_columns(df, domains)

    def lookup_field(field: str) -> str:
        return element_at_index(
            (double(getattr(domain, field)) for domain in domains.values()), "pos"
        )

    in_range = f"col >= {lookup_field('low')} AND col <= {lookup_field('high')}"
    integer_check = f"({lookup_field('whole')} = 0 OR col = rint(col))"
    is_valid = (
        f"{in_range} AND {integer_check} OR col = 0 AND {lookup_field('or_zero')} = 1"
    )
    return (
        append_null_row(df.selectExpr("true AS _stored", *domains))
        .selectExpr("_stored", f"posexplode({double_array(domains)})")
        .groupBy("pos")
        .agg(
            *exprs(
                "count(_stored) AS n",
                "count(col) AS n_known",
                f"count({finite_or_null('col')}) AS n_finite",
                f"count_if({is_valid}) AS n_valid",
                f"min({finite_or_null('col')}) AS min_value",
                f"max({finite_or_null('col')}) AS max_value",
            )
        )
        .selectExpr(
            f"{element_at_index(map(text, domains), 'pos')} AS column_name",
            "n - n_known AS n_null",
            "n_known - n_finite AS n_nonfinite",
            "n_valid",
            "n_finite - n_valid AS n_invalid",
            "min_value",
            "max_value",
        )
    )


def audit_attrition(df: DataFrame, requirements: Mapping[str, str]) -> DataFrame:
    """Count the rows that fail each ``requirement``, omitting requirements with no failures.

    ``n_failing`` counts all such rows; ``n_only`` counts those that fail no other requirement.
    """
    index_exprs = (
        f"if({check}, NULL, {idx})" for idx, check in enumerate(requirements.values())
    )
    failing_df = codegen_barrier(
        df, keep=f"({all_of(requirements.values())}) IS NOT TRUE"
    )
    return (
        failing_df.selectExpr(
            f"array_compact(array({', '.join(index_exprs)})) AS failed"
        )
        .selectExpr("explode(failed) AS place", "size(failed) = 1 AS is_only")
        .groupBy("place")
        .agg(*exprs("count(*) AS n_failing", "count_if(is_only) AS n_only"))
        .selectExpr(
            f"{element_at_index(map(text, requirements), 'place')} AS requirement",
            "* EXCEPT (place)",
        )
    )


@dataclass(frozen=True)
class Rule:
    """A consistency rule comparing column ``stored`` with a value derived from columns ``reads``.

    The stored value may deviate by up to ``tolerance``. If ``upper_limit`` is set, the expected
    value is only an upper bound and any lower value passes.
    """

    stored: str
    expected: str
    reads: Sequence[str]
    tolerance: float = 0
    upper_limit: bool = False

    def is_broken(self) -> str:
        """Return a SQL predicate that is true when no input is null and the rule is violated."""
        difference = f"double({self.stored}) - ({self.expected})"
        deviation = difference if self.upper_limit else f"abs({difference})"
        not_null_checks = [f"{column} IS NOT NULL" for column in self.reads]
        return all_of([*not_null_checks, f"{deviation} > {double(self.tolerance)}"])


def audit_rules(df: DataFrame, key: str, rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per key and violated rule, with the stored and expected values."""
    checks_expr = struct_array(
        {
            "rule_name": text(name),
            "stored_value": f"double({rule.stored})",
            "expected_value": f"double({rule.expected})",
            "_broken": rule.is_broken(),
        }
        for name, rule in rules.items()
    )
    return (
        df.selectExpr(key, f"inline({checks_expr})").filter("_broken").drop("_broken")
    )
