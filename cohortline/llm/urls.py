"""Classify URLs using manual rules and a tree of path templates learned for each host.

The tree is built top-down from counts per distinct path shape. At each level, variable segments are
replaced with wildcards, and branches with similar label distributions are merged along with their
subtrees. A template is blocked if its smoothed bad-label rate is high, so a few labelled URLs are
enough to block every URL with the same structure.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from cohortline.functions.expressions import double, exprs, with_exprs
from cohortline.functions.expressions import text as literal
from cohortline.operators.skew import salted_lookup
from cohortline.sources.tables import require_columns
from cohortline.sources.workspace import stored

# Regex-to-wildcard mapping for segment parts that are recognisably variable from their format.
_VARIABLE_PARTS = {
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}": "{id}",
    "[0-9]+": "{n}",
}
_ANY = "{any}"
_MERGED = "{merged}"
_REST = "{rest}"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_COUNTS = ("urls", "labelled", "bad")
_SUM_EXPRS = [f"sum({name}) AS {name}" for name in _COUNTS]


@dataclass(frozen=True)
class Rule:
    """Allows or blocks paths that start with ``path``, on a lower-case host and its subdomains."""

    host: str
    path: str
    allow: bool


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for learning and classifying path templates.

    - Segments with fewer than ``min_urls`` URLs become ``{any}`` if at least ``min_variants`` of
      them are siblings.
    - Siblings with at least ``min_labels`` labels become ``{merged}`` if their bad-label rates are
      within ``max_z`` standard errors of the pooled rate.
    - Segments beyond ``depth`` are collapsed into a single ``{rest}``.
    - A template's purity is its bad-label rate after adding ``smoothing`` pseudo-counts, half of
      them bad. The template is blocked if its purity is at least ``min_purity``.
    """

    min_urls: int = 5
    min_variants: int = 8
    min_labels: int = 3
    max_z: float = 1.5
    depth: int = 6
    smoothing: float = 2.0
    min_purity: float = 0.8


def _parse_urls(
    pages: DataFrame, rules: Sequence[Rule], label: str | None, depth: int
) -> DataFrame:
    host, path = (
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH}', {n}), '')" for n in (1, 2)
    )
    when_clauses = " ".join(
        f"WHEN (host = {literal(rule.host)} OR endswith(host, {literal('.' + rule.host)}))"
        f" AND startswith(path, {literal(rule.path)})"
        f" THEN named_struct('name', {literal(rule.host + rule.path)}, 'blocks', {not rule.allow})"
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.allow)
        )
    )
    null_rule = "CAST(NULL AS struct<name: string, blocks: boolean>)"
    normalised = "path"
    for pattern, wildcard in _VARIABLE_PARTS.items():
        normalised = f"regexp_replace({normalised}, {literal(pattern)}, '{wildcard}')"
    segments = f"slice(split(trim(TRAILING '/' FROM {normalised}), '/+', {depth + 2}), 2, {depth + 1})"
    return pages.selectExpr(
        "page_id",
        f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}') AS host",
        f"{path} AS path",
        f"boolean({label or 'NULL'}) AS label",
    ).selectExpr(
        "*",
        f"CASE {when_clauses} WHEN true THEN {null_rule} END AS rule",
        f"transform({segments}, (segment, n) -> if(n < {depth}, segment, '{_REST}')) AS shape",
    )


def _extend_templates(shapes: DataFrame, level: int, tree: TemplateTree) -> DataFrame:
    """Append each shape's segment at ``level``, or its wildcard, to its ``template``."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    segments = with_exprs(shapes, {"segment": f"get(shape, {level})"})
    branches = stored(
        segments.dropna(subset="segment").groupBy(*branch_keys).agg(*exprs(*_SUM_EXPRS))
    )
    is_rare = f"urls < {tree.min_urls}"
    has_min_labels = f"labelled >= {max(tree.min_labels, 1)}"
    pooled_rate = f"sum(bad) FILTER (WHERE {has_min_labels}) / sum(labelled) FILTER (WHERE {has_min_labels})"
    counts = exprs(
        f"count_if({is_rare}) AS variants", f"count_if({has_min_labels}) AS judged"
    )
    node_stats = branches.groupBy(*node_keys).agg(
        *counts, *exprs(f"{pooled_rate} AS pooled")
    )
    std_error = "sqrt(labelled * pooled * (1 - pooled))"
    within_max_z = f"abs(bad - labelled * pooled) <= {tree.max_z} * {std_error}"
    wildcard = (
        f"CASE WHEN {is_rare} AND variants >= {tree.min_variants} THEN '{_ANY}'"
        f" WHEN judged > 1 AND {has_min_labels} AND {within_max_z} THEN '{_MERGED}' ELSE segment END"
    )
    with_node_stats = salted_lookup(branches, node_stats, node_keys, "segment")
    names = with_node_stats.selectExpr(*branch_keys, f"{wildcard} AS name")
    extended = with_exprs(
        salted_lookup(segments, names, branch_keys, "shape"),
        {"template": "concat_ws('/', template, name)"},
    )
    return stored(extended.select(*shapes.columns))


def _learn_templates(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Learn the ``template`` and its ``purity`` for each ``host`` and ``shape``."""
    label = "coalesce(label, rule.blocks)"
    counts = exprs(
        "count(*) AS urls", f"count({label}) AS labelled", f"count_if({label}) AS bad"
    )
    shapes = stored(
        with_exprs(parsed.groupBy("host", "shape").agg(*counts), {"template": "''"})
    )
    for level in range(shapes.selectExpr("max(size(shape))").first()[0] or 0):
        shapes = _extend_templates(shapes, level, tree)
    pseudo_count = double(tree.smoothing)
    smoothed_rate = (
        f"(bad + {pseudo_count} / 2) / (nullif(labelled, 0) + {pseudo_count})"
    )
    purities = (
        shapes.groupBy("host", "template")
        .agg(*exprs(*_SUM_EXPRS))
        .selectExpr("host", "template", f"{smoothed_rate} AS purity")
    )
    return salted_lookup(shapes.drop(*_COUNTS), purities, ["host", "template"], "shape")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: str | None = None,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each ``page_id`` and ``url`` row.

    The longest matching rule determines the verdict, with ``block`` taking precedence on ties. If no
    rule matches, a URL is blocked when the ``purity`` of its ``template`` meets the threshold. That
    result is also returned for all URLs as ``template_verdict``. The tree is trained on ``label``, a
    SQL expression that is true for bad pages and null for unlabelled ones, falling back to the rule
    verdicts. A template with no labels has null purity and is allowed.

    Hosts are ASCII-lowercased. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate rows are each counted and returned, and null ids are preserved. Paths are never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    require_columns(pages, ["page_id", "url"])
    parsed = stored(_parse_urls(pages, rules, label, tree.depth))
    scored = salted_lookup(
        parsed, _learn_templates(parsed, tree), ["host", "shape"], "page_id, path"
    )
    is_rejected = f"purity >= {double(tree.min_purity)}"
    return scored.selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"if(coalesce(rule.blocks, {is_rejected}), 'block', 'allow') AS verdict",
        "if(template = '', '/', template) AS template",
        "purity",
        f"if({is_rejected}, 'block', 'allow') AS template_verdict",
    )
