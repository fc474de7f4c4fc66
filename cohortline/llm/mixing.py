"""Mixing sources to target weights, with SQL functions alone.

Each source's documents are shuffled by a hash, range-sorted over all tasks and given running word
counts. The source is then taken whole for as many epochs as fit its budget, and cut in the last one
at the exact word. Neither the documents of a source nor the sources meet in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortline.functions.expressions import double, exprs, element_at_index, with_exprs
from cohortline.functions.expressions import text as literal
from cohortline.llm.frames import ROW_KEY, join_decisions, unique_column_name, with_text
from cohortline.operators.ordered import running_totals
from cohortline.operators.skew import salted_lookup
from cohortline.sources.tables import require_columns
from cohortline.sources.workspace import stored

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_SOURCE_KEY = (
    "named_struct('missing', source IS NULL, 'name', coalesce(string(source), ''))"
)
"""Joins a null source like any other, and sorts by code point with null last."""


@dataclass(frozen=True)
class MixConfig:
    """How much of each source a mix takes.

    ``weights`` is a table of ``source`` and ``weight``, or a cycle of weights that is dealt to the
    sources in order of their names, null last. A source without a positive weight gives nothing,
    and one with several rows gets their sum. The mix has ``share`` times the words of the corpus.
    No source is repeated more than ``max_epochs`` times; what it cannot give is shared among the
    others by weight, and the mix falls short only if all are exhausted.
    """

    weights: DataFrame | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For every row, how many of its words the mix takes, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``. Sizes count
    words between white space; null and empty texts have none. A source's ``taken`` add up to its
    ``target``, rounded. Null is a source like any other. Repeated rows and rows with a null id each
    count. The result depends on the rows and the seed, not on their layout. Long texts count in
    full, no documents give no rows, and other columns are ignored.
    """
    return _build_mix_plan(docs, recipe).drop("row")


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix that ``plan_mix`` describes: each document once for every epoch that takes from it.

    The document at which a source's budget runs out ends after its last word taken. The epoch,
    from 0, is added as ``epoch``, with leading underscores if the input has that name already.
    """
    key, plan, epoch = (
        unique_column_name(docs, name) for name in ("key", "plan", "epoch")
    )
    taken = (
        _build_mix_plan(docs, recipe)
        .filter("taken > 0")
        .selectExpr(
            f"struct(row, {_SOURCE_KEY} AS of) AS {key}",
            f"struct(size, taken) AS {plan}",
        )
    )
    chosen = join_decisions(docs, f"struct({ROW_KEY}, {_SOURCE_KEY})", taken)
    epochs = f"explode(sequence(0, int(({plan}.taken - 1) DIV {plan}.size)))"
    left = f"int(least({plan}.taken - {epoch} * {plan}.size, {plan}.size))"
    opening = f"array_join(slice(split(text, {literal(_WORD_END)}, {left} + 1), 1, {left}), '')"
    cut = f"if({left} < {plan}.size, {opening}, text)"
    return with_text(with_exprs(chosen, {epoch: epochs}), cut).drop(plan)


def _build_mix_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    require_columns(docs, ["doc_id", "text", "source"])
    sizes = stored(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"{ROW_KEY} AS row",
            f"{_SOURCE_KEY} AS source_key",
            f"bigint(coalesce(regexp_count(text, {literal(_WORD)}), 0)) AS size",
        )
    )
    sources = stored(sizes.groupBy("source_key").agg(expr("sum(size) AS source_size")))
    targets = _allocate_targets(_with_source_weights(sources, recipe.weights), recipe)
    budgeted = stored(salted_lookup(sizes, targets, ["source_key"], "row"))
    shuffled = with_exprs(
        budgeted, {"draw": f"struct(xxhash64(row, {recipe.seed}) AS lot, row)"}
    )

    budget = "bigint(round(target))"
    whole = "greatest(source_size, 1)"
    in_last_epoch = (
        f"least(size, greatest({budget} % {whole} - (running_size - size), 0))"
    )
    return running_totals(shuffled, ["source_key"], "draw", ["size"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"{budget} DIV {whole} * size + {in_last_epoch} AS taken",
        "if(source_key.missing, NULL, source_key.name) AS source",
        "row",
    )


def _with_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        given = (
            weights.filter("weight > 0 AND weight < double('inf')")
            .groupBy(expr(f"{_SOURCE_KEY} AS source_key"))
            .agg(expr("double(sum(weight)) AS weight"))
        )
        return stored(sources.join(given, "source_key", "left").fillna({"weight": 0.0}))
    numbered = running_totals(
        with_exprs(sources, {"count": "1"}), [], "source_key", ["count"]
    )
    weight = element_at_index(
        map(double, weights), f"(running_count - 1) % {len(weights)}"
    )
    return stored(
        numbered.selectExpr(*sources.columns, f"greatest({weight}, 0) AS weight")
    )


def _allocate_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Give each source ``target``: its weight times a common level, or its cap if that is less.

    Sources reach their caps in the order of cap per weight. Assuming that all before a source are
    capped, and no others, gives a level that is never too high and is right for one of them.
    """
    capped = with_exprs(sources, {"cap": f"source_size * {recipe.max_epochs}"})
    total = (capped.agg(F.sum("source_size")).first()[0] or 0) * recipe.share
    # Sorting in reverse sums the weights still open directly, which a difference could round to 0.
    by_room = with_exprs(
        capped.filter("weight > 0"), {"room": "struct(-cap / weight, source_key)"}
    )
    left = f"{double(total)} - (total_cap - running_cap)"
    levels = running_totals(by_room, [], "room", ["cap", "weight"])
    level = levels.agg(*exprs(f"max(({left}) / running_weight)")).first()[0] or 0
    target = f"least(double(cap), weight * {double(level)}) AS target"
    return capped.selectExpr("source_key", "source_size", target)
