"""Evaluation metrics for binary classifiers.

Inputs have one row per example, with a non-null 0/1 label and score. Each operator evaluates all
groups defined by the ``by`` columns at once, without sending a whole group to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortline.functions.expressions import (
    double,
    exprs,
    over,
    over_cumulative,
    with_exprs,
)
from cohortline.operators.ordered import (
    SLICE_COLUMN,
    with_range_slice,
    running_totals,
    repartition_by_slice,
)

DECISION_THRESHOLD = 0.5


def prediction(score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return a SQL expression that is 1 if the score exceeds the threshold, else 0."""
    return f"int({score} > {double(threshold)})"


def is_correct(label: str, score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return a SQL expression that is 1 if the prediction equals the label, else 0."""
    return f"int({prediction(score, threshold)} = {label})"


def class_counts(
    df: DataFrame, label: str, by: Sequence[str], sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group, and sum each expression in ``sums``."""
    sums = {
        "positives": f"int({label})",
        "negatives": f"1 - int({label})",
        **(sums or {}),
    }
    return df.groupBy(*by).agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in sums.items()))
    )


def area_under_roc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` for each group.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting half. It is null if either class is absent. Pairs are never materialised, because
    the positives in a score range outrank all negatives in lower ranges. Instead, distinct scores
    are aggregated into slices, and slices into groups. The expressions in ``sums`` are aggregated
    in the same pass, so metrics such as accuracy need no second scan.
    """
    sum_cols = ["positives", "negatives", *(sums or ())]

    def merge_ranges(
        ranges: DataFrame, group_cols: Sequence[str], order_by: str
    ) -> DataFrame:
        negatives_below = (
            f"sum(negatives) {over_cumulative(group_cols, [order_by])} - negatives"
        )
        return (
            with_exprs(
                ranges, {"_wins": f"_wins + double(positives) * ({negatives_below})"}
            )
            .groupBy(*group_cols)
            .agg(
                *exprs(
                    *(
                        f"coalesce(sum({name}), 0) AS {name}"
                        for name in [*sum_cols, "_wins"]
                    )
                )
            )
        )

    counts = with_range_slice(class_counts(df, label, [*by, score], sums), [*by, score])
    by_score = with_exprs(
        repartition_by_slice(counts), {"_wins": "0.5D * positives * negatives"}
    )
    by_group = merge_ranges(
        merge_ranges(by_score, [*by, SLICE_COLUMN], score), by, SLICE_COLUMN
    )
    pair_count = "double(positives) * negatives"
    return by_group.selectExpr(
        *by, *sum_cols, f"try_divide(_wins, {pair_count}) AS auc"
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, accuracy and majority-class baseline accuracy for each group."""
    prediction_expr = prediction(score, threshold)
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    count_exprs = (
        f"count_if({prediction_expr} = {predicted} AND {label} = {actual}) AS {name}"
        for name, (predicted, actual) in cells.items()
    )
    return (
        df.groupBy(*by)
        .agg(*exprs("count(*) AS n", *count_exprs))
        .selectExpr(
            "*",
            "try_divide(tp + tn, n) AS accuracy",
            "try_divide(greatest(tp + fn, fp + tn), n) AS majority_accuracy",
        )
    )


def sweep_thresholds(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and rates at each whole-percent threshold from 0 to 100.

    Scores must be in [0, 1]. Examples are binned by the first threshold they do not exceed, leaving
    at most 101 rows per group. Only these aggregated rows are exploded across the thresholds.
    """
    nearest_pct = f"int(rint({score} * 100))"
    binned = with_exprs(
        df, {"_missed_from": f"{nearest_pct} + int({score} > {nearest_pct} / 100D)"}
    )
    running_window = over_cumulative(by, ["_missed_from"])
    group_window = over(by)
    # Each bin covers the thresholds up to the next bin. The first also covers all lower thresholds.
    bins = class_counts(binned, label, [*by, "_missed_from"]).selectExpr(
        *by,
        "_missed_from",
        f"if(count(*) {running_window} = 1, 0, _missed_from) AS _low",
        f"lead(_missed_from, 1, 101) {over(by, ['_missed_from'])} - 1 AS _high",
        *(
            f"sum({col}) {running_window} AS _missed_{col}"
            for col in ("positives", "negatives")
        ),
        *(
            f"sum({col}) {group_window} AS _all_{col}"
            for col in ("positives", "negatives")
        ),
    )
    bin_reached = "int(threshold_pct >= _missed_from)"
    return (
        bins.selectExpr("*", "explode(sequence(_low, _high)) AS threshold_pct")
        .selectExpr(
            *by,
            "threshold_pct",
            f"_all_positives - {bin_reached} * _missed_positives AS tp",
            f"_all_negatives - {bin_reached} * _missed_negatives AS fp",
            f"{bin_reached} * _missed_positives AS fn",
            f"{bin_reached} * _missed_negatives AS tn",
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fn) AS sensitivity",
            "try_divide(tn, tn + fp) AS specificity",
            "try_divide(tp, tp + fp) AS ppv",
            "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        )
    )


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str], num_points: int = 1000
) -> DataFrame:
    """Compute the ROC curve and its trapezoidal AUC for each group that has both classes.

    Every point is exact. A group with more than ``num_points`` distinct scores is downsampled to
    between 0.5 and 1.5 times that many points, with an AUC error below ``1 / num_points``. To
    guarantee this, adjacent scores are merged only if their step midpoints fall in the same
    ``1 / num_points`` of the curve's length and they lie in the same ``2 / num_points`` of the
    distinct scores.
    """
    counts = class_counts(df, label, [*by, score]).withColumn("scores", lit(1))
    steps = (
        running_totals(counts, by, score, ["positives", "negatives", "scores"])
        .filter("total_positives > 0 AND total_negatives > 0")
        .selectExpr(
            "*",
            "(total_positives - running_positives + positives) / total_positives AS tpr",
            "(total_negatives - running_negatives + negatives) / total_negatives AS fpr",
            "positives / total_positives + negatives / total_negatives AS _length",
            "tpr + fpr - _length / 2 AS _centre",
        )
    )
    num_bins = num_points // 2
    length_bin = f"floor(_centre * {num_bins}) AS _by_length"
    rank_bin = f"""if(total_scores <= {num_points}, running_scores,
                     (running_scores - 1) * {num_bins} DIV total_scores) AS _by_rank"""
    desc_window = over(by, ["threshold DESC"])
    return (
        steps.groupBy(*by, *exprs(length_bin, rank_bin))
        .agg(*exprs(f"min({score}) AS threshold", "max(tpr) AS tpr", "max(fpr) AS fpr"))
        .selectExpr(
            "*",
            f"row_number() {desc_window} AS point",
            f"fpr - lag(fpr, 1, 0D) {desc_window} AS _width",
            f"(tpr + lag(tpr, 1, 0D) {desc_window}) / 2 AS _height",
        )
        .selectExpr(
            *by,
            "point",
            "threshold",
            "tpr",
            "fpr",
            f"sum(_width * _height) {over(by)} AS auc",
        )
    )
