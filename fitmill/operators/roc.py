"""Exact ROC curves and AUC for any number of groups of any size.

Labelled scores are converted to *examples*, which ``count_labels_by_score`` aggregates into
*levels*: label counts per distinct score. Curves and AUC are computed from those counts. Tied
scores are combined before the shuffle and cumulative counts come from ``Ordering``, so no curve
has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column
from fitmill.operators.ordering import Ordering
from fitmill.sources.workspace import checkpoint_frame


def binary_examples(
    df: DataFrame, label_col: str, score: Column | str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return ``score`` and ``is_positive`` for each row, treating label 1 as positive."""
    return df.select(
        *groups,
        as_column(score).alias("score"),
        (F.col(label_col) == 1).alias("is_positive"),
    )


def one_vs_rest_examples(
    df: DataFrame, label_col: str, scores_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return one example per row and ``class_id``, positive when the class matches the label."""
    exploded_df = df.select(
        *groups, label_col, F.posexplode(scores_col).alias("_class", "score")
    )
    is_positive = (F.col(label_col) == F.col("_class")).alias("is_positive")
    return exploded_df.select(
        *groups, F.col("_class").alias("class_id"), "score", is_positive
    )


def count_labels_by_score(examples: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score and assign score-range slices.

    This is the only scan of the examples; slicing and later steps read the checkpointed counts.
    """
    levels = examples.groupBy(*groups, "score").agg(
        F.count_if("is_positive").alias("positives"),
        F.count_if(~F.col("is_positive")).alias("negatives"),
    )
    return _descending_score_ordering(groups).cut(checkpoint_frame(levels))


def roc_auc(
    levels: DataFrame, groups: Sequence[str] = (), threshold: float | None = None
) -> DataFrame:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count as half.

    Pairs are counted within each slice, then across slices from their totals. If ``threshold`` is
    set, also compute ``accuracy``, treating scores above it as positive predictions.
    """
    ordering = _descending_score_ordering(groups)
    positives = F.col("positives")
    negatives = F.col("negatives")

    def aggregate_counts(
        df: DataFrame, window: WindowSpec, keys: Sequence[str]
    ) -> DataFrame:
        positives_above = F.sum(positives).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        concordant_pairs = (
            F.col("wins") + F.coalesce(positives_above, F.lit(0.0)) * negatives
        )
        totals = (
            F.sum(name).alias(name)
            for name in ("positives", "negatives", "wins", "right")
        )
        return df.withColumn("wins", concordant_pairs).groupBy(*keys).agg(*totals)

    num_correct = F.when(F.col("score") > F.lit(threshold), positives).otherwise(
        negatives
    )
    levels = levels.withColumns(
        {"wins": positives / 2 * negatives, "right": num_correct}
    )
    slice_totals = aggregate_counts(
        levels, ordering.inside_slice(), ordering.slice_columns
    )
    metric_cols = [
        F.try_divide("wins", positives.cast("double") * negatives).alias("auc")
    ]
    if threshold is not None:
        metric_cols.append(
            F.try_divide("right", positives + negatives).alias("accuracy")
        )
    group_totals = aggregate_counts(slice_totals, ordering.across_slices(), groups)
    return group_totals.select(*groups, positives, negatives, *metric_cols)


def mean_class_auc(levels: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute per-class AUC and its macro average from label counts per group, class and score.

    The average is null if any class in the group has a null AUC.
    """
    group_window = Window.partitionBy(*groups or [F.col("class_id") >= 0])
    has_all_aucs = F.bool_and(F.col("auc").isNotNull()).over(group_window)
    return roc_auc(levels, [*groups, "class_id"]).select(
        *groups,
        "class_id",
        F.col("auc").alias("class_auc"),
        F.when(has_all_aucs, F.avg("auc").over(group_window)).alias("mean_auc"),
    )


def roc_curve(levels: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve's points, starting at the origin.

    Intermediate thresholds with the same label counts as the next are collinear and are dropped.
    """
    is_first = F.col("tp") + F.col("fp") == F.col("positives") + F.col("negatives")
    is_corner = is_first | ~_counts_struct().eqNullSafe(F.col("next_step"))
    corners = _with_running_counts(levels, groups).filter(is_corner)
    corners = _descending_score_ordering(groups).number(corners, "corner")

    # Duplicate the first corner to create the origin at index 0.
    index = F.col("corner")
    indexes = F.when(index == 1, F.array(index - 1, index)).otherwise(F.array(index))
    points = corners.withColumn("point_index", F.explode(indexes))
    is_origin = F.col("point_index") == 0

    def compute_rate(count_col: str) -> Column:
        return F.try_divide(
            F.when(is_origin, 0).otherwise(F.col(count_col)), f"{count_col}_total"
        )

    return points.select(
        *groups,
        "point_index",
        F.when(~is_origin, F.col("score")).alias("threshold"),
        compute_rate("fp").alias("fpr"),
        compute_rate("tp").alias("tpr"),
    )


def compact_roc_curve(
    levels: DataFrame, groups: Sequence[str] = (), max_points: int = 256
) -> DataFrame:
    """Downsample each ROC curve to at most ``max_points`` exact points and compute their AUC.

    Groups without both labels are dropped. Along a curve, fpr + tpr grows from 0 to 2. That range
    is split into equal-width bins, keeping the first and last point of each. AUC error arises only
    within bins and totals at most 1 / (2 * num_bins), or 0.004 for 256 points.
    """
    num_bins = (max_points - 1) // 2
    counts = _with_running_counts(levels, groups)
    rates = counts.filter(
        (F.col("tp_total") > 0) & (F.col("fp_total") > 0)
    ).withColumns(
        {"fpr": F.try_divide("fp", "fp_total"), "tpr": F.try_divide("tp", "tp_total")}
    )

    def make_point(fpr: Column, tpr: Column, threshold: Column) -> Column:
        return F.struct(
            fpr.alias("fpr"), tpr.alias("tpr"), threshold.alias("threshold")
        )

    bin_index = F.ceil((F.col("fpr") + F.col("tpr")) * (num_bins / 2))
    first = make_point(F.min("fpr"), F.min("tpr"), F.max("score"))
    last = make_point(F.max("fpr"), F.max("tpr"), F.min("score"))
    origin = make_point(F.lit(0.0), F.lit(0.0), F.lit(None).cast("double"))
    curves = (
        rates.groupBy(*groups, bin_index)
        .agg(
            F.when(F.count("*") > 1, F.array(first, last))
            .otherwise(F.array(first))
            .alias("ends")
        )
        .groupBy(*groups)
        .agg(F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends"))
        .withColumn("points", F.concat(F.array(origin), "ends"))
    )
    trapezoids = F.zip_with(
        "points", "ends", lambda a, b: (b.fpr - a.fpr) * (a.tpr + b.tpr) / 2
    )
    auc = F.aggregate(F.array_compact(trapezoids), F.lit(0.0), lambda acc, x: acc + x)
    return (
        curves.withColumn("auc", auc)
        .select(*groups, F.posexplode("points").alias("point_index", "point"), "auc")
        .select(
            *groups, "point_index", "point.threshold", "point.fpr", "point.tpr", "auc"
        )
    )


def _descending_score_ordering(groups: Sequence[str]) -> Ordering:
    return Ordering(groups, [-F.col("score")])


def _with_running_counts(levels: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` at or above each score, and the next score's counts."""
    running_sums = {"tp": "positives", "fp": "negatives"}
    return _descending_score_ordering(groups).scan(
        levels, sums=running_sums, following={"next_step": _counts_struct()}
    )


def _counts_struct() -> Column:
    return F.struct("positives", "negatives")
