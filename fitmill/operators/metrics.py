"""Classification and regression metrics, computed for any number of groups at once.

Classification metrics build on ``confusion_counts``, a partial aggregation that reduces each group
to at most one row per pair of classes. All downstream steps operate on that small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import ratio_or_zero
from fitmill.functions.vectors import arg_max

MIN_PROBABILITY = 1e-15
_CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def accuracy(label_col: str, prediction_col: Column | str = "predicted") -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg(F.equal_null(label_col, prediction_col).cast("double"))


def cross_entropy(label_col: Column | str, probability_col: str) -> Column:
    """Return the per-row loss: the negative log probability of the true label."""
    return -F.log(F.greatest(F.get(probability_col, label_col), F.lit(MIN_PROBABILITY)))


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "predicted",
    groups: Sequence[str] = (),
    is_binary: Column | bool = False,
) -> DataFrame:
    """Count the (``actual``, ``predicted``) class pairs observed in each group.

    ``is_binary`` indicates whether a row comes from a binary classifier.
    """
    class_pair = F.col(label_col).alias("actual"), F.col(prediction_col).alias(
        "predicted"
    )
    counts_df = df.groupBy(*groups, *class_pair).agg(
        F.count("*").alias("example_count"),
        F.bool_and(F.lit(is_binary)).alias("is_binary"),
    )
    # Shuffle the small counts table once so that downstream aggregations reuse its partitioning.
    return counts_df.repartition(*groups) if groups else counts_df


def confusion_matrix(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Zero-fill ``confusion_counts`` to cover every pair of the classes observed in each group."""

    def build_cell(actual: Column, predicted: Column, count: Column) -> Column:
        return F.struct(
            actual.alias("actual"), predicted.alias("predicted"), count.alias("rows")
        )

    def build_zero_cells(actual: Column) -> Column:
        return F.transform(
            "classes",
            lambda predicted: build_cell(actual, predicted, F.lit(0).cast("bigint")),
        )

    matrices_df = counts_df.groupBy(*groups).agg(
        F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias(
            "classes"
        ),
        F.collect_list(
            build_cell(*map(F.col, ("actual", "predicted", "example_count")))
        ).alias("seen"),
    )
    cells = F.inline(
        F.concat("seen", F.flatten(F.transform("classes", build_zero_cells)))
    )
    by_cell = matrices_df.select(*groups, cells).groupBy(*groups, "actual", "predicted")
    return by_cell.agg(F.sum("rows").alias("example_count"))


def class_scores(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each class seen as a label or prediction."""
    exploded_df = counts_df.withColumn(
        "class_id", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    is_actual = F.col("class_id") == F.col("actual")
    is_predicted = F.col("class_id") == F.col("predicted")

    def count_examples(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("example_count")).otherwise(0))

    support, predicted_count, true_positives = map(
        count_examples, (is_actual, is_predicted, is_actual & is_predicted)
    )
    return exploded_df.groupBy(*groups, "class_id").agg(
        ratio_or_zero(true_positives, predicted_count).alias("precision_score"),
        ratio_or_zero(true_positives, support).alias("recall_score"),
        ratio_or_zero(2 * true_positives, predicted_count + support).alias("f1_score"),
        support.alias("support"),
        true_positives.alias("matches"),
        F.bool_and("is_binary").alias("is_binary"),
    )


def summary_metrics(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, macro precision/recall and, for binary models, class 1 precision/recall."""

    def get_positive_class_score(score_col: str) -> Column:
        score = F.max(F.when(F.col("class_id") == 1, F.col(score_col)).otherwise(0.0))
        return F.when(F.bool_and("is_binary"), score)

    return (
        class_scores(counts_df, groups)
        .groupBy(*groups)
        .agg(
            F.sum("support").alias("example_count"),
            F.try_divide(F.sum("matches"), F.sum("support")).alias("accuracy"),
            get_positive_class_score("precision_score").alias("binary_precision"),
            get_positive_class_score("recall_score").alias("binary_recall"),
            F.avg("precision_score").alias("macro_precision"),
            F.avg("recall_score").alias("macro_recall"),
        )
    )


def classification_report(
    counts_df: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Build a report with one ``entry`` per class, then 'accuracy', 'macro avg', 'weighted avg'."""

    def build_row(entry: Column, scores: Sequence[Column], support: Column) -> Column:
        score_fields = (
            score.alias(name) for score, name in zip(scores, _CLASS_SCORES, strict=True)
        )
        return F.struct(entry.alias("entry"), *score_fields, support.alias("support"))

    scores = [F.col(name) for name in _CLASS_SCORES]
    support = F.col("support")
    total = F.sum(support)
    null_score = F.lit(None).cast("double")
    weighted_scores = [F.try_divide(F.sum(score * support), total) for score in scores]
    report_rows = F.concat(
        F.collect_list(build_row(F.col("class_id").cast("string"), scores, support)),
        F.array(
            build_row(
                F.lit("accuracy"),
                [null_score, null_score, F.try_divide(F.sum("matches"), total)],
                total,
            ),
            build_row(F.lit("macro avg"), [F.avg(score) for score in scores], total),
            build_row(F.lit("weighted avg"), weighted_scores, total),
        ),
    )
    reports_df = (
        class_scores(counts_df, groups).groupBy(*groups).agg(report_rows.alias("lines"))
    )
    return reports_df.select(*groups, F.inline("lines"))


def epoch_metrics(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    batch_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute loss as the mean of batch means, as training loops do, and accuracy over all rows."""
    batches_df = df.groupBy(*groups, batch_col).agg(
        F.count("*").alias("examples"),
        F.avg(cross_entropy(label_col, probability_col)).alias("loss"),
        F.count_if(arg_max(probability_col) == F.col(label_col)).alias("matches"),
    )
    return batches_df.groupBy(*groups).agg(
        F.sum("examples").alias("example_count"),
        F.count("*").alias("batch_count"),
        F.avg("loss").alias("loss"),
        F.try_divide(F.sum("matches"), F.sum("examples")).alias("accuracy"),
    )


def regression_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str = "predicted",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute MSE, RMSE, R squared and the least-squares fit of predictions on labels."""
    error = F.col(prediction_col) - F.col(label_col)
    mse = F.avg(error * error)
    label_varies = F.min(label_col) < F.max(label_col)
    return df.groupBy(*groups).agg(
        F.count("*").alias("row_count"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(label_varies, 1 - F.try_divide(mse, F.var_pop(label_col))).alias("r2"),
        F.when(label_varies, F.regr_slope(prediction_col, label_col)).alias(
            "trend_slope"
        ),
        F.when(label_varies, F.regr_intercept(prediction_col, label_col)).alias(
            "trend_intercept"
        ),
    )
