"""Jobs that evaluate logged classifier scores for all evaluation groups at once.

A group is one (run_id, epoch, split) combination. A row is valid if all its scores are finite
and its label is an index into the scores array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.vectors import all_finite, arg_max
from fitmill.operators import metrics, roc
from fitmill.sources.tables import read_table

EVALUATION_KEYS = ("run_id", "epoch", "split")
CLASS_EVALUATION_KEYS = (*EVALUATION_KEYS, "class_id")


def classifier_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, plus binary and macro-averaged precision and recall, for each group."""
    return metrics.summary_metrics(_confusion_counts(spark, data_dir), EVALUATION_KEYS)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each group, including zero counts."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir), EVALUATION_KEYS)


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each group, with their averages."""
    return metrics.classification_report(
        _confusion_counts(spark, data_dir), EVALUATION_KEYS
    )


def epoch_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy, averaged over batches, and accuracy for each group."""
    return metrics.epoch_metrics(
        _read_scored_rows(spark, data_dir), "label", "scores", "batch", EVALUATION_KEYS
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each binary classification group."""
    return roc.roc_curve(_binary_score_counts(spark, data_dir), EVALUATION_KEYS)


def roc_auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary classification group."""
    return roc.roc_auc(_binary_score_counts(spark, data_dir), EVALUATION_KEYS)


def compact_roc_curves(
    spark: SparkSession, data_dir: str, *, max_points: int = 256
) -> DataFrame:
    """Compute each binary classification group's AUC and a ROC curve downsampled for plotting."""
    return roc.compact_roc_curve(
        _binary_score_counts(spark, data_dir), EVALUATION_KEYS, max_points
    )


def one_vs_rest_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC curves for groups with three or more classes."""
    return roc.roc_curve(
        _multiclass_score_counts(spark, data_dir), CLASS_EVALUATION_KEYS
    )


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest AUC per class and the macro average for each multiclass group."""
    return roc.mean_class_auc(
        _multiclass_score_counts(spark, data_dir), EVALUATION_KEYS
    )


def _read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    num_classes = F.array_size("scores")
    is_valid = (
        (num_classes >= 2)
        & F.col("label").between(0, num_classes - 1)
        & all_finite("scores")
    )
    return read_table(spark, data_dir, "logged_scores").filter(is_valid)


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = _read_scored_rows(spark, data_dir).withColumn(
        "predicted", arg_max("scores")
    )
    is_binary = F.array_size("scores") == 2
    return metrics.confusion_counts(
        scored_df, "label", groups=EVALUATION_KEYS, is_binary=is_binary
    )


def _binary_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    binary_df = _read_scored_rows(spark, data_dir).filter(F.array_size("scores") == 2)
    return roc.count_labels_by_score(
        roc.binary_examples(binary_df, "label", F.get("scores", 1), EVALUATION_KEYS),
        EVALUATION_KEYS,
    )


def _multiclass_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    multiclass_df = _read_scored_rows(spark, data_dir).filter(
        F.array_size("scores") > 2
    )
    return roc.count_labels_by_score(
        roc.one_vs_rest_examples(multiclass_df, "label", "scores", EVALUATION_KEYS),
        CLASS_EVALUATION_KEYS,
    )
