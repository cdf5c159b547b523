"""Write standard evaluation reports for a classifier's test predictions to a workspace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fitmill.operators import metrics, roc
from fitmill.operators.runs import ACCURACY, AUC
from fitmill.session import run_concurrently
from fitmill.sources.workspace import Workspace, checkpoint_frame


def write_binary_report(
    workspace: Workspace, test_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Write the classification metric tables, ``roc_curve`` and ``auc`` for a binary classifier.

    Reads the ``probability`` and ``predicted`` columns. Returns accuracy and AUC, keyed by their
    run log metric names.
    """
    examples = roc.binary_examples(test_df, label_col, "probability")
    summary, auc = run_concurrently(
        workspace.spark,
        [
            lambda: _write_class_tables(
                workspace, test_df, label_col, is_binary=True
            ).first(),
            lambda: _write_roc_tables(workspace, examples, [], roc.roc_auc).first(),
        ],
    )
    return {ACCURACY: summary.accuracy, AUC: auc.auc}


def write_multiclass_report(
    workspace: Workspace, test_df: DataFrame, label_col: str
) -> None:
    """Write the classification metric tables and a one-vs-rest ROC curve and AUC per class.

    Reads the ``probabilities`` and ``predicted`` columns.
    """
    examples = roc.one_vs_rest_examples(test_df, label_col, "probabilities")
    run_concurrently(
        workspace.spark,
        [
            lambda: _write_class_tables(workspace, test_df, label_col, is_binary=False),
            lambda: _write_roc_tables(
                workspace, examples, ["class_id"], roc.mean_class_auc
            ),
        ],
    )


def headline_metrics(test_df: DataFrame, label_col: str) -> dict[str, float | None]:
    """Return a binary classifier's accuracy and AUC, keyed by their run log metric names."""
    examples = roc.binary_examples(test_df, label_col, "probability")
    result = roc.roc_auc(roc.count_labels_by_score(examples), threshold=0.5).first()
    return {ACCURACY: result.accuracy, AUC: result.auc}


def _write_class_tables(
    workspace: Workspace, test_df: DataFrame, label_col: str, is_binary: bool
) -> DataFrame:
    """Write ``summary``, ``class_report`` and ``confusion_matrix``; return the summary."""
    counts = checkpoint_frame(
        metrics.confusion_counts(test_df, label_col, is_binary=is_binary)
    )
    # One row per class pair fits in a single partition, which avoids shuffles downstream.
    counts = counts.coalesce(1)
    return workspace.write_all(
        summary=lambda: metrics.summary_metrics(counts),
        class_report=lambda: metrics.classification_report(counts),
        confusion_matrix=lambda: metrics.confusion_matrix(counts),
    )["summary"]


def _write_roc_tables(
    workspace: Workspace,
    examples: DataFrame,
    groups: list[str],
    auc_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``roc_curve`` and ``auc``; return the AUC table."""
    levels = checkpoint_frame(roc.count_labels_by_score(examples, groups))
    tables = {
        "roc_curve": lambda: roc.roc_curve(levels, groups),
        "auc": lambda: auc_fn(levels),
    }
    return workspace.write_all(**tables)["auc"]
