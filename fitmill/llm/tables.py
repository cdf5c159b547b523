"""Corpus table schemas and the split into training and held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.staging import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the held-out fold.

    The result is null for a row without an id, which is also excluded from training.
    """
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def training_examples(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 and not held out."""
    eligible_df = labels.filter(~is_held_out() & F.col(label).isin(0, 1))
    train_labels_df = eligible_df.select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(
        broadcast_if_small(train_labels_df), "doc_id"
    )
