"""Exact deduplication with skew-resistant salted aggregation, using only built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.staging import staging
from fitmill.operators.joins import salted_lookup_join
from fitmill.session import shuffle_partition_count
from fitmill.sources.workspace import checkpoint_frame


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` for every row.

    Rows with identical text, of any length, form a group, and the largest id in each is kept.
    Texts are compared in full, so ``digest`` collisions cost time but never merge different texts.

    Null text is treated as an empty string. Duplicate rows all count towards ``group_size`` and are
    all returned. A null id is kept only if its group has no non-null id. Empty input gives empty
    output. Other columns are ignored, regardless of name.
    """
    hashed_df = _with_content_digest(docs, text, digest, F.col(key).alias("id"))
    groups_df = _aggregate_by_content(hashed_df, "id").withColumnRenamed(
        "id", "keep_id"
    )
    with staging(docs.sparkSession) as stage:
        digest_lookup = stage(groups_df.drop("content"))
        if digest_lookup.groupBy("digest").count().filter("count > 1").count() == 0:
            # There are no collisions, so join on the digest to avoid shuffling the text again.
            joined_df = salted_lookup_join(
                stage(hashed_df.drop("content")), digest_lookup, "digest", "id"
            )
        else:
            joined_df = salted_lookup_join(
                hashed_df, groups_df.drop("digest"), "content", "id"
            )
        is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
        return checkpoint_frame(
            joined_df.select(
                F.col("id").alias(key), "keep_id", "group_size", is_kept, "digest"
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (only one if there is a tie).

    The other columns are carried through the aggregation to avoid a join.
    """
    col_names = docs.columns
    other_cols = {f"c{i}": docs[i] for i, name in enumerate(col_names) if name != text}
    row_struct = F.struct(
        docs[text].isNull().alias("no_text"),
        *(c.alias(n) for n, c in other_cols.items()),
    )
    hashed_df = _with_content_digest(
        docs, text, sha256, F.struct(docs[key]).alias("rank"), row_struct.alias("row")
    )
    deduped_df = _aggregate_by_content(
        hashed_df, "rank", F.max_by("row", "rank").alias("row")
    )
    original_text = F.when(~F.col("row.no_text"), F.col("content"))
    columns = (
        original_text if name == text else F.col(f"row.c{i}")
        for i, name in enumerate(col_names)
    )
    return deduped_df.select(*columns).toDF(*col_names)


def _with_content_digest(
    docs: DataFrame, text: str, digest: Callable, *columns: Column
) -> DataFrame:
    content = F.coalesce(docs[text], F.lit(""))
    return docs.select(
        *columns, digest(content).alias("digest"), content.alias("content")
    )


def _aggregate_by_content(
    df: DataFrame, rank_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per distinct content, with its maximum ``rank_col`` and its ``group_size``.

    Rows in a partition share a salt, so partial aggregation emits one row per task and content.
    These are merged per salt and then across salts. However many duplicates a text has, the rows
    a task receives for it are bounded by the number of salts or the number of tasks per salt.
    """
    aggs = [F.max(rank_col).alias(rank_col), *extra_aggs]
    salted_df = df.withColumn(
        "salt", F.spark_partition_id() % shuffle_partition_count(df.sparkSession)
    )
    per_salt_df = salted_df.groupBy("digest", "salt", "content").agg(
        *aggs, F.count("*").alias("n")
    )
    return per_salt_df.groupBy("digest", "content").agg(
        *aggs, F.sum("n").alias("group_size")
    )
