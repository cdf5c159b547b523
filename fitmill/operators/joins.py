"""Joins for skewed data, where a single key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import all_of
from fitmill.session import shuffle_partition_count

BROADCAST_BYTES = 16 << 20
_SALT = "_salt"


def salt(df: DataFrame, *id_cols: str) -> Column:
    """Hash ``id_cols`` to a salt bucket that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*id_cols), F.lit(shuffle_partition_count(df.sparkSession)))


def lookup_join(rows: DataFrame, table: DataFrame, key: str, id_col: str) -> DataFrame:
    """Left-join ``table``, which has one row per key, using a broadcast or salted join by size.

    Measuring ``table`` triggers a scan, so checkpoint it first if it is expensive to compute.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, "left")
    return salted_lookup_join(rows, table, key, id_col)


def is_broadcastable(table: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within the broadcast threshold."""
    row_bytes = F.octet_length(F.to_json(F.struct(*table.columns))) + 8 * len(
        table.columns
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def semi_join(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``wanted``, broadcasting a small key set to avoid a shuffle."""
    keys_df = wanted.select(*key).distinct()
    return rows.join(
        F.broadcast(keys_df) if is_broadcastable(keys_df) else keys_df,
        list(key),
        "left_semi",
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Left-join a table of any size, salting the join key to spread its rows across tasks.

    Each row of ``table`` is replicated only for the salts that occur with its key, so rare keys
    need just one copy.
    """
    salted_df = rows.withColumn(_SALT, salt(rows, id_col))
    lookup_df = salted_df.select(key, _SALT).distinct().join(table, key)
    return salted_df.join(lookup_df, [key, _SALT], "left").drop(_SALT)


def with_group_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    bucket_col: str,
    *aggregates: Column,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join each group's aggregates onto its rows without shuffling the whole group to one task.

    ``bucket_col`` names a salt or slice column: a bounded integer that subdivides the groups. The
    aggregates are replicated to each bucket in which the group has rows. ``source`` holds the same
    rows as ``df``, with extra columns that only the aggregates need.
    """
    join_keys = [*groups, bucket_col]
    summary_df = (
        (df if source is None else source)
        .groupBy(*groups)
        .agg(F.collect_set(bucket_col).alias(bucket_col), *aggregates)
        .withColumn(bucket_col, F.explode(bucket_col))
        .withColumnsRenamed({name: f"_summary_{name}" for name in join_keys})
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_summary_{name}")) for name in join_keys
    )
    return df.join(summary_df, join_condition).drop(
        *(f"_summary_{name}" for name in join_keys)
    )


def full_outer_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join two tables on a unique key, keeping unmatched rows from both sides."""
    return left.join(right, list(key), "full")
