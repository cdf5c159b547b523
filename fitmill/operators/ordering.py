"""Row numbers and running aggregates that stay parallel on skewed groups.

A plain window sorts each group in a single task. This module samples the data to find oversized
groups and range-partitions them into *slices*: ranges of the sort order with similar row counts.
Windows run within each slice, and a small carry-over table supplies the values needed from the
other slices. Sampling only affects load balancing; results are exact for any boundaries. If no
group is large, Catalyst prunes the carry-over join, leaving a plain window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitmill.functions.numbers import all_of, as_column
from fitmill.session import shuffle_partition_count

SLICE = "_slice"
IS_CUT = "_is_cut"
MAX_SLICES = 1 << 14
MIN_SLICE_ROWS = 4096
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 8

# Boundaries are serialised as JSON, which truncates timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order within groups; negate a numeric column to sort it descending."""

    groups: Sequence[str]
    by: Sequence[Column | str]

    @property
    def slice_columns(self) -> list[str]:
        """The columns that a ``groupBy`` must include to preserve slice assignments."""
        return [*self.groups, IS_CUT, SLICE]

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice of its group. Rows with equal sort keys share a slice."""
        sort_key = F.struct(
            self._group_hash().alias("group_hash"),
            *(as_column(column).alias(f"by_{i}") for i, column in enumerate(self.by)),
        )
        keys_df = df.select(sort_key.alias("key")).select("key.*")
        boundaries = _sample_boundaries(keys_df, always_cut=not self.groups)
        if not boundaries:
            return df.withColumns({IS_CUT: F.lit(False), SLICE: F.lit(0)})
        is_cut = self._group_hash().isin(sorted({row.group_hash for row in boundaries}))
        sliced_df = df.withColumn(IS_CUT, is_cut).withColumns(
            {"_key": F.when(F.col(IS_CUT), sort_key), SLICE: F.lit(0)}
        )

        # Unrolled binary search: each step checks one boundary and appends a bit to the slice ID.
        step = (len(boundaries) + 1) // 2
        while step:
            pivots_json = ",".join(row.key for row in boundaries[step - 1 :: 2 * step])
            pivots = F.from_json(
                F.lit(f"[{pivots_json}]"),
                ArrayType(keys_df.schema),
                _TIMESTAMP_FORMAT_OPTIONS,
            )
            slice_bit = F.when(F.col("_key") >= F.get(pivots, SLICE), 1).otherwise(0)
            sliced_df = sliced_df.withColumn(SLICE, F.shiftleft(SLICE, 1) + slice_bit)
            step //= 2
        return sliced_df.drop("_key")

    def scan(
        self,
        sliced_df: DataFrame,
        *,
        sums: Mapping[str, Column | str] | None = None,
        maxima: Mapping[str, Column | str] | None = None,
        following: Mapping[str, Column | str] | None = None,
    ) -> DataFrame:
        """Add per-group running aggregates and lead values to the output of ``cut``.

        ``sums`` and ``maxima`` run from the group's first row to the current row. Each sum NAME
        also adds NAME_total, the group total. ``following`` takes its values from the next row.
        """
        sums = sums or {}
        maxima = maxima or {}
        following = following or {}
        carryover_df = self._carried(sliced_df, sums, maxima, following)
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(f"_carried.{name}"))
            for name in [*self.groups, SLICE]
        )
        # Safe to broadcast: only groups with a boundary appear, at most two rows per boundary.
        joined_df = sliced_df.join(F.broadcast(carryover_df), join_condition, "left")

        window = self.inside_slice()
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_cols = {}
        for name, column in sums.items():
            new_cols[name] = F.sum(column).over(running_window) + F.zeroifnull(
                f"_carried.{name}"
            )
            new_cols[f"{name}_total"] = F.coalesce(
                f"_carried.{name}_total", F.sum(column).over(full_window)
            )
        for name, column in maxima.items():
            new_cols[name] = F.greatest(
                F.max(column).over(running_window), f"_carried.{name}"
            )
        for name, column in following.items():
            new_cols[name] = F.coalesce(F.lead(column).over(window), f"_carried.{name}")
        return joined_df.withColumns(new_cols).drop("_carried")

    def number(self, df: DataFrame, name: str, size: str | None = None) -> DataFrame:
        """Add a 1-based row number per group and, optionally, its row count as column ``size``.

        Existing slice assignments from ``cut`` are reused.
        """
        sliced_df = df if SLICE in df.columns else self.cut(df)
        numbered_df = self.scan(sliced_df, sums={name: F.lit(1)}).drop(IS_CUT, SLICE)
        total_col = f"{name}_total"
        return (
            numbered_df.withColumnRenamed(total_col, size)
            if size
            else numbered_df.drop(total_col)
        )

    def inside_slice(self) -> WindowSpec:
        """Return the window over a group's rows within one slice."""
        return Window.partitionBy(*self.slice_columns).orderBy(*self.by)

    def across_slices(self) -> WindowSpec:
        """Return the window over a group's slices, for data aggregated to one row per slice."""
        # Ungrouped slices share one small window; the dummy key only suppresses Spark's warning.
        return Window.partitionBy(*self.groups or [F.col(SLICE) >= 0]).orderBy(SLICE)

    def _group_hash(self) -> Column:
        return F.xxhash64(*self.groups) if self.groups else F.lit(0)

    def _carried(
        self, sliced_df: DataFrame, sums: Mapping, maxima: Mapping, following: Mapping
    ) -> DataFrame:
        """Compute the carry-over values each slice of a split group needs from its other slices."""
        per_slice_df = (
            sliced_df.filter(IS_CUT)
            .groupBy(*self.slice_columns)
            .agg(
                *(F.sum(column).alias(name) for name, column in sums.items()),
                *(F.max(column).alias(name) for name, column in maxima.items()),
                *(
                    F.min_by(column, F.struct(*self.by)).alias(name)
                    for name, column in following.items()
                ),
            )
        )
        window = self.across_slices()
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carryover = F.struct(
            *self.groups,
            SLICE,
            *(F.sum(name).over(preceding_window).alias(name) for name in sums),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sums),
            *(F.max(name).over(preceding_window).alias(name) for name in maxima),
            *(F.lead(name).over(window).alias(name) for name in following),
        )
        return per_slice_df.select(carryover.alias("_carried"))


def _sample_boundaries(keys_df: DataFrame, always_cut: bool) -> list[Row]:
    """Sample 2**n - 1 ascending JSON-encoded keys that split the large groups into even ranges.

    Keys are hashed into a fixed number of buckets, each of which keeps the key with the lowest
    hash. This gives a uniform sample of bounded size in one pass, without counting the rows first.
    """
    max_slices = _next_power_of_two(
        SLICES_PER_TASK * shuffle_partition_count(keys_df.sparkSession)
    )
    num_buckets = max_slices * SAMPLES_PER_SLICE
    sample = (
        keys_df.withColumn("draw", F.xxhash64(*keys_df.columns))
        .groupBy(F.pmod("draw", F.lit(num_buckets)))
        .agg(
            F.count("*").alias("rows"),
            *(F.min_by(c, "draw").alias(c) for c in keys_df.columns),
        )
        .orderBy(*keys_df.columns)
        .limit(num_buckets)
        .withColumn(
            "key", F.to_json(F.struct(*keys_df.columns), _TIMESTAMP_FORMAT_OPTIONS)
        )
        .select("rows", "group_hash", "key")
        .collect()
    )
    # A group is large if its share of the sample spans at least two slices.
    samples_per_group = Counter(row.group_hash for row in sample)
    candidates = [
        row
        for row in sample
        if samples_per_group[row.group_hash] * max_slices >= 2 * len(sample)
    ]
    if not candidates:
        return []
    target_slices = (
        sum(row.rows for row in sample)
        * len(candidates)
        // (len(sample) * MIN_SLICE_ROWS)
    )
    if not (target_slices or always_cut):
        return []
    num_slices = _next_power_of_two(
        min(target_slices, max_slices * len(candidates) // len(sample))
    )
    return [candidates[i * len(candidates) // num_slices] for i in range(1, num_slices)]


def _next_power_of_two(minimum: int) -> int:
    return min(2 ** max(minimum - 1, 1).bit_length(), MAX_SLICES)
