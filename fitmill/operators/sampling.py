"""Sampling, train/test splits, cross-validation folds and mini-batches.

Randomness comes from hashing each row's key with a seed, so the same seed selects the same rows
regardless of storage layout, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitmill.operators.ordering import SLICE, Ordering
from fitmill.session import collect_bounded, create_local_dataframe
from fitmill.sources.workspace import checkpoint_frame

MAX_STRATA = 1000
_DRAW_BITS = 63
_BITS_PER_PASS = 9


def random_draw(key: str | Sequence[str], seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniform integer from 0 to 2**63 - 1."""
    key_cols = [key] if isinstance(key, str) else key
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _DRAW_BITS)


def sample_rows(frame: DataFrame, num_rows: int, key: str, seed: int = 0) -> DataFrame:
    """Sample exactly ``num_rows`` rows without replacement, or all rows if there are fewer."""
    return frame.orderBy(random_draw(key, seed), key).limit(num_rows)


def random_holdout(
    frame: DataFrame, key: str | Sequence[str], test_share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_share`` per row, without an extra scan."""
    cutoff = int(_to_fraction(test_share) * 2**_DRAW_BITS)
    return frame.withColumn("is_test", random_draw(key, seed) <= cutoff - 1)


def exact_holdout(
    frame: DataFrame,
    key: str | Sequence[str],
    test_share: float = 0.3,
    seed: int = 0,
    stratify: str | None = None,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the rows, rounded up.

    With ``stratify``, test rows are allocated proportionally to each class, and rows with a null
    class are dropped. The test rows are those with the lowest hash values. The cutoff is found
    from histograms of the hashes, so the rows themselves are neither sorted nor shuffled.
    """
    if stratify:
        frame = frame.filter(F.col(stratify).isNotNull())
    stratum = F.col(stratify) if stratify else F.lit(0)
    key_hash = random_draw(key, seed)
    hashes_df = frame.select(stratum.alias("stratum"), key_hash.alias("draw"))
    cutoffs = _find_holdout_cutoffs(hashes_df, _to_fraction(test_share))
    return frame.withColumn("is_test", key_hash <= _lookup_by_stratum(stratum, cutoffs))


def proportional_quotas(
    sizes: Mapping[Hashable, int], total: int
) -> dict[Hashable, int]:
    """Allocate ``total`` by size using the largest remainder method, breaking ties by label."""
    num_rows = sum(sizes.values())
    quotas = {label: total * size // num_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total * sizes[label] % num_rows), label)
    )
    for label in by_remainder[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class Folds(NamedTuple):
    """Specification for contiguous folds in key order, numbered from 0.

    If the rows do not divide evenly, the first folds get one extra row. With ``stratify``, each
    class is split separately, and rows with a null class get a null fold.
    """

    count: int
    stratify: str | None = None


def assign_folds(
    frame: DataFrame,
    key: str,
    num_folds: int,
    stratify: str | None = None,
    output_col: str = "fold",
) -> DataFrame:
    """Add a single fold column, assigned as described in ``Folds``."""
    return with_folds(frame, key, {output_col: Folds(num_folds, stratify)})


def with_folds(
    frame: DataFrame, key: str, fold_specs: Mapping[str, Folds]
) -> DataFrame:
    """Add any number of fold columns in one projection by comparing keys to fold boundaries."""
    if any(spec.count < 2 for spec in fold_specs.values()):
        raise ValueError("at least two folds are needed")
    strata = {
        name: F.concat(
            F.lit(f"{name}:"), F.col(stratify).cast("string") if stratify else F.lit("")
        )
        for name, (_, stratify) in fold_specs.items()
    }
    memberships = (
        F.struct(strata[name].alias("stratum"), F.lit(spec.count).alias("folds"))
        for name, spec in fold_specs.items()
    )
    keys_df = frame.select(
        F.col(key).alias("key"), F.array(*memberships).alias("memberships")
    )
    sliced_df = (
        Ordering([], ["key"]).cut(keys_df).select("key", SLICE, F.inline("memberships"))
    )
    boundaries = _find_fold_boundaries(
        sliced_df.filter(F.col("stratum").isNotNull()), len(fold_specs) * MAX_STRATA
    )

    def compute_fold_index(name: str) -> Column:
        boundary_checks = (
            F.col(key) >= _lookup_by_stratum(strata[name], start_keys)
            for start_keys in boundaries
        )
        fold_index = sum(
            (F.zeroifnull(check.cast("int")) for check in boundary_checks), F.lit(0)
        )
        return F.when(strata[name].isNotNull(), fold_index)

    return frame.withColumns({name: compute_fold_index(name) for name in fold_specs})


def _find_fold_boundaries(
    sliced_df: DataFrame, max_strata: int
) -> list[dict[str, Hashable]]:
    """Return the start key per stratum for each fold after the first.

    Row counts identify the slices that contain a boundary, so only those slices are sorted.
    """
    stratum_window = Window.partitionBy("stratum")
    slice_counts = sliced_df.groupBy("stratum", "folds", SLICE).count()
    offset = F.sum("count").over(stratum_window.orderBy(SLICE)) - F.col("count")
    offsets_df = slice_counts.withColumns(
        {"before": offset, "rows": F.sum("count").over(stratum_window)}
    )
    fold = F.col("fold")
    num_rows = F.col("rows")
    num_folds = F.col("folds")
    fold_start = fold * _integer_divide(num_rows, num_folds) + F.least(
        fold, num_rows % num_folds
    )
    fold_starts_df = (
        offsets_df.withColumn("fold", F.explode(F.sequence(F.lit(1), num_folds - 1)))
        .withColumn("place", fold_start - F.col("before") + 1)
        .filter(F.col("place").between(1, F.col("count")))
        .groupBy("stratum")
        .agg(F.collect_list(F.struct(SLICE, "fold", "place")))
    )
    starts_by_stratum = collect_bounded(
        fold_starts_df, max_strata, "classes to stratify by"
    )
    positions_df = create_local_dataframe(
        sliced_df.sparkSession,
        [
            (stratum, *start)
            for stratum, starts in starts_by_stratum
            for start in starts
        ],
        f"stratum string, {SLICE} int, fold int, place bigint",
    )
    row_number = F.row_number().over(
        Window.partitionBy("stratum", "fold").orderBy("key")
    )
    candidates_df = sliced_df.join(
        F.broadcast(positions_df), ["stratum", SLICE]
    ).withColumn("row", row_number)
    boundaries = defaultdict(dict)
    for row in (
        candidates_df.filter("row = place").select("fold", "stratum", "key").collect()
    ):
        boundaries[row.fold][row.stratum] = row.key
    return list(boundaries.values())


def oversample(frame: DataFrame, copies: int) -> DataFrame:
    """Repeat every row ``copies`` times in a single scan, adding a zero-based ``copy_index``."""
    return frame.withColumn("copy_index", F.explode(F.lit(list(range(copies)))))


def assign_batches(
    frame: DataFrame, key: str, batch_size: int, copies: int = 1
) -> DataFrame:
    """Repeat the key-ordered table ``copies`` times and assign a zero-based ``batch`` index.

    The rows are numbered before they are repeated, so the copies are never shuffled.
    """
    repeated_df = oversample(
        Ordering([], [key]).number(frame, "_row", size="_rows"), copies
    )
    position = F.col("copy_index") * F.col("_rows") + F.col("_row") - 1
    batch = _integer_divide(position, F.lit(batch_size))
    return repeated_df.withColumn("batch", batch).drop("_row", "_rows")


def first_n_rows(frame: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows by key with a zero-based ``row_index``, for previews."""
    head_df = frame.orderBy(key).limit(num_rows)
    sorted_keys = F.sort_array(F.collect_list(key))
    positions_df = head_df.agg(sorted_keys.alias("keys")).select(
        F.posexplode("keys").alias("row_index", key)
    )
    return positions_df.withColumn("row_index", F.col("row_index").cast("bigint")).join(
        head_df, key
    )


def _to_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return Fraction(test_share).limit_denominator(10**9)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _lookup_by_stratum(stratum: Column, values: Mapping[Hashable, int]) -> Column:
    if not values:
        return F.lit(None).cast("bigint")
    pairs = [F.lit(item) for pair in values.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), stratum)


def _find_holdout_cutoffs(
    hashes_df: DataFrame, test_share: Fraction
) -> dict[Hashable, int]:
    """Find each stratum's inclusive test hash cutoff by radix selection, a few bits per pass."""
    shift = _DRAW_BITS - _BITS_PER_PASS
    histograms = _histograms(hashes_df, shift)
    if len(histograms) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} classes to stratify by")
    sizes = {stratum: sum(bins.values()) for stratum, bins in histograms.items()}
    remaining = proportional_quotas(sizes, math.ceil(test_share * sum(sizes.values())))
    cutoffs = {}
    while histograms:
        boundary_bins = {}
        for stratum, bins in histograms.items():
            for prefix, num_rows in sorted(bins.items()):
                if remaining[stratum] <= num_rows:
                    break
                remaining[stratum] -= num_rows
            cutoffs[stratum] = ((prefix + (remaining[stratum] > 0)) << shift) - 1
            if 0 < remaining[stratum] < num_rows and shift:
                boundary_bins[stratum] = prefix
        if not boundary_bins:
            break
        in_boundary_bin = F.shiftright("draw", shift) == _lookup_by_stratum(
            F.col("stratum"), boundary_bins
        )
        hashes_df = hashes_df.filter(in_boundary_bin)
        shift = shift - _BITS_PER_PASS
        if max(remaining[stratum] for stratum in boundary_bins) >> _BITS_PER_PASS:
            # Checkpoint so the remaining passes do not rescan the full table.
            hashes_df = checkpoint_frame(hashes_df)
        histograms = _histograms(hashes_df, shift)
    return cutoffs


def _histograms(hashes_df: DataFrame, shift: int) -> dict[Hashable, dict[int, int]]:
    counts = hashes_df.groupBy("stratum", F.shiftright("draw", shift)).count()
    histograms = defaultdict(dict)
    for stratum, prefix, num_rows in collect_bounded(
        counts,
        MAX_STRATA << _BITS_PER_PASS,
        "histogram bins: too many classes to stratify by",
    ):
        histograms[stratum][prefix] = num_rows
    return histograms
