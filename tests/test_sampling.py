from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from fitmill.operators import sampling
from fitmill.plans.sampling import (
    fold_assignment,
    holdout_split,
    random_row_sample,
    stratified_holdout_split,
)
from tests.support import assert_rows, assert_same_rows, read_pandas


@pytest.mark.parametrize(
    "rows, share, expected",
    [
        (0, 0.3, 0),
        (1, 0.3, 1),
        (100, 0.07, 7),
        (50, 0, 0),
        (50, 1, 50),
        (700_001, 0.3, 210_001),
    ],
)
def test_exact_holdout_has_exact_size(spark, rows, share, expected):
    split = sampling.exact_holdout(spark.range(rows), "id", share)
    assert split.where("is_test").count() == expected


@pytest.mark.parametrize("holdout", [sampling.exact_holdout, sampling.random_holdout])
def test_holdout_depends_on_seed_but_not_partitioning(spark, holdout):
    df = spark.range(5000)
    split = holdout(df, "id")
    assert_same_rows(
        split, holdout(df.repartition(5).sortWithinPartitions(F.desc("id")), "id")
    )
    assert (
        abs(split.withColumn("x", F.col("is_test").cast("int")).corr("id", "x")) < 0.05
    )
    overlap = split.where("is_test").intersect(holdout(df, "id", seed=1))
    assert overlap.count() / 5000 == approx(0.09, abs=0.02)


def test_stratified_holdout_allocates_by_largest_remainder_then_smallest_label(frame):
    labels = ["b"] * 5 + ["a"] * 5 + ["c"] * 10 + [None] * 3
    split = sampling.exact_holdout(
        frame("id int, y string", enumerate(labels)), "id", stratify="y"
    )
    assert_rows(
        split.groupBy("y").agg(F.count_if("is_test")), [("a", 2), ("b", 1), ("c", 3)]
    )


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=8), st.fractions(0, 1))
def test_quotas_sum_to_total_with_rounding_error_below_one(sizes, fraction):
    total = int(fraction * sum(sizes))
    quotas = sampling.proportional_quotas(dict(enumerate(sizes)), total)
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[i] * sum(sizes) - total * n) < sum(sizes)
        for i, n in enumerate(sizes)
    )


def test_holdout_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.random_holdout(spark.range(3), "id", 30)


@pytest.mark.parametrize("folds", [[0, 1], [0, 0, 1, 1, 2, 2, 3]])
def test_first_folds_are_one_row_larger(frame, thin_slices, folds):
    ids = [i**3 for i in range(len(folds))]
    assert_rows(
        sampling.assign_folds(frame("id int", zip(ids)), "id", 4), zip(ids, folds)
    )


def test_fold_assignment_does_not_shuffle(spark, small_tables, capsys):
    fold_assignment(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_split_and_sample_jobs_on_patients_table(spark, tables):
    patients = read_pandas(tables, "patients")
    assert holdout_split(spark, tables).where("is_test").count() == -(
        -3 * len(patients) // 10
    )

    split = stratified_holdout_split(spark, tables).toPandas()
    assert split.is_test.sum() == -(-3 * patients.diabetic.count() // 10)
    assert split.groupby("diabetic").is_test.mean().to_numpy() == approx(0.3, abs=0.001)

    first, second = (
        set(random_row_sample(spark, tables, seed=seed).collect()) for seed in (0, 1)
    )
    assert len(first) == len(second) == 100 and len(first & second) < 10
