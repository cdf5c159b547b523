"""Sliced windows and salted joins must split skewed keys and match plain windows and joins."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fitmill.operators import joins
from fitmill.operators.ordering import IS_CUT, SLICE, Ordering
from tests.support import assert_rows, assert_same_rows

pytestmark = pytest.mark.usefixtures("thin_slices")


@pytest.fixture
def skewed(frame):
    """Skewed rows with many tied timestamps: a third have one hot key and a third a null key."""
    rng = Random(0)
    rows = [
        (
            i,
            rng.choice(["hot", None, f'"{rng.randrange(200)}\\']),
            datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=rng.randrange(3)),
            rng.randrange(-9, 9),
        )
        for i in range(3000)
    ]
    return frame("id long, name string, at timestamp_ntz, amount long", rows)


def test_running_aggregates_match_plain_window(skewed):
    order = ["at", -F.col("id")]
    ordering = Ordering(["name"], order)
    window = Window.partitionBy("name").orderBy(*order)
    result = ordering.scan(
        ordering.cut(skewed),
        sums={"sum": "amount"},
        maxima={"top": "id"},
        following={"next": "id"},
    )
    expected_columns = {
        "sum": F.sum("amount").over(window),
        "sum_total": F.sum("amount").over(Window.partitionBy("name")),
        "top": F.max("id").over(window),
        "next": F.lead("id").over(window),
    }
    assert_same_rows(result.drop(SLICE, IS_CUT), skewed.withColumns(expected_columns))


@pytest.mark.parametrize("groups", [[], ["name"]])
def test_slice_sizes_are_bounded(skewed, groups):
    sizes_df = (
        Ordering(groups, ["at", "id"]).cut(skewed).groupBy(*groups, SLICE).count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 3000 / 12


def test_row_numbering_skips_join_when_all_groups_are_small(skewed, capsys):
    Ordering(["name"], ["id"]).number(skewed.filter("name != 'hot'"), "row").explain()
    assert "Join" not in capsys.readouterr().out


def test_row_numbering_by_nullable_string_column(skewed):
    numbered_df = Ordering([], ["name", "id"]).number(skewed, "row", size="rows")
    sorted_rows = skewed.orderBy("name", "id").collect()
    expected = [
        (row.id, row_number, 3000) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert_rows(numbered_df.select("id", "row", "rows"), expected)


@pytest.mark.parametrize("ids", [[], [7]])
def test_row_numbering_with_empty_or_single_row_input(frame, ids):
    numbered_df = Ordering([], ["id"]).number(frame("id long", zip(ids)), "row")
    assert_rows(numbered_df, [(row_id, 1) for row_id in ids])


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_lookup_join_broadcasts_only_below_threshold(
    skewed, frame, monkeypatch, capsys, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_df = frame(
        "name string, colour string", [("hot", "red"), ("unused", "grey")]
    )
    joined_df = joins.lookup_join(skewed, lookup_df, "name", "id")
    assert_same_rows(joined_df, skewed.join(lookup_df, "name", "left"))
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == (limit == 0)


def test_group_aggregates_match_plain_window(skewed):
    salted_df = skewed.withColumn("part", joins.salt(skewed, "id"))
    result = joins.with_group_aggregates(
        salted_df, ["name"], "part", F.max("id").alias("top")
    )
    expected = salted_df.withColumn("top", F.max("id").over(Window.partitionBy("name")))
    assert_same_rows(result, expected)


def test_full_outer_join_keeps_unmatched_rows(frame):
    left = frame("id int, a int", [(1, 1), (2, 2)])
    right = frame("id int, b int", [(2, 5), (3, 6)])
    assert_rows(
        joins.full_outer_join(left, right, ["id"]),
        [(1, 1, None), (2, 2, 5), (3, None, 6)],
    )
