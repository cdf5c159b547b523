from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fitmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, sha256
from tests.llm.texts import make_random_text
from tests.support import assert_rows

LONG_TEXT = make_random_text(1, 100_000)
ROWS = [
    (1, None),
    (2, ""),
    (3, "same"),
    (7, "same"),
    (7, "same"),
    (None, "same"),
    (4, "Same"),
    (5, "same "),
    (None, "lone"),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
]
EXPECTED_GROUPS = [
    (1, 2, 2, False),
    (2, 2, 2, True),
    (3, 7, 4, False),
    (7, 7, 4, True),
    (7, 7, 4, True),
    (None, 7, 4, False),
    (4, 4, 1, True),
    (5, 5, 1, True),
    (None, None, 1, True),
    (8, 8, 1, True),
    (9, 9, 1, True),
]


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["strong", "colliding"])
def test_groups_only_identical_texts_despite_hash_collisions(documents, digest):
    assert_rows(
        find_exact_duplicates(documents(ROWS), digest=digest).drop("digest"),
        EXPECTED_GROUPS,
    )


def test_skewed_text_is_grouped_across_salts(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 3000, numPartitions=24).select("id", text.alias("body"))
    result = find_exact_duplicates(docs, "id", "body")
    assert_rows(
        result.filter("group_size > 1").groupBy("keep_id").count(), [(2997, 1000)]
    )
    assert result.filter("kept").count() == 2001


def test_drop_exact_duplicates_keeps_one_full_row_without_python_udfs(documents):
    docs = documents([(1, ""), (2, None), (3, "x"), (4, "x"), (4, "x"), (None, "y")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated,
        map(tuple, documents([(2, None), (4, "x"), (None, "y")]).collect()),
    )
    assert "Python" not in deduplicated._jdf.queryExecution().toString()


def test_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )
