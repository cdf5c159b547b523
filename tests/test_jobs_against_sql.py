"""Test that every job with an exact expected result matches its reference SQL query."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from fitmill import plans, streaming
from fitmill.__main__ import find_jobs
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import add_rows, assert_same_rows, run_sql, read_table_rows

SQL_FILES = sorted(
    file
    for package in (plans, streaming)
    for file in Path(package.__file__).parent.glob("sql/*")
)
JOBS = find_jobs()


@pytest.fixture(scope="module")
def awkward_tables(tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in EDGE_CASE_ROWS.items():
        add_rows(data_dir, table, read_table_rows(tables, table))
        add_rows(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, awkward_tables, sql_file, capsys):
    result = JOBS[sql_file.stem](spark, awkward_tables)
    assert_same_rows(
        result, run_sql(sql_file.read_text(encoding="utf-8"), awkward_tables)
    )

    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", capsys.readouterr().out
    )
