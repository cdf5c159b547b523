from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from fitmill.operators.batch_scoring import ErrorThresholdExceeded, score_folder
from fitmill.operators.file_datasets import fetch_file_dataset, register_file_dataset
from fitmill.operators.registry import Registry, find_version
from fitmill.plans import datasets, scoring
from fitmill.sources import csv_files, scoring_files
from fitmill.sources.csv_files import parse_csv_files, read_csv, write_csv
from fitmill.sources.tables import SCHEMAS
from fitmill.sources.workspace import Workspace
from tests.support import assert_rows, assert_same_rows


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def read_lines_by_folder(folder: str) -> dict[str, list[str]]:
    files = Path(folder.removeprefix("file:")).rglob("*.txt")
    return {file.parent.name: sorted(file.read_text().splitlines()) for file in files}


def test_csv_parsing_preserves_quoted_fields(frame):
    random = Random(0)
    rows = [
        [f"<{''.join(random.choices(',\"\n é', k=4))}>" for _ in "abc"]
        for _ in range(200)
    ]
    content = io.StringIO()
    csv.writer(content).writerows([["a", "b", "c"], *rows])
    files_df = frame(
        "path string, content binary", [("f", content.getvalue().encode("utf-8-sig"))]
    )
    parsed_df = parse_csv_files(files_df, "c string, absent int, a string").drop(
        "path", "record"
    )
    assert_rows(parsed_df, [(i, None, c, None, a) for i, (a, _, c) in enumerate(rows)])


def test_invalid_bytes_and_unbalanced_quotes_do_not_corrupt_other_records(frame):
    # This file is intentionally malformed.
    files_df = frame(
        "path string, content binary",
        [("f", b'n,note\n1,5" nail\n\xff,x\n3,"open\n4,')],
    )
    parsed_df = parse_csv_files(files_df, "n int").select("n", "problem")
    assert_rows(
        parsed_df, [(1, None), (None, "unreadable value"), (3, None), (4, None)]
    )


def test_csv_round_trip(spark, frame, out):
    rows = [
        (2**62, 0.1 + 0.2, ' a, "b" '),
        (None, float("nan"), None),
        (0, float("-inf"), ""),
    ]
    df = frame("id long, x double, note string", rows)
    write_csv(df, out.path("table"))
    assert_same_rows(read_csv(spark, out.path("table"), df.schema), df)


def test_ingest_from_filesystem_quarantines_malformed_records(
    spark, small_tables, tmp_path, out
):
    files = {
        "a.csv": "Age,BMI\n40,20.5\n1\nold,1\n",
        "old/b.csv": "BMI,Age\nNA,7\n",
        "c.csv": "",
    }
    root = write_files(tmp_path / "in", files)
    options = {"paths": [f"{root}/*.csv", f"{root}/old/b.csv", f"{root}/a.*"]}
    ingested_df = datasets.diabetes_dataset_ingest(
        spark,
        small_tables,
        schema="Age int, BMI double",
        output_dir=out.root,
        **options,
    )
    assert_rows(
        ingested_df, [(f"{root}/a.csv", 40, 20.5), (f"{root}/old/b.csv", 7, None)]
    )
    expected_errors = [("1", "wrong number of fields"), ("old,1", "unreadable value")]
    assert_rows(out.read("quarantine").select("record", "problem"), expected_errors)
    record = find_version(out.read("registrations"), "dataset", "diabetes dataset")
    assert (record.path, record.tags) == (out.latest("screenings"), {"format": "CSV"})


def test_large_files_are_partitioned_and_match_whole_file_parsing(
    spark, small_tables, tmp_path
):
    files = {
        "a.csv": "\ufeffAge,BMI\r\n"
        + "".join(f"{i},{i}.5\r\n" for i in range(2000))
        + "bad",
        "b 1.csv": '\nBMI,Note,Age\n1,"x, y",2\n\nBMI,Note,Age\nBMI,Note,Age\n',
        "c.csv": 'Age,Note\n3,"two\nlines"\nAge,Note\n',
        "_d.csv": "Age\n4\nold\r\n",
        "e.csv": "",
        "f.txt": "Age\n5\n",
    }
    paths = [f"{write_files(tmp_path / 'in', files)}/*.csv"]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    split_out, whole_out = (
        Workspace.open(session, tmp_path / name) for name in ("split", "whole")
    )
    for out in (split_out, whole_out):
        options = {
            "paths": paths,
            "large_files": out is split_out,
            "output_dir": out.root,
        }
        assert (
            datasets.diabetes_dataset_ingest(session, small_tables, **options).count()
            == 2003
        )
    assert (
        len(split_out.read("screenings").inputFiles()) > 4
        and split_out.read("quarantine").count() == 5
    )
    for table in ("screenings", "quarantine"):
        assert_same_rows(split_out.read(table), whole_out.read(table))


def test_splittable_csv_scan_avoids_whole_file_read(spark, tmp_path, monkeypatch):
    def fail_on_read(folder, path):
        return F.udf(lambda name: 1 / 0, "binary")(path)

    monkeypatch.setattr(csv_files, "file_content", fail_on_read)
    paths = [f"{write_files(tmp_path, {'a.csv': 'n'})}/*.csv"]
    assert csv_files.scan_csv_files(spark, paths, "n int").collect() == []


def test_filesystem_listing_includes_empty_and_hidden_files(spark, tmp_path):
    files = {"x/é 1%20.csv": "", "x/_2.csv": "12", ".y/z/3.txt": "1"}
    root = write_files(tmp_path / "a #1", files)
    patterns = {"tables": ["x/*.csv", "x/_2.*"], "texts": ["**.txt"]}
    assert_rows(
        datasets.file_dataset_listing(spark, "", datasets=patterns, root=root).drop(
            "file_name"
        ),
        [
            ("tables", "x/é 1%20.csv", 0),
            ("tables", "x/_2.csv", 2),
            ("texts", ".y/z/3.txt", 1),
        ],
    )


def test_file_dataset_stores_glob_patterns_per_version(frame, tmp_path, out):
    root = write_files(
        tmp_path / "in", {"a.csv": "1", "_b.csv": "", "old/c.csv": "123"}
    )
    registry = Registry(out, frame(SCHEMAS["registrations"], []))
    registry.register("dataset", "tables", "somewhere")
    pattern_lists = [["*.csv"], ["*.txt"], ["*.csv", "**.csv"]]
    versions = [
        register_file_dataset(registry, "tables", root, patterns)
        for patterns in pattern_lists
    ]
    assert versions == [2, 3, 4]

    def fetch_dataset(*args):
        return fetch_file_dataset(registry.records(), *args)

    expected = [
        ("tables", 2, False, "a.csv", 1, b"1"),
        ("tables", 2, False, "_b.csv", 0, b""),
    ]
    assert_rows(fetch_dataset("tables", 2), expected)
    assert fetch_dataset("tables", 3).isEmpty()
    assert_rows(fetch_dataset("tables").select("version", "is_latest"), [(4, True)] * 3)
    for invalid_args in [("tables", 1), ("tables", 5), ("other",)]:
        with pytest.raises(LookupError):
            fetch_dataset(*invalid_args)


def test_one_row_per_file(spark, frame, out):
    df = frame("a long, b double", [(i, i / 3e9) for i in range(5)]).coalesce(1)
    scoring_files.write_feature_files(
        df, ["a", "b"], out.path("rows"), one_row_per_file=True
    )
    lines = scoring_files.read_feature_files(spark, out.path("rows"), 2).collect()
    assert len({line.file_name for line in lines}) == 5
    assert sorted(line.features for line in lines) == [[i, i / 3e9] for i in range(5)]


def test_upload_fails_above_error_threshold_and_reruns_are_idempotent(
    spark, tmp_path, out
):
    files = {
        f"{bad_count}/bad {i}.csv": "nan" * (i % 2)
        for bad_count in (10, 11)
        for i in range(bad_count)
    }
    files |= {
        f"{bad_count}/good.csv": "1, 1, 1, 1, 1, 1, 1, 1" for bad_count in (10, 11)
    }
    options = {
        "folder": write_files(tmp_path / "in", files),
        "load_model": lambda: 3,
        "score_batch": lambda factor, rows: factor * rows.sum(axis=1),
        "output_dir": out.root,
    }
    for _ in range(2):
        result = scoring.batch_file_scoring(spark, "", **options)
    assert result.count() == 23 and out.read("bad_files").count() == 21
    expected = [("10", "good.csv", 24, True), ("11", "good.csv", None, False)]
    assert_rows(result.filter("file_name = 'good.csv'"), expected)
    assert read_lines_by_folder(out.latest("results")) == {
        "upload=10": ["good.csv: 24"]
    }

    strict_result = scoring.batch_file_scoring(spark, "", error_threshold=0, **options)
    assert [(row.prediction, row.upload_ok) for row in strict_result.collect()] == [
        (None, False)
    ] * 23
    assert read_lines_by_folder(out.latest("results")) == {}


def test_score_folder_raises_above_error_threshold(spark, tmp_path, out):
    folder = write_files(tmp_path / "in", {"a.csv": "first, 2\nbad\nworse, x\n"})
    model = SQLTransformer(statement="SELECT *, 2 * x AS prediction FROM __THIS__")
    assert_rows(
        score_folder(folder, model, ["x"], out, error_threshold=2), [("first", 4)]
    )
    with pytest.raises(ErrorThresholdExceeded):
        score_folder(folder, model, ["x"], out, error_threshold=1)
