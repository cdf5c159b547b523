"""Test that column expressions match the equivalent Python operations on individual values."""

from __future__ import annotations

import json
from datetime import date
from itertools import product
from math import inf, nan
from random import Random

from pyspark.sql import functions as F

from fitmill.functions import lists, text, vectors
from fitmill.functions.json_text import is_json
from fitmill.functions.numbers import is_finite, parse_decimal
from fitmill.functions.paths import matches_pattern
from fitmill.plans.fields import subject_text_cleaning
from tests.support import add_rows, assert_rows, read_pandas


def check(frame, data_type: str, column_fn, expected: dict) -> None:
    df = frame(f"value {data_type}", zip(expected))
    assert_rows(df.select("value", column_fn(F.col("value"))), expected.items())


def test_subject_cleaning_matches_python_string_methods(spark, tables, tmp_path):
    # Generate synthetic subjects covering Unicode case-mapping and character-width edge cases.
    random = Random(0)
    tokens = [*"aZ é'Σσ.İ1\t 　́荷📦", *"ßǆﬁ", "parcel", "RE:", "?"]
    subjects = [
        "".join(random.choices(tokens, k=random.randrange(7))) for _ in range(3000)
    ]
    subjects += list(read_pandas(tables, "mails").subject.dropna())
    mails = [{"message_id": i, "subject": s} for i, s in enumerate([*subjects, None])]

    def clean_subject(s: str) -> tuple:
        case_variants = s.lower(), s.upper(), s.swapcase(), s.capitalize(), s.title()
        search_results = s.startswith("RE:"), s.endswith("?"), s.find("parcel")
        return s, *case_variants, s.replace("parcel", "package"), *search_results

    expected = [
        (i, *clean_subject(subject.strip())) for i, subject in enumerate(subjects)
    ]
    result = subject_text_cleaning(spark, add_rows(tmp_path, "mails", mails))
    assert_rows(result, [*expected, (len(subjects), *[None] * 10)])


def test_sublist_matches_python_slicing(frame):
    slice_bounds = list(product([-5, -1, 0, 2], [-4, -1, 0, 3, None]))
    arrays = [list(range(size)) for size in range(7)]
    slices = F.array(
        *(lists.sublist(F.col("items"), *bounds) for bounds in slice_bounds)
    )
    assert_rows(
        frame("items array<int>", zip(arrays)).select("items", slices),
        [
            (array, [array[start:stop] for start, stop in slice_bounds])
            for array in arrays
        ],
    )


def test_json_validation_matches_python_parser(frame):
    def is_valid_json(document: str) -> bool:
        try:
            json.loads(document)
        except ValueError:
            return False
        return True

    # Intentionally corrupt a valid document at every position.
    valid_json = '{"a": [{"b": "c"}, [1.5, true]], "d": null}'
    splits = [(valid_json[:i], valid_json[i:]) for i in range(len(valid_json) + 1)]
    documents = {
        head + char + tail for head, tail in splits for char in ["", *'x,}]{[":']
    }
    documents |= {head for head, _ in splits} | {
        head + tail[1:] for head, tail in splits
    }
    documents |= {
        valid_json + suffix for suffix in (",1] junk", ",1,2] junk", "] junk")
    }
    expected = {document: is_valid_json(document) for document in documents}
    check(frame, "string", lambda value: is_json(value).eqNullSafe(True), expected)


def test_parse_decimal(frame):
    valid_cases = {"1": 1.0, " -.5 ": -0.5, "2.": 2.0, "+1E-2": 0.01}
    invalid_cases = dict.fromkeys(
        [None, "", "1d", "0x1p3", "inf", "NaN", "1e999", "1..2", "１"]
    )
    check(frame, "string", parse_decimal, valid_cases | invalid_cases)


def test_finite_values(frame):
    check(
        frame, "double", is_finite, {None: False, nan: False, -inf: False, 1e308: True}
    )
    check(frame, "long", is_finite, {-(2**63): True})
    array_cases = {
        None: False,
        (): False,
        (1.0, None): False,
        (nan,): False,
        (0.0, -1.0): True,
    }
    check(frame, "array<double>", vectors.all_finite, array_cases)


def test_one_hot_encoding_and_class_names(frame):
    encodings = {None: [0, 0, 0], -1: [0, 0, 0], 0: [1, 0, 0], 2: [0, 0, 1]}
    check(frame, "int", lambda value: vectors.indicators(value, 3, "int"), encodings)
    names = {None: None, -1: None, 1: "b", 2: None}
    check(frame, "int", lambda value: vectors.class_name(value, "ab"), names)


def test_compact_dates_and_times(frame):
    invalid_cases = dict.fromkeys(
        ["20230229", "20251301", "00000101", "2025011", "2025-01-01", None]
    )
    check(
        frame,
        "string",
        text.parse_compact_date,
        {"20240229": date(2024, 2, 29)} | invalid_cases,
    )
    invalid_cases = dict.fromkeys(["240000", "125960", "12345", "123456\n"])
    check(
        frame, "string", text.parse_compact_time, {"023000": "02:30:00"} | invalid_cases
    )


def test_single_star_glob_does_not_match_path_separator(frame):
    paths = {
        "a+/b.csv": True,
        "a+/c/b.csv": False,
        "aa/b.csv": False,
        "a+/b.csv.bak": False,
    }
    check(frame, "string", lambda path: matches_pattern(path, "a+/*.csv"), paths)
    check(
        frame,
        "string",
        lambda path: matches_pattern(path, "a/**"),
        {"a/b/c": True, "ab": False},
    )
