"""The junk, the copies and the benchmark item here are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fitmill.llm.tables import SCHEMAS
from fitmill.sources.workspace import Workspace
from tests.llm.brute_force import sha256
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text, replace_random_words
from tests.support import assert_rows


def write_tables(frame, data_dir, **tables) -> str:
    for name, rows in tables.items():
        frame(SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_stages_drop_expected_rows_and_rerun_reuses_outputs(spark, frame, tmp_path):
    clean = {i: make_random_text(i, 100 + i) for i in range(60)}
    low_quality = {
        100 + i: make_random_text(i, 100).replace(" ", "$$$ ") for i in range(20)
    }
    benchmark_item = make_random_text(999, 30)
    injected = {
        -1: clean[1],
        200: replace_random_words(clean[2], 1, 1),
        201: f"{make_random_text(998, 90)} {benchmark_item}",
    }
    texts = clean | low_quality | injected
    data_dir = write_tables(
        frame,
        tmp_path,
        documents=[(i, text, "en", None, len(text)) for i, text in texts.items()],
        labels=[(i, int(i in clean), None) for i in clean | low_quality],
        benchmark=[(1, benchmark_item)],
    )
    tokens = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    assert_rows(
        tokens.select("doc_id", "decoded_sha256"),
        [(i, sha256(clean[i])) for i in clean],
    )

    workspace, remaining_ids = Workspace.open(spark, f"{tmp_path}/out"), set(texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {-1}, {200}, {201}]
    ):
        remaining_ids -= removed_ids
        assert_rows(
            workspace.read(name),
            [(i, texts[i], "en", None, len(texts[i])) for i in remaining_ids],
        )
    corpus_pipeline.run(spark, data_dir, workspace.root)
    assert len(workspace.versions("*")) == len(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, make_random_text(1, 50_000))]],
    ids=["none", "odd"],
)
@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, frame, documents, tmp_path, stage, rows
):
    name, transform = stage
    docs = documents(rows)
    result = transform(
        spark, docs, write_tables(frame, tmp_path, labels=[], benchmark=[])
    )
    num_duplicates = 2 if rows and name == "exact_dedup" else 0
    assert len(result.collect()) == len(rows) - num_duplicates
    assert name == "tokens" or result.columns == docs.columns
