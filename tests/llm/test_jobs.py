from __future__ import annotations

import hashlib
import html
import re
import zlib
from importlib.resources import files

import numpy as np
import pytest
from pytest import approx

from fitmill.llm import jobs
from tests.llm import brute_force
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_sql,
    read_table_rows,
    join_input_columns,
)


@pytest.fixture(scope="module")
def rows(small_tables) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]


def checksums(doc_ids) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) for doc_id in doc_ids])


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.repeated_passage_removal])
def test_jobs_match_reference_sql(spark, tables, job):
    sql = (files("fitmill.llm") / "sql" / f"{job.__name__}.sql").read_text()
    assert_same_rows(job(spark, tables), run_sql(sql, tables))


def test_near_duplicates(spark, small_tables, rows):
    assert_rows(
        jobs.near_duplicates(spark, small_tables), brute_force.near_copies(rows, 2)
    )


def test_personal_data_spans(spark, small_tables, rows):
    expected = []
    for doc_id, text in rows:
        spans = brute_force.find_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        )
        expected.append((doc_id, *counts, brute_force.sha256(serialized), serialized))
    assert_rows(jobs.personal_data_spans(spark, small_tables), expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, tables, job, label):
    scored = join_input_columns(job(spark, tables), tables, "labels", [label])
    assert (scored.held_out == (checksums(scored.doc_id) % 5 == 0)).all()
    held_out = scored[scored.held_out]
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.95
        and is_correct.groupby(held_out[label]).mean().min() >= 0.8
    )


def test_benchmark_contamination(spark, tables):
    items = [row["text"] for row in read_table_rows(tables, "benchmark")]
    result = join_input_columns(
        jobs.benchmark_contamination(spark, tables), tables, "documents", ["text"]
    )
    contains_item = result.text.map(lambda text: any(item in text for item in items))
    assert contains_item.any() and result.contaminated[contains_item].all()
    assert result.contaminated[~contains_item].mean() < 0.005


def test_language_model_scores(spark, small_tables, rows):
    scored = (
        jobs.language_model_scores(spark, small_tables).toPandas().set_index("doc_id")
    )
    is_held_out = checksums(doc_id for doc_id, _ in rows) % 7 == 2
    reference = brute_force.KatzBackoffModel(
        [text for (_, text), held_out in zip(rows, is_held_out) if not held_out], 1
    )
    counts = reference.followers[()]
    smoothed_total = counts.total() + len(counts) + 1
    for (doc_id, text), held_out in zip(rows, is_held_out):
        token_counts = np.array([counts[token] for _, token in reference.events(text)])
        base_score = approx(np.log10((token_counts + 1) / smoothed_total).sum())
        expected = [
            held_out,
            len(token_counts),
            (token_counts > 0).sum(),
            smoothed_total - len(counts) - 1,
            base_score,
        ]
        assert scored.loc[doc_id].tolist()[:-1] == expected
    assert (
        scored[scored.held_out].score.sum() > scored[scored.held_out].base_score.sum()
    )


def test_token_round_trip(spark, small_tables, rows):
    encode = brute_force.make_reference_encoder(jobs.load_tokenizer(spark).ranks.value)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(encode(text), "<u4")
        digests = hashlib.sha256(token_ids).hexdigest(), brute_force.sha256(text)
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(jobs.token_round_trip(spark, small_tables), expected)


def test_page_texts_match_article_elements(spark, tables):
    expected = []
    for page in read_table_rows(tables, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, tables), expected)
