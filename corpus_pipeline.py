"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last filter ``docs`` and leave its columns unchanged. They read only
``doc_id`` and ``text``, so other columns may have any name and contain nulls. Null text is treated
as empty, long text is never truncated, duplicate rows are handled consistently, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.decontamination import drop_contaminated
from fitmill.llm.exact_dedup import drop_exact_duplicates
from fitmill.llm.jobs import MIN_QUALITY, load_tokenizer
from fitmill.llm.near_dedup import drop_near_duplicates
from fitmill.llm.quality import fit_quality_model
from fitmill.llm.sketches import SimilarityConfig
from fitmill.llm.tables import read_table, training_examples
from fitmill.session import repartition_small_scan
from fitmill.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled rows; keep all if there are none."""
    docs = repartition_small_scan(docs)
    labels = read_table(spark, sf_dir, "labels")
    model = fit_quality_model(training_examples(docs, labels, "quality"))
    return docs.filter(model.score() >= MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping exactly one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text quotes a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    tokenizer = load_tokenizer(spark)
    return tokenizer.encode(docs).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "decoded_sha256": F.sha2(tokenizer.decode("token_ids"), 256),
        }
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    workspace = Workspace.open(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            workspace.read(name)
            if workspace.latest(name)
            else workspace.write(name, stage(spark, docs, sf_dir))
        )
    return docs
