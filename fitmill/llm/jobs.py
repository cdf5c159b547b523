"""Jobs that run the corpus operators on whole tables and return auditable results.

Large outputs, such as texts or token ids, are reported as digests.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.byte_pairs import BytePairTokenizer
from fitmill.llm.decontamination import MatchConfig, find_benchmark_leaks
from fitmill.llm.exact_dedup import find_exact_duplicates, sha256
from fitmill.llm.language_model import fit_katz_model
from fitmill.llm.main_text import with_main_text
from fitmill.llm.near_dedup import find_near_duplicates
from fitmill.llm.personal_data import SEED_REGEXES, find_personal_data
from fitmill.llm.quality import fit_quality_model
from fitmill.llm.repeated_passages import remove_repeated_passages
from fitmill.llm.sketches import SimilarityConfig
from fitmill.llm.tables import is_held_out, read_table, training_examples
from fitmill.llm.toxicity import fit_tagger, label_tokens
from fitmill.session import repartition_small_scan

MIN_QUALITY = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumnRenamed("digest", "text_sha256")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components and keep the first of each."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, percent),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans: addresses, card and phone numbers, and identifiers in similar contexts."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))

    def format_spans(spans: str) -> Column:
        by_kind = F.concat(
            *(_filter_spans_by_kind(spans, kind) for kind in SEED_REGEXES)
        )
        formatted = F.transform(
            by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_REGEXES
        ),
        sha256(format_spans("base")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Fit a quality model on the labelled training split and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality_model(
        training_examples(repartition_small_scan(docs), labels, "quality")
    )
    return _with_prediction(
        repartition_small_scan(docs).select("doc_id", model.score().alias("score")),
        threshold,
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, passage_chars: int = 48, edit_share: float = 0.1
) -> DataFrame:
    """Report the benchmark items that each document matches, exactly or approximately."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_leaks(
        docs, benchmark, MatchConfig(passage_chars, edit_share=edit_share)
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Fit a Katz backoff model on six of seven folds and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=7, fold=2)
    model = fit_katz_model(docs.filter(~held_out), order, output_dir=output_dir)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode every document as BPE tokens, decode them again, and report digests of both."""
    tokenizer = load_tokenizer(spark, rank_file)
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _token_ids_digest("token_ids").alias("ids_sha256"),
        sha256(tokenizer.decode("token_ids")).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents and report a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    cleaned_df = remove_repeated_passages(docs, window, keep_spacing=False)
    return cleaned_df.withColumn("kept_sha256", sha256(F.col("kept_text"))).drop(
        "kept_text"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Fit a toxic span tagger on the labelled training split and tag all documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    examples = training_examples(repartition_small_scan(docs), labels, "toxic")
    tagger = fit_tagger(label_tokens(examples)).calibrated(examples)
    return _with_prediction(tagger.tag(docs), threshold)


def load_tokenizer(
    spark: SparkSession, rank_file: str | None = None
) -> BytePairTokenizer:
    """Load a tokenizer from ``rank_file``, defaulting to the multilingual file in TOKENIZER_DIR."""
    return BytePairTokenizer.load(
        spark, rank_file or Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def _filter_spans_by_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scored_df.drop("doc_id", "score").columns,
    )


def _token_ids_digest(token_ids: str) -> Column:
    """Return the SHA-256 of the token ids packed as little-endian unsigned 32-bit integers."""

    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return F.arrow_udf(hash_token_ids, "string")(token_ids)
