"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text as its k smallest shingle hashes. Texts with identical shingle sets are linked
   immediately and deduplicated to one representative.
2. Build an inverted index of sketch values to find overlapping sketches. Near-duplicates share
   many values, so each sketch can skip its longest posting lists without missing a match (prefix
   filtering).
3. Group the texts in a posting list into a candidate neighbourhood and partition it into tiles of
   bounded size. Within a tile, estimate similarity from union sketches and verify it against the
   full shingle sets.
4. Partition large neighbourhoods into random tiles first, which connects most texts in linear
   time. Only texts outside the largest component are then compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.arrays import batch_slices
from fitmill.llm.components import connected_components
from fitmill.llm.sketches import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    find_candidate_groups,
    sketch_texts,
    spanning_links,
)
from fitmill.llm.staging import Stage, broadcast_if_small, staging, exclude_ids
from fitmill.llm.words import select_id_and_text, text_slices
from fitmill.operators.joins import salt, salted_lookup_join, with_group_aggregates
from fitmill.session import repartition_small_scan, shuffle_partition_count
from fitmill.sources.workspace import checkpoint_frame

LONGEST_GATHERED_LIST = 1024
TILE_BYTES = 2 << 20
HOT_KEYS_PER_TASK = 20
_ROW_BYTES = 512
_POSTINGS_PER_BATCH = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. ``component_id`` is the minimum
    id in the connected component of near-duplicates, and that document is the one kept.

    A text shorter than the shingle size is treated as a single shingle. Null or blank texts have
    no shingles and are never matched. Rows with a null id are also never matched, and are kept.
    Rows that share an id are all returned and count as one document, which can match on any of
    their texts. Texts are compared in full regardless of length. Empty input produces empty
    output. Other columns are ignored, whatever their names.
    """
    rows = select_id_and_text(docs, key, text)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (sketch_texts(batch, similarity) for batch in text_slices(batches))

    with staging(docs.sparkSession) as stage:
        sketches = stage(
            repartition_small_scan(rows).mapInArrow(sketch_batches, SKETCH_SCHEMA)
        )
        valid_sketches = sketches.filter("id is not null and n_shingles > 0")
        components = _find_duplicate_components(rows, valid_sketches, similarity, stage)
        return checkpoint_frame(
            sketches.join(components, "id", "left").select(
                F.col("id").alias(key),
                "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the full rows that ``find_near_duplicates`` keeps: the minimum id of each component."""
    return exclude_ids(
        docs, find_near_duplicates(docs, similarity, key, text).filter("not kept"), key
    )


def _find_duplicate_components(
    rows: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    unique_sketches = stage(_deduplicate_sketches(sketches))
    representatives = unique_sketches.filter("copies > 1").select(
        "set_digest", F.col("id").alias("component")
    )
    exact_matches = salted_lookup_join(
        sketches.select("id", "set_digest"), representatives, "set_digest", "id"
    )

    members = stage(
        _with_block_counts(
            stage(_candidate_neighbourhoods(unique_sketches, similarity, stage))
        )
    )
    texts = stage(
        rows.join(broadcast_if_small(members.select("id")), "id", "left_semi")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_texts = tiles.select("anchor", "tile", "id", "component").join(texts, "id")
        return with_texts.groupBy("anchor", "tile").applyInArrow(
            lambda tile: spanning_links(tile, similarity), "id long, component long"
        )

    edges = (
        exact_matches.select("id", "component")
        .dropna()
        .union(find_edges(_random_tiles(members)))
    )
    components = connected_components(edges, stage)
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    labelled_members = multi_block_members.join(components, "id", "left")
    labelled_members = stage(
        labelled_members.withColumn("component", F.coalesce("component", "id"))
    )
    remaining_edges = stage(find_edges(_remaining_tiles(labelled_members, stage)))
    if remaining_edges.isEmpty():
        return components
    return connected_components(components.union(remaining_edges), stage)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return the sketch with the minimum id per shingle set, with the group size as ``copies``."""
    representative = F.min_by(
        F.struct(*sketches.drop("set_digest").columns), "id"
    ).alias("first")
    unique_sketches = sketches.groupBy("set_digest").agg(
        representative, F.count("*").alias("copies")
    )
    return unique_sketches.select("set_digest", "copies", "first.*")


def _shared_postings(sketches: DataFrame, stage: Stage) -> DataFrame:
    """Return ``id``, ``value`` and posting list ``length`` for values found in multiple sketches."""
    postings = sketches.select("id", F.explode("sketch").alias("value"))
    lengths = stage(
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    # Fewer than ``max_hot_keys`` posting lists can exceed the threshold, which bounds the
    # broadcast. The remaining lists are too short to overload a task.
    max_hot_keys = HOT_KEYS_PER_TASK * shuffle_partition_count(sketches.sparkSession)
    total_postings = lengths.agg(F.sum("length")).first()[0] or 0
    hot_keys = F.broadcast(
        lengths.filter(F.col("length") > total_postings / max_hot_keys)
    )
    non_skewed = postings.join(hot_keys, "value", "left_anti").join(lengths, "value")
    return non_skewed.unionByName(postings.join(hot_keys, "value"))


def _candidate_neighbourhoods(
    sketches: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return ``anchor``, ``id`` and ``text_bytes``, where any two near-duplicates share an anchor."""
    by_frequency = F.sort_array(F.collect_list(F.struct("length", "value"))).alias(
        "lists"
    )
    with_postings = (
        _shared_postings(sketches, stage)
        .groupBy("id")
        .agg(by_frequency)
        .join(sketches, "id")
    )
    # Prefix filter: the rarest value two near-duplicates share precedes at least min_overlap - 1 others.
    prefix_length = F.greatest(
        F.size("lists") - F.col("min_overlap") + 1, F.lit(0)
    ).cast("int")
    member = F.struct("id", "text_bytes", "n_shingles", "min_overlap", "bitmap").alias(
        "member"
    )
    prefixes = stage(
        with_postings.select(member, F.slice("lists", 1, prefix_length).alias("lists"))
    )
    postings = prefixes.select("member", F.inline("lists"))
    is_long = F.col("length") > LONGEST_GATHERED_LIST

    def split_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for posting_lists in (batch["members"] for batch in batches):
            for batch_slice in batch_slices(
                pc.list_value_length(posting_lists).to_numpy(), _POSTINGS_PER_BATCH
            ):
                yield find_candidate_groups(posting_lists[batch_slice], similarity)

    short_lists = postings.filter(~is_long).repartition("value").groupBy("value")
    collected_lists = short_lists.agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    short_list_candidates = collected_lists.filter(F.size("members") > 1).mapInArrow(
        split_posting_lists, "anchor long, id long, text_bytes long"
    )
    long_lists = postings.filter(is_long).select(
        "value", "member.id", "member.text_bytes"
    )
    long_lists = long_lists.withColumn("salt", salt(long_lists, "id"))
    id_bounds = F.min("id").alias("anchor"), F.max("id").alias("last")
    long_list_candidates = with_group_aggregates(
        long_lists, ["value"], "salt", *id_bounds
    ).filter("anchor < last")
    return short_list_candidates.union(
        long_list_candidates.select(*short_list_candidates.columns)
    ).distinct()


def _tile_weight() -> Column:
    """Return a row's estimated size in bytes, capped at half a tile so that any pair fits."""
    return F.least(F.col("text_bytes") + _ROW_BYTES, F.lit(TILE_BYTES // 2))


def _block_count(weight: Column) -> Column:
    return F.ceil(F.sum(weight) / TILE_BYTES)


def _with_block_counts(members: DataFrame) -> DataFrame:
    salted = members.withColumn("salt", salt(members, "id"))
    return with_group_aggregates(
        salted, ["anchor"], "salt", _block_count(_tile_weight()).alias("blocks")
    )


def _random_tiles(members: DataFrame) -> DataFrame:
    """Assign a small neighbourhood to one tile; hash-partition a large one twice so tiles overlap."""
    rounds = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    replicated = members.withColumn("deal", F.explode(rounds))
    tile = F.struct("deal", F.pmod(F.xxhash64("id", "deal"), "blocks").alias("block"))
    return replicated.withColumns({"tile": tile, "component": F.col("id")})


def _remaining_tiles(members: DataFrame, stage: Stage) -> DataFrame:
    """Build tiles pairing each text outside its neighbourhood's largest component with all others."""
    weights = members.groupBy("anchor", "component").agg(
        F.sum(_tile_weight()).alias("weight")
    )
    layouts = weights.groupBy("anchor").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight") / TILE_BYTES).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / TILE_BYTES).alias("outer_blocks"),
    )
    with_layout = salted_lookup_join(members, stage(layouts), "anchor", "id").filter(
        "outer_blocks > 0"
    )
    is_main = F.col("component") == F.col("main")
    id_hash = F.xxhash64("id")
    outer_blocks = F.col("outer_blocks")
    main_blocks = F.col("main_blocks")
    block_id = F.when(is_main, outer_blocks + F.pmod(id_hash, main_blocks)).otherwise(
        F.pmod(id_hash, outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, outer_blocks).otherwise(outer_blocks + main_blocks) - 1,
    )
    paired = with_layout.withColumn("partner", F.explode(partner_blocks))
    tile = F.struct(
        F.least(block_id, "partner").alias("low"),
        F.greatest(block_id, "partner").alias("high"),
    )
    return paired.withColumn("tile", tile)
