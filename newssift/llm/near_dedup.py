"""Near-duplicate detection with min-max hashing, verified against full shingle sets.

1. Compute LSH band keys from each document's signature. Documents that share a key are in the same *bucket*.
2. Merge overlapping buckets into *candidate groups*, each keyed by its *leader*, a member with the smallest shingle
   set. A document's text is shuffled once per group (usually few) rather than per band, and only if it has candidates.
3. Find verified matches within blocks of bounded size, and emit each component as a star graph rather than all pairs.
4. Most groups fit in one block. For larger groups, replicate the leader to every block, then compare the star centres.
   Members that remain outside the group's largest component and could still match are compared against every block.
5. Merge the stars into connected components.

No bucket is capped and no task holds more than two blocks, regardless of how many duplicates a text has.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssift import sizing
from newssift.llm.columns import row_struct
from newssift.llm.id_filter import IdFilter
from newssift.llm.minmax_hash import MinMaxHash, ShingleSets, find_similar_groups
from newssift.llm.words import (
    to_list_array,
    iter_chunks,
    lengths_to_offsets,
    text_bytes,
)
from newssift.operators.graph import connected_components
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

# Per-document overhead on top of its text size. Also bounds the number of documents in a block.
_BYTES_PER_MEMBER = 512
_MIN_BLOCK_BYTES = 256 << 10
# A bucket is kept in one block if it fits in the smallest block at this many bytes per shingle.
_ROOM_PER_SHINGLE = 32
_MEMBER_KEY = ["leader", "doc_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Words are split on ASCII whitespace, and A-Z is lowercased. For a ``percent`` below 80, use
    ``miss_chance`` to choose a ``hashing`` with shorter bands. ``block_bytes`` bounds per-task memory and does not
    affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    hashing: MinMaxHash = MinMaxHash()
    block_bytes: int = 8 << 20


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component; the document with that id is ``kept``.
    Texts are compared in full, and a text shorter than a shingle counts as one shingle. Rows with a null id or a null
    or blank text never match and are always kept. Rows that share an id form one node with all of their edges. Other
    columns are ignored, and empty input produces an empty result.
    """
    signatures, components = _compute_signatures_and_components(docs, likeness)
    labelled = signatures.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return labelled.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all columns unchanged."""
    _, components = _compute_signatures_and_components(docs, likeness)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    possible_duplicates, non_duplicates = IdFilter(duplicates).split(
        docs.select("doc_id", row_struct())
    )
    return non_duplicates.union(
        possible_duplicates.join(duplicates.hint("shuffle_hash"), "doc_id", "anti")
    ).select("row.*")


def _compute_signatures_and_components(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's signature with ``n_shingles``, and the ``component_id`` of each matched document."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    signatures = materialize(_compute_signatures(texts, likeness), "signatures")
    candidate_groups = materialize(
        _build_candidate_groups(signatures, likeness), "circles"
    )
    candidate_texts, _ = IdFilter(candidate_groups).split(texts)
    member_bytes = F.octet_length("text") + _BYTES_PER_MEMBER
    # Use a shuffle hash join to avoid sorting the texts.
    members = materialize(
        candidate_texts.join(
            candidate_groups.hint("shuffle_hash"), "doc_id"
        ).withColumn("weight", member_bytes),
        "members",
    )

    # To balance load, split groups larger than the average partition even if they would fit in one task.
    bytes_per_partition = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // sizing.shuffle_partitions(members)
    block_bytes = min(likeness.block_bytes, max(bytes_per_partition, _MIN_BLOCK_BYTES))
    return signatures, _verify_candidates(
        members, replace(likeness, block_bytes=block_bytes)
    )


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], likeness.shingle_words)
            has_shingles = shingle_sets.sizes > 0
            keys = likeness.hashing.band_keys(shingle_sets.only(has_shingles))
            buckets = to_list_array(
                keys.ravel(), lengths_to_offsets(has_shingles * likeness.hashing.bands)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "buckets": buckets,
                }
            )

    return sizing.spread(texts).mapInArrow(
        compute_band_keys, "doc_id bigint, n_shingles bigint, buckets array<bigint>"
    )


def _build_candidate_groups(signed: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign leaders to each ``doc_id`` so that any two documents that share a bucket also share a ``leader``.

    Leaders have the smallest shingle sets, because a boilerplate-only text is the closest match for other texts that
    contain the same boilerplate. Near-duplicates among those texts usually share the same ``kin`` (co-location key).
    """
    rank = F.shiftleft("n_shingles", 32) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 32
    )
    doc_buckets = signed.filter(F.isnotnull("doc_id")).withColumn(
        "bucket", F.explode("buckets")
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.count("*").alias("documents"),
        F.min(rank).alias("rank"),
        F.min_by("doc_id", rank).alias("first"),
    )
    shared_buckets = materialize(bucket_stats.filter(F.col("documents") > 1), "buckets")
    candidates = skew_aware_join(
        doc_buckets.drop("buckets"), shared_buckets, ["bucket"], key_rows="documents"
    )
    min_block_bytes = min(likeness.block_bytes, _MIN_BLOCK_BYTES)
    is_small = (
        F.col("documents") * F.col("n_shingles") * _ROOM_PER_SHINGLE <= min_block_bytes
    )
    edges = candidates.select(
        "doc_id", "n_shingles", "first", "rank", is_small.alias("is_small")
    )
    doc_window = Window.partitionBy("doc_id")
    assignment_cols = {
        "leader": F.min_by("first", "rank").over(doc_window),
        "leader_size": F.shiftright(F.min("rank").over(doc_window), 32),
        "kin": F.coalesce(
            F.min_by("first", F.when(F.col("is_small"), F.col("rank"))).over(
                doc_window
            ),
            "doc_id",
        ),
    }
    edges = materialize(
        edges.repartition("doc_id").distinct().withColumns(assignment_cols), "stars"
    )

    # Each bucket inherits the leader of its first-ranked member.
    bucket_leaders = edges.filter(F.col("doc_id") == F.col("first")).select(
        "first", "leader", "leader_size"
    )
    return (
        skew_aware_join(
            edges.select("doc_id", "n_shingles", "kin", "first"),
            bucket_leaders,
            ["first"],
        )
        .drop("first")
        .distinct()
    )


def _verify_candidates(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    large_groups = _find_large_groups(members, likeness)
    edge_dfs = [_stars_in_tiles(_assign_blocks(members, large_groups), likeness)]
    if large_groups.isEmpty():
        return _connected_components(edge_dfs)

    large_group_members = skew_aware_join(
        members, large_groups, ["leader"], "semi", key_rows="members"
    )
    while not large_groups.isEmpty():
        centre_ids = skew_aware_join(
            edge_dfs[-1].filter(F.col("doc_id") == F.col("centre")),
            large_groups,
            ["leader"],
            "semi",
            key_rows="members",
        )
        centres = materialize(
            large_group_members.join(centre_ids, _MEMBER_KEY, "semi").dropDuplicates(
                _MEMBER_KEY
            ),
            "centres",
        )
        large_groups = _find_large_groups(centres, likeness)
        edge_dfs.append(
            _stars_in_tiles(_assign_blocks(centres, large_groups), likeness)
        )

    components = _connected_components(edge_dfs)
    labelled = large_group_members.join(
        components.hint("shuffle_hash"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    tiled = _build_block_pairs(
        materialize(_prune_candidates(labelled, likeness), "able"), likeness
    )
    new_edges = _stars_in_tiles(
        tiled.withColumn("doc_id", F.col("component_id")), likeness
    )
    new_edges = new_edges.filter(F.col("doc_id") != F.col("least"))
    if new_edges.isEmpty():
        return components
    self_loops = new_edges.withColumn("doc_id", F.col("least"))
    return _connected_components(
        [components.withColumnRenamed("component_id", "least"), new_edges, self_loops]
    )


def _block_count(
    total_bytes: Column, num_members: Column, likeness: SimilarityConfig
) -> Column:
    return F.least(F.ceil(total_bytes / likeness.block_bytes), num_members)


def _find_large_groups(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ``leader`` and the ``blocks`` and ``members`` counts of each group that needs multiple blocks."""
    num_blocks = _block_count(F.sum("weight"), F.count("*"), likeness).alias("blocks")
    group_sizes = members.groupBy("leader").agg(
        num_blocks, F.count("*").alias("members")
    )
    return materialize(group_sizes.filter(F.col("blocks") > 1), "large")


def _assign_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Add each member's block id as ``tile``, replicating the leader to every block."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.array(F.pmod(F.xxhash64("kin"), num_blocks))
    tiles = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(own_block)
    return skew_aware_join(
        members, large_groups, ["leader"], "left", key_rows="members"
    ).withColumn("tile", F.explode(tiles))


def _stars_in_tiles(tiled: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each member matched within its tile, with its local component's minimum id (``least``) and ``centre``.

    The centre is the leader if it is in the component, otherwise the member with the smallest shingle set.
    """

    def find_star_edges(tile: pa.Table) -> pa.Table:
        chunk_sets = [
            ShingleSets.of(chunk["text"], likeness.shingle_words)
            for chunk in iter_chunks(tile.to_batches())
        ]
        shingle_sets = ShingleSets.concatenated(chunk_sets)
        ids = tile["doc_id"].to_numpy()
        ranks = np.argsort(
            np.lexsort((ids, shingle_sets.sizes, ids != tile["leader"].to_numpy()))
        )
        has_match = np.zeros(len(ids), bool)
        min_ids = ids.copy()
        centre_ids = ids.copy()
        for group in find_similar_groups(shingle_sets, likeness.percent):
            has_match[group], min_ids[group], centre_ids[group] = (
                True,
                ids[group].min(),
                ids[group][ranks[group].argmin()],
            )
        return pa.table(
            {
                "leader": tile["leader"],
                "doc_id": ids,
                "least": min_ids,
                "centre": centre_ids,
            }
        ).filter(has_match)

    # Assign a group's tiles to consecutive partitions so that hash collisions don't put several in one task.
    num_partitions = sizing.shuffle_partitions(tiled)
    partition_id = (
        F.pmod(F.hash("leader") + F.col("tile"), F.lit(num_partitions))
        .cast("int")
        .alias("task")
    )
    partitioned = tiled.select(
        *_MEMBER_KEY, "tile", "text", partition_id
    ).repartitionById(num_partitions, "task")
    schema = "leader bigint, doc_id bigint, least bigint, centre bigint"
    return materialize(
        partitioned.groupBy("task", "leader", "tile").applyInArrow(
            find_star_edges, schema
        ),
        "links",
    )


def _prune_candidates(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Keep members whose component shares enough shingles with the group's other components to allow another match.

    This filters out, in linear time, the many texts that share only boilerplate.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], likeness.shingle_words)
            yield chunk.select(component_key).append_column(
                "shingle",
                to_list_array(shingle_sets.values.view(np.int64), shingle_sets.offsets),
            )

    component_key = ["leader", "component_id"]
    member_shingles = members.select(*component_key, "text").mapInArrow(
        compute_shingles, "leader bigint, component_id bigint, shingle array<bigint>"
    )
    component_shingles = member_shingles.withColumn(
        "shingle", F.explode("shingle")
    ).distinct()
    shingle_counts = component_shingles.groupBy("leader", "shingle").agg(
        F.min("component_id"), F.count("*").alias("holders")
    )
    exclusive_shingles = shingle_counts.filter(F.col("holders") == 1).drop(
        "shingle", "holders"
    )
    count_deltas = component_shingles.select(*component_key, F.lit(1).alias("n")).union(
        exclusive_shingles.withColumn("n", F.lit(-1))
    )
    shared_counts = materialize(
        count_deltas.groupBy(*component_key).agg(F.sum("n").alias("shared")), "shared"
    )

    max_intersection = F.least("shared", "n_shingles")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("leader_size") - max_intersection, F.lit(0)
    )
    return (
        skew_aware_join(members, shared_counts, component_key)
        .filter(100 * max_intersection >= likeness.percent * min_union)
        .drop("shared")
    )


def _build_block_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign members to two-block tiles, with at least one block from outside the group's largest component."""
    aggregations = F.count("*").alias("members"), F.sum("weight").alias("weight")
    group_stats = (
        members.groupBy("leader", "component_id")
        .agg(*aggregations)
        .groupBy("leader")
        .agg(
            F.max(F.struct("members", "weight", "component_id")).alias("main"),
            *(F.sum(name).alias(name) for name in ("members", "weight")),
        )
    )
    outer_totals = F.col("weight") - F.col("main.weight"), F.col("members") - F.col(
        "main.members"
    )
    block_counts = group_stats.select(
        "leader",
        "members",
        F.col("main.component_id").alias("main"),
        _block_count(*outer_totals, likeness).alias("outer"),
        _block_count(F.col("main.weight"), F.col("main.members"), likeness).alias(
            "inner"
        ),
    )
    with_block_counts = skew_aware_join(
        members,
        materialize(block_counts.filter(F.col("outer") > 0), "blocks"),
        ["leader"],
        key_rows="members",
    )

    # Blocks outside the largest component are numbered first.
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    is_outside = F.col("component_id") != F.col("main")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_outside, F.pmod(doc_hash, num_outer)).otherwise(
        num_outer + F.pmod(doc_hash, num_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * (num_outer + num_inner)
        + F.greatest(block, other),
    )
    return with_block_counts.withColumn("tile", F.explode(tiles))


def _connected_components(edge_dfs: list[DataFrame]) -> DataFrame:
    """Merge overlapping star graphs. The iteration runs only on their minimum ids, and most stars have no overlap."""
    edges = functools.reduce(
        DataFrame.union, (df.select("doc_id", "least") for df in edge_dfs)
    )
    representatives = materialize(
        edges.groupBy("doc_id").agg(
            F.min("least").alias("node"), F.count("*").alias("stars")
        ),
        "homes",
    )
    # A leader appears in one star per block, which makes its id a hot key.
    overlaps = skew_aware_join(
        edges, representatives.filter(F.col("stars") > 1), ["doc_id"], key_rows="stars"
    )
    components = connected_components(
        overlaps.select("node", F.col("least").alias("other"))
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least")), "names"
    )
    labelled = skew_aware_join(
        representatives.drop("stars"),
        materialize(skew_aware_join(components, min_ids, ["component"])),
        ["node"],
        "left",
    )
    return materialize(
        labelled.select("doc_id", F.coalesce("least", "node").alias("component_id")),
        "components",
    )
