"""Tests for sharding: balanced sizes, contiguous positions and limited data movement when rebalancing."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newssift.llm import plans
from newssift.llm.sharding import (
    SlotLoads,
    SlotMap,
    SlotMapStore,
    assign_shards,
    find_moved_records,
    record_size,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    create_docs_df,
)
from tests.support import collect_multiset, physical_plan, rows


def random_loads(seed):
    rng = random.Random(seed)
    return SlotLoads([1] * 4096, [rng.randrange(500, 1500) for _ in range(4096)])


def shard_sizes(slot_map, loads):
    sizes = [0] * slot_map.shards
    for shard, size in zip(slot_map.shard_of_slot, loads.sizes):
        sizes[shard] += size
    return sizes


def assert_contiguous_positions(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_full_corpus_is_sharded_evenly_without_python_udfs(spark, data_dir, corpus):
    result_df = plans.shard_assignment(spark, data_dir)
    actual = collect_by_doc_id(result_df)
    sizes = Counter()
    assert actual.keys() == corpus.keys() and not re.search(
        "Python|Arrow|RDD", physical_plan(result_df)
    )
    for doc_id, row in actual.items():
        text_bytes = (corpus[doc_id]["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        sizes[row["shard"]] += row["size"]
    assert_contiguous_positions(
        [(row["shard"], row["slot"]) for row in actual.values()]
    )
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) <= max(
        1.02 * sizes.total() / 40, *(row["size"] for row in actual.values())
    )


@pytest.mark.parametrize("shards", [39, 40, 41, 60])
def test_rebalancing_keeps_data_movement_near_minimum(shards):
    loads = random_loads(0)
    old_map = SlotMap.balanced(loads, 40)
    new_map = old_map.rebalanced(loads, shards)
    moved_size = sum(
        size
        for size, old, new in zip(
            loads.sizes, old_map.shard_of_slot, new_map.shard_of_slot
        )
        if old != new
    )
    assert new_map.version == 2 and max(shard_sizes(new_map, loads)) < 1.015 * min(
        shard_sizes(new_map, loads)
    )
    assert moved_size <= 1.2 * sum(loads.sizes) * abs(shards - 40) / max(shards, 40)


def test_skewed_slot_does_not_prevent_balancing_other_shards():
    old_map = SlotMap.balanced(random_loads(0), 10)
    skewed_loads = random_loads(1)
    skewed_loads.sizes[7] = sum(skewed_loads.sizes) // 2
    *other_sizes, largest_size = sorted(
        shard_sizes(old_map.rebalanced(skewed_loads), skewed_loads)
    )
    assert largest_size == skewed_loads.sizes[7] and max(other_sizes) < 1.02 * min(
        other_sizes
    )


def test_store_persists_versions_and_rejects_overwrites(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    assert store.latest() is None
    first = store.update(random_loads(0), 4)
    second = store.update(random_loads(1), 5)
    assert (store.load(1), store.latest()) == (first, second)
    with pytest.raises(FileExistsError):
        store.save(first)


def test_writes_shards_and_finds_moved_records(spark, tmp_path):
    docs = documents(spark, ["x" * length for length in range(300)])
    loads = SlotLoads.measure(docs, record_size())
    old_map = SlotMap.balanced(loads, 3)
    write_shards(docs, old_map, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_multiset(docs.withColumn("shard", old_map.shard()))
    assert set(
        rows(
            find_moved_records(
                docs, old_map, old_map.rebalanced(loads, 4, tolerance=0.05)
            ).select("to_shard")
        )
    ) == {(3,)}


def test_assigns_shard_and_position_to_edge_case_rows(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (1, ""),
        (2**63 - 1, "long " * 10**6),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, input_rows), "shard", "position", "virtual_slot", "slot"
    )
    loads = SlotLoads.measure(docs, record_size())
    sharded_df = assign_shards(docs, SlotMap.balanced(loads, 3), loads)
    assert collect_multiset(sharded_df.select("doc_id", "text")) == Counter(input_rows)
    assert_contiguous_positions(rows(sharded_df.select("shard", "position")))


def test_empty_input_produces_uniform_slot_map(spark):
    docs = documents(spark, [])
    loads = SlotLoads.measure(docs, F.lit(1))
    slot_map = SlotMap.balanced(loads, 8)
    assert set(Counter(slot_map.shard_of_slot).values()) == {512} and not rows(
        assign_shards(docs, slot_map, loads)
    )
    with pytest.raises(ValueError):
        SlotMap.balanced(loads, 0)


def test_shards_stay_balanced_with_many_null_ids(spark, tmp_path):
    docs = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'text ' || id AS text"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    shards = (
        plans.shard_assignment(spark, str(tmp_path))
        .groupBy("shard")
        .agg(F.sum("size"), F.collect_list("slot"))
    )
    _, sizes, positions_per_shard = zip(*rows(shards))
    assert len(sizes) == plans.SHARDS and max(sizes) < 1.02 * min(sizes)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_per_shard
    )


def test_stored_map_preserves_fallback_key(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    for _ in range(2):
        assert store.update(SlotLoads([1, 1], [5, 5], "text"), 2).fallback_key == "text"
    with pytest.raises(ValueError, match="fallback key"):
        store.update(SlotLoads([1, 1], [5, 5]), 2)
