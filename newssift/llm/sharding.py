"""Shard records using a fixed number of virtual slots.

A record's id permanently determines its slot. A small, versioned map assigns each slot to a shard, so rebalancing
updates the map and moves only the records in reassigned slots. The map is computed from per-slot totals; all
record-level processing runs in the JVM.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newssift.functions.literals import literal_array
from newssift.llm.columns import text_or_empty, row_struct
from newssift.sources.paths import SharedPath

VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes of each virtual slot."""

    rows: Sequence[int]
    sizes: Sequence[int]
    fallback_key: str | None = None

    @classmethod
    def measure(
        cls,
        records: DataFrame,
        size: Column,
        num_slots: int = VIRTUAL_SLOTS,
        fallback_key: str | None = None,
    ) -> SlotLoads:
        """Aggregate row counts and sizes by slot, including duplicate rows.

        Rows with a null id are hashed on the ``fallback_key`` column. If it is not set, they all share one slot.
        """
        by_slot = records.select(
            _slot(num_slots, fallback_key).alias("slot"), size.alias("size")
        ).groupBy("slot")
        row_counts = [0] * num_slots
        slot_sizes = [0] * num_slots
        for slot, count, total_bytes in by_slot.agg(
            F.count("*"), F.sum("size")
        ).collect():
            row_counts[slot], slot_sizes[slot] = count, total_bytes or 0
        return cls(row_counts, slot_sizes, fallback_key)


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards."""

    version: int
    shards: int
    shard_of_slot: Sequence[int]
    fallback_key: str | None = None

    @classmethod
    def balanced(cls, loads: SlotLoads, num_shards: int) -> SlotMap:
        """Build the first version by greedily assigning slots, largest first, to the shard with the fewest bytes."""
        return cls(
            1,
            num_shards,
            _slot_to_shard(
                _assign_remaining_slots([[] for _ in range(num_shards)], loads.sizes)
            ),
            loads.fallback_key,
        )

    def rebalanced(
        self, loads: SlotLoads, num_shards: int | None = None, tolerance: float = 0.01
    ) -> SlotMap:
        """Return the next version, rebalanced for data growth or a new shard count.

        A slot moves only if its shard was removed, or if the move narrows the size gap between the largest and smallest
        shards while that gap exceeds ``tolerance`` times the mean shard size.
        """
        if len(loads.sizes) != len(self.shard_of_slot):
            raise ValueError(
                "the number of virtual slots can't change between versions"
            )
        if loads.fallback_key != self.fallback_key:
            raise ValueError("the fallback key can't change between versions")
        num_shards = self.shards if num_shards is None else num_shards
        shard_slots = [[] for _ in range(num_shards)]
        for slot, shard in enumerate(self.shard_of_slot):
            if shard < num_shards:
                shard_slots[shard].append(slot)
        shard_slots = _rebalance_shards(
            _assign_remaining_slots(shard_slots, loads.sizes),
            loads.sizes,
            tolerance * sum(loads.sizes) / num_shards,
        )
        return replace(
            self,
            version=self.version + 1,
            shards=num_shards,
            shard_of_slot=_slot_to_shard(shard_slots),
        )

    def slot(self) -> Column:
        """Return an expression for each record's virtual slot."""
        return _slot(len(self.shard_of_slot), self.fallback_key)

    def shard(self) -> Column:
        """Return an expression for each record's shard."""
        return literal_array(self.shard_of_slot, "int")[self.slot()]


class SlotMapStore:
    """Store slot maps in a directory, with one small JSON file per version. Versions are immutable."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self._folder = SharedPath.of(spark, store_dir)

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version, raising ``FileExistsError`` if it already exists."""
        path = self._path(slot_map.version)
        if path.exists():
            raise FileExistsError(
                f"{self._folder} has a version {slot_map.version} already"
            )
        path.create_text(json.dumps(asdict(slot_map)))

    def load(self, version: int) -> SlotMap:
        """Load the given version."""
        return SlotMap(**json.loads(self._path(version).read_text()))

    def latest(self) -> SlotMap | None:
        """Return the latest version, or ``None`` if the store is empty."""
        versions = [
            int(path.name.removesuffix(".json"))
            for path in self._folder.glob("[0-9]*.json")
        ]
        return self.load(max(versions)) if versions else None

    def update(self, loads: SlotLoads, num_shards: int) -> SlotMap:
        """Rebalance the latest version, or build the first if there is none, then save and return the result."""
        current = self.latest()
        slot_map = (
            current.rebalanced(loads, num_shards)
            if current
            else SlotMap.balanced(loads, num_shards)
        )
        self.save(slot_map)
        return slot_map

    def _path(self, version: int) -> SharedPath:
        return self._folder / f"{version:06}.json"


def assign_shards(records: DataFrame, slot_map: SlotMap, loads: SlotLoads) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` within the shard.

    ``loads`` must have been measured on these records. Shards are ordered by slot and id, so no task sorts more than a
    slot. Rows with equal or null ids are adjacent, in unspecified order. Existing columns with these three names are
    overwritten, and empty input produces an empty result.
    """
    shard_row_counts = [0] * slot_map.shards
    slot_offsets = []
    for shard, row_count in zip(slot_map.shard_of_slot, loads.rows, strict=True):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    assigned = records.withColumns(
        {"virtual_slot": slot_map.slot(), "shard": slot_map.shard()}
    )
    position_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    )
    return assigned.withColumn(
        "position",
        literal_array(slot_offsets, "bigint")[F.col("virtual_slot")] + position_in_slot,
    )


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return ``from_shard``, ``to_shard`` and the full ``row`` for records whose shard differs between two versions."""
    assignments = records.select(
        old_map.shard().alias("from_shard"),
        new_map.shard().alias("to_shard"),
        row_struct(),
    )
    return assignments.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(records: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write records to a new directory as Parquet, partitioned by ``shard``. Large shards are split across tasks."""
    records.withColumn("shard", slot_map.shard()).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(output_dir)


def _slot(num_slots: int, fallback_key: str | None) -> Column:
    key_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    if fallback_key:
        key_hash = F.when(F.isnull("doc_id"), F.xxhash64(fallback_key)).otherwise(
            key_hash
        )
    return F.pmod(key_hash, F.lit(num_slots)).cast("int")


def _assign_remaining_slots(
    shard_slots: list[list[int]], slot_sizes: Sequence[int]
) -> list[list[int]]:
    """Add each unassigned slot to the smallest shard and return the slots per shard. Ties go to the lower index."""
    if not 0 < len(shard_slots) <= len(slot_sizes):
        raise ValueError(
            f"the number of shards must be between 1 and {len(slot_sizes)}, the number of slots"
        )
    unassigned_slots = sorted(
        set(range(len(slot_sizes))).difference(*shard_slots),
        key=lambda slot: (-slot_sizes[slot], slot),
    )
    shard_heap = sorted(
        (sum(slot_sizes[slot] for slot in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    for slot in unassigned_slots:
        shard_size, shard = shard_heap[0]
        heapq.heapreplace(shard_heap, (shard_size + slot_sizes[slot], shard))
        # Assign empty slots round-robin; otherwise all their future records would go to the currently smallest shard.
        shard_slots[shard if slot_sizes[slot] else slot % len(shard_slots)].append(slot)
    return shard_slots


def _rebalance_shards(
    shard_slots: list[list[int]], slot_sizes: Sequence[int], max_gap: float
) -> list[list[int]]:
    """Repeatedly move a slot from the largest eligible shard to the smallest, and return the slots per shard."""
    shard_sizes = [sum(slot_sizes[slot] for slot in slots) for slots in shard_slots]
    donor_shards = set(range(len(shard_slots)))
    while donor_shards:
        from_shard, to_shard = max(
            donor_shards, key=shard_sizes.__getitem__
        ), shard_sizes.index(min(shard_sizes))
        gap = shard_sizes[from_shard] - shard_sizes[to_shard]
        if gap <= max_gap:
            break
        candidate_slots = [
            slot for slot in shard_slots[from_shard] if 0 < slot_sizes[slot] < gap
        ]
        if not candidate_slots:
            donor_shards.remove(from_shard)
            continue
        best_slot = min(
            candidate_slots, key=lambda slot: abs(gap - 2 * slot_sizes[slot])
        )
        shard_slots[from_shard].remove(best_slot)
        shard_slots[to_shard].append(best_slot)
        shard_sizes[from_shard] -= slot_sizes[best_slot]
        shard_sizes[to_shard] += slot_sizes[best_slot]
    return shard_slots


def _slot_to_shard(shard_slots: list[list[int]]) -> list[int]:
    return [
        shard
        for _, shard in sorted(
            (slot, shard) for shard, slots in enumerate(shard_slots) for slot in slots
        )
    ]
