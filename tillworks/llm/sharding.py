"""Sharding based on a fixed number of virtual slots.

Each record is permanently assigned to a virtual slot by its hash, and a small persisted map assigns
slots to shards. Rebalancing or changing the shard count reassigns whole slots and writes a new
version of the map; records in all other slots keep their shard.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tillworks.schemas import SMALL_INTEGER, build_schema
from tillworks.storage.versioned import VersionedTable
from tillworks.storage.workspace import new_work_path

NUM_SLOTS = 4096
# Skip rebalancing when shard sizes differ by less than this fraction of the mean shard size.
BALANCE_TOLERANCE = 0.002
SLOT_MAP_SCHEMA = build_schema(virtual_slot=SMALL_INTEGER, shard=SMALL_INTEGER)

# (size in bytes, slot id)
Slot = tuple[int, int]


class SlotMap:
    """A persisted, versioned mapping from virtual slots to shards."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, slots: int = NUM_SLOTS
    ):
        self.slots = slots
        self._table = VersionedTable(
            spark,
            folder or new_work_path(spark, "slot-map"),
            SLOT_MAP_SCHEMA,
            key=("virtual_slot",),
        )

    @property
    def version(self) -> int:
        """The latest version, or -1 if the map has not been written yet."""
        return self._table.last_version()

    def read(self, version: int | None = None) -> list[int]:
        """Return each slot's shard as of the given version (the latest by default)."""
        rows = sorted(
            self._table.read(None if version is None else version + 1).collect()
        )
        if len(rows) != self.slots:
            raise ValueError(
                f"{self._table.path} maps {len(rows)} slots, not {self.slots}"
            )
        return [row.shard for row in rows]

    def rebalance(self, slot_bytes: Sequence[int], num_shards: int) -> list[int]:
        """Rebalance slots across `num_shards` shards, persist the changes and return the full map."""
        if not 1 <= num_shards <= self.slots:
            raise ValueError(f"the number of shards must be from 1 to {self.slots}")
        old_assignments = self.read() if self.version >= 0 else [None] * self.slots
        new_assignments = _rebalance_slots(old_assignments, slot_bytes, num_shards)
        moved_slots = [
            {"virtual_slot": slot, "shard": shard}
            for slot, shard in enumerate(new_assignments)
            if shard != old_assignments[slot]
        ]
        if moved_slots:
            updates = inline(
                _array_literal(moved_slots, SLOT_MAP_SCHEMA.simpleString())
            )
            self._table.add(
                self._table.spark.range(0, 1, 1, 1).select(updates), self.version + 1
            )
        return new_assignments


def assign_shards(
    records: DataFrame,
    key_cols: Sequence[str],
    size_col: Column,
    num_shards: int,
    slot_map: SlotMap,
) -> DataFrame:
    """Assign records to shards balanced by the sum of `size_col`, and update the slot map.

    Adds `virtual_slot`, hashed from `key_cols`; `shard`; `position`, a contiguous zero-based index
    within the shard; and `map_version`. Existing columns with these names are overwritten. Null
    keys are hashed like any other value, and null sizes count as 0. Records with the same key get
    the same slot and adjacent positions, so choose a key that uniquely identifies records.

    Only per-slot totals are collected to the driver, and each task sorts only its own slots.
    """
    slot_col = pmod(xxhash64(*key_cols), lit(slot_map.slots)).cast("int")
    slot_bytes = [0] * slot_map.slots
    slot_rows = [0] * slot_map.slots
    for slot, total, count in (
        records.groupBy(slot_col).agg(F.sum(size_col), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = total or 0, count
    assignments = slot_map.rebalance(slot_bytes, num_shards)

    slot_offsets, shard_rows = [], [0] * num_shards
    for shard, count in zip(assignments, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += count
    index_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy(*key_cols)) - 1
    )
    return records.withColumn("virtual_slot", slot_col).withColumns(
        {
            "shard": get(_array_literal(assignments, "int"), "virtual_slot"),
            "position": get(_array_literal(slot_offsets, "bigint"), "virtual_slot")
            + index_in_slot,
            "map_version": lit(slot_map.version),
        }
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build a single array literal from a long list; `lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _rebalance_slots(
    assignments: Sequence[int | None], slot_bytes: Sequence[int], num_shards: int
) -> list[int]:
    """Return a balanced slot-to-shard map with few changes from `assignments`."""
    shard_slots = [[] for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(slot: int, shard: int) -> None:
        insort(shard_slots[shard], (slot_bytes[slot], slot))
        loads[shard] += slot_bytes[slot]

    unassigned = []
    for slot, shard in enumerate(assignments):
        if shard is None or shard >= num_shards:
            unassigned.append(slot)
        else:
            assign_slot(slot, shard)
    for slot in sorted(unassigned, key=lambda slot: -slot_bytes[slot]):
        assign_slot(
            slot, loads.index(min(loads)) if slot_bytes[slot] else slot % num_shards
        )
    while moves := _find_best_moves(shard_slots, loads):
        for (moved_bytes, slot), source, target in moves:
            shard_slots[source].remove((moved_bytes, slot))
            loads[source] -= moved_bytes
            assign_slot(slot, target)
    slot_shard_pairs = sorted(
        (slot, shard) for shard in range(num_shards) for _, slot in shard_slots[shard]
    )
    return [shard for _, shard in slot_shard_pairs]


def _find_best_moves(
    shard_slots: Sequence[list[Slot]], loads: list[int]
) -> list[tuple[Slot, int, int]]:
    """Return (slot, source, target) moves that shift load to the least loaded shard.

    The most loaded shard with a valid move transfers a slot or, failing that, swaps one for a
    smaller slot. Each step reduces the sum of squared loads, which guarantees termination.
    """
    target = loads.index(min(loads))
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        gap = loads[source] - loads[target]
        if gap <= BALANCE_TOLERANCE * sum(loads) / len(loads):
            break
        if source_slot := _find_closest_slot(shard_slots[source], gap / 2, gap / 2):
            return [(source_slot, source, target)]
        for target_slot in shard_slots[target]:
            if source_slot := _find_closest_slot(
                shard_slots[source], target_slot[0] + gap / 2, gap / 2
            ):
                return [(source_slot, source, target), (target_slot, target, source)]
    return []


def _find_closest_slot(
    slots: list[Slot], target_bytes: float, tolerance: float
) -> Slot | None:
    index = bisect_left(slots, (target_bytes,))
    by_distance = {
        abs(slot[0] - target_bytes): slot
        for slot in slots[max(index - 1, 0) : index + 1]
    }
    return by_distance[min(by_distance)] if min(by_distance) < tolerance else None
