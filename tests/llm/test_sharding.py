"""Tests for shard balance, contiguous numbering and data movement during rebalancing."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import length

from tests.llm.support import read_sample_rows, table, write_corpus
from tests.support import to_multiset, sample_archive
from tillworks.llm.jobs import shard_manifest, write_shards
from tillworks.llm.sharding import SlotMap, assign_shards


def validate_and_measure_shards(rows):
    """Assert that each shard's slots are contiguous from 0 and return the shard sizes in bytes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def expected_record_metadata(documents):
    encoded_docs = ((doc_id, (text or "").encode()) for doc_id, text, *_ in documents)
    return to_multiset(
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded_docs
    )


def test_slot_map_rebalances_incrementally_when_shard_count_changes(spark, tmp_path):
    archive = sample_archive("sf0.01")
    map_dir = str(tmp_path / "map")
    manifests = []
    for version, num_shards in [(0, 24), (0, 24), (1, 25), (2, 20)]:
        rows = shard_manifest(spark, archive, num_shards, map_dir).collect()
        sizes = validate_and_measure_shards(rows)
        assert to_multiset(row[:3] for row in rows) == expected_record_metadata(
            read_sample_rows("sf0.01")
        )
        assert set(sizes) == set(range(num_shards)) and max(
            sizes.values()
        ) < 1.01 * min(sizes.values())
        assert {row.map_version for row in rows} == {version}
        manifests.append({row.doc_id: row for row in rows})
    initial, rerun, scaled_up, _ = manifests
    assert rerun == initial
    moved_bytes = sum(
        row.size
        for doc_id, row in scaled_up.items()
        if row.shard != initial[doc_id].shard
    )
    assert moved_bytes < 0.1 * sum(row.size for row in initial.values())
    initial_map = SlotMap(spark, map_dir).read(version=0)
    assert all(initial_map[row.virtual_slot] == row.shard for row in initial.values())


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, "é"),
        (3, "x"),
        (3, "y"),
        (4, "long" * 500_000),
    ]
    archive = write_corpus(tmp_path, documents=rows)
    manifest = shard_manifest(spark, archive, 3).collect()
    assert to_multiset(row[:3] for row in manifest) == expected_record_metadata(rows)
    assert max(validate_and_measure_shards(manifest).values()) == 2_000_008
    written_df = write_shards(spark, archive, str(tmp_path / "shards"), 3)
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(rows)
    expected_positions = to_multiset(
        (row.doc_id, row.shard, row.slot) for row in manifest
    )
    assert (
        to_multiset(written_df.select("doc_id", "shard", "position"))
        == expected_positions
    )


def test_assign_shards_replaces_conflicting_columns_and_treats_null_sizes_as_zero(
    spark,
):
    records_df = table(spark, [(n, None) for n in range(9)])
    slot_map = SlotMap(spark, slots=8)
    sharded_df = assign_shards(records_df, ["doc_id"], length("text"), 1, slot_map)
    assert to_multiset(sharded_df.select("shard", "position", "key")) == to_multiset(
        (0, n, "extra") for n in range(9)
    )


def test_rebalance_rejects_changed_slot_count_and_more_shards_than_slots(
    spark, tmp_path
):
    SlotMap(spark, str(tmp_path), slots=4).rebalance([1, 1, 1, 1], 2)
    with pytest.raises(ValueError, match="maps 4 slots"):
        SlotMap(spark, str(tmp_path), slots=8).rebalance([1] * 8, 2)
    with pytest.raises(ValueError, match="from 1 to 4"):
        SlotMap(spark, str(tmp_path), slots=4).rebalance([1, 1, 1, 1], 5)
