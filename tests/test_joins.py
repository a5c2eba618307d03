"""Tests that lookup joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.support import to_multiset, get_physical_plan, count_shuffled_rows
from tillworks.operators.joins import (
    LOOKUP_JOIN_TYPES,
    SALT_COLUMN,
    HotKeys,
    lookup_join,
)
from tillworks.operators.narrowing import (
    MAX_RANGES,
    build_key_range_filter,
    apply_bloom_filter,
    sparse_lookup_join,
)
from tillworks.session import settings
from tillworks.sizing import fits_broadcast
from tillworks.sources.memory import table_from_list
from tillworks.storage.workspace import materialize

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
@pytest.mark.parametrize("keys", [["a"], ["a", "b"]])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, keys):
    df = spark.range(0, 200, 1, 5).selectExpr(
        "id",
        "int(CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END) AS a",
        "id % 3 AS b",
    )
    lookup_rows = [
        (1, 0, "x"),
        (1, 1, "y"),
        (2, 2, "z"),
        (None, 0, "null"),
        (2**40, 0, "unused"),
    ]
    lookup_df = (
        table_from_list(spark, lookup_rows).toDF("a", "b", "name").select(*keys, "name")
    )
    joined_df = lookup_join(df, lookup_df, keys, how)
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, keys, how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_distributed_evenly_across_partitions(spark, hot_key):
    df = spark.range(0, 120_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(120_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, SHUFFLE_JOIN_CONF):
        partition_sizes = dict(
            lookup_join(df, lookup_df, "key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(partition_sizes.values()) == 120_000
    assert max(partition_sizes.values()) < 1.1 * 120_000 / len(partition_sizes)


def test_duplicate_rows_share_salt_only_within_input_partition(spark):
    duplicates_df = spark.range(0, 80_000, 1, 8).selectExpr("7 AS key")
    salt_counts_df = (
        HotKeys.find(duplicates_df, ["key"])
        .spread(duplicates_df)
        .groupBy(SALT_COLUMN)
        .count()
    )
    assert [row["count"] for row in salt_counts_df.collect()] == [10_000] * 8


def test_salt_is_independent_of_row_order_within_partition(spark, as_if_large):
    df = spark.range(0, 400, 1, 4).withColumn("key", lit(7))
    hot_keys = HotKeys.find(df, ["key"])
    assert to_multiset(hot_keys.spread(df)) == to_multiset(
        hot_keys.spread(df.sortWithinPartitions(desc("id")))
    )


def test_salting_supports_map_columns(spark, as_if_large):
    df = spark.range(50).selectExpr("7L AS id", "map('n', id) AS tags")
    joined_df = lookup_join(df, spark.range(10), "id")
    assert SALT_COLUMN in get_physical_plan(joined_df) and joined_df.count() == 50


def test_uniformly_distributed_keys_are_not_salted(spark):
    df = spark.range(1_000_000).selectExpr("id % 100 AS key")
    assert HotKeys.find(df, ["key"]).join_keys == ["key"]


@pytest.mark.parametrize(
    "table_rows, join",
    [(100, "BroadcastHashJoin"), (400, "SortMerge"), (5000, "SortMerge")],
)
def test_lookup_uses_sort_merge_join_above_broadcast_threshold(spark, table_rows, join):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert join in get_physical_plan(
            lookup_join(spark.range(10_000), spark.range(table_rows), "id")
        )


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_skewed_input_compressed_below_broadcast_threshold_is_still_salted(spark, how):
    df = spark.range(0, 400_000, 1, 8).selectExpr("7L AS key", "id % 1000 AS item")
    df = materialize(df, "hot")
    lookup_df = spark.range(7 + (how == "left_anti"), 2_000_000)
    assert fits_broadcast(df) and not fits_broadcast(lookup_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df.toDF("key"), "key", how)
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert (
        sum(partition_sizes.values()) == 400_000
        and max(partition_sizes.values()) < 140_000
    )


@pytest.mark.parametrize("step", [100_000, 3])
def test_bloom_filter_prunes_history_for_small_and_large_batches(spark, step):
    history_df = spark.range(1_000_000)
    batch_df = spark.range(0, 1_000_000, step)
    with settings(spark, SHUFFLE_JOIN_CONF):
        filtered_df = apply_bloom_filter(history_df, batch_df, "id")
        assert filtered_df.filter(f"id % {step} = 0").count() == batch_df.count()
        assert filtered_df.count() < batch_df.count() + 1000


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_sparse_lookup_matches_plain_join_and_shuffles_only_matching_rows(
    spark, as_if_large, how
):
    df = spark.range(10_000).selectExpr("int(nullif(id, 5)) AS key", "-id AS value")
    lookup_df = spark.range(0, 20_000, 100).selectExpr("id AS key", "'found' AS name")
    joined_df = sparse_lookup_join(df, lookup_df, "key", how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert count_shuffled_rows(joined_df) < 1000


def test_key_range_filter_covers_all_ids_and_excludes_large_gaps(spark):
    ids = [
        -(2**63),
        -5,
        0,
        *range(1000, 1100),
        *(3**n for n in range(7, 39)),
        2**63 - 1,
    ]
    batch_df = table_from_list(spark, [None, *ids])
    range_filter = build_key_range_filter(batch_df, "value")
    assert to_multiset(batch_df.filter(range_filter)) == to_multiset(zip(ids))
    assert str(range_filter).count(">=") == MAX_RANGES
    assert spark.range(10**6, 10**6 + 9).toDF("value").filter(range_filter).isEmpty()
    assert batch_df.filter(build_key_range_filter(batch_df.limit(0), "value")).isEmpty()
