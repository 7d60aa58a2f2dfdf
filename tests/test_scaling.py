"""Tests for query plan properties that affect scalability on a cluster but are not visible in the results."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmill import runtime
from marketmill.operators import duplicates, finance, joins, ordering
from marketmill.plans.catalog import JOBS
from marketmill.sources.store import Store
from tests.comparison import assert_same_rows, executed_plan, rows_of


def max_partition_rows(df):
    """Return the row count of the largest partition."""
    partition_counts = runtime.checkpoint(df).groupBy(F.spark_partition_id()).count()
    return partition_counts.agg(F.max("count")).first()[0]


@pytest.fixture
def hot_rows(spark, configure):
    """Return a small skewed table with a third of its rows on key 0, and lower Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    ids = spark.range(30_000, numPartitions=8)
    return ids.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(hot_rows, how):
    totals = (
        hot_rows.where("key % 2 = 0").groupBy("key").agg(F.sum("id").alias("total"))
    )

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(F.max(F.xxhash64(*sorted(joined.columns))))

    result = aggregate_by_key(joins.lookup(hot_rows, totals, "key", how))
    assert_same_rows(result, aggregate_by_key(hot_rows.join(totals, "key", how)))
    assert "skew=true" in executed_plan(result)


def test_lookup_supports_mixed_integer_keys_and_optional_null_safe_join(table):
    df = table([(1,), (2,), (None,)], "key int")
    names = table(
        [(1, "one"), (2**40, "large"), (None, "none")], "key bigint, name string"
    )
    assert_same_rows(
        joins.lookup(df, names, "key"), [(1, "one"), (2, None), (None, None)]
    )
    assert_same_rows(
        joins.lookup(df, names, "key", match_nulls=["key"]),
        [(1, "one"), (2, None), (None, "none")],
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(30_000, True), (100, False)])
def test_aggregate_is_broadcast_only_within_row_limit(
    hot_rows, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    key_counts = runtime.checkpoint(hot_rows.groupBy("key").count())
    joined = joins.lookup(
        hot_rows, key_counts, "key", broadcast=joins.is_broadcastable(key_counts)
    )
    assert len(joined.collect()) == 30_000
    assert ("BroadcastHashJoin" in executed_plan(joined)) == broadcast


def test_group_aggregates_avoid_partition_skew_without_aqe(
    hot_rows, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    df = hot_rows.withColumn("key", F.nullif("key", F.lit(1)))
    result = joins.with_group_aggregates(
        df, df.groupBy("key").count(), ["key"], size="count"
    )
    assert_same_rows(
        result, df.withColumn("count", F.count("*").over(Window.partitionBy("key")))
    )
    assert max_partition_rows(result) < 10_000 / 3


def test_lag_splits_skewed_group_across_partitions(hot_rows):
    lagged = ordering.with_lag(hot_rows, "id", "before", ["id"], ["key"])
    assert max_partition_rows(lagged) < 10_000 / 3
    assert lagged.where("id - before = 3").count() == 9_999


def test_range_partitioned_window_shuffles_once_and_returns_sorted_rows(hot_rows):
    lagged = ordering.with_lag(hot_rows, "id", "before", ["id"], ["key"])
    running_sums = ordering.with_running_sums(
        hot_rows, {"so_far": "id"}, ["id"], ["key"]
    )
    for result in (lagged, running_sums):
        assert executed_plan(result).count("Exchange") == 1
        keys = [(row.key, row.id) for row in result.collect()]
        assert keys == sorted(keys)


@pytest.mark.parametrize(
    "operator",
    [
        duplicates.count_copies,
        duplicates.drop_exact_duplicates,
        lambda df: duplicates.keep_first_by_key(df, ["order_id"], ["text"]),
        lambda df: finance.flag_unusual_orders(df, df.where("order_id > 5")),
    ],
)
def test_unaffected_rows_are_not_shuffled(spark, configure, operator):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = spark.range(2000, numPartitions=4).selectExpr("id % 1990 AS order_id")
    df = ids.selectExpr(
        "order_id", "'delivered' AS order_status", "md5(string(order_id)) AS text"
    )
    order_partitions = operator(df).select("order_id", F.spark_partition_id()).collect()
    assert {
        order_id
        for order_id, partition_id in order_partitions
        if partition_id != order_id // 500
    } <= set(range(10))


def test_find_duplicate_keys_partitions_by_fingerprint(hot_rows):
    duplicate_keys = duplicates.find_duplicate_keys(hot_rows, ["key"])
    assert duplicate_keys.collect() == [(0, 10_000)]
    assert "hashpartitioning(_fingerprint" in executed_plan(duplicate_keys)


@pytest.mark.parametrize(("bits", "words"), [(40, 2**20), (40, 2), (6, 2**20)])
def test_deduplication_is_exact_despite_hash_collisions(
    table, monkeypatch, bits, words
):
    monkeypatch.setattr(duplicates, "FINGERPRINT_BITS", bits)
    monkeypatch.setattr(duplicates, "BITMAP_WORDS", words)
    edge_cases = [
        ("zero", 0.0),
        ("zero", -0.0),
        ("lone", -0.0),
        ("gap", None),
        ("gap", float("nan")),
        *[(None, None)] * 3,
    ]
    df = table(
        [*edge_cases, *((str(n % 150), 1.0) for n in range(200))],
        "`a.b` string, value double",
    )
    expected = duplicates.nan_to_null(df).groupBy("`a.b`", "value").count()
    assert sorted(map(str, duplicates.count_copies(df, "count").collect())) == sorted(
        map(str, expected.collect())
    )
    assert_same_rows(duplicates.drop_exact_duplicates(df), expected.drop("count"))


def test_duplicate_detection_respects_string_collation(table):
    df = table([("a",), ("A",), ("b",)], "text string").select(
        F.collate("text", "UTF8_LCASE").alias("text")
    )
    assert_same_rows(duplicates.count_copies(df).select("copies"), [(2,), (1,)])


def test_store_compresses_random_ids(spark, output):
    Store(spark, output).write(
        "ids", spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(part.stat().st_size for part in Path(output, "ids").glob("*.parquet"))
        < 20_000 * 32 * 0.7
    )


def test_few_rows_with_large_strings_are_not_broadcastable(spark):
    assert joins.is_broadcastable(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    )
    assert not joins.is_broadcastable(
        spark.range(10).selectExpr("repeat(string(id), 4000000) AS text")
    )
    assert not joins.is_broadcastable(
        spark.range(10).selectExpr("array(repeat(string(id), 4000000)) AS texts")
    )


def test_top_n_per_group_applies_limit_before_shuffle(hot_rows):
    top_n = ordering.top_n_per_group(hot_rows, ["key"], ["text"], 5)
    assert re.search("WindowGroupLimit .* Partial", executed_plan(top_n))


def test_monthly_revenue_uses_predicate_pushdown_and_column_pruning(
    spark, sample_source, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(JOBS["revenue_monthly"](spark, sample_source))
    assert "In(order_status, [approved,delivered,shipped])" in plan
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2)>" in plan


@pytest.mark.parametrize(
    "name", ["new_vs_returning", "repetitive_columns", "referential_integrity"]
)
def test_shared_subplan_reuses_shuffle_exchange(spark, sample_source, name):
    result = JOBS[name](spark, sample_source)
    result.collect()
    assert re.search(
        "ReusedExchange .* Exchange hashpartitioning", executed_plan(result)
    )


def test_scratch_dir_is_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or runtime.get_shared_dir(
        spark
    )
    assert shared_dir.removeprefix("file:") in runtime.create_scratch_dir(spark)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)
