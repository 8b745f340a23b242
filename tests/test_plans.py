"""Check that physical plans use joins, shuffles and scans that scale to large inputs."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shelfcast.errors import PipelineError
from shelfcast.functions.calendar import PERIOD_COLUMNS
from shelfcast.operators import joins, subprime
from shelfcast.operators.joins import bulk_join, lookup_join
from shelfcast.operators.medians import exact_medians
from shelfcast.operators.series import SERIES_ID, explode_by_series, daily_means
from shelfcast.operators.subprime import join_holidays, join_stores, build_subprime
from shelfcast.queries import features, ingest, operations, scaling, series
from shelfcast.queries.features_sql import SUBPRIME_FEATURES
from shelfcast.runtime import materialize, settings, get_shared_folder
from shelfcast.sources.tables import RetailData, read_retail_data, read_table
from tests.support import assert_same_rows, row_multiset, make_df, run_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookup_is_broadcast_without_shuffle(spark, small_dir):
    plan = get_executed_plan(features.one_hot_fixed(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_large_lookups_use_skew_joins_even_when_chained_on_same_key(spark):
    small_partition_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2000).alias("key")
    )
    skewed_df = spark.range(90_000, numPartitions=12).select("id", skewed_key)
    lookup_df = spark.range(2000).select(F.col("id").cast("int").alias("key"))
    with settings(spark, NO_BROADCASTS | small_partition_conf):
        joined = lookup_join(
            skewed_df, lookup_df.withColumn("double", 2 * F.col("key")), ["key"]
        )
        joined = lookup_join(joined, lookup_df.groupBy("key").count(), ["key"])
        totals = joined.groupBy("key").agg(F.sum("count"), F.max("double"), F.max("id"))
        assert {row.key: row[1:] for row in totals.collect()}[0] == (30_030, 0, 89_997)
        assert get_executed_plan(totals).count("SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(spark, how):
    df = make_df(spark, "key bigint, a int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    lookup_df = make_df(spark, "key int, b int", [(1, 7), (1, 8), (3, 9), (None, 0)])
    expected = row_multiset(df.join(lookup_df, "key", how))
    assert row_multiset(lookup_join(df, lookup_df, ["key"], how)) == expected
    with settings(spark, NO_BROADCASTS):
        assert row_multiset(lookup_join(df, lookup_df, ["key"], how)) == expected


@pytest.mark.parametrize(
    "query",
    [
        ingest.dedup_sales_rows,
        scaling.prime_apply,
        series.store_series,
        operations.arrival_status,
    ],
)
def test_broadcast_joins_are_forced_only_on_calendar_keys(spark, awkward_dir, query):
    expected = query(spark, awkward_dir).toArrow()
    with settings(spark, NO_BROADCASTS):
        result_df = query(spark, awkward_dir)
        plan = get_executed_plan(result_df)
        assert_same_rows(result_df, expected)
    broadcast_keys = {
        key
        for key_list in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
        for key in re.findall(r"(\w+)#", key_list)
    }
    assert broadcast_keys <= {
        "date",
        "month_level",
        "day_of_month_level",
        "day_of_week_level",
    }
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def get_shuffle_keys(df: DataFrame) -> set[str]:
    key_lists = re.findall(
        r"(?:SortMergeJoin|ShuffledHashJoin) \[(.*?)\]", get_executed_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(key_lists))) - {"join_route"}


@pytest.fixture(scope="module")
def bookings(spark) -> DataFrame:
    """Materialized sales for 50 stores, several hundred times the size of the store dimension."""
    row_id = F.col("id")
    sales_df = spark.range(300_000).select(
        row_id,
        F.date_add(F.lit("2017-01-01"), (row_id % 601).cast("int")).alias("date"),
        (row_id % 50).alias("store_nbr"),
        F.lit("A").alias("family"),
        F.rand(1).alias("sales"),
        F.lit(1).alias("onpromotion"),
    )
    return materialize(sales_df)


@pytest.mark.parametrize(
    ("room", "method"), [(1, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_bulk_join_uses_hash_join_only_within_task_row_limit(
    spark, monkeypatch, room, method
):
    left_df = make_df(spark, "key bigint, a int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    right_df = make_df(spark, "key int, b int", [(1, 7), (1, 8), (3, 9), (None, 0)])
    monkeypatch.setattr(joins, "_HASHED_ROWS", room)
    with settings(spark, NO_BROADCASTS):
        joined = bulk_join(left_df, right_df, ["key"])
        assert method in get_executed_plan(joined) and row_multiset(
            joined
        ) == row_multiset(left_df.join(right_df, "key", "left"))


def test_join_transactions_uses_hash_join_without_sort(spark, bookings):
    transactions = materialize(
        bookings.groupBy("date", "store_nbr").agg(F.max("id").alias("transactions"))
    )
    with settings(spark, TINY_BROADCASTS):
        plan = get_executed_plan(subprime.join_transactions(bookings, transactions))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_daily_means_joins_rules_without_extra_shuffle(spark, bookings):
    rules = (
        explode_by_series(bookings)
        .groupBy(*SERIES_ID)
        .agg(F.min("date").alias("cutoff"))
    )
    with settings(spark, TINY_BROADCASTS):
        means = daily_means(bookings, materialize(rules.coalesce(1)), ["sales"])
        assert (
            get_executed_plan(means).count("hashpartitioning") == 1
            and means.count() == 51 * 600
        )


def test_join_stores_does_not_shuffle_sales(spark, bookings):
    stores = (
        spark.range(50, numPartitions=1)
        .toDF("store_nbr")
        .withColumn("type", F.lit("A"))
    )
    with settings(spark, TINY_BROADCASTS):
        assert not get_shuffle_keys(join_stores(bookings, materialize(stores)))


def test_weighted_sales_avoid_shuffle_with_few_duplicate_transaction_keys(
    spark, bookings
):
    transactions = bookings.filter("id = 0").select("date", "store_nbr")
    holidays = make_df(spark, "date date, description string", [])
    with settings(spark, TINY_BROADCASTS):
        weighted = subprime.build_weighted_sales(
            RetailData(bookings, None, transactions.union(transactions), holidays, None)
        )
        assert "store_nbr" not in get_shuffle_keys(weighted)
        assert weighted.agg(F.sum("weight")).first()[0] == 300_010


def test_family_series_scans_sales_once_after_computing_summary(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            get_executed_plan(series.family_series(spark, small_dir)).count(
                "daily_sales.parquet"
            )
            == 1
        )


def test_features_do_not_depend_on_partitioning_or_time_zone(spark, awkward_dir):
    data = read_retail_data(spark, awkward_dir)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result_df = build_subprime(replace(data, train=data.train.repartition(7)))
        assert_same_rows(result_df, run_sql(SUBPRIME_FEATURES, awkward_dir))


def test_exact_median_reuses_exchange_to_scan_input_once(spark, small_dir):
    median = exact_medians({"onpromotion": read_retail_data(spark, small_dir).train})
    median.collect()
    assert "ReusedExchange" in get_executed_plan(median)


def test_live_queries_push_down_date_filters_and_prune_columns(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(series.series_rmse(spark, small_dir))
    (scan,) = (line for line in plan.splitlines() if "daily_sales" in line)
    assert "GreaterThanOrEqual(date,2017-06-24)" in scan and "onpromotion" not in scan


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(PipelineError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
