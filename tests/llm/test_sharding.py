import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.sharding import assign_shards, write_shards
from shelfcast.runtime import settings
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
)


def test_shards_are_contiguous_and_balanced_with_consecutive_slots(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randint(0, 100)) for i in range(600)]
    rows += [(None, None), (1, ""), *[(5, "the same row")] * 300]
    docs = make_documents_df(spark, rows).sortWithinPartitions("doc_id", "text")
    sharded_df = assign_shards(docs, 7)
    sharded_rows = sharded_df.orderBy("shard", "slot").collect()
    assert [row[:2] for row in sharded_rows] == [row[:2] for row in docs.collect()]
    assert_extra_columns_preserved(sharded_rows, replaced=("shard", "slot"))
    assert "Python" not in get_executed_plan(sharded_df)

    def count_bytes(doc_rows):
        return sum(len((row.text or "").encode()) + 8 for row in doc_rows)

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "out"))
    for shard, rows_in_shard in groupby(sharded_rows, key=lambda row: row.shard):
        rows_in_shard = list(rows_in_shard)
        assert [row.slot for row in rows_in_shard] == list(range(len(rows_in_shard)))
        assert abs(count_bytes(rows_in_shard) - count_bytes(sharded_rows) / 7) <= 208
        [file] = (tmp_path / "out" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [
            row.doc_id for row in rows_in_shard
        ]


def test_oversized_text_is_assigned_to_shard_containing_its_midpoint(spark):
    docs = make_documents_df(spark, [(0, "a"), (1, "x" * 2_000_000), (2, "b")]).orderBy(
        "doc_id"
    )
    sharded_df = assign_shards(docs, 5).orderBy("doc_id").select("shard", "slot")
    assert [tuple(row) for row in sharded_df.collect()] == [(0, 0), (2, 0), (4, 0)]


def test_petabyte_sizes_do_not_overflow_and_null_sizes_count_as_zero(spark):
    size = F.when(F.col("id") < 4, 10**15)
    sharded_rows = assign_shards(spark.range(5), 10**6, size).orderBy("id").collect()
    assert [row.shard for row in sharded_rows] == [
        125_000,
        375_000,
        625_000,
        875_000,
        999_999,
    ]


@pytest.mark.parametrize(
    ("n_partitions", "n_shards"), [(40, 3), (3, 40), (1, 1), (12, 12)]
)
def test_shard_assignments_match_global_cumulative_sum_without_shuffle(
    spark, n_partitions, n_shards
):
    size = F.when(F.col("id").between(100, 160), 0).otherwise(
        F.pmod(F.hash("id"), F.lit(50))
    )
    df = spark.range(0, 480, 1, n_partitions).withColumn("size", size)
    sizes = [row.size for row in df.collect()]
    expected, shard_counts = [], Counter()
    for row_size, end_offset in zip(sizes, accumulate(sizes)):
        shard = min(
            (2 * end_offset - row_size) * n_shards // (2 * sum(sizes)), n_shards - 1
        )
        expected.append((shard, shard_counts[shard]))
        shard_counts[shard] += 1

    sharded_df = assign_shards(df, n_shards, F.col("size"))
    assert [(row.shard, row.slot) for row in sorted(sharded_df.collect())] == expected
    assert "Exchange hashpartitioning" not in get_executed_plan(sharded_df)


def test_multiple_tasks_write_large_shard_in_slot_order(spark, tmp_path):
    sharded_df = spark.range(1000).select(
        F.lit(0).alias("shard"), (999 - F.col("id")).alias("slot")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, str(tmp_path / "out"), slots_per_range=100)
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots_per_file = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert max(map(len, slots_per_file)) <= 300
    assert sum(slots_per_file, []) == list(range(1000))
