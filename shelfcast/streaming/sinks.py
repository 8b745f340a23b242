"""Restartable streaming sinks that incrementally update Parquet tables.

Each stream has its own folder containing ``table`` and ``checkpoint``. A call processes all
available input and returns the table; the next call with that folder resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfcast.runtime import materialize, scratch_scope, create_small_df
from shelfcast.sources.files import Location
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.copies import append_new_rows

# Settings for streams with unbounded state. Micro-batches are few and large, so state stores are
# unloaded after each commit to avoid holding native memory once the stream has ended.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

BUCKETS_PER_DAY = 16


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a new session with ``spark``'s config and RocksDB state. ``spark`` is unchanged."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | ROCKSDB_STATE_CONF).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _run_to_completion(writer: DataStreamWriter, folder: Location) -> None:
    writer = writer.option("checkpointLocation", (folder / "checkpoint").path)
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_or_empty(folder: Location, schema: StructType) -> DataFrame:
    table = folder / "table"
    return (
        table.read_parquet(schema)
        if table.exists()
        else create_small_df(folder.spark, [], schema)
    )


def append_stream(
    stream_df: DataFrame, folder: Location, *partition_by: str
) -> DataFrame:
    """Append each row of a stream exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", (folder / "table").path
    )
    _run_to_completion(writer.partitionBy(*partition_by), folder)
    return _read_or_empty(folder, stream_df.schema)


def append_distinct(
    stream_df: DataFrame, folder: Location, keys: Sequence[str], day_expr: Column
) -> DataFrame:
    """Append the first row for each value of ``keys``, however late its duplicates arrive."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(batch_df, batch_id, keys, day_expr, folder / "table")

    _run_to_completion(stream_df.writeStream.foreachBatch(write_batch), folder)
    return _read_or_empty(folder, stream_df.schema)


def merge_stream(
    stream_df: DataFrame,
    folder: Location,
    schema: StructType,
    partition_expr: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    prepare: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> DataFrame:
    """Overwrite the partitions each micro-batch affects with ``merge(existing_df, updates_df)``.

    ``partition_expr`` computes the :class:`VersionedTable` partition ID for both updates and
    existing rows. The table records its last batch ID, so each micro-batch is applied exactly once.
    ``prepare`` takes a micro-batch and its ID and returns the updates to merge.
    """
    table = VersionedTable(folder / "table", schema, partition_expr)

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch must still be evaluated, because that commits the streaming state.
        updates_df = materialize(prepare(batch_df, batch_id))
        partition_ids = [
            pid for (pid,) in updates_df.select(partition_expr).distinct().collect()
        ]
        if partition_ids and batch_id != table.note:
            table.replace(
                partition_ids, merge(table.read(partition_ids), updates_df), batch_id
            )

    _run_to_completion(
        stream_df.writeStream.outputMode("update").foreachBatch(merge_batch), folder
    )
    return table.read()


def upsert_stream(
    stream_df: DataFrame, folder: Location, keys: Sequence[str], partition_expr: Column
) -> DataFrame:
    """Upsert the output of a streaming aggregation, keeping the latest row per key."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    return merge_stream(stream_df, folder, stream_df.schema, partition_expr, upsert)


def day_bucket_partition(time_col: str, *keys: str) -> Column:
    """Return a partition ID per day and hash bucket of ``keys``, to limit late-row rewrites."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_DAY))
    return BUCKETS_PER_DAY * F.unix_date(F.to_date(time_col)) + bucket
