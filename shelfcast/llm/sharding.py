"""Assign contiguous, evenly sized shards using global prefix sums and built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.rows import unwrap_rows, wrap_rows
from shelfcast.runtime import materialize

RECORD_HEADER_BYTES = 8
SLOTS_PER_RANGE = 2**16


def record_bytes() -> Column:
    """Return the UTF-8 size of ``text`` plus a length header. Null text counts only the header."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_HEADER_BYTES
    )


def assign_shards(
    df: DataFrame, n_shards: int, size: Column | None = None
) -> DataFrame:
    """Split ``df`` into ``n_shards`` contiguous shards of near-equal size, preserving row order.

    Adds ``shard`` and ``slot``, the zero-based row index within the shard. Sort first to shard by
    key range; randomly ordered input keeps its order. A row's offset is the total size of the
    preceding partitions plus a running sum within its own, so key skew cannot overload a task.
    Only partitions containing a shard boundary need that sum, and row payloads are never shuffled.

    A row is assigned to the shard containing its middle byte. Every shard is therefore within one
    row of the target size, and a row larger than the target can leave shards empty. ``size``
    defaults to :func:`record_bytes`; a null or negative size is treated as 0. Duplicate rows each
    get their own slot. Other columns pass through, nulls included, except that ``shard`` and
    ``slot`` are replaced. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = record_bytes() if size is None else F.greatest(size.cast("long"), F.lit(0))
    # Materialize so the totals and running sums see the same partitions, even after a retry.
    numbered = materialize(
        wrap_rows(
            df,
            size.alias("size"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    # Each range starts a partition or a shard, so there are at most partitions + shards ranges.
    ranges = materialize(_shard_ranges(numbered.drop("row"), n_shards))
    assigned = numbered.join(F.broadcast(ranges), "part").filter(
        "serial BETWEEN first AND last"
    )
    slot = F.col("first_slot") + F.col("serial") - F.col("first")
    return unwrap_rows(assigned, shard=F.col("shard"), slot=slot)


def write_shards(
    sharded: DataFrame, path: str, slots_per_range: int = SLOTS_PER_RANGE
) -> None:
    """Write Parquet partitioned by shard to the new folder ``path``; file names sort in slot order.

    Large shards are split across tasks, but only at multiples of ``slots_per_range``, so a shard
    with fewer rows than that is written as a single file.
    """
    ranges = sharded.repartitionByRange(
        "shard", F.floor(F.col("slot") / slots_per_range)
    )
    ranges.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shard_ranges(numbered: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``first`` and ``last`` serial and the ``first_slot`` per partition and shard."""

    def shard_at(twice_offset: Column) -> Column:
        scaled = twice_offset.cast("decimal(20, 0)") * n_shards
        shard = F.call_function("div", scaled, 2 * F.greatest("total", F.lit(1)))
        return F.least(shard, F.lit(n_shards - 1)).cast("int").alias("shard")

    partitions = materialize(_partition_offsets(numbered))
    twice_start = 2 * F.col("bytes_before")
    has_boundary = shard_at(twice_start) != shard_at(twice_start + 2 * F.col("bytes"))
    whole_ranges = partitions.filter(~has_boundary).select(
        "part", shard_at(twice_start), "first", "last"
    )

    end = F.sum("size").over(Window.partitionBy("part").orderBy("serial"))
    split_ranges = (
        numbered.join(F.broadcast(partitions.filter(has_boundary)), "part")
        .select("part", shard_at(twice_start + 2 * end - F.col("size")), "serial")
        .groupBy("part", "shard")
        .agg(*_serial_range())
    )
    count = F.col("last") - F.col("first") + 1
    running_count = F.sum(count).over(Window.partitionBy("shard").orderBy("part"))
    return whole_ranges.unionByName(split_ranges).withColumn(
        "first_slot", running_count - count
    )


def _partition_offsets(numbered: DataFrame) -> DataFrame:
    totals = numbered.groupBy("part").agg(
        F.sum("size").alias("bytes"), *_serial_range()
    )
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "*",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(full_window).alias("total"),
    )


def _serial_range() -> tuple[Column, Column]:
    """Return aggregates for the minimum and maximum ``serial``.

    Serials are consecutive within a partition, so these bounds also give the row count.
    """
    return F.min("serial").alias("first"), F.max("serial").alias("last")
