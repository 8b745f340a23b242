"""Identify, wrap, sample and filter document rows while preserving the caller's columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import (
    broadcast_threshold,
    estimated_bytes,
    materialize,
    target_parallelism,
)

# Number of 64-bit cells in the bitmap prefilter used when a key set is too large to broadcast.
BITMAP_CELLS = 2**21
COPIES_PER_BATCH = 2**14
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, where they cannot spill. The setting is
    not restored, because a DataFrame may be evaluated long after its operator has returned.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a document key that tolerates null or reused ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return F.transform(F.array(value), func)[0]


def wrap_rows(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the caller's columns in the struct ``row`` to avoid collisions with working columns."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the caller's columns and add ``results``, replacing columns of the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which has ``row_key`` and ``kept`` for every input row.

    Only keys with at least one dropped row are joined. When one of several rows with the same id
    and text is kept, the row whose other columns sort first is chosen.
    """
    key_decisions = decisions.groupBy("row_key").agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    drop_keys = materialize(key_decisions.filter(~F.col("all_stay")).drop("all_stay"))
    wrapped = wrap_rows(docs, row_key())
    retained = _anti_join_row_keys(wrapped, drop_keys.select("row_key")).select("row")
    duplicate_keys = drop_keys.filter("one_stays").select("row_key")
    if not duplicate_keys.isEmpty():
        duplicates = lookup_join(
            wrapped, materialize(duplicate_keys), ["row_key"], "left_semi"
        )
        deduped = duplicates.groupBy("row_key").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        retained = retained.union(deduped.select("row"))
    return unwrap_rows(retained)


def _anti_join_row_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on ``row_key``. If ``keys`` cannot be broadcast, shuffle only possible matches."""
    if estimated_bytes(keys) <= broadcast_threshold(keys.sparkSession):
        return df.join(F.broadcast(keys), "row_key", "left_anti")
    cell = F.pmod(F.xxhash64("row_key"), F.lit(BITMAP_CELLS)).alias("cell")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("row_key"), F.lit(64))
    )
    bitmap = materialize(keys.groupBy(cell).agg(F.bit_or(bit).alias("bits")))
    with_bits = df.select("*", cell).join(F.broadcast(bitmap), "cell", "left")
    may_match = F.zeroifnull("bits").bitwiseAND(bit) != 0
    false_positives = lookup_join(
        with_bits.filter(may_match), keys, ["row_key"], "left_anti"
    )
    return with_bits.filter(~may_match).unionByName(false_positives)


def number_duplicates(
    df: DataFrame, keys: Sequence[str], per_batch: int = COPIES_PER_BATCH
) -> DataFrame:
    """Add ``copy``, a zero-based index over rows with the same ``keys``, which must be identical.

    Duplicates are aggregated to a count before the shuffle, then regenerated in batches spread
    across tasks. This avoids the skew that a window would have on a heavily duplicated row.
    """
    other_cols = (F.first(name).alias(name) for name in df.columns if name not in keys)
    deduped = df.groupBy(*keys).agg((F.count("*") - 1).alias("last_copy"), *other_cols)
    batch_end = F.least(F.col("copy") + per_batch - 1, "last_copy")
    return (
        deduped.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), "last_copy", F.lit(per_batch)))
        )
        .repartition(target_parallelism(df.sparkSession), *keys, "copy")
        .withColumn("copy", F.explode(F.sequence("copy", batch_end)))
        .drop("last_copy")
    )


def bounded_sample(
    df: DataFrame, identity: Column, limit: int, stratify_by: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows, in a deterministic order based only on their content.

    Each ``identity`` is counted once and sampled at most once, so duplicates can neither dominate
    nor shrink the sample. Every value of ``stratify_by`` gets an equal quota.
    """
    sample_hash = F.xxhash64(identity).alias("draw")
    n_distinct = F.approx_count_distinct("draw").alias("count")
    if stratify_by is None:
        size = df.select(sample_hash).agg(n_distinct).first()[0]
        keys = ["draw"]
        wrapped = wrap_rows(df, sample_hash, F.lit(size).alias("count"))
        quota = limit
    else:
        wrapped = wrap_rows(df, sample_hash, F.xxhash64(stratify_by).alias("stratum"))
        sizes = materialize(wrapped.groupBy("stratum").agg(n_distinct))
        keys = ["stratum", "draw"]
        wrapped = lookup_join(wrapped, sizes, ["stratum"])
        quota = limit / max(sizes.count(), 1)
    # Scale the uniform hash by the stratum size to estimate the row's rank without a sort.
    rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    sampled = wrapped.filter(rank <= quota).dropDuplicates(keys)
    return unwrap_rows(sampled.orderBy(rank, *keys).limit(limit))


def merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge the intervals ``[start, end)`` of each ``row_key`` into sorted, disjoint ``spans``."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    return (
        intervals.select("row_key", "start", "end")
        .distinct()
        .withColumn("opens", starts_span)
        .withColumn("span", F.sum("opens").over(window))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]
    )
