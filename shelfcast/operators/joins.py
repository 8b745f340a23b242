"""Skew-tolerant joins to lookup tables whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import broadcast_threshold, estimated_bytes, largest_input_bytes

_SALT_COLUMN = "join_route"

# A table up to this size is worth broadcasting if the other side is larger by at least this ratio.
_COPIED_BYTES, _COPIED_RATIO = 8 * 2**20, 100

# Per-partition row limit for hash tables, which cannot spill. About 150 MB for narrow rows.
_HASHED_ROWS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table without concentrating a skewed key in a single task.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid shuffling ``df``.
    A larger one uses a shuffle join, where adaptive query execution (AQE) splits skewed
    partitions. AQE only does so if no upstream or downstream operator shares the join's
    partitioning, so a hash of the join keys is added as an extra key. Matches are unaffected.
    """
    if estimated_bytes(lookup_df) <= broadcast_threshold(lookup_df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, keys, how)


def bulk_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a much larger ``df`` to a stored lookup table with a few narrow rows per key.

    This variant of :func:`lookup_join` is for cases where shuffling ``df`` dominates the cost. A
    table of a few megabytes is broadcast if ``df`` is far larger, unless broadcasts are disabled.
    Otherwise a shuffle hash join avoids sorting and spilling ``df``, provided each build-side
    partition fits in memory.
    """
    spark = lookup_df.sparkSession
    lookup_bytes = estimated_bytes(lookup_df)
    threshold = broadcast_threshold(spark)
    if 0 < threshold < lookup_bytes:
        threshold = min(_COPIED_BYTES, largest_input_bytes(df) // _COPIED_RATIO)
    if lookup_bytes <= threshold:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if lookup_df.count() <= _HASHED_ROWS * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        lookup_df = lookup_df.hint("shuffle_hash")
    return _salted_join(df, lookup_df, keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salt = F.hash(
        F.lit(",".join(lookup_df.columns)), *(F.col(key).cast("string") for key in keys)
    )
    df, lookup_df = (side.withColumn(_SALT_COLUMN, salt) for side in (df, lookup_df))
    return df.join(lookup_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
