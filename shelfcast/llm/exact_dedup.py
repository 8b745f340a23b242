"""Exact deduplication by a tree merge of sorted digest runs, using built-in Spark functions.

Each partition starts as one sorted run. In each shuffle, groups of ``fan_in`` partitions exchange
runs along a k-nomial tree, and each partition merges one slice of its group's digests. This keeps
full parallelism at every level, and no partition holds the whole result. Each merge keeps one entry
per text, so even a heavily duplicated text sends at most ``fan_in`` entries to the next merge.

To guard against digest collisions, the length and a second, independent hash must also match.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import filter_by_decisions, row_key
from shelfcast.llm.tokens import WHITESPACE
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize, target_parallelism

FAN_IN = 8
_DEDUP_KEY = ("digest", "n_bytes", "witness")


def mark_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group texts that are equal ignoring ASCII whitespace, and mark one row per group to keep.

    The row with the most code points is kept, with ties broken by smallest id. The result has one
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (SHA-256 of
    the text without whitespace) and ``row_key``.

    Null and blank texts are treated as empty, and long texts are not truncated. Null ids sort last.
    Exactly one of a set of identical rows is kept. Only ``doc_id`` and ``text`` are read, and empty
    input returns an empty result. ``fan_in`` shapes the merge tree and does not affect the result.
    """
    text = F.coalesce("text", F.lit(""))
    normalized = docs.select(
        row_key(),
        _remove_whitespace(text).alias("bare"),
        (-F.length(text)).alias("brevity"),
    )
    # Materialize so that the generated ids are the same in the merge and in the subsequent join.
    entries = materialize(
        normalized.select(
            F.unhex(F.sha2("bare", 256)).alias("digest"),
            F.octet_length("bare").alias("n_bytes"),
            F.xxhash64("bare").alias("witness"),
            F.struct(
                "brevity", "row_key", F.monotonically_increasing_id().alias("serial")
            ).alias("rank"),
        )
    )
    duplicate_groups = materialize(
        tree_reduce_duplicates(entries, fan_in).filter("group_size > 1")
    )
    best_rank = F.coalesce("best", "rank")
    return lookup_join(entries, duplicate_groups, _DEDUP_KEY).select(
        "rank.row_key.doc_id",
        best_rank["row_key"]["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (best_rank["serial"] == F.col("rank.serial")).alias("kept"),
        "digest",
        "rank.row_key",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, preserving all columns."""
    return filter_by_decisions(docs, mark_exact_duplicates(docs, fan_in))


def tree_reduce_duplicates(entries: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Reduce each text's entries to their minimum ``rank`` (``best``) and their ``group_size``."""
    radices = _stage_fan_ins(target_parallelism(entries.sparkSession), fan_in)
    n_partitions = math.prod(radices)

    def shuffle_and_merge(runs: DataFrame, partition_id: Column) -> DataFrame:
        return (
            runs.withColumn("holder", partition_id.cast("int"))
            .repartitionById(n_partitions, "holder")
            .sortWithinPartitions("holder", *_DEDUP_KEY)
            .groupBy("holder", *_DEDUP_KEY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )

    rows = entries.select(
        *_DEDUP_KEY, F.col("rank").alias("best"), F.lit(1).alias("group_size")
    )
    runs = shuffle_and_merge(rows, F.pmod(F.xxhash64("best"), F.lit(n_partitions)))
    # Each shuffle aligns one more mixed-radix digit of the partition id with the digest's target.
    target_id = F.crc32("digest") % n_partitions
    partition_id = F.col("holder")
    stride = 1
    for radix in radices:
        stride *= radix
        runs = shuffle_and_merge(
            runs, partition_id - partition_id % stride + target_id % stride
        )
    return runs.drop("holder")


def _stage_fan_ins(n_partitions: int, fan_in: int) -> list[int]:
    """Return the fan-in of each shuffle stage. Their product is at least ``n_partitions``."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    radices = []
    while n_partitions > 1:
        radices.append(min(fan_in, n_partitions))
        n_partitions = -(-n_partitions // fan_in)
    return radices


def _remove_whitespace(text: Column) -> Column:
    # Literal replacement works directly on UTF-8 bytes, whereas a regex would decode every text.
    for character in WHITESPACE.decode():
        text = F.replace(text, F.lit(character))
    return text
