"""Deduplicate runs of lines by winnowing over line hashes (Schleimer et al., 2003).

A *window* is the shortest run starting or ending at a given line that is long enough to count as a
duplicate. Its fingerprint is its minimum line hash. Identical runs contain the same windows, so
they are guaranteed to share fingerprints. Only fingerprints are joined across the corpus. Repeated
fingerprints are expanded to the windows that selected them, and each window is matched only to its
first occurrence, so very frequent lines do not cause a pairwise join explosion. Later occurrences
are merged into maximal runs and removed from the text.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    to_struct_array,
    split_text_batches,
)
from shelfcast.llm.rows import (
    limit_arrow_batch_size,
    bind_once,
    merge_spans,
    row_key,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from shelfcast.llm.tokens import LINE_BREAKS, Tokens, tokenize
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize, staged

MIN_LINES = 3
MIN_BYTES = 50

_FINGERPRINT_SCHEMA = """row_key struct<unnamed boolean, doc_id long, text_hash long>,
    hashes array<long>, starts array<int>, n_bytes int,
    fingerprints array<long>, windows array<array<struct<first int, length int>>>"""


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_bytes`` bytes.

    The first occurrence, ordered by document id and then line position, is kept. Lines are matched
    exactly using 64-bit hashes. Empty lines neither count towards a run nor break it, and a removed
    line's trailing line breaks are also removed. Every row is returned with its updated ``text``
    and a ``removed`` column listing the ``[start, end)`` byte ranges deleted from the original.

    Null texts stay null, and fully duplicated texts become empty. Long texts are not truncated.
    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are
    treated as one document and get the same result. An existing ``removed`` column is overwritten,
    and other columns are preserved. Empty input returns an empty DataFrame.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    winnowed = docs.select(row_key(), text_bytes().alias("text")).mapInArrow(
        partial(_winnow, min_lines=min_lines, min_bytes=min_bytes), _FINGERPRINT_SCHEMA
    )
    with ExitStack() as stack:
        winnowed = stack.enter_context(staged(winnowed.dropDuplicates(["row_key"])))
        positions = winnowed.select(
            "row_key", F.posexplode("fingerprints").alias("at", "hash")
        )
        dup_hashes = (
            positions.groupBy("hash").count().filter("count > 1").select("hash")
        )
        seeds = lookup_join(
            positions, stack.enter_context(staged(dup_hashes)), ["hash"], "semi"
        )
        matches = stack.enter_context(staged(_extend_seeds(seeds, winnowed)))
        location = F.struct("row_key", "start")
        first_seen = matches.groupBy("fingerprint", "content").agg(
            F.min(location).alias("first"), F.count("*").alias("count")
        )
        first_seen = stack.enter_context(
            staged(first_seen.filter("count > 1").drop("count"))
        )
        occurrences = lookup_join(
            matches, first_seen, ["fingerprint", "content"], "inner"
        )
        dup_spans = materialize(
            merge_spans(occurrences.filter(location > F.col("first")))
        )
    docs_with_spans = lookup_join(wrap_rows(docs, row_key()), dup_spans, ["row_key"])
    text, spans = F.col("row.text"), F.col("spans")
    return unwrap_rows(
        docs_with_spans,
        text=F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans)),
        removed=F.coalesce(spans, F.array()),
    )


def _line_windows(
    lines: Tokens, min_lines: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start line and line count of every window."""
    idx = np.arange(len(lines.sizes))
    offsets = lengths_to_offsets(lines.sizes)
    forward_ends = np.minimum(
        idx + min_lines, np.searchsorted(offsets, offsets[:-1] + min_bytes)
    )
    backward_starts = (
        np.searchsorted(offsets, offsets[1:] - min_bytes, side="right") - 1
    )
    starts = np.concatenate([idx, np.maximum(idx + 1 - min_lines, backward_starts)])
    ends = np.concatenate([forward_ends, idx + 1])
    text_ids = np.tile(lines.owners, 2)
    is_valid = (starts >= lines.offsets[text_ids]) & (
        ends <= lines.offsets[text_ids + 1]
    )
    return np.divmod(
        np.unique((starts * (min_lines + 1) + ends - starts)[is_valid]), min_lines + 1
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], min_lines: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's line hashes, line offsets, fingerprints and windows per fingerprint."""
    for batch in split_text_batches(batches):
        lines = tokenize(batch["text"].to_pylist(), LINE_BREAKS, fold_case=False)
        hashes = lines.hashes.view(np.int64)
        start_lines, lengths = _line_windows(lines, min_lines, min_bytes)
        min_hash_idx = start_lines
        for step in range(1, lengths.max(initial=0)):
            idx = start_lines + np.minimum(step, lengths - 1)
            min_hash_idx = np.where(
                hashes[idx] <= hashes[min_hash_idx], idx, min_hash_idx
            )
        order = np.argsort(min_hash_idx, kind="stable")
        group_starts, counts = find_runs(min_hash_idx[order])
        fingerprint_idx = min_hash_idx[order[group_starts]]
        windows = to_struct_array(
            first=(start_lines - lines.offsets[lines.owners[start_lines]])[
                order
            ].astype(np.int32),
            length=lengths[order].astype(np.int32),
        )
        byte_starts = lines.starts - lines.text_starts[lines.owners]
        text_offsets = np.searchsorted(fingerprint_idx, lines.offsets)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "hashes": to_list_array(lines.offsets, hashes),
                "starts": to_list_array(lines.offsets, byte_starts.astype(np.int32)),
                "n_bytes": (np.diff(lines.text_starts) - 1).astype(np.int32),
                "fingerprints": to_list_array(text_offsets, hashes[fingerprint_idx]),
                "windows": to_list_array(
                    text_offsets, to_list_array(lengths_to_offsets(counts), windows)
                ),
            }
        )


def _extend_seeds(seeds: DataFrame, winnowed: DataFrame) -> DataFrame:
    """Expand each seed fingerprint to its windows, with their ``content`` hash and byte range."""
    start_line = F.col("first")
    length = F.col("length")
    return (
        winnowed.join(
            seeds.groupBy("row_key").agg(F.collect_list("at").alias("seeds")), "row_key"
        )
        .withColumn("at", F.explode("seeds"))
        .select("*", F.inline(F.get("windows", "at")))
        .select(
            "row_key",
            F.get("fingerprints", "at").alias("fingerprint"),
            F.xxhash64(F.slice("hashes", start_line + 1, length)).alias("content"),
            F.get("starts", start_line).alias("start"),
            F.coalesce(F.get("starts", start_line + length), "n_bytes").alias("end"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``text``."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "")

    return bind_once(text.cast("binary"), concat_gaps)
