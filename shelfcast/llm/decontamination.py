"""Find benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document
that contains the window contains all of its shingles, so only the rarest is needed as the prefix
and join key. Length and position filters then drop candidates where the window cannot fit, and
the remaining candidates are verified word for word.

To keep clean text out of the join, the scan checks shingles against a Bloom filter: a fixed-size
bitmap with one bit set for each benchmark shingle. It has no false negatives. The false positive
rate grows with the size of the benchmark, and the join removes those false positives.
"""

import string
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_struct_array,
    split_text_batches,
)
from shelfcast.llm.rows import (
    limit_arrow_batch_size,
    filter_by_decisions,
    merge_spans,
    row_key,
    total_span_length,
    text_bytes,
)
from shelfcast.llm.tokens import (
    ALPHANUMERIC_WORD,
    ASCII_NON_ALPHANUMERIC,
    Tokens,
    tokenize,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize, staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOOM_FILTER_BYTES = 8 * 2**20

_SCAN_SCHEMA = """row_key struct<unnamed boolean, doc_id long, text_hash long>, n_words long,
    stretches array<struct<first long, words array<binary>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    sieve_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in a document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` is a single window. The result has one row per input row: ``doc_id``,
    ``n_words``, ``n_hit`` (the number of matched words), ``spans`` (their zero-based word ranges
    ``[start, end)``), the sorted ``item_ids`` that match, and ``row_key``.

    Null texts have no words, and items without words match nothing. Long texts are not truncated.
    Rows with a null or duplicate id are each evaluated on their own text. A duplicate item id is
    listed once; an item with a null id still matches but is not listed. Only ids and texts are
    read. An empty benchmark matches nothing, and empty ``docs`` returns an empty result.
    ``sieve_bytes`` sizes the Bloom filter, the only broadcast, and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    with ExitStack() as stack:
        windows = stack.enter_context(staged(_benchmark_windows(benchmark, window)))
        lengths = sorted(
            row[0] for row in windows.select(F.size("phrase")).distinct().collect()
        )
        # Map each shingle width to the length, in words, of the shortest window that uses it.
        min_window_lengths = {
            min(length, SHINGLE_WORDS): length for length in reversed(lengths)
        }
        bloom_filter = _build_bloom_filter(
            windows, list(min_window_lengths), sieve_bytes
        )
        stack.callback(bloom_filter.destroy)
        texts = docs.select(row_key(), text_bytes().alias("text"))
        scanned = texts.mapInArrow(
            partial(_scan, sieve=bloom_filter, shortest=min_window_lengths),
            _SCAN_SCHEMA,
        )
        scanned = stack.enter_context(staged(scanned))

        shingles = _document_shingles(scanned, list(min_window_lengths), window)
        prefixes = stack.enter_context(
            staged(_select_rarest_shingles(windows, shingles))
        )
        matches = stack.enter_context(staged(_verify_matches(shingles, prefixes)))
        phrases = matches.select("row_key", "phrase").distinct()
        items = lookup_join(phrases, windows, ["phrase"], "inner").groupBy("row_key")
        items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        doc_matches = stack.enter_context(
            staged(merge_spans(matches).join(items, "row_key"))
        )
        spans = F.coalesce("spans", F.array())
        return materialize(
            lookup_join(scanned, doc_matches, ["row_key"]).select(
                "row_key.doc_id",
                "n_words",
                total_span_length(spans).alias("n_hit"),
                spans.alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                "row_key",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows where :func:`find_contamination` finds no match, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window)
    return filter_by_decisions(
        docs, contamination.withColumn("kept", F.col("n_hit") == 0)
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC_WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrase = F.slice("words", F.col("first"), window).alias("phrase")
    return (
        items.withColumn("first", F.explode(starts))
        .select("item_id", phrase)
        .distinct()
    )


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's 64-bit cell index in the Bloom filter and its bit mask in that cell."""
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), 1 << (hashes & 63).view(
        np.int64
    )


def _build_bloom_filter(
    windows: DataFrame, widths: list[int], n_bytes: int
) -> Broadcast:
    n_cells = max(n_bytes // 8, 1)

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = tokenize(batch["text"].to_pylist(), ASCII_NON_ALPHANUMERIC)
            shingle_widths = np.minimum(words.counts, SHINGLE_WORDS)
            for width in widths:
                starts, hashes = words.ngrams(width)
                cell, bit = _bloom_positions(
                    hashes[shingle_widths[words.owners[starts]] == width], n_cells
                )
                yield pa.record_batch({"cell": cell, "bit": bit})

    texts = windows.select(F.array_join("phrase", " ").cast("binary").alias("text"))
    cells = texts.mapInArrow(compute_bit_positions, "cell long, bit long").groupBy(
        "cell"
    )
    nonzero_cells = cells.agg(F.bit_or("bit").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bloom_filter)


def _candidate_word_mask(
    words: Tokens, sieve: np.ndarray, shortest: dict[int, int]
) -> np.ndarray:
    """Mark the words covered by runs of Bloom filter hits long enough to contain a window."""
    is_candidate = np.zeros(len(words.hashes), bool)
    for width, min_words in shortest.items():
        starts, hashes = words.ngrams(width)
        cell, bit = _bloom_positions(hashes, len(sieve))
        hit_starts = starts[(sieve[cell] & bit) != 0]
        run_starts, run_lengths = find_runs(hit_starts - np.arange(len(hit_starts)))
        span_lengths = run_lengths + width - 1
        fits_window = span_lengths >= min_words
        is_candidate[
            concat_ranges(
                hit_starts[run_starts[fits_window]], span_lengths[fits_window]
            )
        ] = True
    return is_candidate


def _scan(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, shortest: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Count the words in each text and extract the candidate spans that pass the Bloom filter."""
    for batch in split_text_batches(batches):
        words = tokenize(batch["text"].to_pylist(), ASCII_NON_ALPHANUMERIC)
        indices = np.flatnonzero(_candidate_word_mask(words, sieve.value, shortest))
        run_starts, run_lengths = find_runs(
            indices - np.arange(len(indices)) + words.owners[indices]
        )
        doc_indices = words.owners[indices[run_starts]]
        byte_ranges = zip(words.starts[indices].tolist(), words.sizes[indices].tolist())
        word_bytes = pa.array(
            [words.data[start : start + n] for start, n in byte_ranges], pa.binary()
        )
        candidate_spans = to_struct_array(
            first=indices[run_starts] - words.offsets[doc_indices],
            words=to_list_array(lengths_to_offsets(run_lengths), word_bytes),
        )
        span_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_words": words.counts,
                "stretches": to_list_array(span_offsets, candidate_spans),
            }
        )


def _document_shingles(scanned: DataFrame, widths: list[int], window: int) -> DataFrame:
    """Return each candidate shingle with its context (``around``) and offset in it (``lead``)."""
    word_index = F.col("at")
    n_preceding = F.least(word_index, F.lit(max(window - SHINGLE_WORDS, 0)))
    return (
        scanned.select("row_key", F.inline("stretches"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .filter(word_index + F.col("width") <= F.size("words"))
        .select(
            "row_key",
            F.xxhash64(F.slice("words", word_index + 1, F.col("width"))).alias(
                "shingle"
            ),
            (F.col("first") + word_index).alias("position"),
            n_preceding.alias("lead"),
            F.slice("words", word_index - n_preceding + 1, n_preceding + window).alias(
                "around"
            ),
        )
    )


def _select_rarest_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each distinct window's rarest ``shingle`` and ``offset``, if it is in the corpus."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("phrase") - SHINGLE_WORDS, F.lit(0))
    )
    words = F.slice("phrase", F.col("offset") + 1, SHINGLE_WORDS).cast("array<binary>")
    window_shingles = (
        windows.select("phrase")
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .withColumn("shingle", F.xxhash64(words))
    )
    frequencies = lookup_join(
        window_shingles, shingles.groupBy("shingle").count(), ["shingle"]
    ).fillna(0)
    rarest = F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    prefixes = frequencies.groupBy("phrase").agg(rarest).filter("rarest.count > 0")
    return prefixes.select("phrase", "rarest.shingle", "rarest.offset")


def _verify_matches(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    length = F.size("phrase")
    context_offset = F.col("lead") - F.col("offset")
    in_bounds = (context_offset >= 0) & (context_offset + length <= F.size("around"))
    is_match = F.slice("around", context_offset + 1, length) == F.col("phrase").cast(
        "array<binary>"
    )
    start = F.col("position") - F.col("offset")
    return (
        lookup_join(shingles, prefixes, ["shingle"], "inner")
        .filter(F.when(in_bounds, is_match))
        .select(
            "row_key", "phrase", start.alias("start"), (start + length).alias("end")
        )
    )
