"""Encode each document as a compact, globally ordered list of the shingles it shares with others.

Shingles unique to one document cannot be in an intersection, so only their count is kept.
Shingles that occur in exactly the same documents always match together, so they are merged into
one weighted *token*. Tokens sort by ascending document frequency. Two long near-duplicates that
differ in a few words thus compress to one token each, and intersection sizes are preserved.

Frequencies are computed with a request/response exchange. Texts are read in *chunks*, and each
chunk sends its distinct shingles to hash *buckets*. Each bucket counts them across the corpus and
returns the shared ones to the chunks. Shingles are deduplicated within a chunk, so both chunk and
bucket groups stay small under any skew, and no text is shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    flatten_lists,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
    to_struct_array,
    split_text_batches,
)
from shelfcast.llm.rows import limit_arrow_batch_size, row_key, text_bytes
from shelfcast.llm.tokens import WHITESPACE, tokenize
from shelfcast.runtime import target_parallelism

TEXT_BYTES_PER_BUCKET = 8 * 2**20
# A row id packs the chunk id into the high bits and the index within the chunk into the low bits.
_ROW_BITS = 15

# A ``circle`` is a posting list: a group of two or more rows in a chunk that share a shingle.
# The chunk metadata (``documents`` and ``circles``) is attached to just one of its requests.
_DOCUMENTS_FIELD = """
    documents array<struct<
        row_key struct<unnamed boolean, doc_id long, text_hash long>, n_shingles long>>,
    circles array<array<short>>"""
_SHINGLE_REQUEST_SCHEMA = f"""bucket int, chunk long, shingle array<long>, n_rows array<short>,
    first_row array<short>, circle array<int>, {_DOCUMENTS_FIELD}"""
_TOKEN_RESPONSE_SCHEMA = f"""chunk long, token array<long>, weight array<int>, home array<long>,
    first_row array<short>, circle array<int>, {_DOCUMENTS_FIELD}"""
_SET_SCHEMA = """row_id long, row_key struct<unnamed boolean, doc_id long, text_hash long>,
    n_shingles long, tokens array<long>, weights array<int>, homes array<long>"""


def build_ordered_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``row_id``, ``row_key``, ``n_shingles``, ``tokens`` and ``weights`` per document.

    For each token in the set's prefix, ``homes`` holds the lowest row id containing that token.
    The prefix is the part that must contain the first token shared with any set whose similarity
    is at least ``threshold``. A set whose prefix has only unshared shingles cannot match another
    set, so it gets no tokens.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key(), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = target_parallelism(docs.sparkSession)
    buckets = n_tasks * max(1, round(total_bytes / TEXT_BYTES_PER_BUCKET / n_tasks))
    # Sort so that a retried task produces the same chunks as its first attempt.
    return (
        texts.sortWithinPartitions("row_key")
        .mapInArrow(
            partial(_bucket_shingles, width=width, buckets=buckets),
            _SHINGLE_REQUEST_SCHEMA,
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_assign_shared_tokens, _TOKEN_RESPONSE_SCHEMA)
        .groupBy("chunk")
        .applyInArrow(
            lambda responses: _assemble_sets(responses, threshold), _SET_SCHEMA
        )
    )


def _extract_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and their row indices.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = tokenize(texts, WHITESPACE)
    starts, hashes = words.ngrams(width)
    rows, shingles = [words.owners[starts]], [hashes]
    for count in range(1, width):
        rows.append(np.flatnonzero(words.counts == count))
        shingles.append(words.ngrams_at(words.offsets[rows[-1]], count))
    return np.concatenate(shingles), np.concatenate(rows)


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(split_text_batches(batches)):
        chunk_id = TaskContext.get().partitionId() << 20 | batch_idx
        shingles, rows = _extract_shingles(batch["text"].to_pylist(), width)
        shingles, inverse = np.unique(shingles, return_inverse=True)
        postings = np.sort(inverse << _ROW_BITS | rows)
        postings = postings[find_runs(postings)[0]]
        rows = (postings & (2**_ROW_BITS - 1)).astype(np.int16)
        starts, n_rows = find_runs(postings >> _ROW_BITS)

        shared = np.flatnonzero(n_rows > 1)
        signatures = np.add.reduceat(splitmix64(rows), starts)[shared]
        _, unique_idx, shared_group_ids = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        group_ids = np.full(len(shingles), -1, np.int32)
        group_ids[shared] = shared_group_ids
        group_sizes = n_rows[shared[unique_idx]]
        members = rows[concat_ranges(starts[shared[unique_idx]], group_sizes)]

        bucket_ids = ((shingles >> 32) * buckets >> 32).astype(np.int32)
        metadata_bucket = int(splitmix64(np.array([chunk_id]))[0]) % buckets
        target_buckets = np.union1d(
            bucket_ids[find_runs(bucket_ids)[0]], [metadata_bucket]
        ).astype(np.int32)
        offsets = np.append(np.searchsorted(bucket_ids, target_buckets), len(shingles))
        metadata_offsets = lengths_to_offsets(target_buckets == metadata_bucket)
        documents = to_struct_array(
            row_key=batch["row_key"], n_shingles=np.bincount(rows, minlength=len(batch))
        )
        yield pa.record_batch(
            {
                "bucket": target_buckets,
                "chunk": np.full(len(target_buckets), chunk_id),
                "shingle": to_list_array(offsets, shingles.view(np.int64)),
                "n_rows": to_list_array(offsets, n_rows.astype(np.int16)),
                "first_row": to_list_array(offsets, rows[starts]),
                "circle": to_list_array(offsets, group_ids),
                "documents": to_list_array(metadata_offsets * len(batch), documents),
                "circles": to_list_array(
                    metadata_offsets * len(unique_idx),
                    to_list_array(lengths_to_offsets(group_sizes), members),
                ),
            }
        )


def _assign_shared_tokens(questions: pa.Table) -> pa.Table:
    """Count one bucket's shingles and return the tokens for each chunk's shared shingles."""
    chunk_ids = questions["chunk"].to_numpy()
    shingles = flatten_lists(questions["shingle"])
    n_rows = flatten_lists(questions["n_rows"])
    order = np.argsort(shingles)
    starts, chunk_counts = find_runs(shingles[order])
    doc_freq = np.add.reduceat(n_rows[order], starts, dtype=np.int64)
    shared = doc_freq > 1
    order = order[concat_ranges(starts[shared], chunk_counts[shared])]
    doc_freq = doc_freq[shared]
    chunk_counts = chunk_counts[shared]
    starts = lengths_to_offsets(chunk_counts)[:-1]

    request_idx = np.repeat(
        np.arange(len(chunk_ids)), list_lengths(questions["shingle"])
    )[order]
    first_row = flatten_lists(questions["first_row"])[order]
    group_ids = flatten_lists(questions["circle"])[order]
    row_id = chunk_ids[request_idx] << _ROW_BITS | first_row
    # The signature identifies the set of all rows that contain the shingle.
    signature = np.add.reduceat(
        splitmix64(splitmix64(row_id) + group_ids.astype(np.uint64)), starts
    )
    frequency_class = (3 * np.log2(doc_freq)).astype(np.int64)
    token = np.repeat(
        frequency_class << 56 | (signature >> 8).view(np.int64), chunk_counts
    )
    min_row_ids = np.repeat(np.minimum.reduceat(row_id, starts), chunk_counts)

    token_rank = np.unique(token, return_inverse=True)[1]
    _, unique_idx, weight = np.unique(
        request_idx << 32 | token_rank, return_index=True, return_counts=True
    )
    offsets = np.searchsorted(request_idx[unique_idx], np.arange(len(chunk_ids) + 1))
    responses = pa.table(
        {
            "chunk": chunk_ids,
            "token": to_list_array(offsets, token[unique_idx]),
            "weight": to_list_array(offsets, weight.astype(np.int32)),
            "home": to_list_array(offsets, min_row_ids[unique_idx]),
            "first_row": to_list_array(offsets, first_row[unique_idx]),
            "circle": to_list_array(offsets, group_ids[unique_idx]),
            "documents": questions["documents"],
            "circles": questions["circles"],
        }
    )
    return responses.filter(np.diff(offsets) + list_lengths(questions["documents"]) > 0)


def _assemble_sets(responses: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the ordered token set for each row in a chunk from the bucket responses."""
    metadata_idx = int(np.argmax(list_lengths(responses["documents"])))
    documents = responses["documents"][metadata_idx].values
    groups = responses["circles"][metadata_idx].values
    sizes = documents.field("n_shingles").to_numpy()
    n_docs = len(sizes)

    tokens, unique_idx, inverse = np.unique(
        flatten_lists(responses["token"]), return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse, flatten_lists(responses["weight"])).astype(np.int32)
    min_row_ids = flatten_lists(responses["home"])[unique_idx]
    group_ids = flatten_lists(responses["circle"])[unique_idx]
    # A token belongs to a single row or a group of rows; both share one id space, rows first.
    owner_ids = np.where(
        group_ids < 0,
        flatten_lists(responses["first_row"])[unique_idx],
        n_docs + group_ids,
    )
    members = np.concatenate([np.arange(n_docs), flatten_lists(groups)])
    n_members = np.concatenate([np.ones(n_docs, np.int64), list_lengths(groups)])
    row = members[
        concat_ranges(lengths_to_offsets(n_members)[owner_ids], n_members[owner_ids])
    ]
    order = np.argsort(row, kind="stable")
    row = row[order]
    token_idx = np.repeat(np.arange(len(tokens)), n_members[owner_ids])[order]

    cum_weights = lengths_to_offsets(weights[token_idx])
    suffix_weights = (
        cum_weights[np.searchsorted(row, row, side="right")] - cum_weights[:-1]
    )
    in_prefix = (
        suffix_weights * threshold.denominator >= sizes[row] * threshold.numerator
    )
    prefix_lengths = np.bincount(row[in_prefix], minlength=n_docs)
    has_prefix = prefix_lengths[row] > 0
    offsets = lengths_to_offsets(np.bincount(row[has_prefix], minlength=n_docs))
    return pa.table(
        {
            "row_id": responses["chunk"][0].as_py() << _ROW_BITS | np.arange(n_docs),
            "row_key": documents.field("row_key"),
            "n_shingles": sizes,
            "tokens": to_list_array(offsets, tokens[token_idx[has_prefix]]),
            "weights": to_list_array(offsets, weights[token_idx[has_prefix]]),
            "homes": to_list_array(
                lengths_to_offsets(prefix_lengths), min_row_ids[token_idx[in_prefix]]
            ),
        }
    )
