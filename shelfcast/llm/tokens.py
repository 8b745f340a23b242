"""Vectorized tokenization and hashing of words or lines in a batch of UTF-8 texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

# Separator byte sets. Each includes the line feed, which also delimits the texts in a batch.
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
LINE_BREAKS = b"\n\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Equivalent word patterns for Spark's built-in regex functions.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens of a text batch. ``starts`` and ``sizes`` are byte ranges in ``data``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    # The tokens of text i are offsets[i]:offsets[i + 1]; owners maps them back to i.
    offsets: np.ndarray
    owners: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``width``-token n-gram within a single text."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = _combine_hashes(
            [self.hashes[shift : shift + count] for shift in range(width)]
        )
        start_indices = np.flatnonzero(
            self.owners[:count] == self.owners[width - 1 :][:count]
        )
        return start_indices, hashes[start_indices]

    def ngrams_at(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-grams beginning at ``start_indices``, consistently with :meth:`ngrams`."""
        return _combine_hashes(
            [self.hashes[start_indices + shift] for shift in range(width)]
        )


def tokenize(
    texts: Sequence[bytes], separators: bytes, fold_case: bool = True
) -> Tokens:
    """Split texts into non-empty tokens on ``separators``. ``fold_case`` lowercases only A-Z."""
    data = b"\n".join([b"", *texts, b"\n" * 8])
    if fold_case:
        data = data.lower()
    translation_table = bytes(code not in separators for code in range(256))
    is_token_byte = np.frombuffer(data.translate(translation_table), bool)
    boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    sizes = boundaries[1::2] - starts
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, text_starts)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    return Tokens(
        data,
        text_starts,
        starts,
        sizes,
        _hash_tokens(data, starts, sizes),
        offsets,
        text_ids,
    )


def _hash_tokens(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash tokens in 8-byte blocks, salting each block with the token's remaining length."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64(blocks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, sizes)
    long_token_ids = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_token_ids] - 1) // 8
    block_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    token_ids = np.repeat(long_token_ids, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[token_ids] + block_offsets, sizes[token_ids] - block_offsets
    )
    hashes[long_token_ids] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    combined = np.zeros_like(columns[0])
    for column in columns:
        combined *= _HASH_MULTIPLIER
        combined += column
    return splitmix64(combined)
