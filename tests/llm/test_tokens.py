import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import split_text_batches
from shelfcast.llm.tokens import (
    ALPHANUMERIC_WORD,
    ASCII_NON_ALPHANUMERIC,
    SPACED_WORD,
    WHITESPACE,
    tokenize,
)

TEXTS = st.lists(
    st.text("aAbÉé0_\x00 \t\n\x0b\xa0.", max_size=40), min_size=1, max_size=6
)
TOKEN_PATTERNS = st.sampled_from(
    [(WHITESPACE, SPACED_WORD), (ASCII_NON_ALPHANUMERIC, ALPHANUMERIC_WORD)]
)


@settings(deadline=None)
@given(TEXTS, TOKEN_PATTERNS, st.integers(1, 3))
def test_ngram_hashes_match_if_and_only_if_words_match(texts, tokenizer_spec, width):
    separators, pattern = tokenizer_spec
    word_lists = [
        [word.encode().lower() for word in re.findall(pattern, text)] for text in texts
    ]
    expected = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(len(words) - width + 1)
    ]
    tokens = tokenize([text.encode() for text in texts], separators)
    start_indices, hashes = tokens.ngrams(width)
    assert tokens.counts.tolist() == [len(words) for words in word_lists]
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
    assert np.array_equal(tokens.ngrams_at(start_indices, width), hashes)


def test_long_token_hash_depends_on_every_byte():
    variants = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)]
    variants += [b"a" + b"\x00" * n_zeros for n_zeros in range(20)]
    assert len(set(tokenize(variants, WHITESPACE).hashes)) == len(variants)


def test_split_text_batches_bounds_size_and_preserves_rows():
    texts = [b"x" * size for size in (0, 5000, 10, 10, 700, 700, 0)]
    chunks = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 1000 for chunk in chunks)
