"""Language-agnostic text statistics: byte composition, word and line metrics, and repetition."""

import string

import numpy as np

from shelfcast.llm.arrays import find_runs
from shelfcast.llm.tokens import LINE_BREAKS, WHITESPACE, Tokens, tokenize

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "non_ascii": bytes(range(128, 256)),
    "full_stop": b".",
    "clause_mark": b",;:",
    "emphasis": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+=@^_`~\\/",
    "bar": b"|",
}
_SENTENCE_ENDS = list(b".!?\"'")
_OWNER_SHIFT = np.uint64(48)


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute all statistics for each text in a chunk. Ratios with a zero denominator are 0."""
    return {
        **_byte_statistics(texts),
        **_word_statistics(tokenize(texts, WHITESPACE)),
        **_line_statistics(tokenize(texts, LINE_BREAKS)),
    }


def _byte_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_bytes = counts.sum(axis=1)
    probs = counts / np.maximum(n_bytes, 1)[:, None]
    class_shares = {
        f"{name}_share": counts[:, list(class_bytes)].sum(axis=1)
        / np.maximum(n_bytes, 1)
        for name, class_bytes in _BYTE_CLASSES.items()
    }
    entropy = -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=1)
    return {"n_bytes": n_bytes, "byte_entropy": entropy, **class_shares}


def _word_statistics(words: Tokens) -> dict[str, np.ndarray]:
    mean_size = _mean_per_text(words, words.sizes)
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        np.diff(words.owners) == 0
    )
    stats = {
        "n_words": words.counts,
        "word_bytes": mean_size,
        "word_bytes_variance": _mean_per_text(
            words, (words.sizes - mean_size[words.owners]) ** 2
        ),
        "short_word_share": _mean_per_text(words, words.sizes <= 3),
        "long_word_share": _mean_per_text(words, words.sizes > 20),
        "stutter_share": _mean_per_text(words, repeats_previous),
    }
    for width in (1, 2, 5):
        stats[f"repeated_{width}gram_share"], stats[f"top_{width}gram_share"] = (
            _ngram_repetition(words, width)
        )
    return stats


def _line_statistics(lines: Tokens) -> dict[str, np.ndarray]:
    last_bytes = np.frombuffer(lines.data, np.uint8)[lines.starts + lines.sizes - 1]
    return {
        "n_lines": lines.counts,
        "line_bytes": _mean_per_text(lines, lines.sizes),
        "short_line_share": _mean_per_text(lines, lines.sizes < 30),
        "finished_line_share": _mean_per_text(
            lines, np.isin(last_bytes, _SENTENCE_ENDS)
        ),
        "repeated_line_share": _ngram_repetition(lines, 1)[0],
    }


def _mean_per_text(tokens: Tokens, values: np.ndarray) -> np.ndarray:
    counts = tokens.counts
    return np.bincount(tokens.owners, values, len(counts)) / np.maximum(counts, 1)


def _ngram_repetition(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the share of n-grams that repeat an earlier one and of the top n-gram."""
    starts, hashes = tokens.ngrams(width)
    keys = np.sort(
        tokens.owners[starts].astype(np.uint64) << _OWNER_SHIFT | hashes >> 16
    )
    run_starts, counts = find_runs(keys)
    text_idx = (keys[run_starts] >> _OWNER_SHIFT).view(np.int64)
    totals = np.maximum(tokens.counts - width + 1, 1)
    max_counts = np.zeros(len(totals), np.int64)
    np.maximum.at(max_counts, text_idx, counts)
    return np.bincount(text_idx, counts - 1, len(totals)) / totals, max_counts / totals
