"""Language identification over full document text using a byte-level CNN."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    split_text_batches,
)
from shelfcast.llm.byte_cnn import (
    CONV_POSITIONS,
    ByteCNN,
    extract_windows,
    train_network,
)
from shelfcast.llm.rows import (
    limit_arrow_batch_size,
    bounded_sample,
    unwrap_rows,
    wrap_rows,
)

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
EXCERPT_CHARS = 512
TRAINING_STEPS = 500
MIN_SCORE = 0.5
# Minimum fraction of the letters in a language's examples for a script to count as known.
MIN_SCRIPT_SHARE = 0.01

_WINDOWS_PER_BATCH = 1024
_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# A UTF-8 lead byte determines the character's length and approximates its script.
_LETTER_BYTES = np.repeat(np.uint8([0, 2, 3, 4]), [192, 32, 16, 16]) + _IS_ASCII_LETTER
# Lead bytes of punctuation, symbols and emoji, which can appear in any language.
_SYMBOL_BYTES = [0xC2, 0xE2, 0xEF, 0xF0]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Both are absent if there was no training data.

    ``known_scripts`` is a boolean mask of the UTF-8 lead bytes used by those languages.
    """

    languages: tuple[str, ...]
    network: ByteCNN | None
    known_scripts: np.ndarray

    def classify(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Predict a language and score for each text. Empty texts are undetermined and score 0.

        Windows overlap so that the convolution covers every byte. The score is the language's mean
        probability across windows, weighted by letter bytes. Softmax has no "unknown" class, so
        letters in an unknown script do not contribute to any language.
        """
        if self.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        counts = -(-np.diff(offsets) // CONV_POSITIONS)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        starts = offsets[text_ids] + CONV_POSITIONS * concat_ranges(
            np.zeros_like(counts), counts
        )
        votes = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        known_letter_bytes = _LETTER_BYTES * self.known_scripts
        for i in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch_ids, batch_starts = (
                arr[i:][:_WINDOWS_PER_BATCH] for arr in (text_ids, starts)
            )
            windows = extract_windows(
                data, batch_starts, offsets[batch_ids + 1] - batch_starts
            )
            stride_bytes = windows[:, :CONV_POSITIONS].astype(np.intp)
            weights = known_letter_bytes.take(stride_bytes).sum(axis=1, keepdims=True)
            np.add.at(votes, batch_ids, self.network.probabilities(windows) * weights)
            np.add.at(totals, batch_ids, _LETTER_BYTES.take(stride_bytes).sum(axis=1))
        labels = np.array([*self.languages, UNDETERMINED], object)
        predictions = np.where(totals > 0, votes.argmax(axis=1), -1)
        return labels[predictions].tolist(), votes.max(axis=1) / np.where(
            totals > 0, totals, 1
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. No other column is read.

    Samples at most ``max_examples`` distinct documents, stratified equally by language, and takes
    an excerpt of :data:`EXCERPT_CHARS` characters from a random offset in each. Rows with a null
    ``lang`` or no letters are ignored. The result is independent of row order.
    """
    max_offset = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0))
    start = (F.pmod(F.hash("text"), max_offset + 1) + 1).cast("int")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang",
        F.xxhash64("text").alias("text_hash"),
        F.substring("text", start, EXCERPT_CHARS).alias("text"),
    )
    sample = bounded_sample(labelled, F.col("text_hash"), max_examples, F.col("lang"))
    rows = [
        row for row in sample.select("lang", _network_input()).collect() if row.text
    ]
    if not rows:
        return LanguageModel((), None, np.zeros(256, bool))
    languages = sorted({row.lang for row in rows})
    classes = np.searchsorted(np.array(languages, object), [row.lang for row in rows])
    texts = [bytes(row.text) for row in rows]
    network = train_network(texts, classes, steps, seed)
    return LanguageModel(tuple(languages), network, _known_scripts(texts, classes))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], using the full ``text`` as the only input.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    had no training data. Ties resolve to the first language in sort order; a text entirely in
    unknown scripts is a tie at score 0. Identical texts get identical results. Existing
    ``lang_pred`` and ``score`` columns are overwritten, and other columns are preserved. Empty
    input returns an empty DataFrame. Does not shuffle.
    """

    @F.arrow_udf("lang_pred string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            labels, scores = [], []
            for chunk in split_text_batches([pa.record_batch({"text": batch})]):
                chunk_labels, chunk_scores = model.classify(chunk["text"].to_pylist())
                labels += chunk_labels
                scores += chunk_scores.tolist()
            yield to_struct_array(
                lang_pred=pa.array(labels, pa.string()),
                score=pa.array(scores, pa.float64()),
            )

    limit_arrow_batch_size(docs.sparkSession)
    scored = wrap_rows(docs, classify(_network_input()).alias("verdict"))
    return unwrap_rows(
        scored, lang_pred=F.col("verdict.lang_pred"), score=F.col("verdict.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all of the model's languages. Undetermined texts and texts mostly in
    an unknown script are dropped. An unknown language written in a known script may be
    misclassified as a known language.
    """
    scored = identify_language(wrap_rows(docs, F.col("text")), model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    is_accepted = F.col("lang_pred").isin(sorted(allowed)) & (
        F.col("score") >= min_score
    )
    return unwrap_rows(scored.filter(is_accepted))


def _known_scripts(texts: list[bytes], classes: np.ndarray) -> np.ndarray:
    """Return a mask of the lead bytes frequent in any class. ASCII letters count as one script."""
    is_known = np.isin(np.arange(256), _SYMBOL_BYTES)
    for class_id in np.unique(classes):
        data = b"".join(texts[i] for i in np.flatnonzero(classes == class_id))
        counts = (
            np.bincount(np.frombuffer(data, np.uint8), minlength=256) * _LETTER_BYTES
        )
        script_counts = np.where(
            _IS_ASCII_LETTER, counts[_IS_ASCII_LETTER].sum(), counts
        )
        is_known |= script_counts >= MIN_SCRIPT_SHARE * counts.sum()
    return is_known


def _network_input() -> Column:
    """Lowercase the text and prepend a space so the first word also has a leading boundary."""
    normalized = F.concat(F.lit(" "), F.lower("text"))
    has_letter = F.col("text").rlike(r"\p{L}")
    return F.when(has_letter, normalized).otherwise("").cast("binary").alias("text")
