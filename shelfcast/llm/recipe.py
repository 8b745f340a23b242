"""Settings shared by the predefined queries and the corpus pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.language import LanguageModel, train_language_model
from shelfcast.llm.mixing import Source

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
MAX_SOURCES = 100_000
N_SHARDS = 24
MIN_QUALITY = 0.3


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``.

    A null id evaluates to null, which excludes the row from both the training and holdout sets.
    """
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def is_quality_holdout() -> Column:
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    return _in_fold(2, 4)


def language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on ``docs``, excluding the holdout set."""
    return train_language_model(docs.filter(~is_language_holdout()))


def source_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign :data:`SOURCE_WEIGHTS` round-robin to the sources, sorted by code point, nulls last.

    The recipe is held in driver memory, so exceeding :data:`MAX_SOURCES` raises ``ValueError``.
    """
    sources = [row[0] for row in docs.select("source").distinct().head(MAX_SOURCES + 1)]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return dict(
        zip(
            sorted(sources, key=lambda name: (name is None, name)),
            cycle(SOURCE_WEIGHTS),
        )
    )
