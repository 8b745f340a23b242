"""Spark expressions for the features that separate real secrets from false positives."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import bind_once

DICTIONARY_WORDS = 5000
NGRAM_LETTERS = 4

# Words common in identifiers and placeholders that may be missing from a prose corpus.
CODE_WORDS = """
    access account api application authentication buffer changeme client config connection
    controller database default dummy enter environment example factory handler here insert key
    manager null password placeholder private provider public redacted replace request response
    sample secret server service session settings string test token undefined user value variable
    your
""".split()

# Keywords in a candidate's context or path that make it more or less likely to be a secret.
_CREDENTIAL_PATTERN = (
    "pass(?:word|wd|phrase)|pwd|secret|token|key|credential|auth|bearer"
)
_NON_SECRET_PATTERN = (
    r"commit|sha\d*|md5|hash|checksum|digest|uuid|etag|revision|version|order|\bid\b"
)
_PLACEHOLDER_PATTERN = "example|sample|dummy|fake|placeholder"
_TEST_PATH_PATTERN = "test|spec|fixture|mock|example|docs?/|readme"
_CONFIG_PATH_PATTERN = (
    r"\.env|conf|settings|secret|credential|deploy|\.ya?ml|\.ini|\.properties"
)

# One symbol per character class: lowercase, uppercase, digit and other.
_CHAR_CLASSES = "aA0-"


def common_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """Return the ``count`` most frequent words of four or more ASCII letters across ``docs``."""
    words = F.regexp_extract_all("text", F.lit(f"[A-Za-z]{{{NGRAM_LETTERS},24}}"), 0)
    by_word = docs.select(F.explode(words).alias("word")).groupBy(
        F.lower("word").alias("word")
    )
    top_words = by_word.count().orderBy(F.desc("count"), "word").limit(count)
    return [row.word for row in top_words.collect()]


def dictionary_ngrams(words: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct lowercase n-grams of :data:`NGRAM_LETTERS` letters in ``words``."""
    ngrams = (
        word[i : i + NGRAM_LETTERS].lower()
        for word in words
        for i in range(len(word) - NGRAM_LETTERS + 1)
    )
    return tuple(sorted(set(ngrams)))


def finding_features(finding: Column, known_ngrams: tuple[str, ...]) -> Column:
    """Build the feature array for a struct of ``candidate``, ``before``, ``after`` and ``path``."""
    candidate, before, after, path = (
        F.coalesce(finding[name], F.lit(""))
        for name in ("candidate", "before", "after", "path")
    )
    features = [
        F.length(candidate),
        F.size(F.array_distinct(F.split(candidate, ""))),
        _dictionary_coverage(candidate, known_ngrams),
        before.rlike(rf"(?i)(?:{_CREDENTIAL_PATTERN})\W{{0,5}}$"),
        before.rlike(f"(?i){_CREDENTIAL_PATTERN}"),
        before.rlike(rf"(?i)(?:{_NON_SECRET_PATTERN})\W{{0,5}}$"),
        before.rlike(r"""[=:] ?["']?$"""),
        after.rlike("""^["']"""),
        after.rlike(r"^[@(]"),
        F.concat_ws(" ", before, after).rlike(f"(?i){_PLACEHOLDER_PATTERN}"),
        path.rlike(f"(?i){_TEST_PATH_PATTERN}"),
        path.rlike(f"(?i){_CONFIG_PATH_PATTERN}"),
    ]
    base_features = F.array(*(feature.cast("double") for feature in features))
    return F.concat(base_features, _transition_shares(candidate))


def _char_ngrams(text: Column, width: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))"), 1)


def _matching_fraction(items: Column, predicate) -> Column:
    return F.size(F.filter(items, predicate)) / F.greatest(F.size(items), F.lit(1))


def _dictionary_coverage(candidate: Column, known_ngrams: tuple[str, ...]) -> Column:
    """Return the fraction of the candidate's character n-grams found in a dictionary word."""
    ngrams = _char_ngrams(F.lower(candidate), NGRAM_LETTERS)
    return bind_once(
        ngrams,
        lambda items: _matching_fraction(
            items, lambda ngram: ngram.isin(*known_ngrams)
        ),
    )


def _transition_shares(candidate: Column) -> Column:
    """Return the relative frequency of each character-class bigram in the candidate."""
    alphanumerics = string.ascii_lowercase + string.ascii_uppercase + string.digits
    normalized = F.regexp_replace(candidate, "[^A-Za-z0-9]", "-")
    bigrams = _char_ngrams(
        F.translate(normalized, alphanumerics, "a" * 26 + "A" * 26 + "0" * 10), 2
    )
    pairs = F.lit(
        [first + second for first in _CHAR_CLASSES for second in _CHAR_CLASSES]
    )
    return bind_once(
        bigrams,
        lambda items: F.transform(
            pairs, lambda pair: _matching_fraction(items, lambda x: x == pair)
        ),
    )
