"""Detect and redact secrets using built-in Spark functions, without a shuffle.

A permissive regex extracts candidates. A random forest trained on labelled findings then
filters out the false positives.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import bounded_sample, unwrap_rows, wrap_rows
from shelfcast.llm.secret_features import (
    CODE_WORDS,
    common_words,
    finding_features,
    dictionary_ngrams,
)
from shelfcast.llm.sql_forest import Forest, train_forest
from shelfcast.runtime import staged

MAX_FINDINGS = 20_000
CONTEXT_CHARS = 32
MIN_SCORE = 0.5
REDACTION = "[SECRET]"

# Match a long key-like token with up to two dotted suffixes, or the value in an assignment.
# Characters are listed explicitly because the JVM tests such a class with a single table lookup.
_WORD_CHARS = string.ascii_letters + string.digits + "_"
_TOKEN_PATTERN = (
    rf"[{_WORD_CHARS}+/-]{{16,}}+(?:\.[{_WORD_CHARS}-]{{8,}}+){{0,2}}={{0,2}}"
)
_ASSIGNED_VALUE_PATTERN = rf"""(?<=[=:] ?["']?)[{_WORD_CHARS}+/!#$%&*^~-]{{8,}}+"""
CANDIDATE_PATTERN = rf"(?<![{_WORD_CHARS}+/-])(?=[!-~]{{8}})(?:{_TOKEN_PATTERN}|{_ASSIGNED_VALUE_PATTERN})"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary n-grams (``pieces``) used for its features."""

    forest: Forest
    pieces: tuple[str, ...]

    def scores(self, findings: Column) -> Column:
        """Return the probability that each finding in the array is a real secret."""
        features = F.transform(
            findings, lambda finding: finding_features(finding, self.pieces)
        )
        return F.transform(features, self.forest.probability)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate, to be labelled for :func:`train_secret_filter`.

    Each row has its document's columns plus ``candidate``, ``start``, ``before``, ``after`` and
    ``path``, which replace existing columns of the same name.
    """
    candidates = unwrap_rows(
        _with_findings(docs, path_col), candidate=F.col("findings")
    )
    candidates = candidates.withColumn("candidate", F.explode_outer("candidate"))
    fields = candidates.schema["candidate"].dataType.names
    candidates = candidates.filter(F.col("candidate").isNotNull())
    return candidates.withColumns({name: F.col("candidate")[name] for name in fields})


def train_secret_filter(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_findings: int = MAX_FINDINGS,
    n_trees: int = 32,
    depth: int = 8,
    seed: int = 0,
) -> SecretFilter:
    """Train an ``is_secret`` classifier on ``candidate``, ``before``, ``after`` and ``path``.

    Training uses at most ``max_findings`` distinct findings, up to half per boolean label.
    Unlabelled findings are ignored, and other nulls are treated as empty. With no training data,
    every candidate is classified as a secret. The dictionary combines ``dictionary``, the most
    frequent words in the findings' context, and :data:`CODE_WORDS`.
    """
    labelled = findings.filter(F.col("is_secret").isNotNull()).select(
        F.struct("candidate", "before", "after", "path").alias("finding"),
        F.col("is_secret").cast("boolean").alias("label"),
    )
    with staged(labelled) as labelled:
        context = labelled.select(
            F.concat_ws(" ", "finding.before", "finding.after").alias("text")
        )
        known_ngrams = dictionary_ngrams(
            [*dictionary, *common_words(context), *CODE_WORDS]
        )
        sample = bounded_sample(
            labelled, F.col("finding"), max_findings, F.col("label")
        )
        features = finding_features(F.col("finding"), known_ngrams).alias("features")
        with staged(sample.select(features, "label")) as examples:
            return SecretFilter(
                train_forest(examples.coalesce(1), n_trees, depth, seed), known_ngrams
            )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each candidate that scores at least ``min_score`` with :data:`REDACTION`.

    Every row is returned with its redacted ``text``, ``n_candidates`` and ``secrets``. Each secret
    has a ``score`` and ``start`` and ``end`` offsets in code points of the original text.
    ``path_col`` names the column that holds the document's source path.

    Null text stays null and, like empty text, has no candidates. A null path is treated as empty.
    Long texts are not truncated, and rows are scored independently, so duplicates get the same
    result. Other columns pass through unless a result column has the same name. Empty input
    produces empty output.
    """
    scored = _with_findings(docs, path_col).withColumn(
        "scores", model.scores(F.col("findings"))
    )
    spans = F.zip_with(
        "findings",
        "scores",
        lambda finding, score: F.struct(
            finding["start"].alias("start"),
            (finding["start"] + F.length(finding["candidate"])).alias("end"),
            score.alias("score"),
        ),
    )
    replacements = F.zip_with(
        "candidates",
        "scores",
        lambda candidate, score: F.when(score >= min_score, REDACTION).otherwise(
            candidate
        ),
    )
    parts = F.zip_with(
        "gaps", replacements, lambda gap, candidate: F.concat_ws("", gap, candidate)
    )
    return unwrap_rows(
        scored,
        text=F.when(F.col("text").isNotNull(), F.array_join(parts, "")),
        n_candidates=F.size("candidates").cast("long"),
        secrets=F.filter(spans, lambda span: span["score"] >= min_score),
    )


def _with_findings(docs: DataFrame, path_col: str) -> DataFrame:
    """Wrap the rows and add ``candidates``, the text around them (``gaps``), and ``findings``."""

    def build_finding(end: Column, i: Column) -> Column:
        return F.struct(
            F.get("candidates", i).alias("candidate"),
            (end - F.length(F.get("candidates", i))).alias("start"),
            F.right(F.get("gaps", i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
            F.col("path"),
        )

    text = F.coalesce("text", F.lit(""))
    gaps = F.when(F.size("candidates") > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
        F.array(text)
    )
    lengths = F.transform(
        "candidates", lambda x, i: F.length(F.get("gaps", i)) + F.length(x)
    )
    return (
        wrap_rows(docs, F.col("text"), F.col(path_col).cast("string").alias("path"))
        .withColumn(
            "candidates", F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn("gaps", gaps)
        .withColumn("findings", F.transform(_prefix_sums(lengths), build_finding))
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array copies it each time."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
    return F.aggregate(levels, values, scan_step)
