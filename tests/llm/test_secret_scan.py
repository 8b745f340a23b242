"""Tests for secret scanning. All credentials are synthetic random strings."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shelfcast.llm.secret_features import common_words
from shelfcast.llm.secret_scan import find_candidates, scan_secrets, train_secret_filter
from shelfcast.llm.sql_forest import train_forest
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
    random_words,
)
from tests.support import row_multiset, make_df

SCHEMA = "doc_id long, text string, source string, is_secret boolean"


def generate_secret_docs(rng, n_docs):
    for doc_id in range(n_docs):
        key = rng.randbytes(rng.randint(9, 20)).hex()
        snippet, path, is_secret = rng.choice(
            [
                (f"password={key}", "app/main.py", True),
                (f'token = "{key}"', None, True),
                (f"commit {key}", "app/main.py", False),
                (f"password={key}", "tests/login.py", False),
                (
                    "password=" + "_".join(rng.sample(["your", "secret", "here"], 3)),
                    None,
                    False,
                ),
                ("".join(random_words(rng, 12)), "app/main.py", False),
            ]
        )
        yield doc_id, f"{random_text(rng, 6)} {snippet} {random_text(rng, 6)}", path, is_secret


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, generate_secret_docs(random.Random(9), 900), SCHEMA)
    return train_secret_filter(find_candidates(docs), common_words(docs, 200))


def test_forest_filters_false_positives_in_unseen_texts(spark, model):
    scanned_df = scan_secrets(
        make_df(spark, SCHEMA, generate_secret_docs(random.Random(10), 300)), model
    )
    assert not any(
        operator in get_executed_plan(scanned_df)
        for operator in ("Python", "Arrow", "UDF", "Exchange")
    )
    actual = scanned_df.collect()
    assert {row.n_candidates for row in actual} == {1}
    assert np.mean([("[SECRET]" in row.text) == row.is_secret for row in actual]) > 0.97


def test_spans_and_redaction_handle_edge_cases(spark, model):
    key = random.Random(11).randbytes(14).hex()
    line = f'é😀 token = "{key}" and\n'
    texts = [None, "", line, line, line * 1500 + "x " * 200_000 + line, "a" * 100_000]
    doc_ids = [1, 2, None, None, 3, 4]
    rows = [(doc_id, text, None, None) for doc_id, text in zip(doc_ids, texts)]
    actual = scan_secrets(make_documents_df(spark, rows, SCHEMA), model).collect()
    expected_texts = [text and text.replace(key, "[SECRET]") for text in texts]
    assert row_multiset(row[:2] for row in actual) == row_multiset(
        zip(doc_ids, expected_texts)
    )
    for row in actual:
        text = texts[doc_ids.index(row.doc_id)] or ""
        assert [text[span.start : span.end] for span in row.secrets] == [
            key
        ] * text.count(key)
    assert_extra_columns_preserved(actual, replaced=("secrets",))


@pytest.mark.parametrize(("label", "n_secrets"), [(None, 1), (True, 1), (False, 0)])
def test_training_handles_unlabelled_or_single_class_data(spark, label, n_secrets):
    docs = make_documents_df(spark, [(1, "pwd: 8kq2m4zz1", None, label)], SCHEMA)
    model = train_secret_filter(find_candidates(docs), n_trees=3)
    assert len(scan_secrets(docs, model).first().secrets) == n_secrets


def test_forest_expression_matches_spark_ml_probabilities(spark):
    rows = np.random.default_rng(2).normal(size=(400, 3))
    labelled_rows = ((row.tolist(), bool(row[0] * row[1] > row[2])) for row in rows)
    train_df = make_df(
        spark, "features array<double>, label boolean", labelled_rows
    ).coalesce(1)
    forest = train_forest(train_df, n_trees=5, depth=4, seed=1)
    vectors_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("label").cast("double"),
        forest.probability(train_df["features"]).alias("ours"),
    )
    scored_df = (
        RandomForestClassifier(numTrees=5, maxDepth=4, seed=1)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    assert all(
        row.ours == pytest.approx(row.probability[1]) for row in scored_df.collect()
    )
