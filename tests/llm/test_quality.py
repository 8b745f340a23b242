import random

import numpy as np
import pytest

from shelfcast.llm.flat_trees import BoostingSettings, fit_trees
from shelfcast.llm.quality import score_quality, train_quality_model
from shelfcast.llm.text_statistics import text_statistics
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    random_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_for_short_and_empty_texts():
    actual = text_statistics([b"Go go go.\nGo go go.\nend", b""])
    expected = {
        "n_bytes": 23,
        "n_words": 7,
        "upper_share": 2 / 23,
        "stutter_share": 2 / 7,
        "top_1gram_share": 4 / 7,
        "repeated_2gram_share": 2 / 6,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
    assert all(values[1] == 0 for values in actual.values())


def test_flat_trees_match_naive_traversal_and_learn_feature_interaction():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.5)).astype(float)
    model = fit_trees(rows[:2000], labels[:2000], BoostingSettings(n_trees=40))

    def predict_row(row):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    np.testing.assert_allclose(
        model.predict(rows[:50]), [predict_row(row) for row in rows[:50]]
    )
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97


def test_histogram_split_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 20, (500, 3)).astype(np.float32)
    labels = (rng.random(500) < rows[:, 2] / 25).astype(float)
    model = fit_trees(rows, labels, BoostingSettings(n_trees=1, depth=1))
    p = 1 / (1 + np.exp(-model.prior))

    def compute_gain(split):
        left = rows[:, split[0]] <= split[1]
        return sum(
            (labels[mask] - p).sum() ** 2 / (mask.sum() * p * (1 - p) + 1)
            for mask in (left, ~left)
        )

    feature, value = max(np.ndindex(3, 19), key=compute_gain)
    assert (model.features[0, 0], model.thresholds[0, 0]) == (feature, value + 0.5)


def test_unlabelled_corrupted_texts_score_low_and_edge_cases_are_scored(spark):
    # Every third text is deliberately corrupted to create a low-quality example.
    rng = random.Random(8)
    corruptions = [
        lambda w: "!! ".join(w).upper(),
        lambda w: " ".join(w[:1] * len(w)),
        " | ".join,
    ]
    rows = [
        (
            i,
            (" ".join if i % 3 else rng.choice(corruptions))(
                random_words(rng, rng.randint(20, 200))
            ),
        )
        for i in range(450)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(300)]
    labels += [(1, 1), (2, 0), (4, None), (None, 0), (9999, 1)]
    long_corrupted_text = (
        f"{random_text(rng, 3000)} {corruptions[0](random_words(rng, 100_000))}"
    )
    edge_cases = [
        (500, None),
        (502, ""),
        (None, rows[301][1]),
        (504, long_corrupted_text),
        rows[1],
    ]
    docs = make_documents_df(spark, rows + edge_cases)
    model = train_quality_model(
        docs, make_documents_df(spark, labels, LABEL_SCHEMA), max_examples=250
    )
    scored_rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_cases)
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 450)]) > 0.98
    assert 0 < scores[500] == scores[502] < 1
    assert 0.5 < scores[None] == scores[301]
    statistics = text_statistics(
        [long_corrupted_text.encode(), long_corrupted_text[:15_000].encode()]
    ).values()
    full_text_score, prefix_score = model.predict(
        np.column_stack(list(statistics)).astype(np.float32)
    )
    assert scores[504] == full_text_score < prefix_score
    assert_extra_columns_preserved(scored_rows, replaced=("score",))

    untrained_model = train_quality_model(
        docs, make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
