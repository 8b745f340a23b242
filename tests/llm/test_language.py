import random
from dataclasses import astuple

import numpy as np
import pytest

from shelfcast.llm.byte_cnn import WINDOW_BYTES, ByteCNN, train_network
from shelfcast.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from tests.support import row_multiset

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        (i, random_text(rng, 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [(None, None, "xa"), (1, "123", "digits"), (2, "unlabelled", None)]
    rows += [(3, f"{random_text(rng, 40)} καιρός", "xa")]
    return train_language_model(make_documents_df(spark, rows, SCHEMA), steps=120)


def test_gradients_match_finite_differences_and_pooling_implementations_agree():
    windows = np.random.default_rng(0).integers(0, 256, (6, WINDOW_BYTES), np.uint8)
    labels = np.arange(6) % 2
    network = train_network(
        [bytes(window) for window in windows], labels, steps=1, seed=0
    )
    np.testing.assert_allclose(
        network.pool(windows), network.convolve(windows).max(1), atol=1e-5
    )

    weights = [weight.astype(np.float64) for weight in astuple(network)]

    def compute_loss():
        network_f64 = ByteCNN(*weights)
        return -np.log(
            network_f64.head(network_f64.convolve(windows).max(1))[1][range(6), labels]
        ).mean()

    for weight, gradient in zip(weights, ByteCNN(*weights).gradients(windows, labels)):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weight[max_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, model):
    rng = random.Random(6)
    expected_langs = [*SYLLABLES] * 50
    rows = [
        (i, random_text(rng, 3 + i, lang).upper(), "xa")
        for i, lang in enumerate(expected_langs)
    ]
    predictions = identify_language(
        make_documents_df(spark, rows, SCHEMA), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred == expected_langs[row.doc_id] and 0.5 < row.score <= 1
        for row in predictions
    )
    assert_extra_columns_preserved(predictions, replaced=("lang_pred", "score"))


def test_language_identification_and_filter_handle_edge_cases(spark, model):
    rng = random.Random(7)
    long_text = f"{random_text(rng, 20_000, 'xa')} {random_text(rng, 80_000, 'xb')}"
    segments = (random_text(rng, 900, lang).encode()[:3000] for lang in SYLLABLES)
    mixed_text = b" ".join(segments).decode(errors="ignore")
    non_alphabetic_rows = [(0, None), (1, ""), (2, "12 + 3 → ½ 😀")]
    unambiguous_rows = [(3, long_text), *[(None, random_text(rng, 9, "xc"))] * 2]
    docs = make_documents_df(
        spark, [*non_alphabetic_rows, *unambiguous_rows, (4, mixed_text)]
    )
    predictions = {row.doc_id: row for row in identify_language(docs, model).collect()}
    assert {(predictions[i].lang_pred, predictions[i].score) for i in range(3)} == {
        ("und", 0.0)
    }
    assert (predictions[3].lang_pred, predictions[None].lang_pred) == ("xb", "xc")

    filtered_df = filter_by_language(docs, model)
    assert get_executed_plan(filtered_df).count("classify(") == 1
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        unambiguous_rows
    )
    assert_extra_columns_preserved(filtered_df.collect())
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["xb"]).collect()
    ] == [3]


def test_unknown_scripts_do_not_contribute_to_language_scores(spark, model):
    rng = random.Random(8)
    # Synthetic samples. A single Greek word in the training data must not make Greek a known script.
    unknown_script_texts = [
        "今天天气很好",
        "الطقس جميل اليوم",
        "σήμερα ο καιρός είναι καλός",
        "날씨가 좋아요",
    ]
    known_script_texts = [
        f"{random_text(rng, 200)} {unknown_script_texts[0] * 20}",
        f"“{random_text(rng, 30, 'xc')}” 😀",
        "jazz kemiso",
    ]
    texts = [
        *(text * 9 for text in unknown_script_texts),
        f"{random_text(rng, 20)} {unknown_script_texts[1] * 30}",
        *known_script_texts,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = {row.doc_id: row for row in identify_language(docs, model).collect()}
    assert {(predictions[i].lang_pred, predictions[i].score) for i in range(4)} == {
        ("xa", 0.0)
    }
    assert sorted(
        row.text for row in filter_by_language(docs, model).collect()
    ) == sorted(known_script_texts)


def test_language_is_undetermined_without_training_examples(spark):
    docs = make_documents_df(spark, [(1, "some words", None)], SCHEMA)
    predictions_df = identify_language(docs, train_language_model(docs))
    assert row_multiset(predictions_df.select("lang_pred", "score")) == row_multiset(
        [("und", 0.0)]
    )
