import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.tables import read_table
from shelfcast.runtime import materialize
from tests.llm.support import assert_extra_columns_preserved, random_text, write_corpus


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(13)
    question = random_text(rng, 14)

    def make_doc(doc_id, text, lang="xa", source="web"):
        return doc_id, text, lang, source, None

    clean = [
        make_doc(
            i, random_text(rng, 80, lang), lang, rng.choice(["books", "web", None])
        )
        for i, lang in enumerate(["xa", "xb"] * 40)
    ]
    clean += [
        make_doc(None, random_text(rng, 50), None),
        make_doc(90, random_text(rng, 30_000), source="a"),
    ]
    unknown_lang = [make_doc(100, None), make_doc(101, ""), make_doc(102, "1 2 3")]
    # Synthetic text in a script that no labelled document uses.
    unknown_lang += [make_doc(106, "今天天气很好" * 20, None)]
    duplicates = [
        clean[0],
        make_doc(103, clean[2][1].upper()),
        make_doc(104, clean[4][1] + " more"),
    ]
    contaminated = [make_doc(105, f"{random_text(rng, 40)} {question}")]
    expected_drops = {
        "language_id": unknown_lang,
        "near_duplicates": duplicates,
        "decontamination": contaminated,
    }
    row_counts = Counter([*clean, *unknown_lang, *duplicates, *contaminated])
    data_dir = write_corpus(
        tmp_path, documents=row_counts.elements(), benchmark=[(1, question)]
    )

    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        result = docs.collect()
        previous_counts = row_counts
        row_counts = Counter(row[:5] for row in result)
        assert docs.columns == columns
        assert_extra_columns_preserved(
            result, replaced=("shard", "slot") if name == "sharding" else ()
        )
        if name == "source_mixing":
            assert set(row_counts) <= set(clean) and max(row_counts.values()) == 2
        else:
            assert row_counts == previous_counts - Counter(expected_drops.get(name, []))
    assert len({(row.shard, row.slot) for row in result}) == len(result)


EDGE_CASE_ROWS = [
    (None, None),
    (1, None),
    (2, ""),
    (3, "a tie"),
    (3, "a tie"),
    (None, "a tie"),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", []),
        ("near_duplicates", EDGE_CASE_ROWS[:4]),
        ("decontamination", EDGE_CASE_ROWS),
        ("source_mixing", [*EDGE_CASE_ROWS[3:], (None, "a tie")]),
        ("sharding", EDGE_CASE_ROWS),
    ],
)
def test_each_stage_handles_mostly_null_rows(spark, tmp_path, name, expected):
    data_dir = write_corpus(
        tmp_path, documents=EDGE_CASE_ROWS, benchmark=[(None, None)]
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, read_table(spark, data_dir, "documents"), data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(expected)


def test_pipeline_produces_balanced_shards(spark, medium_dir):
    shards = corpus_pipeline.run(spark, medium_dir).toPandas()
    doc_bytes = shards.text.map(lambda text: len(text.encode()) + 8)
    shard_bytes = doc_bytes.groupby(shards.shard).sum()
    assert shard_bytes.index.tolist() == list(range(24))
    assert (shard_bytes - shard_bytes.mean()).abs().max() <= doc_bytes.max()
    assert shards.groupby("text").doc_id.nunique().max() == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
