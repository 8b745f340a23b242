import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.secret_scan import find_candidates
from shelfcast.llm.tables import read_table
from tests.llm.support import run_sql, write_corpus
from tests.support import assert_same_rows, row_multiset, load_table


def chat_digests(spark, data_dir):
    return queries.chat_digests(read_table(spark, data_dir, "conversations"))


def redacted_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    findings = find_candidates(docs).withColumn("is_secret", F.lit(True))
    return queries.redacted_documents(docs, findings)


def join_with_table(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        load_table(data_dir, table_name).to_pandas(), on="doc_id"
    )


def assign_folds(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near_duplicates", "exact_duplicates", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), run_sql(sql, medium_dir))


def test_balanced_shards_match_reference_sql(spark, medium_dir):
    shards = queries.balanced_shards(spark, medium_dir)
    assert_same_rows(
        shards.drop("text_crc32"), run_sql(queries_sql.BALANCED_SHARDS, medium_dir)
    )
    joined_df = join_with_table(shards, medium_dir, "documents")
    assert joined_df.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in joined_df.text
    ]


def test_chat_digests_match_input_conversations(spark, medium_dir):
    chats = defaultdict(list)
    for row in load_table(medium_dir, "conversations").sort_by("turn").to_pylist():
        chats[row["conv_id"]].append((row["role"], row["text"]))
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, assistant_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, assistant_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(assistant_text),
                assistant_digest,
            )
        )
    assert row_multiset(
        row[:5] for row in chat_digests(spark, medium_dir).collect()
    ) == row_multiset(expected)


def test_quality_accuracy_on_held_out_fold(spark, medium_dir):
    joined_df = join_with_table(
        queries.quality_scores(spark, medium_dir), medium_dir, "labels"
    )
    assert (joined_df.held_out == (assign_folds(joined_df.doc_id, 5) == 0)).all()
    assert (joined_df.predicted == (joined_df.score >= 0.3)).all()
    assert (joined_df.predicted == joined_df.quality)[joined_df.held_out].mean() > 0.95


def test_language_accuracy_on_held_out_fold(spark, medium_dir):
    joined_df = join_with_table(
        queries.document_languages(spark, medium_dir), medium_dir, "documents"
    )
    assert (joined_df.held_out == (assign_folds(joined_df.doc_id, 4) == 2)).all()
    assert joined_df.score.between(0, 1).all()
    assert (joined_df.lang_pred == joined_df.lang)[joined_df.held_out].mean() > 0.95


def test_source_mix_meets_targets(spark, medium_dir):
    joined_df = join_with_table(
        queries.source_mix(spark, medium_dir), medium_dir, "documents"
    )
    assert joined_df["size"].tolist() == [
        len(text.encode().split()) for text in joined_df.text
    ]
    assert set(joined_df.taken / joined_df["size"]) == {0, 1, 2}
    by_source = joined_df.groupby(["source", "source_size", "target"], as_index=False)
    by_source = by_source[["size", "taken"]].sum()
    assert (by_source.source_size == by_source["size"]).all()
    assert by_source.target.sum() == pytest.approx(1.5 * joined_df["size"].sum())
    assert by_source.taken.tolist() == pytest.approx(
        by_source.target.tolist(), rel=0.02
    )


@pytest.mark.parametrize(
    "query",
    [
        chat_digests,
        queries.near_duplicates,
        queries.quality_scores,
        queries.document_languages,
        queries.exact_duplicates,
        redacted_documents,
        queries.deduplicated_lines,
        queries.benchmark_overlap,
        queries.source_mix,
        queries.balanced_shards,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
