import hashlib

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    tree_reduce_duplicates,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
)
from tests.support import row_multiset

LONG_TEXT = "long text " * 100_000
# The first row of each group is the one that deduplication should keep.
DUPLICATE_GROUPS = [
    [(7, "a  b\n"), (1, "ab"), (2, "a\x0bb"), (8, " ab\t\r"), (None, "a b  ")],
    [(3, "a\xa0b")],
    [(4, "AB")],
    [(11, " "), (9, None), (10, "")],
    [(12, "😀é"), (12, "😀é"), (13, "😀é")],
    [(None, "no id")],
    [(15, LONG_TEXT + " "), (14, LONG_TEXT)],
    [(14, LONG_TEXT + "x")],
    [(doc_id, "flood") for doc_id in range(100, 400)],
]
ROWS = [row for group in DUPLICATE_GROUPS for row in reversed(group)]


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_duplicate_groups_are_independent_of_fan_in(spark, fan_in):
    expected = []
    for group in DUPLICATE_GROUPS:
        keep_id, text = group[0]
        digest = hashlib.sha256(b"".join(text.encode().split())).digest()
        expected += [
            (row[0], keep_id, len(group), not i, digest) for i, row in enumerate(group)
        ]
    result = mark_exact_duplicates(make_documents_df(spark, ROWS), fan_in).collect()
    assert row_multiset(
        (*row[:4], bytes(row.digest)) for row in result
    ) == row_multiset(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    result = drop_exact_duplicates(make_documents_df(spark, ROWS)).collect()
    assert row_multiset(row[:2] for row in result) == row_multiset(
        group[0] for group in DUPLICATE_GROUPS
    )
    assert_extra_columns_preserved(result)


def test_tree_reduce_separates_hash_collisions_without_extra_shuffles(spark):
    entries = spark.range(100).select(
        F.lit(b"same").alias("digest"),
        F.lit(4).alias("n_bytes"),
        (F.col("id") % 2).alias("witness"),
        F.struct("id").alias("rank"),
    )
    merged = tree_reduce_duplicates(entries, fan_in=2)
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(merged)
    assert row_multiset(merged.select("best.id", "group_size")) == row_multiset(
        [(0, 50), (1, 50)]
    )
