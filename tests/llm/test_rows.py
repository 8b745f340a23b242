from collections import Counter
from contextlib import ExitStack

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import rows as rows_module
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.rows import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    limit_arrow_batch_size,
    bounded_sample,
    filter_by_decisions,
    number_duplicates,
    row_key,
)
from shelfcast.runtime import settings
from tests.support import row_multiset, make_df


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    kind = F.when(F.col("id") < 300, "rare").otherwise("common")
    value = F.least("id", F.lit(4000))
    df = spark.range(6000).select(kind.alias("kind"), value.alias("value"))
    sample, repartitioned_sample = (
        bounded_sample(input_df, F.col("value"), 200, F.col("kind")).collect()
        for input_df in (df, df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert len(set(sample)) == len(sample) <= 200
    assert min(Counter(row.kind for row in sample).values()) > 40


@pytest.mark.parametrize("balanced", [True, False])
def test_sample_is_unaffected_by_heavy_duplication(spark, balanced):
    kind = F.when(F.col("value") < 40, "flooded").otherwise("plain").alias("kind")
    value = F.when(F.col("id") < 3000, F.col("id")).otherwise(0).alias("value")
    baseline_sample, skewed_input_sample = (
        bounded_sample(
            spark.range(n_rows).select(value).select(kind, "value"),
            F.col("value"),
            200,
            F.col("kind") if balanced else None,
        ).collect()
        for n_rows in (3000, 100_000)
    )
    assert skewed_input_sample == baseline_sample
    assert 100 < len(skewed_input_sample) <= 200
    assert (
        not balanced or sum(row.kind == "flooded" for row in skewed_input_sample) == 40
    )


def test_bitmap_collisions_do_not_drop_kept_rows(spark, monkeypatch):
    monkeypatch.setattr(rows_module, "BITMAP_CELLS", 2)
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    decisions = docs.select(row_key(), (F.col("doc_id") % 3 > 0).alias("kept"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert row_multiset(filter_by_decisions(docs, decisions)) == row_multiset(
            (i, "a") for i in range(300) if i % 3
        )


def test_connected_components_of_long_path_and_star_graph(spark):
    path = [(node * 37) % 101 for node in range(40)]
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(200, 500))]
    edges_df = make_df(
        spark, "node long, root long", ((max(edge), min(edge)) for edge in edges)
    )
    expected = [(node, 0) for node in path[1:]] + [
        (node, 200) for node in [900, *range(201, 500)]
    ]
    with ExitStack() as exit_stack:
        assert row_multiset(
            find_connected_components(edges_df, exit_stack)
        ) == row_multiset(expected)


def test_arrow_batch_size_is_limited_unless_overridden_by_session(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 200, 1, 1).select(
        F.repeat(F.lit("a"), 100_000).alias("text")
    )
    max_batch_bytes = (
        texts_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
    )
    assert max_batch_bytes < ARROW_BATCH_BYTES + 200_000
    with settings(spark, {ARROW_BATCH_SETTING: "1g"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "1g"


def test_duplicates_are_numbered_consecutively_across_batches(spark):
    counts = {"flood": 25, None: 10, "single": 1}
    df = make_df(spark, "key string", ((key,) for key in Counter(counts).elements()))
    expected = [(key, i) for key, count in counts.items() for i in range(count)]
    assert row_multiset(number_duplicates(df, ["key"], per_batch=10)) == row_multiset(
        expected
    )
