import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import SplittingTree, allocate_capped_shares, mix_sources
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources():
    weights = [Fraction(weight) for weight in (3, 1, 2, 5, 0)]
    assert allocate_capped_shares(Fraction(100), weights, [10, 1000, 50, 0, 99]) == [
        10,
        40,
        50,
        0,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), weights, [1, 2, 3, 4, 5]) == [
        1,
        2,
        3,
        4,
        0,
    ]


def test_each_quota_block_is_assigned_to_exactly_one_shard():
    quotas = np.array([700, 0, 45, 256])
    n_blocks = np.array([400, 1, 100, 128])
    tree = SplittingTree(quotas, n_blocks, n_shards=13, seed=3)
    assignments = pd.concat(tree.deal([pd.DataFrame({"id": range(13)})]))
    expected = [
        (source, *divmod(i, n_blocks[source]))
        for source in range(4)
        for i in range(quotas[source])
    ]
    assert (
        sorted(zip(assignments.number, assignments.epoch, assignments.block))
        == expected
    )
    assert set(assignments.shard.value_counts()) == {77}
    assert assignments.is_last.sum() == 3


def test_shard_allocation_follows_hypergeometric_distribution():
    quotas = np.array([300, 700])
    samples = [
        SplittingTree(quotas, quotas, 5, seed).share(3)[1][0] for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.6)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = (
        ["hot"] * 400
        + ["small"] * 20
        + [None] * 150
        + ["", "unlisted", "unwanted"] * 60
    )
    rows = [
        (i, random_text(rng, rng.randint(1, 60)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(900, None, "hot"), (901, " ", "hot"), (None, "no id", "small")]
    rows += [(902, "twice", "small")] * 2 + [(903, random_text(rng, 30_000), "long")]
    weights = {
        "hot": 1,
        "small": 9,
        None: 1,
        "": 0.1,
        "long": 20,
        "unwanted": 0,
        "absent": 1,
    }

    def run_mix(docs):
        mix = mix_sources(docs, weights, 1.5, 2, n_shards=5, block_size=300)
        return (
            mix.targets,
            mix.rows.withColumn("partition", F.spark_partition_id()).collect(),
        )

    docs = make_documents_df(spark, rows, SCHEMA)
    targets, mixed_rows = run_mix(docs)
    assert mixed_rows == run_mix(docs.repartition(7, "text"))[1]
    assert_extra_columns_preserved(mixed_rows)

    targets = {row.source: row for row in targets.collect()}
    total_size = sum(row.source_size for row in targets.values())
    assert sum(row.target for row in targets.values()) == pytest.approx(
        1.5 * total_size
    )
    assert targets["hot"].target == targets[None].target < targets["hot"].source_size
    for source, target_row in targets.items():
        sampled_size = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert abs(sampled_size - target_row.target) <= 30
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    assert [doc_counts.pop(doc_id, 0) for doc_id in (900, 901, 902, 903, None)] == [
        0,
        0,
        4,
        2,
        2,
    ]
    assert max(doc_counts.values()) == 2
    assert not {"unlisted", "unwanted"} & {row.source for row in mixed_rows}
    for partition in range(5):
        shard_sources = [row.source for row in mixed_rows if row.partition == partition]
        assert (
            sum(a != b for a, b in zip(shard_sources, shard_sources[1:]))
            > len(shard_sources) / 5
        )


def test_heavily_duplicated_source_meets_target_and_spreads_across_shards(spark):
    rng = random.Random(5)
    rows = [(i, random_text(rng, 10), "web", None) for i in range(1200)]
    rows += [
        (None, "one row " * 5, "flood", note) for note in ["a"] * 590 + [None, "b"] * 5
    ]
    docs = make_documents_df(spark, rows, f"{SCHEMA}, note string")

    def run_mix(docs):
        mix = mix_sources(
            docs, {"web": 1, "flood": 1}, 1.0, 2, n_shards=4, block_size=100
        )
        return mix.rows.withColumn("partition", F.spark_partition_id()).collect()

    mixed_rows = run_mix(docs)
    assert mixed_rows == run_mix(docs.repartition(5, "note"))
    assert_extra_columns_preserved(mixed_rows)
    assert Counter(row.source for row in mixed_rows) == {"web": 900, "flood": 900}
    duplicates_per_shard = Counter(
        row.partition for row in mixed_rows if row.source == "flood"
    )
    assert all(150 < duplicates_per_shard[partition] < 300 for partition in range(4))
