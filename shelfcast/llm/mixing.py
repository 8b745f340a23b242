"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are hash-partitioned into *blocks*. A source's quota is all of its blocks
for each full epoch, plus enough blocks to reach its target; the final block is filled one document
at a time. A binary tree splits the quotas across output shards: each node samples its left half
from its own quotas without replacement. As a result, quotas sum exactly, shard sizes differ by at
most one block, and each shard's composition has the same distribution as under a global shuffle of
the blocks. Each shard then takes a contiguous range of every source's permuted blocks and shuffles
its rows locally.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import concat_ranges
from shelfcast.llm.rows import number_duplicates, unwrap_rows, wrap_rows
from shelfcast.llm.tokens import SPACED_WORD
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize, create_small_df, staged

MIN_BLOCK_SIZE = 8192
# Block size scales with the corpus to cap the block count at roughly this value.
MAX_BLOCKS = 2**24
BLOCKS_PER_SHARD = 256
MIN_SHARDS = 8

Source = str | None


@dataclass(frozen=True)
class MixResult:
    """The sampled documents and per-source targets of a mix.

    ``rows`` has one row per use of a document, and each partition is one shuffled shard.
    ``targets`` has ``source``, ``source_size`` and ``target`` for each source in the recipe.
    """

    rows: DataFrame
    targets: DataFrame


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_epochs: int = 1,
    *,
    size: Column | None = None,
    identity: Column | None = None,
    n_shards: int | None = None,
    block_size: int = MIN_BLOCK_SIZE,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents by source ``weights``, targeting ``budget`` times the total size.

    No document is used more than ``max_epochs`` times; a source's shortfall is redistributed to
    the others. Each source is within half a document of its target. ``size`` defaults to the word
    count, and ``identity``, the sampling key, defaults to a hash of id and text. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    Use the key ``None`` for a null source. Sources without a positive weight and zero-size rows,
    such as null or blank texts, are excluded. Duplicate rows and rows that share an identity are
    sampled independently, so a heavily duplicated row still meets its target and is spread across
    shards. Long texts are not truncated. All columns are preserved, regardless of name. Empty
    input returns an empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    spark = docs.sparkSession
    # The second scan only needs to know if a text has any words, so stop at the first match.
    has_size = F.col("text").rlike(SPACED_WORD) if size is None else size > 0
    size = word_count() if size is None else size
    identity = F.xxhash64("doc_id", "text") if identity is None else identity
    sources = sorted(weights, key=lambda source: (source is None, source))

    def build_source_df(schema: str, *columns) -> DataFrame:
        """Build a DataFrame with one row per recipe source, which is small enough to broadcast."""
        fields = StructType.fromDDL(f"number int, {schema}")
        records = (
            dict(zip(fields.names, row)) for row in zip(range(len(sources)), *columns)
        )
        return F.broadcast(create_small_df(spark, records, fields))

    draw = F.xxhash64(F.lit(seed), identity).alias("draw")
    df = wrap_rows(
        docs.where(has_size), F.col("source"), size.cast("long").alias("size"), draw
    )
    df = df.join(
        build_source_df("name string", sources),
        F.col("source").eqNullSafe(F.col("name")),
    )
    with staged(df.select("number", "draw", "size")) as doc_sizes:
        df, doc_sizes = _assign_unique_draws(
            df.select("row", *doc_sizes.columns), doc_sizes
        )
        totals = dict(doc_sizes.groupBy("number").agg(F.sum("size")).collect())
        sizes = [totals.get(source_id, 0) for source_id in range(len(sources))]
        targets = allocate_capped_shares(
            Fraction(budget) * sum(sizes),
            [Fraction(weights[source]) for source in sources],
            [max_epochs * source_size for source_size in sizes],
        )
        block_size = max(
            block_size, math.ceil(max(sum(sizes), sum(targets)) / MAX_BLOCKS)
        )
        n_blocks = [
            max(1, math.ceil(source_size / block_size)) for source_size in sizes
        ]
        epochs = [
            divmod(round(target), max(total, 1))
            for target, total in zip(targets, sizes)
        ]
        layout = build_source_df(
            "n_blocks long, room long", n_blocks, [rem for _, rem in epochs]
        )
        block = F.pmod("draw", "n_blocks")
        cutoffs = materialize(
            _find_cutoff_blocks(
                doc_sizes.join(layout, "number").withColumn("block", block)
            )
        )

    extra_blocks = dict(cutoffs.select("number", F.col("block") + 1).collect())
    quotas = [
        n_full * n_blocks[i] + extra_blocks.get(i, 0)
        for i, (n_full, _) in enumerate(epochs)
    ]
    n_shards = n_shards or max(MIN_SHARDS, math.ceil(sum(quotas) / BLOCKS_PER_SHARD))
    tree = SplittingTree(
        np.array(quotas, np.int64), np.array(n_blocks, np.int64), n_shards, seed
    )
    assignments = spark.range(n_shards).mapInPandas(
        tree.deal, "shard int, number int, epoch int, block long, is_last boolean"
    )
    cutoffs = cutoffs.withColumn("is_last", F.lit(True))
    assignments = materialize(
        lookup_join(assignments, cutoffs, ["number", "block", "is_last"]).drop(
            "is_last"
        )
    )

    df = df.join(layout, "number").withColumn("block", block)
    shuffled = (
        lookup_join(df, assignments, ["number", "block"], "inner")
        .where(F.col("only").isNull() | F.array_contains("only", F.col("draw")))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.xxhash64("draw", "epoch"), "number")
    )
    report = build_source_df(
        "source string, source_size long, target double",
        sources,
        sizes,
        map(float, targets),
    )
    return MixResult(unwrap_rows(shuffled), report.drop("number"))


def allocate_capped_shares(
    total: Fraction, weights: list[Fraction], caps: list[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess."""
    shares = [Fraction(0)] * len(weights)
    eligible = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[i] for i in eligible)
    for i in sorted(eligible, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total -= shares[i]
        remaining_weight -= weights[i]
    return shares


@dataclass(frozen=True)
class SplittingTree:
    """Splits per-source block quotas across shards.

    Each node's RNG is seeded by its position in the tree, so any task can traverse from the root
    to a shard independently and get a result consistent with the other shards.
    """

    quotas: np.ndarray
    n_blocks: np.ndarray
    n_shards: int
    seed: int

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's block offset and block count within each source's quota."""
        total = int(self.quotas.sum())
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low, high = 0, self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            left_size = total * middle // self.n_shards - total * low // self.n_shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_size)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def deal(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield the blocks assigned to each shard ``id`` from every source's permuted quota."""
        strides, shifts = self._permutations()
        for batch in batches:
            for shard in batch["id"]:
                offsets, counts = self.share(shard)
                source = np.repeat(np.arange(len(counts)), counts)
                quota = self.quotas[source]
                index = (
                    concat_ranges(offsets, counts) * strides[source] + shifts[source]
                ) % quota
                epoch, block = np.divmod(index, self.n_blocks[source])
                blocks = {"number": source, "epoch": epoch, "block": block}
                yield pd.DataFrame(
                    {"shard": shard, **blocks, "is_last": index == quota - 1}
                )

    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate affine permutations, which suffice because block contents are already random."""
        rng = np.random.default_rng(self.seed)
        moduli = np.maximum(self.quotas, 1)
        strides = rng.integers(moduli)
        shifts = rng.integers(moduli)
        while (not_coprime := np.gcd(strides, moduli) > 1).any():
            strides += not_coprime
        return strides, shifts


def _assign_unique_draws(
    docs: DataFrame, doc_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate ``draw`` values consistently in ``docs`` and its narrow projection."""
    keys = ["number", "draw"]
    dup_keys = materialize(
        doc_sizes.groupBy(*keys).count().where("count > 1").select(*keys)
    )
    if dup_keys.isEmpty():
        return docs, doc_sizes
    dup_rows = lookup_join(docs, dup_keys, keys, "left_semi")
    dup_rows = number_duplicates(
        dup_rows.withColumn("draw", F.xxhash64("draw", F.to_json("row"))), keys
    )
    rehashed = materialize(dup_rows.withColumn("draw", F.xxhash64("draw", "copy")))

    def with_new_draws(df: DataFrame) -> DataFrame:
        return lookup_join(df, dup_keys, keys, "left_anti").unionByName(
            rehashed.select(df.columns)
        )

    return with_new_draws(docs), with_new_draws(doc_sizes)


def _select_cutoff_unit(df: DataFrame, unit: str) -> DataFrame:
    """Return the rows of the ``unit`` that exhausts each source's remaining quota, ``room``.

    In the result, ``room`` is the quota remaining at the start of that unit.
    """
    units = df.groupBy("number", "room", unit).agg(F.sum("size").alias("held"))
    offset = F.sum("held").over(Window.partitionBy("number").orderBy(unit)) - F.col(
        "held"
    )
    cutoffs = units.withColumn("room", F.col("room") - offset).where(
        "room > 0 AND room <= held"
    )
    return df.drop("room").join(F.broadcast(cutoffs.drop("held")), ["number", unit])


def _find_cutoff_blocks(doc_sizes: DataFrame) -> DataFrame:
    """Find the final ``block`` of each source's partial epoch and the draws selected from it.

    Searches block ranges first, so no single task sums all the blocks of a large source.
    """
    block_range = F.floor(F.col("block") / F.ceil(F.sqrt("n_blocks")))
    cutoff_rows = _select_cutoff_unit(
        _select_cutoff_unit(doc_sizes.withColumn("stretch", block_range), "stretch"),
        "block",
    )
    docs = cutoff_rows.groupBy("number", "block", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    return docs.groupBy("number").applyInPandas(
        _fill_remaining_quota, "number int, block long, only array<long>"
    )


def _fill_remaining_quota(block: pd.DataFrame) -> pd.DataFrame:
    """Greedily select documents that fit the remaining quota, in random order.

    The smallest skipped document is then added if it brings the total closer to the target.
    """
    block = block.sort_values("draw")
    remaining = int(block["room"].iloc[0])
    selected = []
    skipped = []
    for size, draw in zip(block["size"], block["draw"]):
        if size <= remaining:
            selected.append(draw)
            remaining -= size
        else:
            skipped.append((size, draw))
    if skipped and min(skipped)[0] < 2 * remaining:
        selected.append(min(skipped)[1])
    return block.iloc[:1][["number", "block"]].assign(only=[selected])
