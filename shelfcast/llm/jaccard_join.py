"""Exact n-gram Jaccard self-join using prefix trees, and near-duplicate removal.

1. :mod:`~shelfcast.llm.shingle_sets` orders all shingles by ascending frequency. Sets without a
   shared shingle in their prefix are pruned.
2. Duplicates, and texts that differ only in shingles unique to them, collapse into one counted set.
3. Each set is replicated to the buckets (``homes``) of its prefix tokens. Most tokens in a cluster
   of near duplicates share a bucket, so a set is shuffled a few times rather than once per token.
   An oversized bucket is split into blocks, and each pair of blocks is one *tile* of bounded size.
4. A tile indexes one block in a :class:`~shelfcast.llm.set_trie.SetTrie` and probes it with the
   other. Each pair is found once, in the bucket of its first common token. Tiles return link counts
   and a spanning forest, one row per set, and never emit the pairs themselves.
5. The forests are merged into connected components.

Counting links requires every tile of a bucket. Components need fewer: adjacent blocks are joined
first, and then only the sets outside a bucket's largest component are compared with the rest.
"""

from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.rows import filter_by_decisions
from shelfcast.llm.set_trie import SetTrie, meets_jaccard_threshold
from shelfcast.llm.shingle_sets import build_ordered_sets
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize, settings, staged, target_parallelism

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_SETS = 1024
BLOCK_TOKENS = 2**20

# In a ring of up to three blocks, every pair of blocks is adjacent.
_HAS_DISTANT_BLOCKS = "blocks > 3"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are separated by ASCII whitespace, and A-Z is lowercased. Shingles are compared by 64-bit
    hashes. The result has one row per input row:

    - ``doc_id``, ``row_key`` and ``n_shingles``;
    - ``component_id``: the smallest id in the row's connected component, including its own;
    - ``n_links``: the number of other rows it is directly linked to, if ``count_links`` is set;
    - ``kept``: true for one row per component, whose id is ``component_id``.

    A text with fewer than ``width`` words is one shingle; a null or blank text has no shingles or
    links. Long texts are not truncated. Every row is a document, even if its id is duplicated or
    null; a component with only null ids has a null ``component_id``. Only ``doc_id`` and ``text``
    are read, and empty input returns an empty result. ``block_sets`` controls task size and does
    not affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold in (0, 1]")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        # The shingle shuffle is the only large one, so delete its files as soon as it is consumed.
        with settings(docs.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            doc_sets = stage(build_ordered_sets(docs, width, threshold_ratio))
        dedup_key = F.array(F.get("homes", 0), F.xxhash64("n_shingles", "tokens"))
        candidates = doc_sets.filter(F.size("homes") > 0).withColumn(
            "copy_key", dedup_key
        )
        unique_sets = stage(_deduplicate_sets(candidates))
        bucketed_sets = unique_sets.drop("copy_key", "first")
        bucketed_sets = bucketed_sets.withColumn(
            "home", F.explode(F.array_distinct("homes"))
        )
        n_blocks = F.ceil(F.sum(_block_fraction(block_sets))).alias("blocks")
        oversized_buckets = stage(
            bucketed_sets.groupBy("home").agg(n_blocks).filter("blocks > 1")
        )
        bucketed_sets = lookup_join(bucketed_sets, oversized_buckets, ["home"]).fillna(
            1, "blocks"
        )

        matches = stage(
            _join_block_pairs(
                _assign_blocks(bucketed_sets, only_neighbours=not count_links),
                threshold_ratio,
            )
        )
        roots = find_connected_components(matches.filter("root < node"), stack)
        if (
            not count_links
            and not oversized_buckets.filter(_HAS_DISTANT_BLOCKS).isEmpty()
        ):
            remaining_blocks = _assign_cross_component_blocks(
                bucketed_sets.filter(_HAS_DISTANT_BLOCKS), roots, block_sets
            )
            matches = matches.union(
                stage(_join_block_pairs(remaining_blocks, threshold_ratio))
            )
            edges = matches.filter("root < node").drop("links")
            roots = find_connected_components(edges.union(roots), stack)

        clustered = lookup_join(
            candidates,
            stage(
                _resolve_duplicate_clusters(
                    unique_sets, matches, roots, threshold_ratio
                )
            ),
            ["copy_key"],
        )
        clustered = clustered.unionByName(
            doc_sets.filter(F.size("homes") == 0), allowMissingColumns=True
        )
        canonical_row = F.coalesce("keeper", F.struct("row_key", "row_id"))
        result = clustered.select(
            "row_key.doc_id",
            "n_shingles",
            canonical_row["row_key"]["doc_id"].alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
            (canonical_row["row_id"] == F.col("row_id")).alias("kept"),
            "row_key",
        )
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`jaccard_join` keeps, preserving all columns."""
    return filter_by_decisions(
        docs, jaccard_join(docs, width, threshold, count_links=False)
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Collapse rows with the same size and tokens, as they are equally similar to any other row."""
    return candidates.groupBy("copy_key").agg(
        F.min("row_id").alias("node"),
        F.min(F.struct("row_key", "row_id")).alias("first"),
        F.count("*").alias("copies"),
        *(
            F.first(name).alias(name)
            for name in ("n_shingles", "tokens", "weights", "homes")
        ),
    )


def _block_fraction(block_sets: int) -> Column:
    return F.least(
        F.greatest(F.size("tokens") / BLOCK_TOKENS, F.lit(1 / block_sets)), F.lit(1)
    )


def _assign_blocks(bucketed_sets: DataFrame, only_neighbours: bool) -> DataFrame:
    """Assign each row a ``block`` and the blocks to join (``meets``): all, or adjacent ones."""
    block = F.pmod(F.xxhash64("node"), "blocks")
    n_blocks = F.col("blocks")
    adjacent_blocks = F.array_distinct(
        F.array(*(F.pmod(block + offset, n_blocks) for offset in (-1, 0, 1)))
    )
    paired_blocks = (
        adjacent_blocks if only_neighbours else F.sequence(F.lit(0), n_blocks - 1)
    )
    return bucketed_sets.withColumns({"block": block, "meets": paired_blocks})


def _assign_cross_component_blocks(
    bucketed_sets: DataFrame, roots: DataFrame, block_sets: int
) -> DataFrame:
    """Assign and pair blocks, skipping pairs where both are in the bucket's largest component."""
    bucketed_sets = lookup_join(bucketed_sets, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes = bucketed_sets.groupBy("home", "root").agg(
        F.sum(_block_fraction(block_sets)).alias("load")
    )
    bucket_stats = component_sizes.groupBy("home").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil(F.max("load")).alias("inner"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer"),
    )
    in_largest = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_other_blocks = F.col("outer")
    block = F.when(in_largest, n_other_blocks + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, n_other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), n_other_blocks - 1 + F.when(in_largest, 0).otherwise(F.col("inner"))
    )
    unresolved_sets = lookup_join(
        bucketed_sets,
        materialize(bucket_stats.filter(n_other_blocks > 0)),
        ["home"],
        "inner",
    )
    return unresolved_sets.withColumns({"block": block, "meets": paired_blocks})


def _join_block_pairs(block_assignments: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each tile and return each linked set's ``node``, tile-local ``root`` and ``links``."""
    tile_key = ("home", "low_block", "high_block")
    tile_rows = block_assignments.withColumn("other", F.explode("meets")).select(
        *("home", "block", "node", "copies", "n_shingles", "tokens", "weights"),
        F.transform("homes", lambda bucket: bucket == F.col("home")).alias("at_home"),
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
    )
    # Tiles are small in bytes but compute-heavy, so AQE must not coalesce their partitions.
    tile_rows = tile_rows.repartition(
        target_parallelism(block_assignments.sparkSession), *tile_key
    )
    return tile_rows.groupBy(*tile_key).applyInArrow(
        lambda tile: _join_tile(tile, threshold), "node long, root long, links long"
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    nodes = tile["node"].to_numpy()
    duplicate_counts = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    build_block = tile["low_block"][0].as_py()
    probe_block = tile["high_block"][0].as_py()
    sets, weights, in_bucket = _reindex_tokens(tile)
    trie = SetTrie(
        sets,
        tile["n_shingles"].to_numpy(),
        weights,
        np.flatnonzero(block == build_block),
    )

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for probe, matches in trie.search(
        np.flatnonzero(block == probe_block), threshold, in_bucket
    ):
        if build_block == probe_block:
            matches = matches[matches < probe]
        link_counts[matches] += duplicate_counts[probe]
        link_counts[probe] += duplicate_counts[matches].sum()
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "links": link_counts[is_linked],
        }
    )


def _reindex_tokens(tile: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Drop tokens that occur only once in the tile and assign dense ids to the rest.

    Returns the reindexed sets, the token weights, and a mask of the tokens in the tile's bucket.
    """
    offsets = lengths_to_offsets(list_lengths(tile["tokens"]))
    _, first_indices, token_ids, counts = np.unique(
        flatten_lists(tile["tokens"]),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    in_bucket = np.zeros(len(counts), bool)
    in_bucket[token_ids[concat_ranges(offsets[:-1], list_lengths(tile["at_home"]))]] = (
        flatten_lists(tile["at_home"])
    )
    is_shared = counts > 1
    keep_mask = is_shared[token_ids]
    sets = np.split(
        (np.cumsum(is_shared) - 1)[token_ids[keep_mask]],
        lengths_to_offsets(keep_mask)[offsets[1:-1]],
    )
    return (
        sets,
        flatten_lists(tile["weights"])[first_indices[is_shared]],
        in_bucket[is_shared],
    )


def _resolve_duplicate_clusters(
    unique_sets: DataFrame, matches: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the component's canonical row and per-row link count for each linked ``copy_key``."""
    overlap = F.aggregate(
        "weights", F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    duplicate_links = F.when(
        meets_jaccard_threshold(overlap, 2 * F.col("n_shingles"), threshold),
        F.col("copies") - 1,
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = (
        unique_sets.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.zeroifnull("links") + F.zeroifnull(duplicate_links))
        .filter("n_links > 0")
    )
    canonical_rows = linked_sets.groupBy("root").agg(F.min("first").alias("keeper"))
    return lookup_join(linked_sets, canonical_rows, ["root"], "inner").select(
        "copy_key", "keeper", "n_links"
    )
