"""A random forest trained with Spark ML and evaluated with built-in SQL functions.

Unlike a model's ``transform``, the expression also works on array elements, so all of a
document's candidates are scored within its row, without exploding and regrouping them.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import create_scratch_folder


@dataclass(frozen=True)
class Forest:
    """All trees flattened into parallel node arrays. Both children of a leaf point to the leaf."""

    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for ``features``, averaged over all trees."""

        def descend(node: Column, _level: Column) -> Column:
            goes_left = F.get(
                features, _array_lookup(self.feature, node)
            ) <= _array_lookup(self.threshold, node)
            return F.when(goes_left, _array_lookup(self.left, node)).otherwise(
                _array_lookup(self.right, node)
            )

        def add_vote(votes: Column, root: Column) -> Column:
            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
            return votes + _array_lookup(self.positive_share, leaf)

        return F.aggregate(F.lit(self.roots), F.lit(0.0), add_vote) / len(self.roots)


def train_forest(examples: DataFrame, n_trees: int, depth: int, seed: int) -> Forest:
    """Train a random forest to predict the boolean ``label`` from the ``features`` array.

    Empty input produces a forest that always predicts probability 1.
    """
    positive_rate = examples.agg(F.avg(F.col("label").cast("double"))).first()[0]
    if positive_rate is None:
        return _build_forest(0, [0], [(0, 0.0, 0, 0, 1.0)])
    spark = examples.sparkSession
    training_data = examples.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed).fit(
        training_data
    )
    # Saving the model is the only public way to access its tree nodes.
    model_dir = create_scratch_folder(spark, "forest") / "model"
    model.save(model_dir.path)
    nodes = (
        spark.read.parquet((model_dir / "data").path)
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes.sort(key=lambda node: (node.treeID, node.id))
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    node_table = [
        (
            max(node.split.featureIndex, 0),
            (node.split.leftCategoriesOrThreshold or [0.0])[0],
            node_index.get((node.treeID, node.leftChild), i),
            node_index.get((node.treeID, node.rightChild), i),
            # Fall back to the overall positive rate if a tree's bootstrap sample is empty.
            (
                sum(counts[1:]) / sum(counts)
                if any(counts := node.impurityStats)
                else positive_rate
            ),
        )
        for i, node in enumerate(nodes)
    ]
    return _build_forest(
        depth, [node_index[tree, 0] for tree in range(n_trees)], node_table
    )


def _build_forest(depth: int, roots: list[int], nodes: list[tuple]) -> Forest:
    dtypes = (np.int32, np.int32, float, np.int32, np.int32, float)
    return Forest(depth, *map(np.array, [roots, *zip(*nodes)], dtypes))


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return F.get(F.lit(values), index)
