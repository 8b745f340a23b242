"""Document quality classification using boosted trees on full-text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import flatten_lists, to_list_array, split_text_batches
from shelfcast.llm.flat_trees import BoostingSettings, FlatTrees, fit_trees
from shelfcast.llm.rows import (
    limit_arrow_batch_size,
    bounded_sample,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from shelfcast.llm.text_statistics import text_statistics
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import staged

MAX_EXAMPLES = 30_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingSettings = BoostingSettings(),
) -> FlatTrees:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    Examples are deduplicated by text, and conflicting labels are averaged. At most
    ``max_examples`` are used, without truncation. Labels that are null, have a null id or match no
    document are ignored. With no training data, the model scores every text 0.5. The result is
    independent of row order.
    """
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.avg(F.col("quality").cast("decimal(1, 0)")).alias("label")
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    labelled = lookup_join(texts.drop("text"), doc_labels, ["doc_id"], "inner")
    examples = labelled.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").cast("double").alias("label")
    )
    with staged(examples) as examples:
        sample = F.broadcast(bounded_sample(examples, F.col("text_hash"), max_examples))
        features = texts.join(sample, ["doc_id", "text_hash"]).mapInArrow(
            _extract_features, "text_hash long, label double, statistics array<float>"
        )
        table = features.dropDuplicates(["text_hash"]).toArrow().sort_by("text_hash")
    matrix = flatten_lists(table["statistics"]).reshape(
        len(table), len(text_statistics([b""]))
    )
    return fit_trees(matrix, table["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: FlatTrees) -> DataFrame:
    """Add ``score``, the predicted probability that the document is high quality.

    The full ``text`` is the only input. Null texts are scored as empty strings, and identical
    texts get identical scores. An existing ``score`` column is overwritten, and other columns are
    preserved. Empty input returns an empty DataFrame. Does not shuffle.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = split_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(model.predict(_feature_matrix(chunk)) for chunk in chunks)]
            )
        )

    limit_arrow_batch_size(docs.sparkSession)
    return unwrap_rows(
        wrap_rows(docs, score(text_bytes()).alias("score")), score=F.col("score")
    )


def _feature_matrix(chunk: pa.RecordBatch) -> np.ndarray:
    columns = text_statistics(chunk["text"].to_pylist()).values()
    return np.column_stack(list(columns)).astype(np.float32)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        matrix = _feature_matrix(chunk)
        statistics = to_list_array(
            np.arange(len(chunk) + 1) * matrix.shape[1], matrix.ravel()
        )
        yield chunk.select(["text_hash", "label"]).append_column(
            "statistics", statistics
        )
