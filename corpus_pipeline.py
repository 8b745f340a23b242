"""Pipeline that turns raw documents into shuffled, balanced training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves the columns of
``docs``, including extra columns with any name. All stages accept empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import recipe
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.language import filter_by_language
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.tables import read_table
from shelfcast.runtime import staged


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose dominant language appears in the corpus's ``lang`` column.

    Drops texts that are null, contain no letters or are mostly in an unknown script. A row's own
    ``lang`` may be null or incorrect, and duplicate rows are kept or dropped together. If there
    are no labeled rows to train on, the result is empty.
    """
    return filter_by_language(docs, recipe.language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Identical rows are deduplicated too. Texts with no words never match, so all are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table anywhere in their text.

    Matching uses only the text, so null texts are kept and null or duplicate ids have no effect.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them.

    A null source is treated as its own source. Texts with no words are dropped, and duplicate
    rows are sampled individually.
    """
    weights = recipe.source_weights(docs)
    return mix_sources(docs, weights, recipe.MIX_BUDGET, recipe.MAX_EPOCHS).rows


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` in shuffled order, overwriting existing values.

    Null texts have the same weight as empty strings, and each duplicate row gets its own slot.
    """
    return assign_shards(docs, recipe.N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the ``documents`` table, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        # The final stage materializes its own input, so the staging tables can be cleaned up.
        return final_stage(spark, docs, sf_dir)
