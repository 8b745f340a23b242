"""Predefined queries that each apply one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import recipe
from shelfcast.llm.chat_trees import format_chat_trees, decode_conversations
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.exact_dedup import mark_exact_duplicates
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.language import identify_language
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.mixing import mix_sources, word_count
from shelfcast.llm.quality import score_quality, train_quality_model
from shelfcast.llm.rows import number_duplicates, total_span_length, text_bytes
from shelfcast.llm.secret_scan import scan_secrets, train_secret_filter
from shelfcast.llm.sharding import assign_shards, record_bytes
from shelfcast.llm.tables import read_table
from shelfcast.runtime import materialize, staged


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, decode them from their tokens, and hash the result.

    Matching these digests against the input's verifies that the round trip is lossless and that
    the loss mask covers exactly the assistant's messages.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return decode_conversations(format_chat_trees(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
        "n_shared_tokens",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clustered = jaccard_join(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~recipe.is_quality_holdout())
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        _coalesce_false(recipe.is_quality_holdout()).alias("held_out"),
        "score",
        (F.col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(docs, recipe.language_model(docs)).select(
        "doc_id",
        _coalesce_false(recipe.is_language_holdout()).alias("held_out"),
        "lang_pred",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def redacted_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Redact secrets from each document using a filter trained on labelled ``findings``."""
    model = train_secret_filter(findings)
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return scan_secrets(docs, model).select(
        "doc_id", "n_candidates", n_secrets, "secrets", "text"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_runs"),
        total_span_length(F.col("removed")).alias("removed_bytes"),
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        word_count().alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    docs = materialize(number_duplicates(sizes, sizes.columns)).withColumn(
        "identity", F.struct("*")
    )
    mix = mix_sources(
        docs,
        recipe.source_weights(docs),
        recipe.MIX_BUDGET,
        recipe.MAX_EPOCHS,
        size=F.col("size"),
        identity=F.col("identity"),
    )
    sampled_sizes = mix.rows.groupBy("identity").agg(F.sum("size").alias("taken"))
    targets = mix.targets.withColumnRenamed("source", "name")
    return (
        docs.join(sampled_sizes, "identity", "left")
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, range-partitioned by id and balanced by bytes."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        # The final sort key avoids skew by letting a heavily duplicated row span partitions.
        F.monotonically_increasing_id().alias("serial"),
    )
    with staged(records) as records:
        ordered = records.orderBy(
            F.asc_nulls_last("doc_id"), "size", "text_crc32", "serial"
        )
        sharded = assign_shards(ordered, recipe.N_SHARDS, F.col("size"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _coalesce_false(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))
