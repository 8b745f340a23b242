"""Reports on job logs and model registries across deployments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ENSEMBLE_NAME
from shelfcast.functions.calendar import parse_biweek_label
from shelfcast.functions.object_keys import is_marker, marker_fields
from shelfcast.functions.values import with_pushdown_barrier
from shelfcast.operators.joins import lookup_join
from shelfcast.schemas import TIMESTAMP

# Deduplication key for job entries.
ENTRY_KEY = ("environment", "job_type", "complete_timestamp")
POINTER_KEY = ("environment", "model")


def _completed_at() -> Column:
    return F.col("complete_timestamp").cast(TIMESTAMP)


def parse_job_entries(entries_df: DataFrame) -> DataFrame:
    """Parse each job entry's completion timestamp and its biweek's year and number."""
    year, biweek_num = parse_biweek_label(F.col("biweek"))
    return entries_df.select(
        "environment",
        "job_type",
        _completed_at().alias("completed_at"),
        "job_id",
        year.alias("year"),
        biweek_num.alias("biweek_num"),
        "elapsed_seconds",
        "model_job_id",
        "model_path",
        "parameters",
        "results",
    )


def summarize_run_times(entries_df: DataFrame) -> DataFrame:
    """Aggregate run counts and durations by job type and batch."""
    seconds = F.col("elapsed_seconds")
    deduped_df = entries_df.select(*ENTRY_KEY, "biweek", seconds).distinct()
    return deduped_df.groupBy("job_type", "biweek").agg(
        F.count("*").alias("n_runs"),
        F.count_distinct("environment").alias("n_environments"),
        F.count(seconds).alias("n_timed"),
        F.sum(seconds).alias("total_seconds"),
        F.max(seconds).alias("max_seconds"),
        F.max(_completed_at()).alias("last_completed_at"),
    )


def latest_model_pointers(updates_df: DataFrame) -> DataFrame:
    """Return the latest update per environment and model, keeping nulls. Supports streaming."""
    pointer_cols = ("update_id", "model_job_id", "biweek", "path")
    latest = F.max(F.struct("updated_at", *pointer_cols)).alias("last")
    fields = (f"last.{name}" for name in (*pointer_cols, "updated_at"))
    return updates_df.groupBy(*POINTER_KEY).agg(latest).select(*POINTER_KEY, *fields)


def _parse_results(entries_df: DataFrame) -> DataFrame:
    """Parse ``results`` into a variant, or null unless the entire string is valid JSON.

    The parser ignores anything after the first value. Wrapping the input in an array turns
    trailing content into a parse error or a second element. The input's MD5 digest is appended as
    a sentinel: the input cannot contain its own digest, so closing the array early is detected too.
    """
    sentinel = F.md5("results")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "results", F.lit(',"'), sentinel, F.lit('"]'))
    )
    parsed_df = entries_df.withColumn(
        "listed", with_pushdown_barrier(wrapped.try_cast("array<variant>"))
    )
    is_valid = F.get("listed", 1).try_cast("string") == sentinel
    return parsed_df.withColumn("results", F.when(is_valid, F.get("listed", 0))).drop(
        "listed"
    )


def _json_number(value: Column) -> Column:
    """Cast a JSON number to double. Other types, including numeric strings, become null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _result_field(name: str, data_type: str = "variant") -> Column:
    return F.try_variant_get("results", f"$.{name}", data_type)


def flatten_results(entries_df: DataFrame) -> DataFrame:
    """Flatten the JSON results into one row per family, store or ensemble score."""
    scopes = {
        "family": _result_field("family_metrics", "map<string,variant>"),
        "store": _result_field("store_metrics", "map<string,variant>"),
        "ensemble": F.create_map(F.lit("all"), _result_field("rmsle")),
    }
    scope_structs = (
        F.struct(F.lit(s).alias("scope"), m.alias("members")) for s, m in scopes.items()
    )
    entry_cols = (*ENTRY_KEY, "biweek")
    deduped_df = (
        entries_df.filter(F.col("results").isNotNull())
        .select(*entry_cols, "results")
        .distinct()
    )
    return (
        _parse_results(deduped_df)
        .select(*entry_cols, F.inline(F.array(*scope_structs)))
        .select(*entry_cols, "scope", F.explode("members").alias("series_key", "score"))
        .withColumn("score", with_pushdown_barrier(_json_number(F.col("score"))))
        .filter(F.col("score").isNotNull())
    )


def _recency_key() -> Column:
    return F.struct("complete_timestamp", "job_type")


def _ensemble_scores(entries_df: DataFrame) -> DataFrame:
    """Return the deduplicated entries that report an ensemble's ``rmsle``."""
    return (
        _parse_results(entries_df.filter(F.col("model_job_id").isNotNull()))
        .select(
            *ENTRY_KEY,
            "biweek",
            "model_job_id",
            _json_number(_result_field("rmsle")).alias("rmsle"),
        )
        .filter(F.col("rmsle").isNotNull())
        .distinct()
    )


def _latest_training_runs(entries_df: DataFrame) -> DataFrame:
    runs = entries_df.groupBy("environment", F.col("job_id").alias("model_job_id"))
    return runs.agg(F.max_by("biweek", _recency_key()).alias("trained_for"))


def _batch_rank(label: Column) -> Column:
    """Return a sort key ordering batches by year and biweek, with the historical batch first."""
    year, biweek_num = parse_biweek_label(label)
    return F.coalesce(100 * year + biweek_num, F.lit(-1))


def validate_scores(entries_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Annotate ensemble scores with their training batch, parameter batch and ``status``.

    A score is ``leaked`` if the training data included the scored biweek, and ``other_scale`` if
    the latest preceding prime batch available at scoring time differs from the training batch.
    """
    key = F.col("object_key")
    trained_for = F.col("trained_for")
    params_from = F.col("params_from")
    marker = marker_fields(key)
    scored_rank = _batch_rank(F.col("biweek"))
    completed_batch = F.struct(
        _batch_rank(F.col("batch")).alias("rank"), "batch", "since"
    )
    # collect_list stays small because an environment has at most one batch per biweek.
    prime_batches_df = (
        events_df.filter(is_marker(key) & (marker["stage"] == "prime"))
        .groupBy("environment", marker["batch"].alias("batch"))
        .agg(F.min("event_time").alias("since"))
        .groupBy("environment")
        .agg(F.collect_list(completed_batch).alias("scales"))
    )
    candidates = F.filter(
        "scales", lambda b: (b["rank"] < scored_rank) & (b["since"] <= _completed_at())
    )
    status = (
        F.when(trained_for.isNull(), "untraced")
        .when(_batch_rank(trained_for) >= scored_rank, "leaked")
        .when(params_from.isNull(), "no_params")
        .when(trained_for != params_from, "other_scale")
        .otherwise("sound")
    )
    scores_df = _ensemble_scores(entries_df)
    joined_df = lookup_join(
        scores_df, _latest_training_runs(entries_df), ["environment", "model_job_id"]
    )
    return (
        lookup_join(joined_df, prime_batches_df, ["environment"])
        .withColumn("params_from", F.array_max(candidates)["batch"])
        .select(*scores_df.columns, trained_for, params_from, status.alias("status"))
    )


def build_scorecard(entries_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Summarize the training batch, scores and serving status of each evaluated ensemble.

    Scores, training runs and pointers are each aggregated to one row per ensemble before joining.
    """
    join_keys = ["environment", "model_job_id"]
    scores = _ensemble_scores(entries_df).groupBy(*join_keys)
    scores = scores.agg(
        F.count("*").alias("n_scores"),
        F.avg("rmsle").alias("mean_rmsle"),
        F.max_by("rmsle", _recency_key()).alias("latest_rmsle"),
    )
    serving_df = latest_model_pointers(
        updates_df.filter(F.col("model") == ENSEMBLE_NAME)
    )
    joined_df = scores.join(_latest_training_runs(entries_df), join_keys, "left").join(
        serving_df, join_keys, "left"
    )
    in_service = F.col("model").isNotNull().alias("in_service")
    return joined_df.select(
        *join_keys, "trained_for", "n_scores", "mean_rmsle", "latest_rmsle", in_service
    )
