"""Operational queries on object events, completion markers, job logs, registries and metrics."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import arrivals, job_reports, markers, metrics
from shelfcast.runtime import create_scratch_folder
from shelfcast.sources.records import extract_logged_scores
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming.arrivals import keep_job_queue, keep_progress
from shelfcast.streaming.records import keep_job_log, keep_metric_rollup, keep_registry
from shelfcast.streaming.sinks import with_rocksdb_state_store


def _read_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_events")


def enqueue_biweek_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream object events and enqueue exactly one job for each biweek that becomes complete."""
    events_df = stream_table(spark, data_dir, "object_events")
    return keep_job_queue(events_df, create_scratch_folder(spark, "queue"))


def stream_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each biweek's file count and completion time from the object event stream."""
    events_df = stream_table(spark, data_dir, "object_events")
    progress_df = keep_progress(events_df, create_scratch_folder(spark, "progress"))
    return progress_df.drop("trigger_date", "processed_at")


def biweek_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each started biweek's file count, completion trigger and processed timestamp."""
    return arrivals.biweek_progress(_read_object_events(spark, data_dir))


def arrival_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enqueue decision for each object event, as of its event time."""
    return arrivals.gate_decisions(_read_object_events(spark, data_dir))


def missing_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing daily files that block each started biweek from running."""
    return arrivals.missing_files(_read_object_events(spark, data_dir))


def runnable_biweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of complete but unprocessed biweeks with their queue positions."""
    return arrivals.backlog(_read_object_events(spark, data_dir))


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily files ignored because they arrived or changed after their biweek was processed."""
    return arrivals.late_files(_read_object_events(spark, data_dir))


def latest_ingested_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each environment's latest ingested date and the date to resume uploads from."""
    return arrivals.ingestion_frontier(_read_object_events(spark, data_dir))


def stage_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage to resume each interrupted run from, based on its completion markers."""
    return markers.resume_plan(_read_object_events(spark, data_dir))


def params_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior parameter and series model versions used to score each processed biweek."""
    return markers.effective_versions(_read_object_events(spark, data_dir))


def stream_job_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming job entry to a typed job log exactly once."""
    return keep_job_log(
        stream_table(spark, data_dir, "job_log"),
        create_scratch_folder(spark, "job-log"),
    )


def job_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run counts and durations by job type and batch, across all environments."""
    return job_reports.summarize_run_times(read_table(spark, data_dir, "job_log"))


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the model update stream into a registry of each model's current pointer."""
    updates_df = stream_table(spark, data_dir, "model_updates")
    return keep_registry(updates_df, create_scratch_folder(spark, "registry"))


def registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each model's current pointer from all updates, to validate or rebuild a registry."""
    return job_reports.latest_model_pointers(
        read_table(spark, data_dir, "model_updates")
    )


def eval_results_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged evaluations into one row per family, store and ensemble score."""
    return extract_logged_scores(read_table(spark, data_dir, "job_log"))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training run, scores and serving status of each evaluated ensemble."""
    tables = (
        read_table(spark, data_dir, name) for name in ("job_log", "model_updates")
    )
    return job_reports.build_scorecard(*tables)


def evaluation_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged ensemble score for data leakage or a Box-Cox scale mismatch."""
    return job_reports.validate_scores(
        read_table(spark, data_dir, "job_log"), _read_object_events(spark, data_dir)
    )


def stream_metric_rollup_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the error metric stream to a maximum per environment and five-minute window."""
    metrics_df = stream_table(
        with_rocksdb_state_store(spark), data_dir, "metric_points"
    )
    return keep_metric_rollup(metrics_df, create_scratch_folder(spark, "metrics"))


def metric_rollup_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute maxima of all error metrics in one batch, to backfill a dashboard."""
    return metrics.five_minute_maxima(read_table(spark, data_dir, "metric_points"))


def metric_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each environment's latest error metric and the maximum in its five-minute window."""
    return metrics.latest_readings(read_table(spark, data_dir, "metric_points"))
