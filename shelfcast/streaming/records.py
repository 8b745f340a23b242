"""Streaming jobs for job log entries, model registry writes and published error metrics.

Late rows must never be dropped, so none of these streams has a watermark. State for the
five-minute windows therefore grows without bound, so read the metrics with a session from
:func:`~shelfcast.streaming.sinks.with_rocksdb_state_store`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.job_reports import (
    POINTER_KEY,
    latest_model_pointers,
    parse_job_entries,
)
from shelfcast.operators.metrics import five_minute_maxima
from shelfcast.sources.files import Location
from shelfcast.streaming.sinks import (
    append_distinct,
    day_bucket_partition,
    upsert_stream,
)

REGISTRY_PARTITIONS = 16


def keep_job_log(entries: DataFrame, folder: Location) -> DataFrame:
    """Parse and deduplicate job entries, then append them to a typed job log."""
    keys = ("environment", "job_type", "completed_at")
    return append_distinct(
        parse_job_entries(entries), folder, keys, F.to_date("completed_at")
    )


def keep_registry(writes: DataFrame, folder: Location) -> DataFrame:
    """Upsert the latest pointer for each environment and model."""
    partition_expr = F.pmod(F.xxhash64(*POINTER_KEY), F.lit(REGISTRY_PARTITIONS))
    return upsert_stream(
        latest_model_pointers(writes), folder, POINTER_KEY, partition_expr
    )


def keep_metric_rollup(points: DataFrame, folder: Location) -> DataFrame:
    """Upsert the maximum published error metric per environment and five-minute window."""
    keys = ["environment", "window_start"]
    partition_expr = day_bucket_partition("window_start", "environment")
    return upsert_stream(five_minute_maxima(points), folder, keys, partition_expr)
