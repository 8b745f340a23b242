"""Track biweek progress and queue due jobs from a stream of file arrival events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import biweek_start
from shelfcast.operators.arrivals import (
    BIWEEK_KEY,
    MAX_FILES,
    describe_progress,
    due_jobs,
    gate_notices,
)
from shelfcast.sources.files import Location
from shelfcast.streaming.sinks import upsert_stream


def _aggregate_progress(events: DataFrame) -> DataFrame:
    """Aggregate file and marker first-seen times into one state row per environment and biweek.

    ``min`` is insensitive to event order and duplicates. It is also partially aggregated before
    the shuffle, so a high-volume environment does not cause skew.
    """
    slot, time = F.col("slot"), F.col("event_time")
    first_seen = F.array(
        *(F.min(F.when(slot == index, time)) for index in range(MAX_FILES))
    )
    state = gate_notices(events).groupBy(*BIWEEK_KEY)
    state = state.agg(
        first_seen.alias("first_seen"),
        F.min(F.when(slot.isNull(), time)).alias("processed_at"),
    )
    arrivals = F.transform(
        "first_seen",
        lambda ts, index: F.struct(ts.alias("first_seen"), index.alias("slot")),
    )
    summary_cols = {
        "files_present": F.size(F.array_compact("first_seen")).cast("long"),
        "last_arrival": F.array_max(arrivals),
    }
    return describe_progress(state.withColumns(summary_cols))


def keep_progress(events: DataFrame, folder: Location) -> DataFrame:
    """Incrementally maintain the :func:`shelfcast.operators.arrivals.biweek_progress` table."""
    partition_expr = 100 * F.col("year") + F.col("biweek")
    return upsert_stream(
        _aggregate_progress(events), folder, BIWEEK_KEY, partition_expr
    )


def keep_job_queue(events: DataFrame, folder: Location) -> DataFrame:
    """Queue one job for each biweek that becomes complete.

    A late event updates the job if it shows that the biweek was complete earlier, or withdraws
    the job if it shows that the biweek had already been processed by then.
    """
    keys = ["environment", "job_label"]
    partition_expr = F.unix_date(biweek_start(F.col("trigger_date")))
    queue = upsert_stream(
        due_jobs(_aggregate_progress(events)), folder, keys, partition_expr
    )
    return queue.filter(~F.col("withdrawn")).drop("withdrawn")
