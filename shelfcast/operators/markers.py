"""Track pipeline progress across deployments from object events for completion markers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import STAGE_FOLDERS
from shelfcast.functions.calendar import PERIOD_COLUMNS
from shelfcast.functions.object_keys import is_marker, marker_fields


def marked_batches(events_df: DataFrame) -> DataFrame:
    """Return the completed ``stages`` and ``last_marked_at`` per environment and batch."""
    key = F.col("object_key")
    markers_df = events_df.filter(is_marker(key)).withColumns(marker_fields(key))
    return markers_df.groupBy("environment", "batch", *PERIOD_COLUMNS).agg(
        F.collect_set("stage").alias("stages"),
        F.max("event_time").alias("last_marked_at"),
    )


def resume_plan(events_df: DataFrame) -> DataFrame:
    """Return each batch's first stage without a marker, even if later stages are complete."""
    pending_stages = F.array_except(F.lit(list(STAGE_FOLDERS)), "stages")
    return marked_batches(events_df).select(
        "environment",
        "batch",
        F.size("stages").alias("stages_done"),
        F.get(pending_stages, 0).alias("next_stage"),
        "last_marked_at",
    )


def effective_versions(events_df: DataFrame) -> DataFrame:
    """Return the latest prior parameter and series model versions for each processed biweek.

    The historical batch has a null year and sorts first. A window partition holds at most 24 rows
    per year.
    """
    window = Window.partitionBy("environment").orderBy(
        *map(F.asc_nulls_first, PERIOD_COLUMNS)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def latest_batch(stage: str) -> Column:
        completed_batch = F.when(F.array_contains("stages", stage), F.col("batch"))
        return F.last(completed_batch, ignorenulls=True).over(preceding_window)

    return (
        marked_batches(events_df)
        .withColumns(
            {
                "params_from": latest_batch("prime"),
                "models_from": latest_batch("series_models"),
            }
        )
        .filter(F.array_contains("stages", "subprime") & F.col("year").isNotNull())
        .select("environment", *PERIOD_COLUMNS, "params_from", "models_from")
    )
