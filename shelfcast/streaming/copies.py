"""Deduplicate redelivered stream rows using a table instead of streaming state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.sources.files import Location


def append_new_rows(
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    day_expr: Column,
    table: Location,
) -> DataFrame:
    """Append rows whose ``keys`` are not in any earlier micro-batch to ``table`` and return them.

    Duplicates within the batch are combined before the shuffle. Duplicates share the same
    ``day_expr`` value, which stored rows are sorted by, so only this batch's days are looked up.
    A replayed micro-batch overwrites its own output.
    """
    new_df = batch_df.withColumn("day", day_expr).distinct()
    schema = new_df.schema
    batch_dir = table / f"batch={batch_id}"
    if batch_id:
        days = [day for (day,) in batch_df.select(day_expr).distinct().collect()]
        existing_df = table.read_parquet(schemas.schema(schema, batch=schemas.LONG))
        seen_df = existing_df.filter(
            (F.col("batch") < batch_id) & F.col("day").isin(days)
        )
        new_df = new_df.join(seen_df, list(keys), "left_anti")
    batch_dir.write_parquet(new_df.sortWithinPartitions("day"))
    return batch_dir.read_parquet(schema).drop("day")
