"""Oil price features, computed at daily granularity rather than per sales row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import OIL_FEATURES, OIL_MEDIAN_CUTOFF_DATE, OIL_THRESHOLD
from shelfcast.functions.values import flag


def band_medians() -> tuple[Column, Column]:
    """Return median aggregates for the low and high price bands before the cutoff date."""
    price = F.when(F.col("date") < F.lit(OIL_MEDIAN_CUTOFF_DATE), F.col("dcoilwtico"))
    return (
        F.percentile(F.when(price <= OIL_THRESHOLD, price), 0.5),
        F.percentile(F.when(price > OIL_THRESHOLD, price), 0.5),
    )


def highest_price_per_day(oil_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate conflicting feeds by keeping the highest price per day."""
    return oil_df.groupBy(*by, "date").agg(F.max("dcoilwtico").alias("dcoilwtico"))


def oil_by_sales_day(
    sales_df: DataFrame, oil_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the three oil features for each sales date within each batch.

    A price populates its own band, and the other band is imputed with that band's median. Dates
    without an oil row are backfilled from the next sales date with a value. A row with a null
    price is classified as high-priced and gets both medians. ``oil_df`` must have at most one row
    per batch and day.
    """
    price = F.col("dcoilwtico")
    batch_window = Window.partitionBy(*by)
    low_median, high_median = (median.over(batch_window) for median in band_medians())
    bands_df = oil_df.select(
        *by,
        "date",
        flag(price < OIL_THRESHOLD).alias("oil_price_status"),
        F.when(price <= OIL_THRESHOLD, price)
        .otherwise(low_median)
        .alias("low_oil_price"),
        F.when(price > OIL_THRESHOLD, price)
        .otherwise(high_median)
        .alias("high_oil_price"),
    )
    # Sort by descending date so the backfill can be computed as a running aggregate.
    backfill_window = batch_window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled_cols = (
        F.last(name, ignorenulls=True).over(backfill_window).alias(name)
        for name in OIL_FEATURES
    )
    dates_df = sales_df.select(*by, "date").distinct()
    return dates_df.join(bands_df, [*by, "date"], "left").select(
        *by, "date", *filled_cols
    )
