"""The subprime feature table: sales that have been enriched, imputed, flagged and encoded.

``by`` lists the batch key columns shared by all dated datasets. Each batch is processed
independently, so one Spark job can prepare any number of biweeks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.config import HOLIDAY_FLAGS, HOLIDAY_TYPE_COLUMNS, STORE_TYPE_COLUMNS
from shelfcast.functions.values import flag
from shelfcast.operators.joins import bulk_join, lookup_join
from shelfcast.operators.medians import exact_medians
from shelfcast.operators.oil import oil_by_sales_day
from shelfcast.runtime import materialize
from shelfcast.sources.tables import RetailData


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``city``, ``state``, ``store_type``, ``cluster`` and the ``known_store`` flag."""
    lookup = stores.withColumnRenamed("type", "store_type").withColumn(
        "known_store", F.lit(True)
    )
    joined = bulk_join(df, lookup, ["store_nbr"])
    return joined.withColumn("known_store", flag(F.col("known_store")))


def holiday_type() -> Column:
    """Return the holiday type, prefixed with ``Transferred`` if it was moved to another day."""
    transferred_type = F.concat(F.lit("Transferred"), F.col("type"))
    return F.when(F.col("transferred"), transferred_type).otherwise(F.col("type"))


def join_holidays(
    df: DataFrame, holidays: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join holidays on date and flag whether each one applies to the row's store.

    The join fans out on dates with multiple holidays, increasing those rows' training weight.
    """
    lookup = holidays.withColumn("holiday_type", holiday_type()).drop(
        "type", "transferred"
    )
    locale = F.col("locale")
    locale_name = F.col("locale_name")
    flags = {
        "ntl_holiday": flag(locale == "National"),
        "rgnl_holiday": flag((locale == "Regional") & (locale_name == F.col("state"))),
        "lcl_holiday": flag((locale == "Local") & (locale_name == F.col("city"))),
    }
    return (
        lookup_join(df, lookup, [*by, "date"])
        .withColumns(flags)
        .drop("locale", "locale_name")
    )


def holiday_applies() -> Column:
    """Return whether the row's holiday is observed at its store's location."""
    return F.greatest(*HOLIDAY_FLAGS) == 1


def join_daily_features(
    df: DataFrame, features: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join daily features, broadcasting them since their size is bounded by the date range."""
    return df.join(F.broadcast(features), [*by, "date"], "left")


def impute_promotions(df: DataFrame, median: Column) -> DataFrame:
    """Flag positive promotion counts and impute all others with ``median``."""
    count = F.col("onpromotion")
    imputed = F.when(count > 0, count.cast("double")).otherwise(median)
    return df.withColumns({"onpromotion": imputed, "exists_promotion": flag(count > 0)})


def join_transactions(
    df: DataFrame, transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join all transaction counts on date and store. ``reported`` is null for unmatched rows."""
    reported = transactions.withColumn("reported", F.lit(True))
    return bulk_join(df, reported, [*by, "date", "store_nbr"])


def impute_transactions(df: DataFrame, median: Column) -> DataFrame:
    """Flag positive transaction counts and impute the rest with ``median``, or 0 if unreported."""
    count = F.col("transactions")
    imputed = (
        F.when(count > 0, count.cast("double"))
        .when(F.col("reported"), median)
        .otherwise(0.0)
    )
    return df.withColumns(
        {"transactions": imputed, "exists_transaction": flag(count > 0)}
    )


def one_hot_encode_types(df: DataFrame) -> DataFrame:
    """One-hot encode holiday and store types into twelve fixed indicator columns.

    Unlisted types and holidays that do not apply to the store are encoded as all zeros.
    """
    observed_type = F.when(holiday_applies(), F.col("holiday_type"))
    encodings = (
        (observed_type, HOLIDAY_TYPE_COLUMNS),
        (F.col("store_type"), STORE_TYPE_COLUMNS),
    )
    return df.withColumns(
        {
            column: flag(value == category)
            for value, columns in encodings
            for category, column in columns.items()
        }
    )


def build_weighted_sales(data: RetailData, by: Sequence[str] = ()) -> DataFrame:
    """Build a compact aggregate of the subprime rows for date, sales and promotion statistics.

    Returns one row per date, holiday and promotion count, with the mean ``sales`` and the number
    of subprime rows as ``weight``. Rows with null sales are grouped separately. Only (date, store)
    keys with multiple transaction records fan out, so joining just those avoids shuffling sales.
    """
    join_keys = [*by, "date", "store_nbr"]
    sales = F.col("sales")
    key_counts = data.transactions.groupBy(*join_keys).count()
    df = bulk_join(
        data.train, materialize(key_counts.filter(F.col("count") > 1)), join_keys
    )
    weight = F.coalesce("count", F.lit(1))
    aggregated = df.groupBy(
        *by, "date", "onpromotion", sales.isNull().alias("unsold")
    ).agg(
        (F.sum(weight * sales) / F.sum(weight)).alias("sales"),
        F.sum(weight).alias("weight"),
    )
    holidays = data.holidays_events.select(*by, "date", "description")
    return lookup_join(aggregated.drop("unsold"), holidays, [*by, "date"])


def _join_medians(
    df: DataFrame, count_tables: Mapping[str, DataFrame], by: Sequence[str]
) -> DataFrame:
    """Add a ``medians`` struct column with one field per entry in ``count_tables``."""
    fields = (F.col(f"median_{name}").alias(name) for name in count_tables)
    medians = exact_medians(count_tables, by).select(
        *by, F.struct(*fields).alias("medians")
    )
    if by:
        # Safe to broadcast: one row per batch.
        return df.join(F.broadcast(medians), list(by), "left")
    return df.withColumn("medians", medians.scalar())


def build_subprime(
    data: RetailData, by: Sequence[str] = (), weighted: DataFrame | None = None
) -> DataFrame:
    """Build one feature row per sales row, matching transaction record and matching holiday.

    Pass a materialized result of :func:`build_weighted_sales` as ``weighted`` to reuse it.
    """
    weighted = (
        materialize(build_weighted_sales(data, by)) if weighted is None else weighted
    )
    # Join the two tables that scale with the store count first, while rows are still narrow.
    df = join_stores(join_transactions(data.train, data.transactions, by), data.stores)
    df = join_holidays(df, data.holidays_events, by)
    df = join_daily_features(df, oil_by_sales_day(weighted, data.oil, by), by)
    df = _join_medians(
        df, {"onpromotion": weighted, "transactions": data.transactions}, by
    )
    df = impute_promotions(df, F.col("medians.onpromotion"))
    df = impute_transactions(df, F.col("medians.transactions"))
    return one_hot_encode_types(df).select(*by, *schemas.SUBPRIME.names)
