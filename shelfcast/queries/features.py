"""Queries for the subprime feature table and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import config, schemas
from shelfcast.functions.calendar import batch_end, batch_label
from shelfcast.operators import medians, oil, quality, subprime
from shelfcast.sources.tables import read_retail_data, read_table

_SALES_KEY_COLUMNS = ("id", "date", "store_nbr", "family")


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


def _sales_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    holidays = read_table(spark, data_dir, "holidays_events")
    return subprime.join_holidays(store_enrich(spark, data_dir), holidays)


def _read_count_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "onpromotion": _read_sales(spark, data_dir),
        "transactions": read_table(spark, data_dir, "store_transactions"),
    }


def subprime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to stores, transactions, holidays and oil prices, then impute, flag and encode."""
    return subprime.build_subprime(read_retail_data(spark, data_dir))


def store_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the store's city, state, type and cluster, where the store is known."""
    df = subprime.join_stores(
        _read_sales(spark, data_dir), read_table(spark, data_dir, "stores")
    )
    attributes = ("city", "state", "store_type", "cluster", "known_store")
    return df.select(*schemas.SALES.names, *attributes)


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each holiday on a sales date is national, regional or local for the store."""
    df = _sales_with_holidays(spark, data_dir)
    return df.select(
        *_SALES_KEY_COLUMNS, "description", "holiday_type", *config.HOLIDAY_FLAGS
    )


def holiday_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holiday join's fan-out per date, which scales the rows' training weight."""
    tables = ("daily_sales", "stores", "holidays_events")
    return quality.holiday_fanout(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def one_hot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode holiday and store types into twelve columns that are fixed across batches."""
    indicators = (
        *config.HOLIDAY_TYPE_COLUMNS.values(),
        *config.STORE_TYPE_COLUMNS.values(),
    )
    df = subprime.one_hot_encode_types(_sales_with_holidays(spark, data_dir))
    return df.select("id", "date", "store_nbr", "description", *indicators)


def promo_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag promoted rows and impute all others with the median positive promotion count."""
    sales = _read_sales(spark, data_dir)
    median = medians.exact_medians({"onpromotion": sales}).scalar()
    df = subprime.impute_promotions(sales, median)
    return df.select(*_SALES_KEY_COLUMNS, "onpromotion", "exists_promotion")


def txn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transaction counts to sales, flag positive counts and median-impute invalid ones."""
    transactions = read_table(spark, data_dir, "store_transactions")
    median = medians.exact_medians({"transactions": transactions}).scalar()
    df = subprime.join_transactions(_read_sales(spark, data_dir), transactions)
    df = subprime.impute_transactions(df, median)
    return df.select(*_SALES_KEY_COLUMNS, "transactions", "exists_transaction")


def oil_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's oil price regime and low and high prices, backward-filling gaps."""
    sales = _read_sales(spark, data_dir)
    daily_oil = oil.oil_by_sales_day(sales, read_table(spark, data_dir, "oil_prices"))
    return subprime.join_daily_features(sales, daily_oil).select(
        "id", "date", *config.OIL_FEATURES
    )


def positive_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four exact imputation medians for the historical batch and each live biweek."""

    def add_batch_end(df: DataFrame) -> DataFrame:
        return df.withColumn("through", batch_end(F.col("date")))

    counts = {
        name: add_batch_end(df)
        for name, df in _read_count_tables(spark, data_dir).items()
    }
    low, high = oil.band_medians()
    prices = add_batch_end(read_table(spark, data_dir, "oil_prices")).groupBy("through")
    prices = prices.agg(low.alias("median_low_oil"), high.alias("median_high_oil"))
    batches = counts["onpromotion"].select("through").distinct()
    return (
        batches.join(medians.exact_medians(counts, ["through"]), "through", "left")
        .join(prices, "through", "left")
        .select(batch_label(F.col("through")).alias("batch"), "*")
        .drop("through")
    )


def approx_positive_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians of positive promotion and transaction counts, within 0.001 rank error."""
    return medians.approximate_medians(_read_count_tables(spark, data_dir))
