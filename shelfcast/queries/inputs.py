"""Defaults and inputs shared across query modules."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.batches import Biweek
from shelfcast.operators.prime import to_boxcox_scale
from shelfcast.sources.tables import read_table

FIRST_LIVE_BIWEEK = Biweek(2017, 13)
SECOND_LIVE_BIWEEK = Biweek(2017, 14)
THIRD_LIVE_BIWEEK = Biweek(2017, 15)

# Default Box-Cox lambdas for queries that do not fit their own.
STANDARD_LAMBDAS = {"sales": 0.15, "onpromotion": -0.1, "transactions": 0.0}


def read_scaled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales table and Box-Cox transform ``sales`` with the default lambda."""
    sales_df = read_table(spark, data_dir, "daily_sales")
    return to_boxcox_scale(sales_df, {"sales": STANDARD_LAMBDAS["sales"]})
