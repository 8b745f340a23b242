"""Queries for the daily time series and their seasonal models."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.batches import Biweek
from shelfcast.config import FIRST_LIVE_DAY, REGRESSORS, SERIES_FEATURES
from shelfcast.functions.calendar import PERIOD_COLUMNS, is_live, period_columns
from shelfcast.models import seasonal
from shelfcast.operators import quality, scoring, series
from shelfcast.operators.series import KEY_COLUMNS, SERIES_ID
from shelfcast.queries.inputs import FIRST_LIVE_BIWEEK, read_scaled_sales
from shelfcast.queries.scaling import prime_features
from shelfcast.runtime import materialize, create_scratch_folder
from shelfcast.sources.tables import read_rules, read_table, stream_table
from shelfcast.streaming.uploads import keep_series_means

# Default seasonal model coefficients for replay.
STANDARD_MODEL = {
    "beta_hmv": 0.9,
    "beta_exists_promotion": 0.5,
    "beta_exists_transaction": 0.1,
    "theta": -0.8,
    "seasonal_theta": -0.7,
}


def _prime_series(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("sales", *REGRESSORS),
    kinds: Sequence[str] = tuple(KEY_COLUMNS),
) -> DataFrame:
    features_df = prime_features(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return series.daily_means(features_df, rules, columns, kinds)


def _sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df = read_table(spark, data_dir, "daily_sales")
    return series.sales_series(sales_df, read_rules(spark, data_dir))


def family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of 19 prime features per product family, within its lookback window."""
    return series.select_series_kind(
        _prime_series(spark, data_dir, SERIES_FEATURES, ["family"]), "family"
    )


def store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of 19 prime features per store, within its lookback window."""
    return series.select_series_kind(
        _prime_series(spark, data_dir, SERIES_FEATURES, ["store"]), "store"
    )


def family_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's storage-safe code, flagging code collisions and missing rules."""
    tables = (
        read_table(spark, data_dir, name) for name in ("daily_sales", "family_rules")
    )
    return quality.family_codes(*tables)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales series partitioned by kind, and list each one's date range and gaps."""
    series_df = _sales_series(spark, data_dir)
    table_dir = create_scratch_folder(spark, "catalog") / "series"
    table_dir.write_parquet(series_df, "series_kind")
    return series.describe_series(table_dir.read_parquet(series_df.schema))


def series_exog_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the three regressors vary in each series and can be used in its model."""
    return series.flag_varying_regressors(_prime_series(spark, data_dir, REGRESSORS))


def seasonal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag-1, lag-7 and combined differences to each sales series, as used by its model."""
    return series.add_seasonal_differences(_sales_series(spark, data_dir))


def stream_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily family and store means, handling late and duplicate sales."""
    sales_df = stream_table(spark, data_dir, "daily_sales")
    rules = read_rules(spark, data_dir)
    return keep_series_means(
        sales_df, rules, create_scratch_folder(spark, "series-means")
    )


def series_forecast(
    spark: SparkSession, data_dir: str, biweek: Biweek = FIRST_LIVE_BIWEEK
) -> DataFrame:
    """Forecast a biweek for every family and store from models fitted on the days before it."""
    date_col = F.col("date")
    series_df = materialize(
        _prime_series(spark, data_dir).filter(date_col <= F.lit(biweek.end))
    )
    models_df = seasonal.fit_models(series_df.filter(date_col < F.lit(biweek.start)))
    return seasonal.forecast(
        series_df.filter(date_col >= F.lit(biweek.start)), models_df
    )


def series_stored_model_replay(
    spark: SparkSession, data_dir: str, model: Mapping[str, float] = STANDARD_MODEL
) -> DataFrame:
    """Compute in-sample predictions and forecasts for every series using fixed coefficients."""
    return seasonal.predict_with_fixed_coefficients(
        _prime_series(spark, data_dir), model
    )


def series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit before every live biweek and compare forecasts to a weekly seasonal naive baseline."""
    forecasts_df = seasonal.rolling_forecasts(_prime_series(spark, data_dir))
    errors_df = scoring.series_errors(
        forecasts_df,
        [*PERIOD_COLUMNS, "n_train"],
        rmse="predicted_mean",
        naive_rmse="naive",
    )
    return errors_df.select(
        *PERIOD_COLUMNS, *SERIES_ID, "n_train", "n_days", "rmse", "naive_rmse"
    )


def series_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of a seasonal naive (lag-7) forecast per series and live biweek."""
    date_col = F.col("date")
    recent_sales_df = read_scaled_sales(spark, data_dir).filter(
        date_col >= F.lit(FIRST_LIVE_DAY - timedelta(days=7))
    )
    actuals_df = series.sales_series(recent_sales_df, read_rules(spark, data_dir))
    forecasts_df = actuals_df.withColumn("predicted_mean", series.sales_lag_7d())
    forecasts_df = forecasts_df.filter(
        is_live(date_col) & F.col("predicted_mean").isNotNull()
    )
    forecasts_df = forecasts_df.withColumns(period_columns(date_col))
    return scoring.series_errors(
        forecasts_df, PERIOD_COLUMNS, rmse_boxcox="predicted_mean"
    )


def forecast_date_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecast steps that would be misaligned if all series used the first store's dates."""
    live_df = read_table(spark, data_dir, "daily_sales").filter(is_live(F.col("date")))
    return series.check_date_alignment(
        series.sales_series(live_df, read_rules(spark, data_dir))
    )
