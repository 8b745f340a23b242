"""Queries for the Box-Cox transform, holiday effects and the prime table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import MOVING_AVERAGE_DAYS
from shelfcast.functions.boxcox import boxcox, inverse_boxcox
from shelfcast.functions.calendar import (
    PERIOD_COLUMNS,
    batch_end,
    batch_label,
    is_live,
    period_columns,
)
from shelfcast.operators import boxcox_fit as fitting
from shelfcast.operators import prime
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.prime import Lambdas
from shelfcast.operators.subprime import build_subprime, build_weighted_sales
from shelfcast.queries.inputs import STANDARD_LAMBDAS, read_scaled_sales
from shelfcast.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    create_small_df,
)
from shelfcast.sources import parameters
from shelfcast.sources.tables import RetailData, read_retail_data, read_table


def _raw_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    sales_df, transactions_df = (
        read_table(spark, data_dir, name)
        for name in ("daily_sales", "store_transactions")
    )
    moments_df = fitting.log_moments(sales_df, ["sales", "onpromotion"])
    return moments_df.unionByName(
        fitting.log_moments(transactions_df, ["transactions"])
    )


def boxcox_llf_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Box-Cox log-likelihood for lambda from -2 to 2 in steps of 0.1."""
    lambdas = [tenths / 10 for tenths in range(-20, 21)]
    profile_df = fitting.likelihood_profile(_raw_moments(spark, data_dir), lambdas)
    tenths = F.rint(F.col("lmbda") * 10).cast("int")
    return profile_df.select("measure", tenths.alias("lmbda_tenths"), "n", "llf")


def boxcox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit maximum-likelihood lambdas for sales, promotions and transactions, and save as JSON."""
    lambdas_df = fitting.best_lambdas(_raw_moments(spark, data_dir))
    rows = lambdas_df.collect()
    lambdas = {row.measure: row.lmbda for row in rows}
    parameters.save_lambdas(lambdas, create_scratch_folder(spark, "lambdas"))
    return create_small_df(spark, (row.asDict() for row in rows), lambdas_df.schema)


def boxcox_refit_by_biweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the sales lambda for each retraining batch over an expanding window."""
    sales_df = read_table(spark, data_dir, "daily_sales")
    sales_df = sales_df.withColumn("through_date", batch_end(F.col("date")))
    return fitting.expanding_lambdas(sales_df, "sales", "through_date").select(
        batch_label(F.col("through_date")).alias("batch"),
        "through_date",
        F.col("n").alias("n_values"),
        "lmbda",
    )


def boxcox_apply_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default Box-Cox transform to sales and log to promotions, then invert both."""
    columns = []
    for name, lmbda in {"sales": STANDARD_LAMBDAS["sales"], "onpromotion": 0.0}.items():
        scaled = boxcox(F.col(name), lmbda)
        restored = inverse_boxcox(scaled, lmbda)
        columns += [scaled.alias(f"{name}_boxcox"), restored.alias(f"{name}_restored")]
    return read_table(spark, data_dir, "daily_sales").select("id", *columns)


def rolling_mean_15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean sales across all stores, with moving averages for fitting and serving."""
    daily_sales = read_table(spark, data_dir, "daily_sales").groupBy("date")
    daily_sales = daily_sales.agg(
        F.count("*").alias("n_rows"), F.avg("sales").alias("mean_sales")
    )
    return daily_sales.withColumns(
        {
            "ma15_fit": prime.moving_average("mean_sales"),
            "ma15_apply": prime.moving_average(
                "mean_sales", min_days=MOVING_AVERAGE_DAYS
            ),
        }
    )


def hmv_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each named holiday's sales deviation from the moving average, and save as JSON."""
    holidays_df = read_table(spark, data_dir, "holidays_events")
    joined_df = lookup_join(read_scaled_sales(spark, data_dir), holidays_df, ["date"])
    effects_df = materialize(prime.holiday_effects(joined_df))
    parameters.save_effects(effects_df, create_scratch_folder(spark, "effects"))
    return effects_df


def _summary_and_effects(
    data: RetailData, lambdas: Lambdas, fitted_on: Column
) -> tuple[DataFrame, DataFrame]:
    """Scan sales once to build a summary (for dates and median promotion) and holiday effects."""
    scaled_df = prime.to_boxcox_scale(data.train, {"sales": lambdas["sales"]})
    summary_df = materialize(build_weighted_sales(replace(data, train=scaled_df)))
    return summary_df, prime.holiday_effects(summary_df.filter(fitted_on)).select(
        "description", "hmv"
    )


def _subprime_and_parameters(
    data: RetailData, lambdas: Lambdas, fitted_on: Column
) -> tuple[DataFrame, prime.PrimeParameters]:
    summary_df, effects_df = _summary_and_effects(data, lambdas, fitted_on)
    subprime_df, stored_effects_df = run_concurrently(
        lambda: build_subprime(data, weighted=summary_df),
        lambda: materialize(effects_df),
    )
    return subprime_df, prime.PrimeParameters(lambdas, stored_effects_df)


def prime_features(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = STANDARD_LAMBDAS
) -> DataFrame:
    """Box-Cox transform the subprime rows and add holiday effects fitted on the same rows."""
    data = read_retail_data(spark, data_dir)
    return prime.to_prime(
        *_subprime_and_parameters(data, lambdas, fitted_on=F.lit(True))
    )


def prime_apply(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = STANDARD_LAMBDAS
) -> DataFrame:
    """Transform each live biweek with the historical parameters, as at serving time."""
    data = read_retail_data(spark, data_dir)
    date_col = F.col("date")
    subprime_df, params = _subprime_and_parameters(
        data, lambdas, fitted_on=~is_live(date_col)
    )
    live_df = subprime_df.filter(is_live(date_col)).withColumns(
        period_columns(date_col)
    )
    return prime.apply_prime(
        live_df.select(*PERIOD_COLUMNS, *subprime_df.columns), params, PERIOD_COLUMNS
    )


def serving_holiday_effects(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[tuple[int, int]] = ((15, 15), (15, 1), (7, 7)),
) -> DataFrame:
    """Report the source of each live holiday's effect, per ``(rolling_window, min_periods)``."""
    data = read_retail_data(spark, data_dir)
    date_col = F.col("date")
    summary_df, effects_df = _summary_and_effects(
        data, STANDARD_LAMBDAS, fitted_on=~is_live(date_col)
    )
    live_df = summary_df.filter(is_live(date_col)).withColumns(period_columns(date_col))
    stored_effects_df = materialize(effects_df)
    holiday_keys = [*PERIOD_COLUMNS, "description"]
    counts_df = live_df.groupBy(holiday_keys).agg(F.sum("weight").alias("n_rows"))

    def build_report(window_size: int, min_periods: int) -> DataFrame:
        report_df = counts_df.join(
            prime.resolve_serving_effects(
                live_df, stored_effects_df, PERIOD_COLUMNS, window_size, min_periods
            ),
            holiday_keys,
        )
        window_cols = F.lit(window_size).alias("rolling_window"), F.lit(
            min_periods
        ).alias("min_periods")
        return report_df.select(*window_cols, "*")

    return reduce(DataFrame.union, (build_report(*window) for window in windows))
