"""Build the prime table by applying Box-Cox transforms and holiday effects to subprime rows.

A holiday's effect (``hmv``, holiday mean variation) is the average deviation of mean sales on its
dates from the moving average.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import BOXCOX_MEASURES, MOVING_AVERAGE_DAYS
from shelfcast.functions.boxcox import boxcox
from shelfcast.functions.values import row_weight
from shelfcast.operators.boxcox_fit import fit_lambdas
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.subprime import holiday_applies
from shelfcast.runtime import materialize

Lambdas = Mapping[str, float | None]


@dataclass(frozen=True)
class PrimeParameters:
    """Fitted parameters: a Box-Cox lambda per measure and ``(description, hmv)`` per holiday."""

    lambdas: Lambdas
    effects: DataFrame


def to_boxcox_scale(df: DataFrame, lambdas: Lambdas) -> DataFrame:
    return df.withColumns(
        {name: boxcox(F.col(name), lmbda) for name, lmbda in lambdas.items()}
    )


def moving_average(
    col_name: str,
    by: Sequence[str] = (),
    min_days: int = 1,
    n_days: int = MOVING_AVERAGE_DAYS,
) -> Column:
    """Return the trailing mean over ``n_days`` rows, or null with fewer than ``min_days`` values.

    Expects one row per group and day, so partition size is bounded by the number of dates.
    """
    window = Window.partitionBy(*by).orderBy("date").rowsBetween(1 - n_days, 0)
    return F.when(
        F.count(col_name).over(window) >= min_days, F.avg(col_name).over(window)
    )


def holiday_effects(
    df: DataFrame,
    by: Sequence[str] = (),
    min_days: int = 1,
    n_days: int = MOVING_AVERAGE_DAYS,
) -> DataFrame:
    """Compute ``(*by, description, n_dates, hmv)`` from rows with date, description and sales.

    The input, which may have a ``weight`` column, is scanned once and pre-aggregated by day and
    holiday before the shuffle. Later steps scale only with the number of dates and holidays.
    """
    sales, weight = F.col("sales"), row_weight(df)
    totals_df = df.groupBy(*by, "date", "description").agg(
        F.sum(weight * sales).alias("total"),
        F.sum(F.when(sales.isNotNull(), weight)).alias("n"),
    )
    holiday = F.struct("description", F.try_divide("total", "n").alias("holiday_mean"))
    daily_df = totals_df.groupBy(*by, "date").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("day_mean"),
        F.collect_list(F.when(F.col("description").isNotNull(), holiday)).alias(
            "holidays"
        ),
    )
    deviation = F.col("holiday_mean") - F.col("baseline")
    return (
        daily_df.withColumn(
            "baseline", moving_average("day_mean", by, min_days, n_days)
        )
        .select(*by, "baseline", F.inline("holidays"))
        .groupBy(*by, "description")
        .agg(F.count(deviation).alias("n_dates"), F.avg(deviation).alias("hmv"))
    )


def _prime_columns(subprime_df: DataFrame, effect: Column) -> list[Column]:
    """Return the subprime columns, replacing ``description`` with the row's holiday effect."""
    hmv = (
        F.when(F.col("description").isNull(), 0.0)
        .when(holiday_applies() | effect.isNull(), effect)
        .otherwise(0.0)
    )
    return [
        *(F.col(name) for name in subprime_df.columns if name != "description"),
        hmv.alias("hmv"),
    ]


def fit_parameters(
    subprime_df: DataFrame, lambdas: Lambdas | None = None
) -> PrimeParameters:
    """Fit the holiday effects and, unless provided, the Box-Cox lambdas."""
    if lambdas is None:
        lambdas = fit_lambdas(subprime_df, BOXCOX_MEASURES)
    effects_df = holiday_effects(
        to_boxcox_scale(subprime_df, {"sales": lambdas["sales"]})
    )
    return PrimeParameters(
        lambdas, materialize(effects_df.select("description", "hmv"))
    )


def to_prime(subprime_df: DataFrame, parameters: PrimeParameters) -> DataFrame:
    """Transform the rows that ``parameters`` were fitted on."""
    df = to_boxcox_scale(subprime_df, parameters.lambdas)
    df = lookup_join(df, parameters.effects, ["description"])
    return df.select(_prime_columns(subprime_df, F.col("hmv")))


def fit_prime(
    subprime_df: DataFrame, lambdas: Lambdas | None = None
) -> tuple[DataFrame, PrimeParameters]:
    """Fit the transform on ``subprime_df`` and return the prime rows and fitted parameters."""
    parameters = fit_parameters(subprime_df, lambdas)
    return to_prime(subprime_df, parameters), parameters


def resolve_serving_effects(
    df: DataFrame,
    stored_df: DataFrame,
    by: Sequence[str],
    rolling_window: int,
    min_periods: int,
) -> DataFrame:
    """Return each holiday's ``estimate`` from ``df`` and its resolved ``effect`` and ``source``.

    A stored effect takes precedence over the estimate, even if it is null.
    """
    lookup_df = stored_df.select("description", F.struct("hmv").alias("stored"))
    is_stored = F.col("stored").isNotNull()
    estimate = F.col("hmv")
    source = (
        F.when(is_stored, "stored")
        .when(estimate.isNotNull(), "estimated")
        .otherwise("none")
    )
    estimates_df = holiday_effects(df, by, min_periods, rolling_window)
    return lookup_join(estimates_df, lookup_df, ["description"]).select(
        *by,
        "description",
        "n_dates",
        estimate.alias("estimate"),
        source.alias("source"),
        F.when(is_stored, F.col("stored.hmv")).otherwise(estimate).alias("effect"),
    )


def apply_prime(
    subprime_df: DataFrame,
    parameters: PrimeParameters,
    by: Sequence[str] = (),
    *,
    rolling_window: int = MOVING_AVERAGE_DAYS,
    min_periods: int = MOVING_AVERAGE_DAYS,
) -> DataFrame:
    """Transform new rows with stored parameters.

    An unseen holiday's effect is estimated from its own batch, against a moving average over
    ``rolling_window`` days, of which at least ``min_periods`` must have sales. With the defaults,
    only a day or two per biweek has a baseline, so the effect is often null.
    """
    if not 1 <= min_periods <= rolling_window:
        raise ValueError("min_periods must lie between 1 and rolling_window")
    df = to_boxcox_scale(subprime_df, parameters.lambdas)
    effects_df = resolve_serving_effects(
        df, parameters.effects, by, rolling_window, min_periods
    )
    join_keys = [*by, "description"]
    df = lookup_join(
        df, materialize(effects_df.select(*join_keys, "effect")), join_keys
    )
    return df.select(_prime_columns(subprime_df, F.col("effect")))
