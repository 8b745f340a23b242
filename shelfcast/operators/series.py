"""Daily time series per product family and per store, in a single long-format table.

A series is identified by ``series_kind`` and ``series_key`` and has at most one row per day.
Its size is bounded by the date range regardless of sales volume, so windows and grouped
functions partitioned by series cannot be skewed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import REGRESSORS, SERIES_FEATURES
from shelfcast.functions.calendar import PERIOD_COLUMNS, period_columns
from shelfcast.functions.values import family_code, store_code
from shelfcast.operators.joins import bulk_join
from shelfcast.runtime import materialize

SERIES_ID = ("series_kind", "series_key")

# The key column for each series kind.
KEY_COLUMNS = {"family": "family", "store": "store_nbr"}

# A column whose range is smaller than this is treated as constant.
CONSTANT_TOLERANCE = 1e-9


def union_lookback_rules(family_rules: DataFrame, store_rules: DataFrame) -> DataFrame:
    """Union the family and store rules as ``(series_kind, series_key, cutoff)``."""
    rule_dfs = (
        rules.select(
            F.lit(kind).alias("series_kind"),
            F.col(KEY_COLUMNS[kind]).cast("string").alias("series_key"),
            "cutoff",
        )
        for kind, rules in (("family", family_rules), ("store", store_rules))
    )
    return reduce(DataFrame.unionByName, rule_dfs)


def explode_by_series(
    df: DataFrame, kinds: Sequence[str] = tuple(KEY_COLUMNS)
) -> DataFrame:
    """Explode each row into one row per series kind, adding the series ID columns."""
    series_ids = (
        F.struct(
            F.lit(kind).alias("series_kind"),
            F.col(KEY_COLUMNS[kind]).cast("string").alias("series_key"),
        )
        for kind in kinds
    )
    return df.select("*", F.inline(F.array(*series_ids)))


def filter_by_lookback(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep the days after each series' cutoff. A series without a rule is dropped."""
    joined = bulk_join(series, rules, SERIES_ID, "inner")
    return joined.filter(F.col("date") > F.col("cutoff")).drop("cutoff")


def daily_means(
    df: DataFrame,
    rules: DataFrame,
    columns: Sequence[str] = SERIES_FEATURES,
    kinds: Sequence[str] = tuple(KEY_COLUMNS),
) -> DataFrame:
    """Average ``columns`` per series and day, within each series' lookback window.

    Grouping sets cover both kinds in one scan, with partial aggregation before the shuffle. The
    rules are joined after aggregation rather than to the input rows.
    """
    keys = [KEY_COLUMNS[kind] for kind in kinds]
    kind = F.coalesce(
        *(F.when(F.grouping(KEY_COLUMNS[name]) == 0, name) for name in kinds)
    )
    means = df.groupingSets([["date", key] for key in keys], "date", *keys).agg(
        kind.alias("series_kind"), *(F.avg(name).alias(name) for name in columns)
    )
    key = F.coalesce(*(F.col(name).cast("string") for name in keys))
    series = means.select("series_kind", key.alias("series_key"), "date", *columns)
    return filter_by_lookback(series, rules)


def sales_series(
    df: DataFrame, rules: DataFrame, kinds: Sequence[str] = tuple(KEY_COLUMNS)
) -> DataFrame:
    """Average ``sales`` per series and day, omitting days with only null sales."""
    return daily_means(df.filter(F.col("sales").isNotNull()), rules, ["sales"], kinds)


def select_series_kind(
    series: DataFrame, kind: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Filter to one series kind and restore its ``family`` or ``store_nbr`` key column."""
    key = (
        F.col("series_key").try_cast("bigint")
        if kind == "store"
        else F.col("series_key")
    )
    columns = [name for name in series.columns if name not in SERIES_ID]
    selected = series.filter(F.col("series_kind") == kind)
    return selected.select(key.alias(KEY_COLUMNS[kind]), *columns).withColumnsRenamed(
        renames or {}
    )


def flag_varying_regressors(series: DataFrame) -> DataFrame:
    """Return row counts and ``keep_<regressor>`` flags per series. Null is a distinct value."""

    def is_varying(name: str) -> Column:
        has_nulls = F.count(name) < F.count("*")
        return (F.count(name) > 0) & (
            has_nulls | (F.max(name) - F.min(name) >= CONSTANT_TOLERANCE)
        )

    return series.groupBy(*SERIES_ID).agg(
        F.count("*").alias("n_rows"),
        *(is_varying(c).alias(f"keep_{c}") for c in REGRESSORS),
    )


def add_seasonal_differences(series: DataFrame) -> DataFrame:
    """Add the first (1-row), seasonal (7-row) and combined differences of ``sales``."""
    sales = F.col("sales")
    window = Window.partitionBy(*SERIES_ID).orderBy("date")
    lag1, lag7, lag8 = (F.lag("sales", offset).over(window) for offset in (1, 7, 8))
    return series.withColumns(
        {
            "diff_1": sales - lag1,
            "diff_7": sales - lag7,
            "diff_1_7": sales - lag1 - lag7 + lag8,
        }
    )


def sales_lag_7d() -> Column:
    """Return the series' sales exactly seven calendar days earlier, or null if missing."""
    window = Window.partitionBy(*SERIES_ID).orderBy(F.unix_date("date"))
    return F.max("sales").over(window.rangeBetween(-7, -7))


def seasonal_naive_forecast(series: DataFrame) -> DataFrame:
    """Build a baseline forecast where ``predicted_mean`` is the sales from seven days earlier."""
    return series.select(
        *SERIES_ID,
        F.date_add("date", 7).alias("date"),
        F.col("sales").alias("predicted_mean"),
    )


def describe_series(series: DataFrame) -> DataFrame:
    """Summarise each series: storage-safe name, date range, missing days and mean sales."""
    key = F.col("series_key")
    store_name = F.when(
        F.col("series_kind") == "store", store_code(key.try_cast("bigint"))
    )
    span_days = F.datediff(F.max("date"), F.min("date")) + 1
    return series.groupBy(*SERIES_ID).agg(
        store_name.otherwise(family_code(key)).alias("storage_name"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_days"),
        (span_days - F.count("*")).alias("missing_days"),
        F.avg("sales").alias("mean_sales"),
    )


def check_date_alignment(series: DataFrame) -> DataFrame:
    """Compare each step's date with that of the same step in the biweek's lowest-numbered store.

    Shows where forecasts would be misdated if they were matched to one shared calendar by
    position instead of carrying their own dates.
    """
    biweek_window = Window.partitionBy(*SERIES_ID, *PERIOD_COLUMNS).orderBy("date")
    steps = materialize(
        series.select(*SERIES_ID, "date")
        .withColumns(period_columns(F.col("date")))
        .withColumn("step", F.row_number().over(biweek_window))
    )
    stores = select_series_kind(steps, "store", {"date": "positional_date"})
    # Both tables are small enough to broadcast: one row per biweek and one per day, respectively.
    ref_keys = stores.groupBy(*PERIOD_COLUMNS).agg(
        F.min("store_nbr").alias("store_nbr")
    )
    ref_days = stores.join(F.broadcast(ref_keys), [*PERIOD_COLUMNS, "store_nbr"]).drop(
        "store_nbr"
    )
    return steps.join(F.broadcast(ref_days), [*PERIOD_COLUMNS, "step"], "left").select(
        *steps.columns,
        "positional_date",
        F.col("date").eqNullSafe(F.col("positional_date")).alias("aligned"),
    )
