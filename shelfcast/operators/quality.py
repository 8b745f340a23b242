"""Data quality checks on the sales export: duplicates, unmatched keys and holiday join fan-out.

Sales are pre-aggregated by join key, so lookup joins see one row per key regardless of volume.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import HOLIDAY_TYPE_COLUMNS, STORE_TYPE_COLUMNS
from shelfcast.functions import calendar, object_keys
from shelfcast.functions.values import family_code, flag
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.subprime import (
    join_holidays,
    join_stores,
    holiday_applies,
    holiday_type,
)
from shelfcast.runtime import materialize


def _count_by(df: DataFrame, *keys: str, name: str = "n_rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales, adding ``copies`` (occurrences) and ``bookings`` (distinct rows per key).

    Nearly every (date, store, family) key has a single row, which passes through. Only rows with
    duplicate keys are compared, using an aggregation rather than a window as keys may be skewed.
    """
    keys = ["date", "store_nbr", "family"]
    duplicate_keys = materialize(
        _count_by(sales, *keys).filter(F.col("n_rows") > 1).select(keys)
    )
    unique = lookup_join(sales, duplicate_keys, keys, "left_anti")
    unique = unique.withColumns(
        dict.fromkeys(("copies", "bookings"), F.lit(1).cast("long"))
    )

    duplicates = lookup_join(sales, duplicate_keys, keys, "left_semi")
    distinct = materialize(_count_by(duplicates, *sales.columns, name="copies"))
    deduplicated = lookup_join(
        distinct, _count_by(distinct, *keys, name="bookings"), keys
    )
    return unique.unionByName(deduplicated).select(*sales.columns, "copies", "bookings")


def _count_issues(df: DataFrame, **checks: Column) -> DataFrame:
    """Unpivot ``checks`` into ``issue``, ``value`` and ``n_rows``, dropping null values."""
    columns = [value.cast("string").alias(issue) for issue, value in checks.items()]
    issues = df.select("n_rows", *columns).unpivot(
        "n_rows", list(checks), "issue", "value"
    )
    return issues.filter(F.col("value").isNotNull())


def find_unmatched_lookups(
    sales: DataFrame,
    stores: DataFrame,
    holidays: DataFrame,
    family_rules: DataFrame,
    store_rules: DataFrame,
) -> DataFrame:
    """Find values with no matching rule, store or indicator column, and count the affected rows."""

    def unlisted_category(name: str, categories) -> Column:
        return F.when(~F.col(name).isin(*categories), F.col(name))

    no_rule = F.col("cutoff").isNull()
    stores = join_stores(_count_by(sales, "store_nbr"), stores)
    holiday_types = holidays.select(
        "date", holiday_type().alias("holiday_type")
    ).distinct()
    issue_dfs = (
        _count_issues(
            stores.join(store_rules, "store_nbr", "left"),
            unknown_store=F.when(F.col("known_store") == 0, F.col("store_nbr")),
            store_without_rule=F.when(no_rule, F.col("store_nbr")),
            unlisted_store_type=unlisted_category("store_type", STORE_TYPE_COLUMNS),
        ),
        _count_issues(
            _count_by(sales, "family").join(family_rules, "family", "left"),
            family_without_rule=F.when(no_rule, F.col("family")),
        ),
        _count_issues(
            _count_by(sales, "date").join(holiday_types, "date"),
            unlisted_holiday_type=unlisted_category(
                "holiday_type", HOLIDAY_TYPE_COLUMNS
            ),
        ),
    )
    issues = reduce(DataFrame.unionByName, issue_dfs)
    return issues.groupBy("issue", "value").agg(F.sum("n_rows").alias("n_rows"))


def holiday_fanout(
    sales: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the holiday join's fan-out per sales date from pre-aggregated row counts."""
    keys = ["date", "city", "state"]
    n_rows = F.col("n_rows")
    n_applicable = F.col("applying")
    location_counts = _count_by(join_stores(sales, stores), *keys)
    holidays = holidays.withColumn("is_holiday", F.lit(True))
    joined = join_holidays(location_counts, holidays).groupBy(*keys, n_rows)
    joined = joined.agg(
        F.count("is_holiday").alias("holidays"),
        F.count_if(holiday_applies()).alias("applying"),
    )
    return joined.groupBy("date").agg(
        F.sum(n_rows).alias("sales_rows"),
        F.max("holidays").alias("holiday_rows"),
        F.sum(n_rows * F.greatest("holidays", F.lit(1))).alias("joined_rows"),
        F.sum(n_rows * n_applicable).alias("applying_pairs"),
        F.sum(n_rows * flag(n_applicable > 0)).alias("affected_rows"),
    )


def family_codes(sales: DataFrame, family_rules: DataFrame) -> DataFrame:
    """Return the storage-safe code of each family with sales or a rule, flagging collisions."""
    families = (
        _count_by(sales, "family")
        .join(family_rules, "family", "full")
        .withColumn("code", family_code(F.col("family")))
    )
    return families.join(_count_by(families, "code", name="sharing"), "code").select(
        "family",
        "code",
        F.col("cutoff").isNotNull().alias("has_rule"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        (F.col("sharing") > 1).alias("collides"),
    )


def sales_calendar(sales: DataFrame) -> DataFrame:
    """List every date in the sales range with its row count, prefix and, if live, its biweek."""
    day = F.col("date")
    bounds = sales.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = bounds.select(
        calendar.explode_date_range(F.col("first"), F.col("last")).alias("date")
    )
    biweek = calendar.period_columns(day) | {
        "biweek_start": calendar.biweek_start(day),
        "biweek_end": calendar.biweek_end(day),
        "job_label": calendar.biweek_label(day),
        "biweek_prefix": object_keys.biweek_prefix(day),
    }
    return days.join(_count_by(sales, "date"), "date", "left").select(
        day,
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        calendar.date_parts(day)["day_of_week"].alias("day_of_week"),
        object_keys.daily_prefix(day).alias("daily_prefix"),
        *(
            F.when(calendar.is_live(day), value).alias(name)
            for name, value in biweek.items()
        ),
    )
