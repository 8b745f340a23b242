"""DuckDB SQL for the results of :mod:`shelfcast.queries.series`."""

from shelfcast.queries.common_sql import boxcox, flag, period_columns
from shelfcast.queries.scaling_sql import PRIME


def rows_by_series(relation: str) -> str:
    """Build a subquery that emits each row once per series whose lookback window contains it."""
    return f"""(
        SELECT 'family' AS series_kind, family AS series_key, r.*
        FROM {relation} r JOIN family_rules USING (family) WHERE date > cutoff
        UNION ALL
        SELECT 'store', CAST(store_nbr AS VARCHAR), r.*
        FROM {relation} r JOIN store_rules USING (store_nbr) WHERE date > cutoff
    )"""


def _mean_sales(relation: str) -> str:
    return f"""means AS (
        SELECT series_kind, series_key, date, avg(sales) AS sales FROM {rows_by_series(relation)}
        WHERE sales IS NOT NULL GROUP BY ALL
    )"""


def _varies(column: str) -> str:
    is_constant = f"count({column}) = count(*) AND max({column}) - min({column}) < 1e-9"
    return f"NOT (count({column}) = 0 OR {is_constant}) AS keep_{column}"


SCALED_MEANS = f"""
scaled AS (SELECT * REPLACE ({boxcox("sales", 0.15)} AS sales) FROM daily_sales),
{_mean_sales("scaled")}"""

_FEATURE_MEANS = """
    avg(COLUMNS('^(sales|onpromotion|transactions)$')), avg(COLUMNS('l_holiday$')), avg(hmv) AS hmv,
    avg(COLUMNS('^exists_')), avg(COLUMNS('oil_price')), avg(COLUMNS('^holiday_type_'))"""

FAMILY_SERIES = f"""
WITH {PRIME}
SELECT family, date, {_FEATURE_MEANS}
FROM prime JOIN family_rules USING (family) WHERE date > cutoff GROUP BY family, date
"""

STORE_SERIES = f"""
WITH {PRIME}
SELECT store_nbr, date, {_FEATURE_MEANS}
FROM prime JOIN store_rules USING (store_nbr) WHERE date > cutoff GROUP BY store_nbr, date
"""

FAMILY_CODES = """
WITH families AS (
    SELECT family, replace(replace(family, ' ', '_'), '/', '_') AS code,
           count(cutoff) > 0 AS has_rule, count(id) AS n_rows
    FROM daily_sales FULL JOIN family_rules USING (family) GROUP BY family
)
SELECT *, count(*) OVER (PARTITION BY code) > 1 AS collides FROM families
"""

SERIES_CATALOG = f"""
WITH {_mean_sales("daily_sales")}
SELECT series_kind, series_key,
       CASE WHEN series_kind = 'family' THEN replace(replace(series_key, ' ', '_'), '/', '_')
            WHEN length(series_key) = 1 THEN 'store_0' || series_key
            ELSE 'store_' || series_key END AS storage_name,
       min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       max(date) - min(date) + 1 - count(*) AS missing_days, avg(sales) AS mean_sales
FROM means GROUP BY series_kind, series_key
"""

SERIES_EXOG_MASK = f"""
WITH {PRIME}
SELECT series_kind, series_key, count(*) AS n_rows,
       {_varies("hmv")}, {_varies("exists_promotion")}, {_varies("exists_transaction")}
FROM (
    SELECT series_kind, series_key, date, avg(COLUMNS('hmv|exists_'))
    FROM {rows_by_series("prime")} GROUP BY ALL
) GROUP BY ALL
"""

SEASONAL_DIFF = f"""
WITH {_mean_sales("daily_sales")}
SELECT *, sales - lag(sales, 1) OVER days AS diff_1, sales - lag(sales, 7) OVER days AS diff_7,
       sales - lag(sales, 1) OVER days - lag(sales, 7) OVER days + lag(sales, 8) OVER days
           AS diff_1_7
FROM means WINDOW days AS (PARTITION BY series_kind, series_key ORDER BY date)
"""

STREAM_SERIES_MEANS = f"""
SELECT series_kind, series_key, date, count(*) AS n_rows, avg(sales) AS sales,
       avg({flag("onpromotion > 0")}) AS exists_promotion
FROM {rows_by_series("(SELECT DISTINCT * FROM daily_sales)")} GROUP BY ALL
"""

SERIES_RMSE = f"""
WITH {SCALED_MEANS}
SELECT {period_columns("actual.date")}, series_kind, series_key, count(*) AS n_days,
       sqrt(avg(pow(actual.sales - earlier.sales, 2))) AS rmse_boxcox
FROM means actual JOIN means earlier USING (series_kind, series_key)
WHERE actual.date = earlier.date + 7 AND actual.date >= DATE '2017-07-01'
GROUP BY ALL
"""

FORECAST_DATE_ALIGNMENT = f"""
WITH {_mean_sales("daily_sales")},
steps AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY series_kind, series_key, year, biweek ORDER BY date
    ) AS INTEGER) AS step
    FROM (SELECT series_kind, series_key, date, {period_columns("date")} FROM means)
    WHERE date >= DATE '2017-07-01'
),
anchors AS (
    SELECT year, biweek, step, date AS positional_date FROM steps WHERE series_kind = 'store'
    QUALIFY rank() OVER (PARTITION BY year, biweek ORDER BY TRY_CAST(series_key AS BIGINT)) = 1
)
SELECT *, coalesce(date = positional_date, false) AS aligned
FROM steps LEFT JOIN anchors USING (year, biweek, step)
"""
