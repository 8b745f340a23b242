"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.scaling`."""

from shelfcast.queries.common_sql import biweek, boxcox, period_columns
from shelfcast.queries.features_sql import SUBPRIME


def _holiday_effects(relation: str, min_periods: int = 1, window_size: int = 15) -> str:
    """Build SQL for per-batch holiday effects from batch, date, description and sales columns."""
    return f"""
    SELECT batch, description, count(mean - baseline) AS n_dates, avg(mean - baseline) AS effect
    FROM (
        SELECT batch, date, description, avg(sales) AS mean FROM {relation}
        WHERE description IS NOT NULL GROUP BY ALL
    ) JOIN (
        SELECT batch, date,
               CASE WHEN count(avg(sales)) OVER recent >= {min_periods}
                    THEN avg(avg(sales)) OVER recent END AS baseline
        FROM {relation} GROUP BY batch, date
        WINDOW recent AS (PARTITION BY batch ORDER BY date ROWS {window_size - 1} PRECEDING)
    ) USING (batch, date)
    GROUP BY ALL"""


def _hmv(effect_expr: str) -> str:
    is_holiday = "greatest(ntl_holiday, rgnl_holiday, lcl_holiday)"
    return f"if(description IS NULL, 0, {effect_expr} * {is_holiday})"


_SCALED = f"""{SUBPRIME},
scaled AS (
    SELECT * REPLACE (
        {boxcox("sales", 0.15)} AS sales,
        {boxcox("onpromotion", -0.1)} AS onpromotion,
        {boxcox("transactions", 0)} AS transactions
    ) FROM subprime
)"""

PRIME = f"""{_SCALED},
effects AS ({_holiday_effects("scaled")}),
prime AS (
    SELECT scaled.* EXCLUDE (batch, description), {_hmv("effect")} AS hmv
    FROM scaled LEFT JOIN effects USING (batch, description)
)"""

PRIME_FEATURES = f"WITH {PRIME} SELECT * FROM prime"

_SERVING_CTES = f"""{_SCALED},
past AS (SELECT * FROM scaled WHERE date < DATE '2017-07-01'),
live AS (
    SELECT * REPLACE (100 * year(date) + {biweek("date")} AS batch)
    FROM scaled WHERE date >= DATE '2017-07-01'
),
known AS ({_holiday_effects("past")})"""

SERVING_HOLIDAY_EFFECTS = f"""
WITH {_SERVING_CTES},
estimated AS (
    SELECT 15 AS rolling_window, 15 AS min_periods, * FROM ({_holiday_effects("live", 15, 15)})
    UNION ALL SELECT 15, 1, * FROM ({_holiday_effects("live", 1, 15)})
    UNION ALL SELECT 7, 7, * FROM ({_holiday_effects("live", 7, 7)})
)
SELECT rolling_window, min_periods, (e.batch // 100)::INT AS year, (e.batch % 100)::INT AS biweek,
       description, n_rows, e.n_dates, e.effect AS estimate,
       CASE WHEN known.n_dates IS NOT NULL THEN 'stored'
            WHEN e.effect IS NOT NULL THEN 'estimated' ELSE 'none' END AS source,
       if(known.n_dates IS NULL, e.effect, known.effect) AS effect
FROM estimated e
JOIN (SELECT batch, description, count(*) AS n_rows FROM live GROUP BY ALL)
    USING (batch, description)
LEFT JOIN known USING (description)
"""

PRIME_APPLY = f"""
WITH {_SERVING_CTES},
estimated AS ({_holiday_effects("live", 15)})
SELECT {period_columns("date")}, live.* EXCLUDE (batch, description),
       {_hmv("if(known.n_dates IS NULL, estimated.effect, known.effect)")} AS hmv
FROM live LEFT JOIN estimated USING (batch, description) LEFT JOIN known USING (description)
"""

HMV_FIT = f"""
WITH paired AS (
    SELECT 0 AS batch, date, description, {boxcox("sales", 0.15)} AS sales
    FROM daily_sales LEFT JOIN holidays_events USING (date)
)
SELECT description, n_dates, effect AS hmv FROM ({_holiday_effects("paired")})
"""

BOXCOX_LLF_GRID = """
WITH measured AS (
    SELECT measure, if(x > 0, x, NULL) AS x FROM (
        SELECT 'sales' AS measure, sales AS x FROM daily_sales
        UNION ALL SELECT 'onpromotion', onpromotion FROM daily_sales
        UNION ALL SELECT 'transactions', transactions FROM store_transactions
        UNION ALL SELECT unnest(['sales', 'onpromotion', 'transactions']), NULL
    )
),
tried AS (SELECT *, CAST(unnest(generate_series(-20, 20)) AS INTEGER) AS tenths FROM measured)
SELECT measure, tenths AS lmbda_tenths, count(x) AS n,
       CASE WHEN min(x) < max(x) THEN
           (tenths / 10 - 1) * sum(ln(x)) - count(x) / 2 * ln(nullif(var_pop(
               if(tenths = 0, ln(x), (pow(x, tenths / 10) - 1) / (tenths / 10))
           ), 0))
       END AS llf
FROM tried GROUP BY measure, tenths
"""

BOXCOX_APPLY_INVERSE = f"""
SELECT id, {boxcox("sales", 0.15)} AS sales_boxcox,
       pow(0.15 * sales_boxcox + 1, 1 / 0.15) AS sales_restored,
       {boxcox("onpromotion", 0)} AS onpromotion_boxcox,
       exp(onpromotion_boxcox) AS onpromotion_restored
FROM daily_sales
"""

ROLLING_MEAN_15 = """
SELECT *, avg(mean_sales) OVER recent AS ma15_fit,
       if(count(mean_sales) OVER recent = 15, avg(mean_sales) OVER recent, NULL) AS ma15_apply
FROM (SELECT date, count(*) AS n_rows, avg(sales) AS mean_sales FROM daily_sales GROUP BY date)
WINDOW recent AS (ORDER BY date ROWS 14 PRECEDING)
"""
