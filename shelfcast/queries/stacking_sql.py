"""DuckDB SQL for the results of :mod:`shelfcast.queries.stacking`."""

from shelfcast.queries.common_sql import boxcox, flag, period_columns
from shelfcast.queries.series_sql import SCALED_MEANS

STACK_FEATURES = f"""
WITH {SCALED_MEANS}
SELECT id, r.date, store_nbr, family, r.sales AS target,
       coalesce(f.sales, 0) AS ts_family, {flag("f.sales IS NOT NULL")} AS ts_family_active,
       coalesce(s.sales, 0) AS ts_store, {flag("s.sales IS NOT NULL")} AS ts_store_active,
       month(r.date)::INTEGER AS month, day(r.date)::INTEGER AS day_of_month,
       (isodow(r.date) - 1)::INTEGER AS day_of_week
FROM scaled r
LEFT JOIN (FROM means WHERE series_kind = 'family') f
    ON f.series_key = family AND f.date = r.date - 7
LEFT JOIN (FROM means WHERE series_kind = 'store') s
    ON s.series_key = CAST(store_nbr AS VARCHAR) AND s.date = r.date - 7
"""

_LEVELS = """
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS place FROM daily_sales),
levels AS (
    SELECT place, date, unnest(range(8)) AS source_order,
           unnest([
               'store_nbr', 'cluster', 'family', 'city', 'state',
               'month', 'day_of_month', 'day_of_week'
           ]) AS source_column,
           unnest([
               store_nbr::VARCHAR, cluster::VARCHAR, family, city, state,
               month(date)::VARCHAR, day(date)::VARCHAR, (isodow(date) - 1)::VARCHAR
           ]) AS level
    FROM numbered LEFT JOIN stores USING (store_nbr)
)"""


def _manifest(condition: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (
               ORDER BY source_order, if(source_order >= 5, lpad(level, 2, '0'), level)
           ) - 1 AS INTEGER) AS position,
           source_column || '_' || level AS feature_name, source_column, level, count(*) AS n_rows
    FROM levels WHERE level IS NOT NULL AND {condition}
    GROUP BY source_order, source_column, level"""


FEATURE_MANIFEST = f"WITH {_LEVELS} {_manifest('true')}"

FEATURE_ALIGN = f"""
WITH {_LEVELS},
saved AS ({_manifest("date < DATE '2017-07-01'")}),
encoded AS (
    SELECT place,
           coalesce(string_agg(position::VARCHAR, ',' ORDER BY position), '') AS hot_positions,
           (count(level) - count(position))::INTEGER AS n_unseen
    FROM levels LEFT JOIN saved USING (source_column, level)
    WHERE date >= DATE '2017-07-01' GROUP BY place
)
SELECT id, date, store_nbr, family, (SELECT count(*) FROM saved)::INTEGER AS n_features,
       hot_positions, n_unseen
FROM numbered JOIN encoded USING (place)
"""

CV_FOLDS = "SELECT id, date, ntile(5) OVER (ORDER BY date, id)::INTEGER AS fold FROM daily_sales"

RMSLE_BY_BIWEEK = f"""
WITH scaled AS (SELECT date, store_nbr, family, {boxcox("sales", 0.15)} AS y FROM daily_sales),
means AS (SELECT store_nbr, family, date, avg(y) AS m FROM scaled GROUP BY ALL),
scored AS (
    SELECT date, y, a.m + b.m - c.m AS p
    FROM scaled
    JOIN (SELECT * REPLACE (date + 1 AS date) FROM means) a USING (store_nbr, family, date)
    JOIN (SELECT * REPLACE (date + 7 AS date) FROM means) b USING (store_nbr, family, date)
    JOIN (SELECT * REPLACE (date + 8 AS date) FROM means) c USING (store_nbr, family, date)
    WHERE date >= DATE '2017-07-01' AND y IS NOT NULL AND p IS NOT NULL
)
SELECT {period_columns("date")}, count(*) AS n, count(*) FILTER (0.15 * p + 1 <= 0) AS n_invalid,
       sqrt(avg(CASE WHEN 0.15 * p + 1 > 0 THEN
           pow(ln(1 + pow(0.15 * p + 1, 1 / 0.15)) - ln(1 + pow(0.15 * y + 1, 1 / 0.15)), 2)
       END)) AS rmsle
FROM scored GROUP BY 1, 2
"""
