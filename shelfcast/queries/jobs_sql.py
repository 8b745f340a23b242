"""DuckDB SQL equivalents of the :mod:`shelfcast.queries.jobs` queries that need no fitted model."""

from shelfcast.queries.features_sql import SUBPRIME_BY_BATCH
from shelfcast.queries.ingest_sql import UPLOADED_LINES

BOOTSTRAP_RAW_SPLIT = """
WITH dated AS (
    SELECT 'train' AS dataset, date FROM daily_sales
    UNION ALL SELECT 'oil', date FROM oil_prices
    UNION ALL SELECT 'transactions', date FROM store_transactions
    UNION ALL SELECT 'holidays_events', date FROM holidays_events
    UNION ALL SELECT 'stores', NULL FROM stores
),
split AS (SELECT *, coalesce(date <= DATE '2017-06-30', true) AS kept FROM dated)
SELECT dataset, count(kept) AS input_rows, count(*) FILTER (kept) AS kept_rows,
       min(date) FILTER (kept) AS first_date, max(date) FILTER (kept) AS last_date
FROM (SELECT unnest(['train', 'oil', 'transactions', 'holidays_events', 'stores']) AS dataset)
LEFT JOIN split USING (dataset) GROUP BY dataset
"""

PREPROCESS_BIWEEKS = f"""
WITH {UPLOADED_LINES},
whole AS (
    SELECT min(folder_date) AS opens FROM current_files
    GROUP BY year(folder_date), month(folder_date), day(folder_date) <= 15
    HAVING count(DISTINCT dataset) = 4
),
sides AS (SELECT 100 * year + biweek AS batch, * FROM uploaded_sides),
sales_in AS (
    SELECT 100 * year + biweek AS batch, * FROM uploaded_sales
    SEMI JOIN whole ON year = year(opens) AND biweek = 2 * month(opens) - (day(opens) <= 15)::INT
),
tills_in AS (SELECT batch, date, store_nbr, transactions FROM sides WHERE dataset = 'transactions'),
holidays_in AS (
    SELECT batch, date, type, locale, locale_name, description, transferred
    FROM sides WHERE dataset = 'holidays_events'
),
oil_in AS (
    SELECT batch, date, max(dcoilwtico) AS dcoilwtico FROM sides WHERE dataset = 'oil' GROUP BY ALL
),
{SUBPRIME_BY_BATCH}
SELECT batch // 100 AS year, batch % 100 AS biweek, * EXCLUDE (batch) FROM subprime
"""
