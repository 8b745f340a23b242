"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.ingest`."""

from shelfcast.queries.common_sql import (
    DAILY_FILE_DAY,
    biweek,
    biweek_start,
    label,
    biweek_end,
    period_columns,
)

_TYPE_PATTERNS = {
    "INTEGER": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    "DOUBLE": "-?[0-9]+([.][0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "BOOLEAN": "True|False",
}


def _typed_lines_sql(dataset: str, n_required: int, **schema: str) -> str:
    """Build SQL to cast and validate CSV lines. The first ``n_required`` fields must be non-empty."""
    checks = ["quotes_closed", f"len(fields) = {len(schema)}"]
    projections = []
    for position, (name, sql_type) in enumerate(schema.items(), 1):
        raw_expr = f"fields[{position}]"
        cast_expr = f"TRY_CAST(fields[{position}] AS {sql_type})"
        projections.append(f"{cast_expr} AS {name}")
        if position <= n_required:
            checks.append(f"{raw_expr} IS NOT NULL")
        if sql_type in _TYPE_PATTERNS:
            is_parseable = f"regexp_full_match({raw_expr}, '{_TYPE_PATTERNS[sql_type]}') AND {cast_expr} IS NOT NULL"
            checks.append(f"({raw_expr} IS NULL OR ({is_parseable}))")
    return f"""
    SELECT file_id, feed_id, folder_date, dataset, {" AND ".join(checks)} AS good,
           {", ".join(projections)}
    FROM split_lines WHERE dataset = '{dataset}'"""


_TYPED_LINES = " UNION ALL BY NAME ".join(
    [
        _typed_lines_sql(
            "train",
            4,
            id="BIGINT",
            date="DATE",
            store_nbr="BIGINT",
            family="VARCHAR",
            sales="DOUBLE",
            onpromotion="INTEGER",
        ),
        _typed_lines_sql("oil", 1, date="DATE", dcoilwtico="DOUBLE"),
        _typed_lines_sql(
            "holidays_events",
            1,
            date="DATE",
            type="VARCHAR",
            locale="VARCHAR",
            locale_name="VARCHAR",
            description="VARCHAR",
            transferred="BOOLEAN",
        ),
        _typed_lines_sql(
            "transactions", 1, date="DATE", store_nbr="BIGINT", transactions="INTEGER"
        ),
    ]
)

UPLOADED_LINES = f"""
keyed_files AS (
    SELECT *, {DAILY_FILE_DAY} AS folder_date,
           replace(substr(object_key, 22), '.csv', '') AS dataset,
           row_number() OVER (
               PARTITION BY feed_id, object_key ORDER BY uploaded_at DESC, file_id DESC
           ) AS age
    FROM daily_files
),
current_files AS (SELECT * FROM keyed_files WHERE age = 1 AND folder_date >= DATE '2017-07-01'),
raw_lines AS (
    SELECT file_id, feed_id, folder_date, dataset,
           unnest(regexp_split_to_array(body, '\\r?\\n')[2:]) AS line
    FROM current_files
),
split_lines AS MATERIALIZED (
    SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS quotes_closed,
           list_transform(
               regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM raw_lines WHERE line <> ''
),
lines AS MATERIALIZED ({_TYPED_LINES}),
uploaded_sales AS (
    SELECT DISTINCT {period_columns("folder_date")}, id, date, store_nbr, family, sales, onpromotion
    FROM lines WHERE good AND dataset = 'train'
),
uploaded_sides AS (
    SELECT DISTINCT {period_columns("folder_date")}, dataset, date, dcoilwtico, type, locale, locale_name,
           description, transferred, store_nbr, transactions
    FROM lines WHERE good AND dataset <> 'train'
)"""

DAILY_SALES_SCAN = f"WITH {UPLOADED_LINES} SELECT * FROM uploaded_sales"

DAILY_SIDE_SCAN = f"WITH {UPLOADED_LINES} SELECT * FROM uploaded_sides"

DAILY_FILE_AUDIT = f"""
WITH {UPLOADED_LINES},
counted AS (
    SELECT file_id, count(good) AS data_lines, count(*) FILTER (NOT good) AS bad_lines,
           count(*) FILTER (good AND date <> lines.folder_date) AS off_day_lines
    FROM current_files LEFT JOIN lines USING (file_id) GROUP BY file_id
)
SELECT file_id, feed_id, object_key,
       CASE WHEN folder_date IS NULL OR folder_date < DATE '2017-07-01' THEN 'ignored'
            WHEN age = 1 THEN 'current' ELSE 'superseded' END AS status,
       data_lines, bad_lines, off_day_lines
FROM keyed_files LEFT JOIN counted USING (file_id)
"""

STREAM_DAILY_SALES_UPSERT = f"""
WITH {UPLOADED_LINES}
SELECT DISTINCT feed_id, folder_date, file_id, id, date, store_nbr, family, sales, onpromotion
FROM lines WHERE good AND dataset = 'train'
"""

DAILY_SLICE_EXPORT = """
WITH counts AS (
    SELECT date, dataset, count(*) AS n FROM (
        SELECT date, 'train' AS dataset FROM daily_sales
        UNION ALL SELECT date, 'oil' FROM oil_prices
        UNION ALL SELECT date, 'holidays_events' FROM holidays_events
        UNION ALL SELECT date, 'transactions' FROM store_transactions
    ) GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(DATE '2017-07-01', max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_sales
),
files AS (
    SELECT date, date IN (SELECT date FROM daily_sales) AS sold,
           unnest(['train', 'oil', 'holidays_events', 'transactions']) AS dataset
    FROM days
)
SELECT date, dataset, strftime(date, 'raw/daily/%Y/%m/%d/') || dataset || '.csv' AS object_key,
       CASE WHEN NOT sold THEN 'no_sales' WHEN n IS NULL THEN 'placeholder' ELSE 'written' END
           AS status,
       CASE WHEN sold THEN coalesce(n, 1) ELSE 0 END AS n_rows
FROM files LEFT JOIN counts USING (date, dataset)
"""

DEDUP_SALES_ROWS = """
SELECT *, count(*) OVER (PARTITION BY date, store_nbr, family) AS bookings
FROM (SELECT *, count(*) AS copies FROM daily_sales GROUP BY ALL)
"""

LOOKUP_GAPS = """
WITH types AS (
    SELECT DISTINCT date, CASE WHEN transferred THEN 'Transferred' || type ELSE type END AS kind
    FROM holidays_events
),
issues(issue, value) AS (
    SELECT 'unknown_store', CAST(store_nbr AS VARCHAR)
    FROM daily_sales ANTI JOIN stores USING (store_nbr)
    UNION ALL
    SELECT 'store_without_rule', CAST(store_nbr AS VARCHAR)
    FROM daily_sales ANTI JOIN store_rules USING (store_nbr)
    UNION ALL
    SELECT 'family_without_rule', family FROM daily_sales ANTI JOIN family_rules USING (family)
    UNION ALL
    SELECT 'unlisted_store_type', type FROM daily_sales JOIN stores USING (store_nbr)
    WHERE type NOT IN ('A', 'B', 'C', 'D', 'E')
    UNION ALL
    SELECT 'unlisted_holiday_type', kind FROM daily_sales JOIN types USING (date)
    WHERE kind NOT IN (
        'Additional', 'Bridge', 'Event', 'Holiday', 'Transfer', 'TransferredHoliday', 'Work Day'
    )
)
SELECT issue, value, count(*) AS n_rows FROM issues GROUP BY ALL
"""

BIWEEK_CALENDAR = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily_sales
),
counted AS (
    SELECT date, count(id) AS n_rows, CASE WHEN date >= DATE '2017-07-01' THEN date END AS live
    FROM days LEFT JOIN daily_sales USING (date) GROUP BY date
)
SELECT date, n_rows, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       strftime(date, 'raw/daily/%Y/%m/%d/') AS daily_prefix, {period_columns("live")},
       {biweek_start("live")} AS biweek_start, {biweek_end("live")} AS biweek_end,
       {label("live")} AS job_label,
       year(live) || '/BW-' || {biweek("live")} || '/' AS biweek_prefix
FROM counted
"""

BIWEEK_PARTITION_WRITE = f"""
SELECT {period_columns("date")}, count(*) AS n_rows, count(DISTINCT date) AS n_days,
       count(DISTINCT store_nbr) AS n_stores, min(date) AS first_date, max(date) AS last_date,
       sum(sales) AS total_sales
FROM daily_sales GROUP BY 1, 2
"""

SINGLE_BIWEEK_SCAN = f"""
SELECT {period_columns("date")}, * FROM daily_sales
WHERE date BETWEEN DATE '2017-07-16' AND DATE '2017-07-31'
"""

HISTORY_UPTO_BIWEEK = f"""
SELECT *, {period_columns("CASE WHEN date >= DATE '2017-07-01' THEN date END")}
FROM daily_sales WHERE date <= DATE '2017-07-31'
"""

_NUMERIC_COLUMNS = {
    "daily_sales": ("id", "store_nbr", "sales", "onpromotion"),
    "stores": ("store_nbr", "cluster"),
    "store_transactions": ("store_nbr", "transactions"),
    "oil_prices": ("dcoilwtico",),
}
_COLUMN_RANGES = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', min({column})::DOUBLE, max({column})::DOUBLE FROM {table}"
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns
)

COMPRESS_NUMERIC = f"""
WITH extents(table_name, column_name, min_value, max_value) AS ({_COLUMN_RANGES})
SELECT *, CASE
    WHEN column_name IN ('sales', 'dcoilwtico') THEN
        if(greatest(-min_value, max_value) <= 3.4028234663852886e38, 'float', 'unchanged')
    WHEN min_value >= -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
    ELSE 'unchanged' END AS narrow_type
FROM extents
"""

LANDING_ROUND_TRIP = r"""
WITH dated AS (
    SELECT 'train' AS dataset, * FROM daily_sales
    UNION ALL BY NAME SELECT 'transactions' AS dataset, * FROM store_transactions
    UNION ALL BY NAME SELECT 'oil' AS dataset, * FROM oil_prices
    UNION ALL BY NAME SELECT 'holidays_events' AS dataset, * FROM holidays_events
),
written AS (
    SELECT DISTINCT date, unnest(['train', 'transactions', 'oil', 'holidays_events']) AS dataset
    FROM daily_sales WHERE date >= DATE '2017-07-01'
)
SELECT dataset, strftime(date, 'raw/daily/%Y/%m/%d/') || dataset || '.csv' AS object_key, date,
       id, store_nbr, family, sales, onpromotion, transactions, dcoilwtico,
       nullif(type, '') AS type, nullif(locale, '') AS locale,
       nullif(locale_name, '') AS locale_name, nullif(description, '') AS description, transferred
FROM written LEFT JOIN dated USING (date, dataset)
WHERE family IS DISTINCT FROM ''
  AND NOT regexp_matches(concat(family, type, locale, locale_name, description), '[\r\n]')
"""
