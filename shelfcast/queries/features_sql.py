"""DuckDB reference SQL for :mod:`shelfcast.queries.features`."""

from shelfcast.queries.common_sql import batch, flag

_NATIONAL = "locale = 'National'"
_REGIONAL = "locale = 'Regional' AND locale_name = state"
_LOCAL = "locale = 'Local' AND locale_name = city"
_HOLIDAY_APPLIES = f"({_NATIONAL} OR {_REGIONAL} OR {_LOCAL})"
_HOLIDAY_TYPE = "(CASE WHEN transferred THEN 'Transferred' || h.type ELSE h.type END)"

_LOCALE_FLAGS = f"""{flag(_NATIONAL)} AS ntl_holiday, {flag(_REGIONAL)} AS rgnl_holiday,
    {flag(_LOCAL)} AS lcl_holiday"""

_HOLIDAY_LEVELS = {
    "additional": "Additional",
    "bridge": "Bridge",
    "event": "Event",
    "holiday": "Holiday",
    "transfer": "Transfer",
    "transferred_holiday": "TransferredHoliday",
    "work_day": "Work Day",
}
_INDICATORS = ", ".join(
    [
        *(
            flag(f"{_HOLIDAY_APPLIES} AND {_HOLIDAY_TYPE} = '{level}'")
            + f" AS holiday_type_{name}"
            for name, level in _HOLIDAY_LEVELS.items()
        ),
        *(
            flag(f"stores.type = '{name.upper()}'") + f" AS store_type_{name}"
            for name in "abcde"
        ),
    ]
)

_SALES_AND_HOLIDAYS = """
daily_sales LEFT JOIN stores USING (store_nbr) LEFT JOIN holidays_events h USING (date)"""

_LOW_MEDIAN = (
    "median(dcoilwtico) FILTER (dcoilwtico <= 71.5 AND date < DATE '2017-08-15')"
)
_HIGH_MEDIAN = (
    "median(dcoilwtico) FILTER (dcoilwtico > 71.5 AND date < DATE '2017-08-15')"
)

# Input CTEs for the steps below: the four dated datasets with a constant batch number.
_SINGLE_BATCH_INPUTS = """
sales_in AS (SELECT 0 AS batch, * FROM daily_sales),
tills_in AS (SELECT 0 AS batch, * FROM store_transactions),
holidays_in AS (SELECT 0 AS batch, * FROM holidays_events),
oil_in AS (SELECT 0 AS batch, * FROM oil_prices)"""

_OIL_DAYS = f"""
oil_medians AS (SELECT batch, {_LOW_MEDIAN} AS low, {_HIGH_MEDIAN} AS high FROM oil_in GROUP BY 1),
oil_rows AS (
    SELECT batch, date, {flag("dcoilwtico < 71.5")} AS status,
           if(dcoilwtico <= 71.5, dcoilwtico, low) AS low,
           if(dcoilwtico > 71.5, dcoilwtico, high) AS high
    FROM oil_in JOIN oil_medians USING (batch)
),
oil_days AS (
    SELECT batch, date, first_value(status IGNORE NULLS) OVER later AS oil_price_status,
           first_value(low IGNORE NULLS) OVER later AS low_oil_price,
           first_value(high IGNORE NULLS) OVER later AS high_oil_price
    FROM (SELECT DISTINCT batch, date FROM sales_in) LEFT JOIN oil_rows USING (batch, date)
    WINDOW later AS (
        PARTITION BY batch ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)"""

SUBPRIME_BY_BATCH = f"""{_OIL_DAYS},
joined AS (
    SELECT batch, date, store_nbr, family, city, state, cluster, description, sales, onpromotion,
           transactions, t.date IS NOT NULL AS reported, {_LOCALE_FLAGS}, {_INDICATORS}
    FROM sales_in
    LEFT JOIN stores USING (store_nbr)
    LEFT JOIN tills_in t USING (batch, date, store_nbr)
    LEFT JOIN holidays_in h USING (batch, date)
),
promotion_medians AS (
    SELECT batch, median(onpromotion) AS usual_promotion
    FROM joined WHERE onpromotion > 0 GROUP BY 1
),
till_medians AS (
    SELECT batch, median(transactions) AS usual_tills
    FROM tills_in WHERE transactions > 0 GROUP BY 1
),
subprime AS (
    SELECT batch, date, store_nbr, family, city, state, cluster, description, sales,
           if(onpromotion > 0, onpromotion, usual_promotion) AS onpromotion,
           if(transactions > 0, transactions, if(reported, usual_tills, 0)) AS transactions,
           {flag("onpromotion > 0")} AS exists_promotion,
           {flag("transactions > 0")} AS exists_transaction,
           oil_price_status, low_oil_price, high_oil_price, ntl_holiday, rgnl_holiday, lcl_holiday,
           COLUMNS('_type_')
    FROM joined
    JOIN oil_days USING (batch, date)
    LEFT JOIN promotion_medians USING (batch)
    LEFT JOIN till_medians USING (batch)
)"""

SUBPRIME = f"{_SINGLE_BATCH_INPUTS}, {SUBPRIME_BY_BATCH}"

SUBPRIME_FEATURES = f"WITH {SUBPRIME} SELECT * EXCLUDE (batch) FROM subprime"

STORE_ENRICH = f"""
SELECT daily_sales.*, city, state, type AS store_type, cluster,
       {flag("stores.store_nbr IS NOT NULL")} AS known_store
FROM daily_sales LEFT JOIN stores USING (store_nbr)
"""

HOLIDAY_FLAGS = f"""
SELECT id, date, store_nbr, family, description, {_HOLIDAY_TYPE} AS holiday_type, {_LOCALE_FLAGS}
FROM {_SALES_AND_HOLIDAYS}
"""

HOLIDAY_FANOUT = f"""
WITH per_row AS (
    SELECT date, place, count(h.date) AS holidays, count(*) FILTER ({_HOLIDAY_APPLIES}) AS applying,
           count(*) AS joined
    FROM (SELECT *, row_number() OVER () AS place FROM daily_sales)
    LEFT JOIN stores USING (store_nbr) LEFT JOIN holidays_events h USING (date)
    GROUP BY 1, 2
)
SELECT date, count(*) AS sales_rows, max(holidays) AS holiday_rows,
       sum(joined)::BIGINT AS joined_rows, sum(applying)::BIGINT AS applying_pairs,
       count(*) FILTER (applying > 0) AS affected_rows
FROM per_row GROUP BY date
"""

ONE_HOT_FIXED = (
    f"SELECT id, date, store_nbr, description, {_INDICATORS} FROM {_SALES_AND_HOLIDAYS}"
)

PROMO_IMPUTE = f"""
SELECT id, date, store_nbr, family,
       CASE WHEN onpromotion > 0 THEN onpromotion
            ELSE (SELECT median(onpromotion) FROM daily_sales WHERE onpromotion > 0)
       END AS onpromotion,
       {flag("onpromotion > 0")} AS exists_promotion
FROM daily_sales
"""

TXN_IMPUTE = f"""
SELECT id, date, store_nbr, family,
       CASE WHEN t.date IS NULL THEN 0 WHEN transactions > 0 THEN transactions
            ELSE (SELECT median(transactions) FROM store_transactions WHERE transactions > 0)
       END AS transactions,
       {flag("transactions > 0")} AS exists_transaction
FROM daily_sales LEFT JOIN store_transactions t USING (date, store_nbr)
"""

OIL_BANDS = f"""
WITH {_SINGLE_BATCH_INPUTS}, {_OIL_DAYS}
SELECT id, date, oil_price_status, low_oil_price, high_oil_price
FROM daily_sales JOIN oil_days USING (date)
"""

POSITIVE_MEDIANS = f"""
SELECT * FROM (
    SELECT {batch("date")} AS batch,
           median(onpromotion) FILTER (onpromotion > 0) AS median_onpromotion
    FROM daily_sales GROUP BY 1
) LEFT JOIN (
    SELECT {batch("date")} AS batch,
           median(transactions) FILTER (transactions > 0) AS median_transactions
    FROM store_transactions GROUP BY 1
) USING (batch) LEFT JOIN (
    SELECT {batch("date")} AS batch, {_LOW_MEDIAN} AS median_low_oil,
           {_HIGH_MEDIAN} AS median_high_oil
    FROM oil_prices GROUP BY 1
) USING (batch)
"""
