"""DuckDB SQL fragments shared by the reference queries."""


def biweek(day: str) -> str:
    return f"CAST(2 * month({day}) - CASE WHEN day({day}) <= 15 THEN 1 ELSE 0 END AS INTEGER)"


def period_columns(day: str) -> str:
    return f"CAST(year({day}) AS INTEGER) AS year, {biweek(day)} AS biweek"


def label(day: str) -> str:
    return f"(year({day}) || '-BW-' || {biweek(day)})"


def batch(day: str) -> str:
    return (
        f"CASE WHEN {day} < DATE '2017-07-01' THEN 'historical' ELSE {label(day)} END"
    )


def biweek_start(day: str) -> str:
    return f"make_date(year({day}), month({day}), CASE WHEN day({day}) <= 15 THEN 1 ELSE 16 END)"


def biweek_end(day: str) -> str:
    mid_month = f"make_date(year({day}), month({day}), 15)"
    return f"(CASE WHEN day({day}) <= 15 THEN {mid_month} ELSE last_day({day}) END)"


def flag(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def boxcox(value: str, lmbda: float) -> str:
    shifted = f"(CAST({value} AS DOUBLE) + 0.01)"
    transformed = (
        f"(pow({shifted}, {lmbda}) - 1) / {lmbda}" if lmbda else f"ln({shifted})"
    )
    return f"(CASE WHEN {shifted} > 0 THEN {transformed} END)"


# The date parsed from an object key, or null unless the key fully matches the daily file pattern.
DAILY_FILE_DAY = """
    CASE WHEN regexp_full_match(
        object_key,
        'raw/daily/[0-9]{4}/[0-9]{2}/[0-9]{2}/(holidays_events|oil|train|transactions)[.]csv'
    ) THEN TRY_CAST(replace(substr(object_key, 11, 10), '/', '-') AS DATE) END"""
