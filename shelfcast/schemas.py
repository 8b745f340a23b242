"""Explicit schemas. Skipping inference keeps batches consistent and avoids an extra job on read."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast import config

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    fields = [field for base in bases for field in base]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def double_schema(names: Iterable[str]) -> StructType:
    return schema(**dict.fromkeys(names, DOUBLE))


SALES = schema(
    id=LONG, date=DATE, store_nbr=LONG, family=STRING, sales=DOUBLE, onpromotion=INT
)
STORES = schema(store_nbr=LONG, city=STRING, state=STRING, type=STRING, cluster=INT)
TRANSACTIONS = schema(date=DATE, store_nbr=LONG, transactions=INT)
OIL = schema(date=DATE, dcoilwtico=DOUBLE)
HOLIDAYS = schema(
    date=DATE,
    type=STRING,
    locale=STRING,
    locale_name=STRING,
    description=STRING,
    transferred=BOOLEAN,
)
DAILY_FILES = schema(
    file_id=LONG, feed_id=LONG, object_key=STRING, uploaded_at=TIMESTAMP, body=STRING
)
OBJECT_EVENTS = schema(
    event_id=LONG, environment=STRING, event_time=TIMESTAMP, object_key=STRING
)
JOB_LOG = schema(
    job_id=STRING,
    environment=STRING,
    job_type=STRING,
    complete_timestamp=STRING,
    biweek=STRING,
    elapsed_seconds=DecimalType(18, 2),
    model_job_id=STRING,
    model_path=STRING,
    parameters=STRING,
    results=STRING,
)
MODEL_UPDATES = schema(
    update_id=LONG,
    environment=STRING,
    model=STRING,
    model_job_id=STRING,
    biweek=STRING,
    path=STRING,
    updated_at=TIMESTAMP,
)
METRIC_POINTS = schema(environment=STRING, published_at=TIMESTAMP, metric_value=DOUBLE)

# Input table schemas, keyed by table name.
TABLES = {
    "daily_sales": SALES,
    "stores": STORES,
    "store_transactions": TRANSACTIONS,
    "oil_prices": OIL,
    "holidays_events": HOLIDAYS,
    "family_rules": schema(family=STRING, cutoff=DATE),
    "store_rules": schema(store_nbr=LONG, cutoff=DATE),
    "daily_files": DAILY_FILES,
    "object_events": OBJECT_EVENTS,
    "job_log": JOB_LOG,
    "model_updates": MODEL_UPDATES,
    "metric_points": METRIC_POINTS,
}

# Maps each raw dataset to its input table. Files are named after the dataset.
DATASET_TABLES = {
    "train": "daily_sales",
    "stores": "stores",
    "transactions": "store_transactions",
    "holidays_events": "holidays_events",
    "oil": "oil_prices",
}
DATASETS = {dataset: TABLES[table] for dataset, table in DATASET_TABLES.items()}

PERIOD = schema(year=INT, biweek=INT)

SUBPRIME = schema(
    date=DATE,
    store_nbr=LONG,
    family=STRING,
    city=STRING,
    state=STRING,
    cluster=INT,
    description=STRING,
    **dict.fromkeys(config.BOXCOX_MEASURES, DOUBLE),
    **dict.fromkeys(config.PRESENCE_FLAGS, INT),
    oil_price_status=INT,
    low_oil_price=DOUBLE,
    high_oil_price=DOUBLE,
    **dict.fromkeys(config.HOLIDAY_FLAGS, INT),
    **dict.fromkeys(config.HOLIDAY_TYPE_COLUMNS.values(), INT),
    **dict.fromkeys(config.STORE_TYPE_COLUMNS.values(), INT),
)
PRIME = schema(StructType([f for f in SUBPRIME if f.name != "description"]), hmv=DOUBLE)

SERIES_ID = schema(series_kind=STRING, series_key=STRING)
SERIES = schema(SERIES_ID, date=DATE, **dict.fromkeys(config.SERIES_FEATURES, DOUBLE))
