"""Queries that ingest, validate and write the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.batches import HISTORY, Biweek
from shelfcast.functions.calendar import PERIOD_COLUMNS, is_live, period_columns
from shelfcast.operators import narrowing, quality
from shelfcast.queries.inputs import SECOND_LIVE_BIWEEK
from shelfcast.runtime import (
    run_concurrently,
    map_concurrently,
    create_scratch_folder,
    create_small_df,
)
from shelfcast.sources import uploads
from shelfcast.sources.export import export_days
from shelfcast.sources.landing import Landing
from shelfcast.sources.stages import BiweekTable
from shelfcast.sources.tables import read_retail_data, read_table, stream_table
from shelfcast.streaming.uploads import keep_live_sales


def _read_live_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.live_uploads(read_table(spark, data_dir, "daily_files"))


def daily_sales_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest sales uploads into deduplicated rows by biweek, skipping malformed lines."""
    return uploads.scan_uploads(_read_live_uploads(spark, data_dir), ["train"]).drop(
        "dataset"
    )


def daily_side_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse oil price, holiday and transaction uploads into typed rows, including placeholders."""
    datasets = ["oil", "holidays_events", "transactions"]
    return uploads.scan_uploads(_read_live_uploads(spark, data_dir), datasets)


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is accepted, and count and quarantine its malformed lines."""
    files = read_table(spark, data_dir, "daily_files")
    return uploads.audit_uploads(files, create_scratch_folder(spark, "audit"))


def stream_daily_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and overwritten daily files into a live sales table."""
    files = stream_table(spark, data_dir, "daily_files")
    return keep_live_sales(files, create_scratch_folder(spark, "live-sales"))


def daily_slice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily landing folders from the export and report every file."""
    return export_days(
        read_retail_data(spark, data_dir), create_scratch_folder(spark, "landing")
    )


def landing_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and ingest the landing folders twice. Reruns must not drop or duplicate rows."""
    data = read_retail_data(spark, data_dir)
    root = create_scratch_folder(spark, "landing")
    for _ in range(2):
        export_days(data, root, single_lines=True)
        ingested = Landing(root).take_in(root / "uploads")
    datasets = (schemas.SALES, schemas.TRANSACTIONS, schemas.OIL, schemas.HOLIDAYS)
    fields = dict.fromkeys(
        ["date", *(name for dataset in datasets for name in dataset.names)]
    )
    return ingested.filter(F.col("bad_line").isNull()).select(
        "dataset", "object_key", *fields
    )


def dedup_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales and show which (date, store, family) keys still have multiple rows."""
    return quality.deduplicate_sales(read_table(spark, data_dir, "daily_sales"))


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched values whose series, store attributes or indicator would be silently lost."""
    tables = ("daily_sales", "stores", "holidays_events", "family_rules", "store_rules")
    return quality.find_unmatched_lookups(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def biweek_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date in the sales range with its biweek, bounds, label, prefixes and row count."""
    return quality.sales_calendar(read_table(spark, data_dir, "daily_sales"))


def _sales_and_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, BiweekTable]:
    sales = read_table(spark, data_dir, "daily_sales").withColumns(
        period_columns(F.col("date"))
    )
    return sales, BiweekTable(create_scratch_folder(spark, "sales"), schemas.SALES)


def biweek_partition_write(
    spark: SparkSession, data_dir: str, biweek: Biweek = SECOND_LIVE_BIWEEK
) -> DataFrame:
    """Write sales partitioned by biweek, overwrite one partition and summarise all partitions."""
    sales, table = _sales_and_table(spark, data_dir)
    table.write_biweeks(sales)
    table.write(biweek, sales.filter(F.col("date").between(biweek.start, biweek.end)))
    grouped = table.read_biweeks().groupBy(*PERIOD_COLUMNS)
    # A biweek has at most 16 days, so a bitmask counts them without a second distinct aggregation.
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date"))
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.bit_count(F.bit_or(day_bit)).cast("long").alias("n_days"),
        F.count_distinct("store_nbr").alias("n_stores"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("sales").alias("total_sales"),
    )


def single_biweek_scan(
    spark: SparkSession, data_dir: str, biweek: Biweek = SECOND_LIVE_BIWEEK
) -> DataFrame:
    """Write sales partitioned by biweek and read one partition without scanning the others."""
    sales, table = _sales_and_table(spark, data_dir)
    table.write_biweeks(sales)
    return table.read(biweek)


def history_upto_biweek(
    spark: SparkSession, data_dir: str, biweek: Biweek = SECOND_LIVE_BIWEEK
) -> DataFrame:
    """Write historical and live sales, then read the retraining data through ``biweek``."""
    sales, table = _sales_and_table(spark, data_dir)
    live = is_live(F.col("date"))
    run_concurrently(
        lambda: table.write(HISTORY, sales.filter(~live)),
        lambda: table.write_biweeks(sales.filter(live)),
    )
    return table.read_through(biweek)


def compress_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw table downcast to its narrowest safe numeric types, and report those types."""
    folder = create_scratch_folder(spark, "narrowed")

    def write(name: str) -> list[dict]:
        df = read_table(spark, data_dir, name)
        profiles = narrowing.profile_column_ranges(df)
        (folder / f"{name}.parquet").write_parquet(
            narrowing.downcast_columns(df, profiles)
        )
        return [{"table_name": name, **profile._asdict()} for profile in profiles]

    results = map_concurrently(
        write, ("daily_sales", "stores", "store_transactions", "oil_prices")
    )
    schema = schemas.schema(
        table_name=schemas.STRING,
        column_name=schemas.STRING,
        min_value=schemas.DOUBLE,
        max_value=schemas.DOUBLE,
        narrow_type=schemas.STRING,
    )
    return create_small_df(
        spark, (row for table_rows in results for row in table_rows), schema
    )
