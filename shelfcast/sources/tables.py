"""Read input tables, each stored as a ``<name>.parquet`` file or directory under one root."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.errors import MissingInputError
from shelfcast.operators.series import union_lookback_rules
from shelfcast.sources.files import Location

log = logging.getLogger(__name__)

# Soft limit on input bytes per micro-batch, so a backlog is processed incrementally.
STREAM_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class RetailData:
    """The five raw datasets that features are built from."""

    train: DataFrame
    stores: DataFrame
    transactions: DataFrame
    holidays_events: DataFrame
    oil: DataFrame


def _table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _table_location(spark, data_dir, name).read_parquet(schemas.TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. If the table is a directory, new files arrive as new rows."""
    table = _table_location(spark, data_dir, name).require()
    # The file source requires a directory or a glob, so match a single file with a glob.
    source = (
        table if table.is_folder() else _table_location(spark, data_dir, f"{{{name}}}")
    )
    reader = spark.readStream.schema(schemas.TABLES[name])
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(source.path)


def read_retail_data(spark: SparkSession, data_dir: str) -> RetailData:
    tables = schemas.DATASET_TABLES.items()
    return RetailData(
        **{dataset: read_table(spark, data_dir, name) for dataset, name in tables}
    )


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookback rules for all family and store series."""
    tables = (
        read_table(spark, data_dir, name) for name in ("family_rules", "store_rules")
    )
    return union_lookback_rules(*tables)


def read_available_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw datasets that exist. Warn about each missing one and raise if none exist."""
    datasets = {}
    for dataset, name in schemas.DATASET_TABLES.items():
        try:
            datasets[dataset] = read_table(spark, data_dir, name)
        except MissingInputError as error:
            log.warning("dataset %s is missing: %s", dataset, error)
    if not datasets:
        raise MissingInputError(f"{data_dir} holds none of the raw datasets")
    return datasets
