"""Corpus tables, each stored as a ``<name>.parquet`` file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any columns beyond those listed in :data:`SCHEMAS`."""
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{name}.parquet").require().path
    )
