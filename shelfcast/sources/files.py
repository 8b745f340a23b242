"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import MissingInputError


@dataclass(frozen=True)
class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def __str__(self) -> str:
        return self.path

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._hadoop()
        qualified = self.spark._jvm.org.apache.hadoop.fs.Path(
            fs.makeQualified(path).toString()
        )
        return qualified.toUri().toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop()
        return fs.isDirectory(path)

    def require(self) -> Location:
        if not self.exists():
            raise MissingInputError(f"{self} does not exist")
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        fs, path = (self / pattern)._hadoop()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(name.split("/")[-depth:]) for name in matches)

    def publish_as(self, target: Location) -> None:
        """Rename completed output to ``target``, which must not already exist."""
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not publish {self} as {target}")

    def touch(self) -> None:
        fs, path = self._hadoop()
        fs.create(path, True).close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document, such as parameters. Its size must not grow with the data."""
        fs, path = self._hadoop()
        content = json.dumps(document, allow_nan=False).encode()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        fs, path = self.require()._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_parquet(self, df: DataFrame, *partition_by: str) -> None:
        """Write ``df`` as Parquet, overwriting the entire folder."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path)

    def replace_partitions(self, df: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path)

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read Parquet data with all columns, including partition columns, in ``schema`` order."""
        df = self.spark.read.schema(schema).parquet(self.require().path)
        return df if df.columns == schema.names else df.select(schema.names)

    def read_apart(self, schema: StructType, column: str) -> DataFrame:
        """Read a table partitioned by ``column`` as a union of one scan per partition.

        The column must hold a few distinct strings that need no path escaping. Spark estimates a
        scan's size from all files under its path, ignoring partition filters. Here a filter on
        ``column`` prunes the other scans, so a small partition gets an accurate size estimate.
        """
        file_schema = StructType([field for field in schema if field.name != column])
        scans = [
            (self / p)
            .read_parquet(file_schema)
            .withColumn(column, F.lit(p.partition("=")[2]))
            for p in self.glob(f"{column}=*")
        ]
        return reduce(DataFrame.union, scans or [self.read_parquet(schema)]).select(
            schema.names
        )


class TemporaryFolder(Location):
    """A uniquely named folder created by this run. No other location is ever removed."""

    @classmethod
    def inside(cls, parent: Location, prefix: str) -> TemporaryFolder:
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        fs, path = folder._hadoop()
        fs.mkdirs(path)
        return folder

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self._hadoop()
        fs.deleteOnExit(path)
