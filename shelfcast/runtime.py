"""Spark session helpers and the shared scratch storage that jobs use to truncate lineage."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import PipelineError
from shelfcast.sources.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_stack: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def session_builder(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a builder with the config the jobs expect. Resource sizing is left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    If none is configured, a local session falls back to a temporary folder; any other raises.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise PipelineError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = TemporaryFolder.inside(
            Location(spark, tempfile.gettempdir()), "shelfcast"
        )
        temp_dir.remove_on_exit()
        sc.setCheckpointDir(temp_dir.path)
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared folder, unless one is already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark).path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders and tables created in a block or decorated job when it exits."""
    with ExitStack() as stack:
        stack.callback(_scratch_stack.reset, _scratch_stack.set(stack))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a scratch folder under the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder.inside(get_shared_folder(spark), f"shelfcast-{purpose}")
    if scope := _scratch_stack.get():
        scope.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return folder


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared folder and return a scan of it.

    The table survives executor loss. It also gives Spark accurate size statistics, so a join can
    decide whether to broadcast it before the other side is shuffled. With ``partition_by``, a
    low-cardinality column, each partition gets its own size statistics.
    """
    table = create_scratch_folder(frame.sparkSession, "table") / "rows"
    if partition_by:
        table.write_parquet(frame, partition_by)
        return table.read_apart(frame.schema, partition_by)
    table.write_parquet(frame)
    return table.read_parquet(frame.schema)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits."""
    folder = TemporaryFolder.inside(
        get_shared_folder(frame.sparkSession), "shelfcast-table"
    )
    try:
        (folder / "rows").write_parquet(frame)
        yield (folder / "rows").read_parquet(frame.schema)
    finally:
        folder.remove()


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, based on file sizes for stored tables."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def largest_input_bytes(frame: DataFrame) -> int:
    """Return the size of the largest leaf relation of ``frame``, which joins do not inflate."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def target_parallelism(spark: SparkSession) -> int:
    """Return the task count for heavy stages: max(shuffle partitions, default parallelism)."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory records. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def map_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread gets its own copy of the caller's job group, tags and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*jobs: Callable[[], Any]) -> list:
    """Like :func:`map_concurrently`, for jobs that take no arguments."""
    return map_concurrently(lambda job: job(), jobs)
