"""Run metadata for a deployment: job log, model registry and published error metrics.

All three are append-only and use the schemas of the input tables ``job_log``, ``model_updates`` and
``metric_points``, so the reports and streams in this package read them directly. Each run appends
one file, named by its id, which makes retries after a crash idempotent.
"""

import json
import time
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.batches import Batch, Biweek
from shelfcast.config import ENSEMBLE_NAME
from shelfcast.errors import MissingInputError
from shelfcast.functions.calendar import biweek_start_from_period, parse_biweek_label
from shelfcast.operators.job_reports import (
    ENTRY_KEY,
    latest_model_pointers,
    flatten_results,
)
from shelfcast.runtime import create_small_df
from shelfcast.sources.files import Location, TemporaryFolder

# There are too many per-store scores to inline in a log entry, so its results reference this table.
SERIES_SCORES = schemas.schema(
    job_id=schemas.STRING,
    scope=schemas.STRING,
    series_key=schemas.STRING,
    score=schemas.DOUBLE,
)
_SCORES_TABLE = "scores_table"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class JobRun:
    """One run of a job for a batch, timed from its creation.

    The id is derived deterministically from the ``output`` folder and the upstream run ids, so
    retries of the same work share an id.
    """

    def __init__(self, batch: Batch, output: Location, *upstream_ids: str):
        self.batch = batch
        self.job_id = str(
            uuid.uuid5(uuid.NAMESPACE_URL, " ".join([output.path, *upstream_ids]))
        )
        self._started = time.monotonic()

    def elapsed_seconds(self) -> Decimal:
        return round(Decimal(time.monotonic() - self._started), 2)


class MetadataStore:
    """The job log, model registry and metric tables of one environment."""

    def __init__(self, root: Location, environment: str):
        self.root = root
        self.environment = environment

    def _append(self, table: str, run: JobRun, *rows: Mapping) -> None:
        target = self.root / f"{table}.parquet" / f"{run.job_id}.parquet"
        if target.exists():
            return
        rows = [{"environment": self.environment, **row} for row in rows]
        df = create_small_df(self.root.spark, rows, schemas.TABLES[table])
        staging = TemporaryFolder.inside(self.root, "_draft")
        try:
            staging.write_parquet(df.coalesce(1))
            (staging / staging.glob("part-*")[0]).publish_as(target)
        finally:
            staging.remove()

    def _read(self, table: str) -> DataFrame:
        location = self.root / f"{table}.parquet"
        schema = schemas.TABLES[table]
        if not location.exists():
            return create_small_df(self.root.spark, [], schema)
        return location.read_parquet(schema).filter(
            F.col("environment") == self.environment
        )

    def log(self, run: JobRun, entries: Mapping[str, Mapping]) -> None:
        """Append one log entry per job type, all with the same run id and completion timestamp."""
        end_time = str(_utc_now())
        common = {
            "job_id": run.job_id,
            "biweek": run.batch.label,
            "complete_timestamp": end_time,
        }
        rows = (
            {**common, "job_type": job_type, **fields}
            for job_type, fields in entries.items()
        )
        self._append("job_log", run, *rows)

    def store_scores(self, run: JobRun, scores: DataFrame) -> str:
        """Write ``scope``, ``series_key`` and ``score`` for a run and return the JSON to log."""
        table = self.root / "series_scores.parquet"
        (table / f"job_id={run.job_id}").write_parquet(
            scores.select(SERIES_SCORES.names[1:])
        )
        return json.dumps({_SCORES_TABLE: table.path})

    def job_log(self) -> DataFrame:
        return self._read("job_log")

    def register(
        self, run: JobRun, folder: Location, model: str = ENSEMBLE_NAME
    ) -> None:
        """Point the registry entry for ``model`` to the artifacts this run saved in ``folder``."""
        pointer = {
            "model_job_id": run.job_id,
            "biweek": run.batch.label,
            "path": folder.path,
        }
        update = {"update_id": time.time_ns(), "updated_at": _utc_now(), "model": model}
        self._append("model_updates", run, update | pointer)

    def registry(self) -> DataFrame:
        return latest_model_pointers(self._read("model_updates"))

    def pointer(self, before: Biweek | None = None, model: str = ENSEMBLE_NAME) -> Row:
        """Return the latest registry entry for ``model``.

        With ``before``, exclude models trained on that biweek or a later one.
        """
        updates = self._read("model_updates").filter(F.col("model") == model)
        if before:
            trained_on = biweek_start_from_period(*parse_biweek_label(F.col("biweek")))
            updates = updates.filter(
                trained_on.isNull() | (trained_on < F.lit(before.start))
            )
        pointer = latest_model_pointers(updates).first()
        if pointer is None:
            raise MissingInputError(
                f"the registry in {self.root} has no pointer for {model}"
            )
        return pointer

    def publish_error(self, run: JobRun, value: float | None) -> None:
        self._append(
            "metric_points", run, {"published_at": _utc_now(), "metric_value": value}
        )

    def metric_points(self) -> DataFrame:
        return self._read("metric_points")


def extract_logged_scores(job_log: DataFrame) -> DataFrame:
    """Return one row per score in a job log, whether stored inline or in a referenced table."""
    spark = job_log.sparkSession
    results = F.col("results")
    entry_cols = (*ENTRY_KEY, "biweek")
    table_path = F.get_json_object(results, f"$.{_SCORES_TABLE}").alias("table")
    table_refs = job_log.filter(results.startswith(f'{{"{_SCORES_TABLE}"'))
    table_refs = (
        table_refs.select(*entry_cols, "job_id", table_path).dropna().distinct()
    )
    scores = flatten_results(job_log)
    # Safe to collect: each deployment has only one scores table.
    for (path,) in table_refs.select("table").distinct().collect():
        stored_scores = (
            Location(spark, path).read_parquet(SERIES_SCORES).dropna(subset="score")
        )
        matched_scores = stored_scores.join(
            table_refs.filter(F.col("table") == path), "job_id"
        )
        scores = scores.union(matched_scores.select(scores.columns))
    return scores
