"""Stage folders and their completion markers.

A batch of a stage is complete only when its marker exists, and the marker is written last.
Output without a marker is partial output from an interrupted run and is overwritten.
"""

import logging
import re
from collections.abc import Collection
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.batches import HISTORY, Batch, Biweek
from shelfcast.config import MARKER_FILE
from shelfcast.errors import MissingInputError
from shelfcast.functions.calendar import PERIOD_COLUMNS, is_in_biweeks
from shelfcast.functions.values import flag
from shelfcast.runtime import map_concurrently, create_small_df
from shelfcast.sources.files import Location

log = logging.getLogger(__name__)

_BIWEEK_MARKER = re.compile(
    rf"biweekly/([0-9]{{4}})/BW-([1-9]|1[0-9]|2[0-4])/{MARKER_FILE}"
)


class Stage:
    """A pipeline stage's folder, containing ``historical/`` and ``biweekly/<year>/BW-<n>/``."""

    def __init__(self, root: Location):
        self.root = root

    def folder(self, batch: Batch) -> Location:
        return self.root / batch.folder

    def is_complete(self, batch: Batch) -> bool:
        return (self.folder(batch) / MARKER_FILE).exists()

    def skips(self, batch: Batch) -> bool:
        """Return whether the batch is already complete and can be skipped, logging it if so."""
        is_complete = self.is_complete(batch)
        if is_complete:
            log.info("%s is complete and left as it is", self.folder(batch))
        return is_complete

    def mark_complete(self, batch: Batch) -> None:
        (self.folder(batch) / MARKER_FILE).touch()

    def require(self, batch: Batch) -> Location:
        """Return the batch's folder, or raise ``MissingInputError`` if it is not complete."""
        if not self.is_complete(batch):
            raise MissingInputError(f"{batch.label} is not complete in {self.root}")
        return self.folder(batch)

    def completed_biweeks(self) -> list[Biweek]:
        matches = map(
            _BIWEEK_MARKER.fullmatch, self.root.glob(f"biweekly/*/BW-*/{MARKER_FILE}")
        )
        return sorted(
            Biweek(int(match[1]), int(match[2])) for match in matches if match
        )

    def latest_before(self, biweek: Biweek) -> Batch:
        """Return the latest completed batch before ``biweek``, across gaps and year boundaries."""
        earlier = [other for other in self.completed_biweeks() if other < biweek]
        if earlier:
            return earlier[-1]
        if self.is_complete(HISTORY):
            return HISTORY
        raise MissingInputError(f"{self.root} holds nothing from before {biweek.label}")


def count_rows_by_biweek(df: DataFrame) -> dict[Biweek, int]:
    counts = df.groupBy(*PERIOD_COLUMNS).count().collect()
    return dict(sorted((Biweek(year, number), count) for year, number, count in counts))


class BiweekTable(Stage):
    """A stage that stores rows as one historical batch and a table partitioned by biweek.

    Each batch is double-buffered in two slots. An overwrite writes to the inactive slot and commits
    by adding a ``_SWITCH-<n>`` file, so the marker always refers to a complete version, old or new.
    """

    def __init__(self, root: Location, schema: StructType):
        super().__init__(root)
        self.schema = schema
        self._table = root / "biweekly" / "rows"

    def piece(self, batch: Batch) -> Location:
        """Return the folder of the batch's active slot."""
        return self._slot(batch, self._switches(batch))

    def write(self, batch: Batch, df: DataFrame) -> None:
        """Write or overwrite one batch."""
        version = self._next_version(batch)
        self._slot(batch, version).write_parquet(df.select(self.schema.names))
        self._switch(batch, version)

    def write_biweeks(
        self, df: DataFrame, biweeks: Collection[Biweek] | None = None
    ) -> None:
        """Write or overwrite every ``(year, biweek)`` partition present in ``df`` in one job.

        Pass ``biweeks`` if they are already known to avoid an extra scan of ``df``.
        """
        if biweeks is None:
            biweeks = count_rows_by_biweek(df)
        versions = {biweek: self._next_version(biweek) for biweek in biweeks}
        slot = flag(
            is_in_biweeks(biweek for biweek, version in versions.items() if version % 2)
        )
        output_df = df.select(*self.schema.names, *PERIOD_COLUMNS, slot.alias("slot"))
        self._table.replace_partitions(output_df, *PERIOD_COLUMNS, "slot")
        map_concurrently(
            lambda biweek: self._switch(biweek, versions[biweek]), versions
        )

    def _switches(self, batch: Batch) -> int:
        return len(self.folder(batch).glob("_SWITCH-*"))

    def _next_version(self, batch: Batch) -> int:
        return self._switches(batch) + self.is_complete(batch)

    def _slot(self, batch: Batch, version: int) -> Location:
        if batch == HISTORY:
            return self.folder(batch) / f"rows/slot={version % 2}"
        return (
            self._table / f"year={batch.year}/biweek={batch.number}/slot={version % 2}"
        )

    def _switch(self, batch: Batch, version: int) -> None:
        if version:
            (self.folder(batch) / f"_SWITCH-{version}").touch()
        self.mark_complete(batch)

    def _scan(self, biweeks: Collection[Biweek]) -> DataFrame:
        schema = schemas.schema(schemas.PERIOD, self.schema)
        if not biweeks:
            return create_small_df(self.root.spark, [], schema)
        reader = self.root.spark.read.schema(schema).option(
            "basePath", self._table.path
        )
        return reader.parquet(*(self.piece(biweek).path for biweek in biweeks)).select(
            schema.names
        )

    def read(self, batch: Batch) -> DataFrame:
        """Read one completed batch without listing or opening any other folder."""
        self.require(batch)
        if batch == HISTORY:
            return self.piece(batch).read_parquet(self.schema)
        return self._scan([batch])

    def read_biweeks(self) -> DataFrame:
        """Read all completed biweeks."""
        return self._scan(self.completed_biweeks())

    def read_through(self, target: Biweek) -> DataFrame:
        """Read the historical batch and every completed biweek up to and including ``target``.

        ``year`` and ``biweek`` are null on historical rows. Unreadable batches are skipped with
        a warning. Raises ``MissingInputError`` if no batch is readable.
        """
        batches: list[Batch] = [HISTORY] if self.is_complete(HISTORY) else []
        batches += [biweek for biweek in self.completed_biweeks() if biweek <= target]
        readable = [
            batch
            for batch, ok in zip(batches, map_concurrently(self._is_readable, batches))
            if ok
        ]
        if not readable:
            raise MissingInputError(
                f"{self.root} holds no readable rows up to {target.label}"
            )
        dfs = [self.read(HISTORY)] if HISTORY in readable else []
        dfs.append(self._scan([batch for batch in readable if batch != HISTORY]))
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
        )
        return combined_df.select(*map(F.col, (*self.schema.names, *PERIOD_COLUMNS)))

    def _is_readable(self, batch: Batch) -> bool:
        try:
            # Schema merging forces the executors to read the footer of every file in the batch.
            self.root.spark.read.option("mergeSchema", True).parquet(
                self.piece(batch).path
            )
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "%s is unreadable and left out: %.200s", self.piece(batch), error
            )
            return False
        return True
