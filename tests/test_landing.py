"""Tests for the landing zone: exports, in-place corrections and the series file archive."""

import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast import schemas
from shelfcast.batches import Biweek
from shelfcast.errors import InvalidArchiveError, MissingInputError
from shelfcast.runtime import settings
from shelfcast.sources.export import export_days
from shelfcast.sources.files import Location
from shelfcast.sources.series_archive import ARCHIVE_SCHEMA, import_series
from shelfcast.sources.tables import read_retail_data
from tests.support import row_multiset

BIWEEK = Biweek(2017, 13)


def write_file(root: Location, name: str, content: str = "") -> Path:
    path = Path(root.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def make_sales_csv(*amounts: float) -> str:
    lines = (
        f"{row_id},2017-07-01,1,A,{amount},0" for row_id, amount in enumerate(amounts)
    )
    return "\r\n".join([",".join(schemas.SALES.names), *lines])


@pytest.fixture
def archive(folder) -> Location:
    write_file(folder, "families.json", json.dumps({"_é+B_C": " é+B/C"}))
    write_file(folder, "store/notes.txt", "not a series")
    for name in ("family/%5Fé+B_C.parquet", "store/store_07.parquet"):
        add_series_file(folder, name)
    return folder


def add_series_file(archive: Location, name: str) -> None:
    table = pa.Table.from_pylist(
        [{"date": date(2017, 1, 1)}], to_arrow_schema(ARCHIVE_SCHEMA)
    )
    pq.write_table(table, write_file(archive, name))


def test_series_keys_are_parsed_from_file_names(archive):
    assert row_multiset(
        row[:4] for row in import_series(archive).collect()
    ) == row_multiset(
        [
            ("family", " é+B/C", None, "family/_é+B_C.parquet"),
            ("store", "7", 7, "store/store_07.parquet"),
        ]
    )
    with pytest.raises(MissingInputError):
        import_series(archive / "store")


@pytest.mark.parametrize(
    "name", ["family/OTHER", "family/_é+B_C", "store/shop_1", "store/store_"]
)
def test_invalid_series_file_name_raises(archive, name):
    add_series_file(archive, f"{name}.parquet")
    with pytest.raises(InvalidArchiveError, match="not the name of a series"):
        import_series(archive)


@pytest.mark.parametrize("content", ["", "made up: not a Parquet file"])
def test_unreadable_series_file_raises(archive, content):
    write_file(archive, "store/store_08.parquet", content)
    with pytest.raises(InvalidArchiveError, match="unreadable"):
        import_series(archive)
