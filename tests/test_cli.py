import json

import pytest

from shelfcast.batches import Biweek
from shelfcast.cli import main
from shelfcast.sources.tables import read_table

BIWEEK = Biweek(2017, 13)
BIWEEK_ARGS = ("--year", "2017", "--biweek", "13")
SMALL_MODEL_ARGS = ("--trees", "2", "--depth", "2")


@pytest.fixture
def run(spark, small_dir, folder):
    return lambda *args: main([*args, "--input", small_dir, "--storage", folder.path])


def test_stream_and_audit_commands_write_output_tables(spark, run, folder):
    assert run("export-days") == 0
    assert run("take-in", "--landing", folder.path) == 0
    assert run("stream", "live-sales") == 0
    assert run("audit") == 0
    for table in (
        "landed/rows-0",
        "streams/*/table/rows-0",
        "audit/files",
        "audit/quarantine",
    ):
        assert spark.read.parquet(f"{folder}/{table}").count() > 0


def test_invalid_payload_exits_with_error(run, caplog):
    assert run("preprocess", "--payload", '{"year": "2017"}') == 1
    assert "the payload lacks date" in caplog.text
