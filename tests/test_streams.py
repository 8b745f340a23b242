"""Check that streams match batch results in any arrival order and recover from stops and crashes."""

from datetime import datetime

import numpy as np
import pytest

from shelfcast.cli import STREAMS
from shelfcast.queries import ingest_sql, operations_sql, series_sql
from shelfcast.runtime import get_shared_folder
from shelfcast.schemas import SALES
from shelfcast.sources.tables import read_rules, stream_table
from shelfcast.streaming.arrivals import keep_job_queue
from shelfcast.streaming.records import keep_metric_rollup
from shelfcast.streaming.sinks import with_rocksdb_state_store
from tests.awkward import daily_file_key, days
from tests.support import add_rows, assert_same_rows, row_multiset, load_table, run_sql

EXPECTED_SQL = {
    "queue": operations_sql.ENQUEUE_BIWEEK_JOBS,
    "progress": operations_sql.BIWEEK_PROGRESS,
    "live-sales": ingest_sql.STREAM_DAILY_SALES_UPSERT,
    "series-means": series_sql.STREAM_SERIES_MEANS,
    "job-log": operations_sql.STREAM_JOB_LOG_APPEND,
    "registry": operations_sql.REGISTRY_UPSERT,
    "metrics": operations_sql.STREAM_METRIC_ROLLUP_5M,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, folder, name
):
    source, run_stream = STREAMS[name]
    extra_kwargs = (
        {"rules": read_rules(spark, awkward_dir)} if name == "series-means" else {}
    )
    source_table = load_table(awkward_dir, source)
    index_batches = np.array_split(
        np.random.default_rng(4).permutation(len(source_table)), 3
    )
    session = with_rocksdb_state_store(spark)
    initial_scratch_dirs = get_shared_folder(spark).glob("shelfcast-*")
    for indices in (*index_batches, index_batches[0][:0]):
        add_rows(tmp_path, source, source_table.take(indices))
        result_df = run_stream(
            stream_table(session, str(tmp_path), source), folder=folder, **extra_kwargs
        )
    assert_same_rows(result_df, run_sql(EXPECTED_SQL[name], awkward_dir))
    assert get_shared_folder(spark).glob("shelfcast-*") == initial_scratch_dirs
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in session.conf.get(
        provider_key
    ) and "RocksDB" not in spark.conf.get(provider_key)


def make_sales_upload(file_id: int, feed: int, hour: int, *row_ids: int) -> tuple:
    lines = [
        ",".join(SALES.names),
        *(f"{row_id},2017-07-01,1,A,1,0" for row_id in row_ids),
    ]
    key = "raw/daily/2017/07/01/train.csv"
    return file_id, feed, key, datetime(2017, 7, 2, hour), "\n".join(lines)


def test_late_row_rewrites_one_bucket_of_its_date_partition_once(
    spark, tmp_path, folder
):
    points = [
        (f"env{n}", datetime(2018, 1, day), 1.0)
        for n in range(40)
        for day in range(1, 29)
    ]
    for batch in (points, [("env3", datetime(2018, 1, 5), 2.0)]):
        add_rows(tmp_path, "metric_points", batch)
        rollup_df = keep_metric_rollup(
            stream_table(spark, str(tmp_path), "metric_points"), folder
        )
    assert row_multiset(rollup_df.select("n_points")) == {
        (1,): len(points) - 1,
        (2,): 1,
    }
    assert folder.glob("table/rows-*") == ["table/rows-0", "table/rows-1"]
    rewritten_rows = spark.read.parquet(f"{folder}/table/rows-1").collect()
    assert {row.window_start.day for row in rewritten_rows} == {5} and len(
        rewritten_rows
    ) < 10


def test_late_events_update_and_retract_queued_job(spark, tmp_path, folder):
    def event_time(hour):
        return datetime(2018, 3, 1, hour)

    def process_events(*events):
        add_rows(tmp_path, "object_events", events)
        queue = keep_job_queue(
            stream_table(spark, str(tmp_path), "object_events"), folder
        )
        return row_multiset(queue.select("job_label", "ready_at"))

    biweek_dates = days(datetime(2018, 2, 16).date(), datetime(2018, 2, 28).date())
    datasets = ("train", "oil", "transactions", "holidays_events")
    late_key, *other_keys = (
        daily_file_key(day, dataset) for day in biweek_dates for dataset in datasets
    )
    marker = "processed/sarimax-subprime/biweekly/2018/BW-4/_COMPLETE"

    assert not process_events(
        *((n, "prod", event_time(1), key) for n, key in enumerate(other_keys))
    )
    assert process_events((100, "prod", event_time(5), late_key)) == row_multiset(
        [("2018-BW-4", event_time(5))]
    )
    assert process_events(
        (101, "prod", event_time(3), late_key), (102, "prod", event_time(4), marker)
    ) == row_multiset([("2018-BW-4", event_time(3))])
    assert not process_events((103, "prod", event_time(3), marker))
