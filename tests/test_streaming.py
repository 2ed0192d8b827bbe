"""Test that each streaming job matches its batch definition, regardless of micro-batch boundaries or restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlework.queries import streams
from candlework.queries.catalog import SQL_DEFINITIONS, QUERIES
from candlework.sources.csv import stream_csv_files
from candlework.sources.tables import BATCH_BYTES_SETTING, read_landed, stream_landed
from candlework.streaming.features import LatestFeatures, VolatilityLeaders
from candlework.streaming.ingest import CsvLoader, ResponseLoader
from candlework.streaming.job import StreamingJob
from candlework.streaming.monitors import DailyTotals, MissingValueMonitor
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    make_kline,
    make_kline_response,
    collect_sorted_rows,
    make_bar_series,
)
from tests.comparison import assert_same_rows, run_sql

JOBS = {
    ResponseLoader: ("kline_payloads", streams.STREAM_INGEST_BARS_SQL),
    CsvLoader: ("bar_files", streams.STREAM_CSV_LOAD_SQL),
    MissingValueMonitor: ("raw_bars", streams.STREAM_MISSING_MONITOR_SQL),
    DailyTotals: ("raw_bars", streams.STREAM_DAILY_TOTALS_SQL),
    LatestFeatures: ("bar_history", streams.STREAM_LATEST_FEATURES_SQL),
    VolatilityLeaders: ("bar_updates", streams.STREAM_VOLATILITY_LEADERS_SQL),
}


def make_interrupted_job_class(job_type: type[StreamingJob]) -> type[StreamingJob]:
    """Return a job subclass that fails after writing a micro-batch but before committing it to the checkpoint."""

    class InterruptedJob(job_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise InterruptedError("stopped on purpose")

    return InterruptedJob


@pytest.mark.parametrize("job_type", JOBS)
def test_matches_batch_result_after_out_of_order_input_and_restart(
    spark, odd_dir, tmp_path, job_type
):
    table_name, reference_sql = JOBS[job_type]
    source_table = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
    landing_dir = tmp_path / f"{table_name}.parquet"
    landing_dir.mkdir()

    def write_part_and_run(part: int, job_class: type[StreamingJob]):
        pq.write_table(
            source_table.take(list(range(part, source_table.num_rows, 3))),
            landing_dir / f"{part}.parquet",
        )
        job = job_class(spark, str(tmp_path / "job"))
        if isinstance(job, VolatilityLeaders):
            job.seed(read_landed(spark, odd_dir, "bar_history"))
        return job.catch_up(
            stream_landed(spark, str(tmp_path), table_name, files_per_batch=1)
        )

    write_part_and_run(2, job_type)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        write_part_and_run(0, make_interrupted_job_class(job_type))
    assert_same_rows(write_part_and_run(1, job_type), run_sql(reference_sql, odd_dir))


def test_processes_entire_backlog_in_size_limited_batches(
    spark, odd_dir, tmp_path, configure, monkeypatch
):
    configure({BATCH_BYTES_SETTING: "1"})
    monkeypatch.setattr(
        streams, "new_folder", lambda _, label: str(tmp_path / "jobs" / label)
    )
    for table_name in {table_name for table_name, _ in JOBS.values()}:
        source_table = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
        (tmp_path / f"{table_name}.parquet").mkdir()
        for part in range(3):
            part_path = tmp_path / f"{table_name}.parquet" / f"{part}.parquet"
            pq.write_table(
                source_table.take(list(range(part, source_table.num_rows, 3))),
                part_path,
            )
            os.utime(part_path, (0, 1e9 + part * 1e7))
    query_names = [name for name in QUERIES if name.startswith("stream_")]
    with ThreadPoolExecutor(len(query_names)) as pool:
        results = list(
            pool.map(
                lambda name: QUERIES[name](spark, str(tmp_path)).toArrow(), query_names
            )
        )
    for name, result in zip(query_names, results, strict=True):
        assert_same_rows(result, run_sql(SQL_DEFINITIONS[name], odd_dir))
    assert len(list(tmp_path.glob("jobs/*/checkpoint/commits/2"))) == len(JOBS)


def test_only_invalid_responses_are_quarantined(spark, tmp_path):
    valid = make_kline_response(1, "A", [make_kline(nth_day(1), 5)])
    empty = make_kline_response(2, "A", [])
    # The error response body is synthetic.
    malformed = make_kline_response(3, "A", [], body="Bad Gateway")
    job = ResponseLoader(spark, str(tmp_path))
    job.process(frame(spark, "kline_payloads", [valid, empty, malformed, malformed]), 0)
    job.process(frame(spark, "kline_payloads", [malformed]), 1)
    assert collect_sorted_rows(
        job.quarantine.read(), "response_id", "body", "verdict"
    ) == [(3, "Bad Gateway", "not_json")]


def test_csv_files_in_landing_directory_are_loaded_exactly_once(spark, tmp_path):
    csv_contents = {
        "one": "\ufeffCode,Close,Volume\n01,5,1\n02,0,1\n",
        "two": "Volume,Code,Close\r\n1,03,6\r\n",
    }
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    job = CsvLoader(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    query = job.start(
        stream_csv_files(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for name, text in csv_contents.items():
            (tmp_path / name).write_bytes(text.encode())
            (tmp_path / name).rename(landing_dir / f"{name}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.catch_up(stream_csv_files(spark, str(landing_dir))), "ts_code", "close"
    ) == [("01", 5.0), ("03", 6.0)]
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "line", "reason") == [
        ("02,0,1", "close_not_positive")
    ]


def test_latest_features_retain_only_bars_in_lookback_window(spark, tmp_path):
    job = LatestFeatures(spark, str(tmp_path))
    job.process(frame(spark, "bar_history", make_bar_series("A", range(1, 301))), 0)
    job.process(
        frame(
            spark,
            "bar_history",
            [
                make_bar(900, "A", nth_day(180), 5000.0),
                make_bar(901, "A", nth_day(181), 301.0),
            ],
        ),
        1,
    )
    (row,) = job.latest.read().collect()
    assert (row.trade_date, row.ma120, len(row.recent)) == (nth_day(300), 241.5, 120)
