import pytest

from candlework.cli import build_parser, main
from candlework.plans.upsert import BarStore
from candlework.queries.catalog import SQL_DEFINITIONS
from candlework.schema import CSV_HEADER_NAMES
from candlework.sources.csv import read_typed_csv
from tests.builders import collect_sorted_rows, make_bar_series, write_tables
from tests.comparison import assert_same_rows, run_sql


def test_pipeline_stages_run_end_to_end(spark, sample_dir, tmp_path):
    main(["ingest", sample_dir, str(tmp_path), "--length", "30", "--end", "2024-12-20"])
    main(["clean", f"{tmp_path}/raw", str(tmp_path), "--price-limit", "100"])
    main(["features", f"{tmp_path}/cleaned", f"{tmp_path}/features", "--leaders", "4"])
    main(["report", f"{tmp_path}/features", f"{tmp_path}/report"])
    ranking = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/ranking"), "rank", "n_rows"
    )
    assert [rank for rank, _ in ranking] == [1, 2, 3, 4]
    assert max(n_rows for _, n_rows in ranking) <= 28

    main(["export", f"{tmp_path}/cleaned", f"{tmp_path}/export"])
    assert_same_rows(
        read_typed_csv(spark, f"{tmp_path}/export"),
        spark.read.parquet(f"{tmp_path}/cleaned").select(*CSV_HEADER_NAMES),
    )


def test_update_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(["update", odd_dir, str(tmp_path)])
    assert_same_rows(
        BarStore(spark, str(tmp_path)).bars.read(),
        run_sql(SQL_DEFINITIONS["bars_upsert"], odd_dir),
    )


def test_watch_processes_file_backlog_in_bounded_batches(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    for i in range(3):
        (landing_dir / f"{i}.csv").write_text(f"Code,Close,Volume\n{i},1,1\n")
    main(["watch", str(landing_dir), str(tmp_path / "job"), "--files-per-batch", "2"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/job/bars").groupBy("batch").count()
    ) == [(0, 2), (1, 1)]


def test_run_applies_screening_options_and_stops_after_given_stage(
    spark, sample_dir, tmp_path
):
    screening_args = ["--size", "3", "--sort-by", "price", "--ascending", "--board", ""]
    main(
        ["run", sample_dir, str(tmp_path), *screening_args, "--stop-after", "universe"]
    )
    prices = [
        price
        for _, price in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/universe"), "rank", "price"
        )
    ]
    assert len(prices) == 3 and prices == sorted(prices)
    assert not (tmp_path / "raw").exists()


def test_query_prints_results_or_writes_parquet(spark, sample_dir, tmp_path, capsys):
    main(["query", "volume_median", sample_dir])
    assert "median_volume" in capsys.readouterr().out
    main(["query", "top_volatility", sample_dir, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_unreadable_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Cannot read a Parquet table"):
        main(["report", f"{tmp_path}/absent", f"{tmp_path}/report"])


def test_job_does_not_overwrite_input_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, bar_history=make_bar_series("A", [1, 2, 4]))
    with pytest.raises(SystemExit, match="Will not replace"):
        main(["features", f"{data_dir}/bar_history.parquet", data_dir])
    assert (tmp_path / "bar_history.parquet").exists()


@pytest.mark.parametrize(
    "command", ["run", "explore", "update", "stream", "watch", "query"]
)
def test_help_prints_command_usage(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--help"])
    assert f"usage: candlework {command}" in capsys.readouterr().out
