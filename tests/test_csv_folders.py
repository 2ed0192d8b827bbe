"""Tests for cleaning and exploring directories of edge-case CSV files. All files, including corrupt ones, are synthetic."""

import gzip
import random

import pytest

from candlework.operators.cleaning import FillLimits
from candlework.plans.clean import run_cleaning
from candlework.plans.explore import run_exploration
from candlework.sources.csv import read_bars_csv, scan_bars_csv, write_bars_csv
from tests.builders import nth_day, frame, make_raw_bar, collect_sorted_rows


def cleaned(spark, tmp_path):
    paths = (str(tmp_path / name) for name in ("bars", "cleaned", "report"))
    return run_cleaning(spark, *paths, FillLimits(100, 100)).cleaned


@pytest.mark.parametrize("padded", [1, 2])
def test_forward_fill_breaks_ties_by_file_path_regardless_of_file_size(
    spark, tmp_path, padded
):
    (tmp_path / "bars").mkdir()
    for file_number, lines in enumerate(
        ["A,2024-01-01,10,1,1\nA,2024-01-02,,2,1\n", "A,2024-01-01,20,1,1\n"], 1
    ):
        padding = "B,2024-01-01,1,1,1\n" * 500 * (file_number == padded)
        (tmp_path / "bars" / f"{file_number}.csv").write_text(
            "Code,Date,Open,Close,Volume\n" + lines + padding
        )
    assert collect_sorted_rows(
        cleaned(spark, tmp_path).filter("close = 2"), "open"
    ) == [(20.0,)]


def test_edge_case_files_produce_no_missing_or_extra_bars(spark, tmp_path, caplog):
    input_dir = tmp_path / "bars"
    write_bars_csv(
        frame(spark, "raw_bars", [make_raw_bar(1, "two\nlines", nth_day(1), 1)]),
        str(input_dir),
    )
    (input_dir / "repeated.csv").write_text(
        "Code,Date,Close,Volume,close\nrepeated,2024-01-01,2,1,9\n"
    )
    (input_dir / "reordered.csv").write_text(
        "Volume,Close,Date,Code\n1,3,2024-01-01,reordered\n"
    )
    (input_dir / "stray.csv").write_text(
        'Code,Date,Close,Volume\n"open\nstray,2024-01-01,4,1\n"open again\n'
    )
    (input_dir / "whole.csv.gz").write_bytes(
        gzip.compress(b"Code,Date,Close,Volume\nzipped,2024-01-01,5,1\n")
    )
    random_hex = random.Random(0).randbytes(999).hex().encode()
    (input_dir / "cut [1].csv.gz").write_bytes(
        gzip.compress(b"Code\n" + random_hex)[:99]
    )

    expected_bars = [
        ("reordered", 3.0),
        ("repeated", 2.0),
        ("stray", 4.0),
        ("two\nlines", 1.0),
        ("zipped", 5.0),
    ]
    assert (
        collect_sorted_rows(cleaned(spark, tmp_path), "ts_code", "close")
        == expected_bars
    )
    assert "/cut" in caplog.text and "/whole" not in caplog.text
    grid_df = run_exploration(spark, str(input_dir), str(tmp_path / "views"))[
        "completeness_grid"
    ]
    assert collect_sorted_rows(grid_df.filter("NOT is_missing"), "ts_code") == [
        bar[:1] for bar in expected_bars
    ]


def test_splits_large_file_with_quoted_newlines(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "bars.csv").write_text(
        "Close,Code\n" + "".join(f'{n},"a\n\n{n}"\n' for n in range(1000))
    )
    bars_df = read_bars_csv(spark, str(tmp_path))
    assert len(bars_df.inputFiles()) > 5
    sorted_rows = collect_sorted_rows(bars_df, "row_id", "close", "ts_code")
    assert [row[1:] for row in sorted_rows] == [
        (f"{n}", f"a\n\n{n}") for n in range(1000)
    ]


def test_directory_with_only_empty_file_returns_no_bars(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    scan = scan_bars_csv(spark, str(tmp_path))
    assert scan.bars.isEmpty() and not scan.damaged_files
