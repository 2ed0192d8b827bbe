"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.operators.bars import cast_bars
from candlework.operators.prices import rebase
from candlework.operators.relational import keep_symbols
from candlework.queries.catalog import QUERIES
from candlework.session import get_target_parallelism
from candlework.sources.csv import read_bars_csv
from candlework.sources.tables import read_landed
from tests.comparison import assert_same_rows

# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is several times slower.
JIT_METHOD_LIMIT = 8000


def capture_explain_output(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def plan(spark, sample_dir, configure, capsys):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    return lambda name, mode="simple": capture_explain_output(
        QUERIES[name](spark, sample_dir), capsys, mode
    )


@pytest.mark.parametrize("segment_rows", ["1", "25000"], ids=["cut", "whole"])
def test_features_use_single_scan_shuffle_and_sort(plan, configure, segment_rows):
    configure({"spark.candlework.segmentRows": segment_rows})
    for name in ("rolling_volatility", "all_symbol_features"):
        plan_text = plan(name)
        assert [
            plan_text.count(node)
            for node in ("FileScan", "Exchange hash", "Sort [", "Window [")
        ] == [1, 1, 1, 2]
        assert "Python" not in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("symbol_risk_summary")
    assert (
        "GreaterThan(close,0.0)" in plan_text
        and "GreaterThanOrEqual(volume,0.0)" in plan_text
    )
    assert (
        "struct<row_id:bigint,ts_code:string,trade_date:date,close:double,volume:double>"
        in plan_text
    )
    assert "ReadSchema: struct<volume:string>" in plan("volume_log_histogram")


@pytest.mark.parametrize("name", ["period_bars", "universe_select", "history_last_n"])
def test_versions_are_partially_deduplicated_before_shuffle(plan, name):
    assert re.search(r"Exchange hash.*\n.*WindowGroupLimit.*, 1, Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "scans", "exchanges"),
    [
        ("dedupe_bars", 1, 2),
        ("market_beta", 0, 2),
        ("kline_explode", 1, 0),
        ("listing_extract", 1, 0),
    ],
)
def test_landed_tables_have_no_redundant_scans_or_shuffles(
    plan, name, scans, exchanges
):
    plan_text = plan(name)
    assert (
        len(re.findall(r"FileScan.*/sf0\.01/", plan_text)),
        plan_text.count("Exchange hash"),
    ) == (scans, exchanges)
    assert "Sort [" not in plan_text


def test_heatmap_does_not_explode_completeness_grid(plan):
    plan_text = plan("completeness_heatmap")
    assert "bit_count" in plan_text and "getbit" not in plan_text


def test_single_small_file_is_read_without_shuffle(spark, sample_dir, capsys):
    assert "Exchange" not in capture_explain_output(
        read_landed(spark, sample_dir, "kline_payloads"), capsys
    )


@pytest.mark.parametrize(
    ("name", "parses"), [("kline_explode", 1), ("listing_extract", 2)]
)
def test_json_responses_are_parsed_once(plan, name, parses):
    assert plan(name).count("from_json") == parses


@pytest.mark.parametrize(
    "name", ["normalize_schema", "valid_bar_filter", "missing_counts", "kline_explode"]
)
def test_parsing_codegen_stays_below_jit_limit(plan, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        < JIT_METHOD_LIMIT
    )


def test_csv_codegen_stays_below_jit_limit(spark, tmp_path, configure, capsys):
    (tmp_path / "bars.csv").write_text("Code,Close\nA,1\n")
    configure({"spark.sql.adaptive.enabled": "false"})
    codegen_text = capture_explain_output(
        cast_bars(read_bars_csv(spark, str(tmp_path))), capsys, "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_text)))
        < JIT_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "operator",
    [rebase, lambda bars: keep_symbols(bars, bars)],
    ids=["rebase", "keep_symbols"],
)
def test_hot_symbol_uses_skew_join_when_broadcast_is_disabled(
    spark, configure, capsys, operator
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_code = F.expr("if(id % 3 = 0, 'hot', string(id % 5000)) AS ts_code")
    bars = spark.range(60_000).select(
        skewed_code, F.expr("id AS row_id"), F.current_date().alias("trade_date")
    )
    result = operator(bars.withColumn("close", F.sqrt("row_id")))
    assert len(result.collect()) == 60_000
    assert "skew=true" in capture_explain_output(result, capsys)


@pytest.mark.parametrize("name", ["completeness_grid", "missing_runs"])
def test_small_inputs_with_high_fanout_use_target_parallelism(spark, sample_dir, name):
    assert QUERIES[name](
        spark, sample_dir
    ).rdd.getNumPartitions() == get_target_parallelism(spark)


@pytest.mark.parametrize(
    "name", ["all_symbol_features", "gated_forward_fill", "universe_pages"]
)
def test_recomputation_after_executor_loss_is_deterministic(
    spark, odd_dir, tiny_segments, name
):
    result = QUERIES[name](spark, odd_dir)
    before = result.toArrow()
    # Simulate executor loss by dropping shuffle output and cached blocks, since a local session has only one executor.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(result.toArrow(), before)
