import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.plans.refresh import FeatureStore
from candlework.plans.upsert import BarStore
from candlework.queries.sql_terms import FEATURE_COLUMNS, UPDATED_FEATURES_CTE
from candlework.queries.store import BARS_UPSERT_SQL
from candlework.sources.filesystem import Location
from candlework.sources.tables import read_landed
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    collect_sorted_rows,
    make_bar_series,
)
from tests.comparison import assert_same_rows, run_sql


def split_into_batches(updates_df: DataFrame) -> list[DataFrame]:
    return [
        updates_df.filter(F.pmod(F.hash("row_id"), F.lit(3)) == batch_id)
        for batch_id in range(3)
    ]


def test_upsert_is_idempotent_and_independent_of_batching(spark, odd_dir, tmp_path):
    store = BarStore(spark, str(tmp_path))
    updates_df = read_landed(spark, odd_dir, "bar_updates")
    store.load(read_landed(spark, odd_dir, "bar_history"))
    for batch_df in split_into_batches(updates_df):
        assert store.merge(batch_df) > 0
    quarantined = collect_sorted_rows(store.quarantine.read(), "row_id", "reason")
    assert store.merge(updates_df) == 0
    assert_same_rows(store.bars.read(), run_sql(BARS_UPSERT_SQL, odd_dir))
    assert (
        collect_sorted_rows(store.quarantine.read(), "row_id", "reason") == quarantined
    )


def test_interrupted_merge_can_be_retried(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    store.load(
        frame(spark, "bar_history", make_bar_series("A", [1, 2, 3], first_id=10))
    )
    stale = make_bar(5, "A", nth_day(1), 9.0)
    corrected = make_bar(20, "A", nth_day(2), 7.0, open=None)
    new = make_bar(21, "A", nth_day(4), 4.0)
    invalid = [
        make_bar(22, "A", nth_day(3), math.nan),
        make_bar(23, None, nth_day(3), 1.0),
        make_bar(24, "A", nth_day(3), 1.0, volume=-1.0),
    ]
    updates_df = frame(spark, "bar_updates", [stale, corrected, new, *invalid])
    store.merge(updates_df)
    Location(spark, f"{tmp_path}/bars/_live-0").write_text("")
    assert store.bars.read().count() == 3

    assert store.merge(updates_df) == 2
    assert collect_sorted_rows(
        store.bars.read(), "trade_date", "open", "close", "outcome"
    ) == [
        (nth_day(1), 1.0, 1.0, "unchanged"),
        (nth_day(2), None, 7.0, "updated"),
        (nth_day(3), 1.0, 3.0, "unchanged"),
        (nth_day(4), 1.0, 4.0, "inserted"),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "row_id", "reason") == [
        (22, "close_missing"),
        (23, "key_missing"),
        (24, "volume_negative"),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    updates_df = read_landed(spark, odd_dir, "bar_updates")
    store.rebuild(read_landed(spark, odd_dir, "bar_history"))
    for batch_df in split_into_batches(updates_df):
        store.refresh(batch_df)
    assert store.refresh(updates_df).isEmpty()
    rebuild_sql = f"""
    WITH {UPDATED_FEATURES_CTE}
    SELECT ts_code, trade_date, close, volume, {FEATURE_COLUMNS} FROM features WHERE vol_20d IS NOT NULL"""
    assert_same_rows(store.read(), run_sql(rebuild_sql, odd_dir))


def test_new_day_refreshes_one_row_using_full_lookback_window(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.rebuild(
        frame(
            spark,
            "bar_history",
            [
                *make_bar_series("A", range(1, 300)),
                *make_bar_series("B", range(1, 9), 500),
            ],
        )
    )
    refreshed_df = store.refresh(
        frame(spark, "bar_updates", [make_bar(900, "A", nth_day(300), 300.0)])
    )
    assert collect_sorted_rows(refreshed_df, "ts_code", "trade_date", "ma120") == [
        ("A", nth_day(300), 240.5)
    ]
