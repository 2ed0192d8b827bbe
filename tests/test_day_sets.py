from datetime import date

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlework.operators.day_sets import (
    collect_day_set,
    count_days,
    contains_day,
    pack_days,
    unpack_days,
)
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    collect_sorted_rows,
    make_bar_series,
)

BLOCK_BOUNDARY_DATES = [
    date.min,
    date(1969, 10, 29),
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(1970, 3, 5),
    date.max,
]


@settings(max_examples=4, deadline=None, database=None)
@example(BLOCK_BOUNDARY_DATES)
@given(
    st.lists(st.dates(date(1969, 6, 1), date(1970, 6, 1)), min_size=20, max_size=200)
)
def test_pack_unpack_round_trip_returns_distinct_dates(spark, dates):
    blocks_df = pack_days(
        frame(
            spark,
            "bar_history",
            [
                make_bar(1, "A", trade_date, 1.0)
                for trade_date in [*dates, *dates, None]
            ],
        )
    )
    assert sorted(unpack_days(blocks_df).toArrow()["trade_date"].to_pylist()) == sorted(
        set(dates)
    )
    assert collect_sorted_rows(blocks_df.agg(count_days().alias("n"))) == [
        (len(set(dates)),)
    ]


def test_contains_day_matches_only_dates_in_set(spark):
    rows = [
        *make_bar_series("A", [1] * 70, first_day=10),
        make_bar(99, "undated", None, 1.0),
    ]
    day_sets_df = (
        pack_days(frame(spark, "bar_history", rows))
        .groupBy("ts_code")
        .agg(collect_day_set().alias("held"))
    )
    candidates_df = day_sets_df.withColumn(
        "day", F.explode(F.sequence(F.lit(nth_day(-200)), F.lit(nth_day(300))))
    )
    matched_df = candidates_df.filter(contains_day(F.col("held"), F.col("day")))
    assert collect_sorted_rows(matched_df, "ts_code", "day") == [
        ("A", nth_day(day_offset)) for day_offset in range(10, 80)
    ]
    assert (
        candidates_df.filter(~contains_day(F.col("held"), F.col("day"))).count()
        == 2 * 501 - 70
    )
