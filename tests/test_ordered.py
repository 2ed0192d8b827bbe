"""Test that segmented groups match an unsegmented window and that no task receives an entire large group."""

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlework.functions.ordering import highest_first, lowest_first
from candlework.operators.ordered import (
    OrderedGroups,
    group_total,
    last_non_null,
    next_non_null,
    row_number,
    running_total,
)
from candlework.operators.ranking import top_n, with_rank, with_quantile_bucket
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows

NUM_ROWS = 6000

# Each distribution is skewed so that one group holds at least a third of the rows.
DATA_DISTRIBUTIONS = {
    "hot key": ("if(id % 3 = 0, 'hot', string(id % 100))", "nullif(id % 11, 0)", "id"),
    "hot null key": ("if(id % 3 = 0, NULL, string(id % 100))", "id % 11", "id"),
    "hot key on one day": ("if(id % 3 = 0, 'hot', string(id % 100))", "1", "id * id"),
    "run of copies": (
        "if(id % 3 < 2, 'hot', string(id % 100))",
        "1",
        "if(id % 3 = 0, 3000, id)",
    ),
}


def reference_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("day", "id")


@pytest.fixture(params=DATA_DISTRIBUTIONS)
def rows(request, spark, tiny_segments) -> DataFrame:
    key_expr, day_expr, id_expr = DATA_DISTRIBUTIONS[request.param]
    keyed_df = spark.range(NUM_ROWS).selectExpr(
        f"{key_expr} AS key", f"{day_expr} AS day", f"{id_expr} AS id"
    )
    return keyed_df.selectExpr(
        "*", "hash(id) % 100 AS amount", "if(hash(id) % 300 = 0, id, NULL) AS rare"
    )


def test_trailing_frames_match_reference_window(rows):
    def add_trailing_columns(df, window):
        return df.withColumns(
            {
                "total": F.sum("amount").over(window.rowsBetween(-7, 0)),
                "far": F.lag("id", 7).over(window),
            }
        )

    groups = OrderedGroups.of(rows, ["key"], ["day", "id"], reach=7)
    assert groups.is_cut
    assert_same_rows(
        groups.with_trailing(add_trailing_columns).frame(),
        add_trailing_columns(rows, reference_window()),
    )


def test_running_values_match_reference_window(rows):
    cumulative_window = reference_window().rowsBetween(Window.unboundedPreceding, 0)
    expected = rows.withColumns(
        {
            "number": F.row_number().over(reference_window()).cast("long"),
            "so_far": F.sum("amount").over(cumulative_window),
            "overall": F.sum("amount").over(Window.partitionBy("key")),
            "last": F.last("rare", ignorenulls=True).over(cumulative_window),
            "next": F.first("rare", ignorenulls=True).over(
                reference_window().rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    groups = OrderedGroups.of(rows, ["key"], ["day", "id"]).with_running(
        number=row_number(),
        so_far=running_total("amount"),
        overall=group_total("amount"),
        last=last_non_null("rare"),
        next=next_non_null("rare"),
    )
    assert_same_rows(groups.frame(), expected)


def test_hot_key_is_split_across_window_partitions_and_tasks(rows, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )

    def add_partition_metrics(df, window):
        return df.withColumns(
            {"seen": F.row_number().over(window), "task": F.spark_partition_id()}
        )

    partitioned_df = rows.repartition("key")
    metrics_df = (
        OrderedGroups.of(partitioned_df, ["key"], ["day", "id"], reach=7)
        .with_trailing(add_partition_metrics)
        .frame()
    )
    task_stats_df = metrics_df.groupBy("task").agg(
        F.count("*").alias("n"), F.max("seen").alias("seen")
    )
    max_task_rows, max_window_rows = task_stats_df.agg(
        F.max("n"), F.max("seen")
    ).first()
    assert max_window_rows < NUM_ROWS / 30
    assert max_task_rows < NUM_ROWS / 6


def test_sparse_sampling_provides_enough_overlap_rows(spark, configure):
    configure({"spark.candlework.segmentRows": "2000"})
    input_df = spark.range(50_000)
    groups = OrderedGroups.of(input_df, [], ["id"], reach=3)
    lagged_df = groups.with_trailing(
        lambda df, window: df.withColumn("far", F.lag("id", 3).over(window))
    ).frame()
    assert groups.is_cut
    assert_same_rows(
        lagged_df, input_df.withColumn("far", F.when(F.col("id") >= 3, F.col("id") - 3))
    )


def test_small_groups_are_not_segmented(spark):
    assert not OrderedGroups.of(
        spark.range(200_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    ).is_cut


@pytest.mark.parametrize(
    ("hot_rows", "partitions", "is_cut"),
    [(1000, 8, False), (5000, 8, True), (1000, 64, True)],
)
def test_group_is_segmented_if_large_or_above_average_partition_size(
    spark, configure, hot_rows, partitions, is_cut
):
    configure(
        {
            "spark.candlework.segmentRows": "100",
            "spark.sql.shuffle.partitions": str(partitions),
        }
    )
    df = spark.range(48_000).selectExpr(f"greatest(id, {hot_rows}) AS key", "id")
    assert OrderedGroups.of(df, ["key"], ["id"]).is_cut == is_cut


def test_size_estimation_is_skipped_only_for_small_row_bound(spark, tiny_segments):
    failing_df = spark.range(9).filter(F.raise_error("measured").isNull())
    assert not OrderedGroups.of(failing_df, [], ["id"], most_rows=9).is_cut
    assert OrderedGroups.of(spark.range(900), [], ["id"], most_rows=900).is_cut


def test_ranks_put_nulls_last_in_both_directions(spark, tiny_segments):
    df = spark.range(900).selectExpr("id", "double(nullif(id % 7, 3)) AS score")
    for order, builtin_order in (
        (highest_first, F.desc_nulls_last),
        (lowest_first, F.asc_nulls_last),
    ):
        expected = df.withColumn(
            "rank",
            F.row_number()
            .over(Window.orderBy(builtin_order("score"), "id"))
            .cast("long"),
        )
        assert_same_rows(with_rank(df, [*order("score"), "id"]), expected)


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_top_n_supports_any_limit(spark, count):
    df = spark.range(4000).selectExpr("id % 2 AS key", "id")
    assert collect_sorted_rows(top_n(df, ["id"], count), "id", "rank") == [
        (i, i + 1) for i in range(count)
    ]
    assert collect_sorted_rows(top_n(df, ["id"], count, ["key"]), "id", "rank") == [
        (i, i // 2 + 1) for i in range(2 * count)
    ]


def test_quantile_buckets_have_gaps_for_small_groups(spark):
    df = spark.range(3).withColumn("key", F.lit("a"))
    assert collect_sorted_rows(
        with_quantile_bucket(df, "tier", 10, ["id"], ["key"]), "id", "tier"
    ) == [(0, 1), (1, 4), (2, 7)]
