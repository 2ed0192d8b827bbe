"""Detect skewed groups that are too large for one task and range-partition them into segments.

Segment boundaries (``marks``) are sort key values sampled from a group's rows. The sample only affects
load balancing; :mod:`candlework.operators.ordered` returns exact results for any boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlework.operators.relational import with_expensive_column
from candlework.scratch import checkpoint
from candlework.session import get_shuffle_partitions

SEGMENT_ROWS_SETTING = "spark.candlework.segmentRows"
DEFAULT_SEGMENT_ROWS = 25_000
# Segment size scales with the input to bound the segment count, and therefore the broadcast size.
MAX_SEGMENTS = 16_384
SEGMENT, LENDS = "_segment", "_lends"

# Group size thresholds, in multiples of the minimum segment size. Small groups are cheaper to compute than to split,
# and large ones are always split. Those in between are split if they exceed the average shuffle partition size.
_SMALL_GROUP, _LARGE_GROUP = 8, 40
_SEGMENTS_PER_PARTITION = 4
_NUM_HASH_BUCKETS = 4 * MAX_SEGMENTS
# Samples per segment for each lookback row. At this rate, about 1/8 of a segment's rows overlap with the next.
_SAMPLES_PER_LOOKBACK = 8
_MIN_SAMPLES = 32
_SAMPLE_SEED = 1


@dataclass(frozen=True)
class SegmentBoundaries:
    """Split points for a DataFrame's oversized groups, as returned by :func:`find_segment_boundaries`."""

    marks: DataFrame
    """One row per split group: its keys and sorted ``_marks``, which alternate overlap starts and split points."""
    keys: Sequence[str]
    position: Column
    most_marks: int
    has_long_ties: bool
    """Whether enough rows share one sort key to leave an oversized segment, since ties cannot be split."""

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``SEGMENT`` and ``LENDS``, which flags rows that the next segment needs for lookback.

        Both are null for groups that are not split.
        """
        if self.keys:
            df = join_segment_lookup(df, self.marks, self.keys)
        else:
            df = df.withColumn("_marks", self.marks.scalar())
        df = df.withColumns(
            {"_position": self.position, "_passed": F.when(F.isnotnull("_marks"), 0)}
        )
        # Unroll the binary search so it stays in codegen, which avoids copying the boundary array for each row.
        for power in reversed(range(self.most_marks.bit_length())):
            probe = F.col("_passed") + 2**power
            should_advance = F.get("_marks", probe - 1) <= F.col("_position")
            df = df.withColumn(
                "_passed", F.when(should_advance, probe).otherwise(F.col("_passed"))
            )
        # Each step references the previous one three times, so the optimizer must not inline them into one expression.
        df = with_expensive_column(
            df.drop("_position", "_marks"), "_passed", F.col("_passed")
        )
        return df.withColumns(
            {SEGMENT: F.shiftright("_passed", 1), LENDS: F.col("_passed") % 2 == 1}
        ).drop("_passed")


def find_segment_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    lookback: int,
    max_group_rows: int | None = None,
) -> SegmentBoundaries | None:
    """Find split points for oversized groups of ``keys``, or return ``None`` if every group fits in one task.

    Groups are ordered by ``sort_key``, and at least the last ``lookback`` rows of each segment overlap with the
    next. This scans the keys once, unless ``max_group_rows`` shows that all groups are small, and makes a second
    pass if any group is oversized.
    """
    spark = df.sparkSession
    samples_per_segment = max(_SAMPLES_PER_LOOKBACK * lookback, _MIN_SAMPLES)
    min_segment_rows = int(
        spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )
    small_group_limit = max(_SMALL_GROUP * min_segment_rows, 2 * samples_per_segment)
    if max_group_rows is not None and max_group_rows <= small_group_limit:
        return None
    bucket = group_hash_bucket(keys)
    total_rows, bucket_sizes = _count_bucket_rows(df, bucket, small_group_limit)
    n_partitions = get_shuffle_partitions(spark)
    n_segments = min(_SEGMENTS_PER_PARTITION * n_partitions, MAX_SEGMENTS)
    segment_rows = max(
        min_segment_rows, samples_per_segment, sum(bucket_sizes.values()) // n_segments
    )
    split_threshold = max(
        2 * segment_rows,
        min(total_rows // n_partitions, _LARGE_GROUP * min_segment_rows),
    )
    oversized_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > split_threshold
    ]
    if not oversized_buckets:
        return None
    sample = df.sample(samples_per_segment / segment_rows, seed=_SAMPLE_SEED).select(
        *keys, sort_key.alias("_position")
    )
    boundaries = checkpoint(
        _select_boundary_rows(
            sample.filter(bucket.isin(oversized_buckets)),
            keys,
            samples_per_segment,
            lookback,
        )
    )
    max_boundaries, max_ties = boundaries.agg(
        F.max(F.size("_marks")), F.max("_ties")
    ).first()
    return (
        SegmentBoundaries(
            boundaries.drop("_ties"),
            keys,
            sort_key,
            max_boundaries,
            max_ties > samples_per_segment // 2,
        )
        if max_boundaries
        else None
    )


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return how many narrow rows a task should hold in memory at once: the maximum size of an unsplit group."""
    return _LARGE_GROUP * int(
        spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )


def group_hash_bucket(keys: Sequence[str]) -> Column:
    """Return a group's hash bucket. Bucket counts are cheap at any cardinality and are upper bounds on group size."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_NUM_HASH_BUCKETS))


def join_segment_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast lookup table with at most one row per segment, using null-safe key equality."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), conditions, "left"
    ).drop(*key_aliases.values())


def _count_bucket_rows(
    df: DataFrame, bucket: Column, threshold: int
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the size of each bucket with more than ``threshold`` rows."""
    counts = df.groupBy(bucket.alias("slot")).count()
    total, sizes = counts.agg(
        F.sum("count"),
        F.collect_list(F.when(counts["count"] > threshold, F.struct("*"))),
    ).first()
    return total or 0, dict(sizes)


def _select_boundary_rows(
    sample: DataFrame, keys: Sequence[str], samples_per_segment: int, lookback: int
) -> DataFrame:
    """Split each group every ``samples_per_segment`` sampled rows, starting the overlap ``lookback`` samples earlier.

    Sampled rows are a subset of the input, so the overlap has at least ``lookback`` rows for any sample.
    """
    group_window = Window.partitionBy(*keys).orderBy("_position")
    ties_window = group_window.rangeBetween(Window.currentRow, Window.currentRow)
    overlap_start = F.min(F.lag("_position", lookback).over(group_window)).over(
        ties_window
    )
    numbered = sample.select(
        *keys,
        F.array(overlap_start, "_position").alias("_marks"),
        F.row_number().over(group_window).alias("_number"),
        F.count("*").over(ties_window).alias("_ties"),
    )
    return (
        numbered.filter(
            (F.col("_number") % samples_per_segment == 1) & (F.col("_number") > 1)
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(F.flatten(F.collect_list("_marks"))).alias("_marks"),
            F.max("_ties").alias("_ties"),
        )
    )
