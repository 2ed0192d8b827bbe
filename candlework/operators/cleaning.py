"""Missing-value reporting, bar validation and threshold-based null filling.

A column is filled only if its missing percentage is at or below a threshold; above it, the column is
too unreliable to impute. Percentages are computed over all typed rows, but fills apply only to valid
rows, so values from rejected rows are never propagated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.functions.values import rounded_percent, to_number
from candlework.operators.bars import SERIES_ORDER, is_valid, filter_valid_bars
from candlework.operators.ordered import OrderedGroups, last_non_null
from candlework.operators.relational import block_filter_pushdown, with_expensive_column
from candlework.operators.segments import group_hash_bucket
from candlework.schema import BAR_KEY, PRICE_COLUMNS, STORED_MEASURES, VOLUME_COLUMNS
from candlework.scratch import materialize

FILLABLE_COLUMNS = (*PRICE_COLUMNS, *VOLUME_COLUMNS)
CHECKED_COLUMNS = (*FILLABLE_COLUMNS, "change_pct", "turnover_rate")
CLEANED_COLUMNS = ("row_id", *BAR_KEY, *STORED_MEASURES)
# Valid bars always have a close, so only these prices need forward filling.
_FORWARD_FILL_PRICES = ("open", "high", "low")


@dataclass(frozen=True)
class FillLimits:
    """Maximum missing percentages at which price columns and volume/turnover columns are still filled."""

    price_percent: float = 5.0
    volume_percent: float = 1.0


DEFAULT_FILL_THRESHOLDS = FillLimits()


def count_missing(
    typed: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return a single row with ``n_rows`` followed by each column's null count."""
    return typed.agg(*_counts(columns))


def compute_bar_stats(typed: DataFrame) -> DataFrame:
    """Compute the :func:`count_missing` row and ``most_rows``, an upper bound on rows per symbol, in one pass."""
    bucket_counts = (
        typed.groupBy(group_hash_bucket(["ts_code"]).alias("slot"))
        .agg(*_counts(CHECKED_COLUMNS))
        .drop("slot")
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in bucket_counts.columns
    ]
    return bucket_counts.agg(
        *sums, F.coalesce(F.max("n_rows"), F.lit(0)).alias("most_rows")
    )


def build_missing_report(
    typed: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return a single row of missing counts followed by percentages. Percentages are null for empty input."""
    return build_missing_report_from_counts(count_missing(typed, columns), columns)


def build_missing_report_from_counts(
    counts: DataFrame, columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Derive the :func:`build_missing_report` result from the output of :func:`count_missing`."""
    percent_columns = {
        f"{name}_missing_percent": rounded_percent(
            F.col(f"{name}_missing_count"), F.col("n_rows")
        )
        for name in columns
    }
    return counts.withColumns(percent_columns).drop("n_rows")


def _counts(columns: Sequence[str]) -> list[Column]:
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"{name}_missing_count") for name in columns
    ]
    return [F.count("*").alias("n_rows"), *null_counts]


def evaluate_fill_thresholds(
    report: DataFrame, thresholds: FillLimits = DEFAULT_FILL_THRESHOLDS
) -> DataFrame:
    """Return each fillable ``column_name`` with its ``missing_percent`` and whether it may be filled (``gate_open``).

    Each price column is checked independently. Volume and turnover must both be within their threshold.
    """
    missing_percent = {
        name: F.col(f"{name}_missing_percent") for name in FILLABLE_COLUMNS
    }
    can_fill_volumes = (
        F.greatest(*(missing_percent[name] for name in VOLUME_COLUMNS))
        <= thresholds.volume_percent
    )
    can_fill = {
        name: missing_percent[name] <= thresholds.price_percent
        for name in PRICE_COLUMNS
    } | dict.fromkeys(VOLUME_COLUMNS, can_fill_volumes)
    threshold_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            missing_percent[name].alias("missing_percent"),
            F.coalesce(can_fill[name], F.lit(False)).alias("gate_open"),
        )
        for name in missing_percent
    ]
    return report.select(F.inline(F.array(*threshold_checks)))


def get_allowed_fills(
    report: DataFrame, thresholds: FillLimits = DEFAULT_FILL_THRESHOLDS
) -> dict[str, bool]:
    """Collect the six :func:`evaluate_fill_thresholds` rows into a map of column name to whether it may be filled."""
    return {
        row.column_name: row.gate_open
        for row in evaluate_fill_thresholds(report, thresholds).collect()
    }


def zero_fill_volumes(bars: DataFrame, allowed_fills: dict[str, bool]) -> DataFrame:
    """Set missing volume and turnover to zero, if allowed."""
    return bars.withColumns(
        {
            name: F.coalesce(name, F.lit(0.0))
            for name in VOLUME_COLUMNS
            if allowed_fills[name]
        }
    )


def forward_fill_prices(
    valid_bars: DataFrame, allowed_fills: dict[str, bool], most_rows: int | None = None
) -> DataFrame:
    """Forward-fill the allowed price columns within each symbol, with no limit on gap length.

    Leading nulls are preserved, and bars with a null code are treated as one series. Passing
    ``most_rows``, an upper bound on bars per symbol, can save a pass over the data.
    """
    price_columns = [name for name in _FORWARD_FILL_PRICES if allowed_fills[name]]
    if not price_columns:
        return valid_bars
    groups = OrderedGroups.of(
        valid_bars, ["ts_code"], SERIES_ORDER, most_rows=most_rows
    )
    return groups.with_running(
        **{name: last_non_null(name) for name in price_columns}
    ).frame()


def filter_and_fill_bars(
    typed: DataFrame, allowed_fills: dict[str, bool], most_rows: int | None = None
) -> DataFrame:
    """Return the valid bars with the allowed fills applied, in the store's column order."""
    valid_bars = filter_valid_bars(typed).select(*CLEANED_COLUMNS)
    return forward_fill_prices(
        zero_fill_volumes(valid_bars, allowed_fills), allowed_fills, most_rows
    )


def rejection_reason(close: Column, volume: Column) -> Column:
    """Return the rejection reason for a bar's typed close and volume, or null if the bar is valid."""
    return (
        F.when(close.isNull(), "close_missing")
        .when(close <= 0, "close_not_positive")
        .when(volume.isNull(), "volume_missing")
        .when(volume < 0, "volume_negative")
    )


def get_rejected_rows(raw_bars: DataFrame) -> DataFrame:
    """Return the original raw rows that :func:`filter_and_fill_bars` drops, each with its ``reason``."""
    parsed_values = F.struct(
        *(to_number(F.col(name)).alias(name) for name in ("close", "volume"))
    )
    reason = rejection_reason(F.col("_typed.close"), F.col("_typed.volume"))
    validated_df = with_expensive_column(raw_bars, "_typed", parsed_values).select(
        *raw_bars.columns, reason.alias("reason")
    )
    return validated_df.filter(F.isnotnull("reason"))


def audit_fills(
    typed: DataFrame, thresholds: FillLimits = DEFAULT_FILL_THRESHOLDS
) -> DataFrame:
    """Extend :func:`evaluate_fill_thresholds` with each column's ``n_null`` and ``n_filled`` among valid bars.

    A missing price is fillable if it comes after the symbol's first non-null value. Only bars with
    nulls therefore need to be joined, against one row per symbol, which avoids shuffling full series.
    """
    # Scan the raw text once, reducing each fillable value to a presence flag.
    presence_flags = materialize(
        block_filter_pushdown(typed, "close", "volume").select(
            "ts_code",
            *SERIES_ORDER,
            is_valid().alias("is_valid"),
            *(F.when(F.isnotnull(name), True).alias(name) for name in FILLABLE_COLUMNS),
        )
    )
    threshold_checks = evaluate_fill_thresholds(
        build_missing_report(presence_flags, FILLABLE_COLUMNS), thresholds
    )
    audit_df = threshold_checks.join(
        _count_fillable(presence_flags.filter("is_valid")), "column_name", "left"
    )
    return audit_df.withColumn(
        "n_filled", F.when(F.col("gate_open"), F.col("n_filled"))
    ).fillna(0, ["n_null", "n_filled"])


def _count_fillable(valid_bars: DataFrame) -> DataFrame:
    """Return ``n_null`` and ``n_filled`` for each ``column_name`` with nulls, assuming filling is allowed."""
    # Wrap the code in a struct to make the join null-safe.
    join_key = F.struct("ts_code")
    sort_key = F.struct(*SERIES_ORDER)
    first_non_null_aggs = [
        F.min(F.when(F.isnotnull(name), sort_key)).alias(f"first_{name}")
        for name in _FORWARD_FILL_PRICES
    ]
    first_non_null_df = materialize(
        valid_bars.groupBy("ts_code")
        .agg(*first_non_null_aggs)
        .withColumn("symbol", join_key)
        .drop("ts_code")
    )
    can_fill = {
        name: sort_key > F.col(f"first_{name}") for name in _FORWARD_FILL_PRICES
    } | {"turnover": F.lit(True)}
    column_flags = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnull(name).alias("is_null"),
            is_fillable.alias("can_fill"),
        )
        for name, is_fillable in can_fill.items()
    ]
    return (
        valid_bars.filter(F.greatest(*map(F.isnull, can_fill)))
        .withColumn("symbol", join_key)
        .join(first_non_null_df, "symbol")
        .select(F.inline(F.array(*column_flags)))
        .filter("is_null")
        .groupBy("column_name")
        .agg(F.count("*").alias("n_null"), F.count_if("can_fill").alias("n_filled"))
    )
