"""Exploration job: build chart datasets from the uncleaned bars."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.bars import cast_bars
from candlework.operators.calendar import Calendar
from candlework.operators.completeness import ranked_missing_grid
from candlework.operators.density import compute_log_kde
from candlework.operators.distributions import (
    compute_exact_median,
    compute_log_histogram,
    to_weighted_sample,
    aggregate_weights,
)
from candlework.operators.prices import rebase_most_dispersed
from candlework.plans.parallel import run_concurrently, write_views
from candlework.schema import BAR_KEY
from candlework.scratch import materialized
from candlework.sources.csv import resolve_raw_bars

_EXPLORATION_COLUMNS = ("row_id", *BAR_KEY, "close", "volume")


def run_exploration(
    spark: SparkSession, source: DataFrame | str, folder: str
) -> dict[str, DataFrame]:
    """Write six views of the raw bars from a DataFrame or CSV path, and return them by name.

    ``completeness_grid`` and ``date_axis`` feed the completeness heat map, ``rebased_prices`` compares
    the five symbols whose close varies most, and ``volume_histogram``, ``volume_density`` and
    ``volume_median`` feed the volume chart. The input is parsed once and shared by all views.
    """
    raw = resolve_raw_bars(spark, source).select(*_EXPLORATION_COLUMNS)
    with materialized(cast_bars(raw)) as typed:
        return run_exploration_on_typed(typed, folder)


def run_exploration_on_typed(typed: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Like :func:`run_exploration`, for bars that are already typed and materialized."""
    writers = (_write_completeness_views, _write_price_views, _write_volume_views)
    steps = [
        partial(writer, typed.select(*_EXPLORATION_COLUMNS), folder)
        for writer in writers
    ]
    return {
        name: view
        for views in run_concurrently(typed.sparkSession, *steps)
        for name, view in views.items()
    }


def _write_completeness_views(typed: DataFrame, folder: str) -> dict[str, DataFrame]:
    calendar = Calendar.of(typed)
    build_grid = partial(ranked_missing_grid, typed, calendar)
    return write_views(
        typed.sparkSession,
        folder,
        completeness_grid=build_grid,
        date_axis=calendar.axis,
    )


def _write_price_views(typed: DataFrame, folder: str) -> dict[str, DataFrame]:
    return write_views(
        typed.sparkSession,
        folder,
        rebased_prices=lambda: rebase_most_dispersed(typed.drop("volume")),
    )


def _write_volume_views(typed: DataFrame, folder: str) -> dict[str, DataFrame]:
    volumes = aggregate_weights(to_weighted_sample(typed, "volume"))
    return write_views(
        typed.sparkSession,
        folder,
        volume_histogram=lambda: compute_log_histogram(volumes),
        volume_density=lambda: compute_log_kde(volumes).withColumnRenamed(
            "value", "volume"
        ),
        volume_median=lambda: compute_exact_median(volumes).withColumnRenamed(
            "median", "median_volume"
        ),
    )
