"""Return co-movement: correlations among the most volatile symbols and similarity search across all symbols."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.models.components import find_component_roots
from candlework.models.panels import (
    Panel,
    collect_series,
    map_panels,
    collect_return_series,
)
from candlework.models.similarity_search import CELL_SYMBOLS, TILE_SYMBOLS, Search
from candlework.operators.features import (
    DEFAULT_TOP_N,
    compute_daily_volatility,
    top_n_by_volatility,
)
from candlework.operators.market import compute_daily_returns
from candlework.operators.relational import force_repartition
from candlework.scratch import checkpoint, materialize

MIN_RETURNS = 60
MIN_SHARED_DATES = 20
SIMILARITY_THRESHOLD = 0.7


def correlate_most_volatile(
    daily: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    min_returns: int = MIN_RETURNS,
    min_dates: int = MIN_SHARED_DATES,
) -> DataFrame:
    """Correlate the ``top_n`` most volatile symbols, returning one row per pair with enough shared dates.

    Each symbol's returns are collected into one array, so the join produces one row per pair, not per pair and date.
    """
    # A symbol has one more return than it has rows with a volatility.
    eligible = compute_daily_volatility(daily).filter(
        F.col("n_rows") + 1 >= min_returns
    )
    codes = sorted(
        row.ts_code for row in top_n_by_volatility(eligible, top_n).collect()
    )
    returns = compute_daily_returns(daily.filter(F.col("ts_code").isin(*codes)))
    series = checkpoint(collect_series(returns, returns="daily_return"))
    greater_codes = F.filter(
        F.lit(codes).cast("array<string>"), lambda code: code > F.col("ts_code")
    )
    pairs = series.select(
        F.col("ts_code").alias("code_a"), F.explode(greater_codes).alias("code_b")
    )
    return (
        _compare(pairs, series).filter(F.col("n_dates") >= min_dates).drop("similarity")
    )


def find_similar_pairs(
    daily: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    min_returns: int = MIN_RETURNS,
    cell_symbols: int = CELL_SYMBOLS,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Find pairs of symbols whose returns have a cosine ``similarity`` of at least ``threshold``.

    Reported similarities are exact, but a few pairs near the threshold may be missed because only the
    candidates from :mod:`candlework.models.similarity_search` are verified against their returns.
    """
    series = materialize(collect_return_series(daily, min_returns))
    search = Search.plan(threshold, series.count(), cell_symbols)
    return _verify_candidates(
        search.close_pairs(checkpoint(search.sketches(series)), tile_symbols),
        series,
        threshold,
    )


def find_spanning_pairs(
    daily: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    min_returns: int = MIN_RETURNS,
    cell_symbols: int = CELL_SYMBOLS,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Find a small subset of :func:`find_similar_pairs` that yields the same connected components.

    The first pass verifies each symbol's nearest candidates. The second verifies only candidates that are
    still in different components, which avoids enumerating all pairs within a large component.
    """
    series = materialize(collect_return_series(daily, min_returns))
    search = Search.plan(threshold, series.count(), cell_symbols)
    sketches = checkpoint(search.sketches(series))
    nearest = materialize(
        _verify_candidates(
            search.close_pairs(sketches, tile_symbols, nearest_only=True),
            series,
            threshold,
        )
    )
    roots = find_component_roots(nearest.select("code_a", "code_b")).toDF(
        "ts_code", "group"
    )
    grouped = sketches.join(roots, "ts_code", "left").withColumn(
        "group", F.coalesce("group", "ts_code")
    )
    return nearest.union(
        _verify_candidates(search.close_pairs(grouped, tile_symbols), series, threshold)
    )


def _verify_candidates(
    candidates: DataFrame, series: DataFrame, threshold: float
) -> DataFrame:
    scored_pairs = _compare(force_repartition(candidates, "code_a", "code_b"), series)
    return scored_pairs.filter(F.col("similarity") >= threshold).select(
        "code_a", "code_b", "similarity"
    )


def _compare(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each pair's shared date count, correlation over those dates and cosine similarity over all dates."""
    series_a = series.withColumnRenamed("ts_code", "code_a")
    series_b = series.toDF("code_b", "days_b", "returns_b")
    schema = "code_a STRING, code_b STRING, n_dates BIGINT, correlation DOUBLE, similarity DOUBLE"
    return map_panels(
        pairs.join(series_a, "code_a").join(series_b, "code_b"),
        _compute_pair_statistics,
        schema,
    )


def _compute_pair_statistics(panel: Panel) -> dict:
    calendar = np.union1d(panel.flat("days"), panel.flat("days_b"))
    a = panel.by_day("returns", calendar, fill=np.nan)
    b = panel.by_day("returns_b", calendar, days="days_b", fill=np.nan)
    shared_mask = ~np.isnan(a) & ~np.isnan(b)
    return {
        "code_a": panel.batch["code_a"],
        "code_b": panel.batch["code_b"],
        "n_dates": shared_mask.sum(axis=1),
        "correlation": _cosine_similarity(
            _centre_rows(a, shared_mask), _centre_rows(b, shared_mask)
        ),
        "similarity": _cosine_similarity(np.nan_to_num(a), np.nan_to_num(b)),
    }


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Subtract each row's mean over the days selected by ``mask``. Constant rows become exactly zero."""
    shifted = np.where(
        mask,
        values - values.min(axis=1, where=mask, initial=np.inf, keepdims=True),
        0.0,
    )
    means = shifted.sum(axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    return np.where(mask, shifted - means, 0.0)


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> pa.Array:
    """Return the row-wise cosine similarity, or null where either row is all zeros."""
    norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return pa.array(
        np.einsum("ij,ij->i", a, b) / np.where(norms > 0, norms, 1.0), mask=norms == 0
    )
