"""Exploratory queries on the raw bars, before any cleaning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import completeness, density, distributions, prices, sketches
from candlework.operators.calendar import Calendar
from candlework.plans.explore import run_exploration
from candlework.queries.inputs import load_typed_raw_bars
from candlework.queries.sql_terms import CALENDAR_CTE, TYPED_CTE, expand_template
from candlework.schema import BAR_KEY
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed

QUARTER_ENDS = (
    date(2024, 3, 29),
    date(2024, 6, 28),
    date(2024, 9, 30),
    date(2024, 12, 31),
)

_SYMBOLS = f"""
{TYPED_CTE},
symbols AS (
    SELECT ts_code, count(*) AS n_rows, count(*) - count(close) AS n_close_missing,
        count(DISTINCT trade_date) AS n_dates,
        min(trade_date) FILTER (close IS NOT NULL) AS first_valid_date,
        max(trade_date) FILTER (close IS NOT NULL) AS last_valid_date,
        stddev_samp(close) AS close_stddev
    FROM typed WHERE ts_code IS NOT NULL GROUP BY ts_code
),
dispersed AS (
    SELECT ts_code, close_stddev, row_number() OVER (ORDER BY close_stddev DESC, ts_code) AS rank
    FROM symbols WHERE close_stddev IS NOT NULL QUALIFY rank <= 5
)"""

_GRID = f"""
{_SYMBOLS}, {CALENDAR_CTE},
grid AS (
    SELECT ts_code, trade_date, date_index, first_valid_date, close
    FROM (SELECT ts_code, first_valid_date, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM symbols)
    JOIN calendar USING (trade_date)
    LEFT JOIN (SELECT ts_code, trade_date, max(close) AS close FROM typed GROUP BY ALL) USING (ts_code, trade_date)
)"""

_REBASED = """
close / nullif(first_value(close) OVER (PARTITION BY ts_code ORDER BY trade_date NULLS LAST, row_id), 0) * 100"""

_LOG_VOLUMES = f"""
{TYPED_CTE},
logs AS (SELECT log10(volume) AS x FROM typed WHERE volume > 0),
extent AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM logs)"""


def explore_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration views, and return the rebased prices of the top five symbols by close dispersion."""
    views = run_exploration(
        spark,
        read_landed(spark, data_dir, "raw_bars"),
        new_folder(spark, "exploration"),
    )
    return views["rebased_prices"]


EXPLORE_RAW_BARS_SQL = f"""
WITH {_SYMBOLS}
SELECT row_id, ts_code, trade_date, close, close_stddev, {_REBASED} AS rebased_close
FROM typed JOIN dispersed USING (ts_code)
"""


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days, with month labels and about 30 evenly spaced axis ticks."""
    return Calendar.of(load_typed_raw_bars(spark, data_dir)).axis()


TRADING_CALENDAR_SQL = f"""
WITH {TYPED_CTE}, {CALENDAR_CTE}
SELECT *, strftime(trade_date, '%Y-%m') AS month_label, date_index % greatest(count(*) OVER () // 30, 1) = 0 AS is_tick
FROM calendar
"""


def completeness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the close is missing for every symbol and trading day."""
    typed_df = load_typed_raw_bars(spark, data_dir)
    return completeness.build_missing_grid(typed_df, Calendar.of(typed_df))


COMPLETENESS_GRID_SQL = f"""
WITH {_GRID} SELECT ts_code, trade_date, first_valid_date, close IS NULL AS is_missing FROM grid
"""


def completeness_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the completeness grid into at most 100 by 100 tiles, each with its fraction of missing closes."""
    typed_df = load_typed_raw_bars(spark, data_dir)
    return completeness.build_missing_heatmap(typed_df, Calendar.of(typed_df))


COMPLETENESS_HEATMAP_SQL = f"""
WITH {_GRID},
bands AS (
    SELECT ts_code, 1 + 100 * (row_number() OVER listed - 1) // count(*) OVER () AS symbol_band
    FROM symbols WINDOW listed AS (ORDER BY first_valid_date NULLS LAST, ts_code)
)
SELECT symbol_band::INTEGER AS symbol_band,
    (1 + 100 * date_index // (SELECT count(*) FROM calendar))::INTEGER AS date_band,
    min(trade_date) AS start_date, max(trade_date) AS end_date,
    count(*) AS n_cells, count(*) - count(close) AS n_missing, n_missing / n_cells AS missing_share
FROM grid JOIN bands USING (ts_code) GROUP BY 1, 2
"""


def close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes as a symbol-by-date matrix, with symbols numbered in listing order."""
    typed_df = load_typed_raw_bars(spark, data_dir)
    return completeness.build_close_arrays(typed_df, Calendar.of(typed_df))


CLOSE_MATRIX_SQL = f"""
WITH {_GRID}
SELECT ts_code, row_number() OVER (ORDER BY first_valid_date NULLS LAST, ts_code) AS listing_order,
    coalesce(closes, []) AS closes
FROM symbols
LEFT JOIN (SELECT ts_code, list(close ORDER BY trade_date) AS closes FROM grid GROUP BY ALL) USING (ts_code)
"""


def close_pivot(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Pivot each symbol's closes into one column per date in ``dates`` (by default, the 2024 quarter ends)."""
    return completeness.pivot_closes(load_typed_raw_bars(spark, data_dir), dates)


_CLOSE_ON = "max(close) FILTER (trade_date = DATE '#') AS \"#\""
CLOSE_PIVOT_SQL = f"""
WITH {TYPED_CTE} SELECT ts_code, {expand_template(_CLOSE_ON, QUARTER_ENDS)} FROM typed WHERE ts_code IS NOT NULL GROUP BY ts_code
"""


def symbol_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's closes: valid date range, null count and standard deviation."""
    return completeness.profile_symbols(load_typed_raw_bars(spark, data_dir))


SYMBOL_PROFILE_SQL = f"WITH {_SYMBOLS} SELECT * FROM symbols"


def first_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's earliest date with a non-null close."""
    return completeness.get_first_valid_dates(load_typed_raw_bars(spark, data_dir))


FIRST_VALID_DATE_SQL = f"WITH {_SYMBOLS} SELECT ts_code, first_valid_date FROM symbols"


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's trading halts and data gaps: consecutive trading days without a close after listing."""
    typed_df = load_typed_raw_bars(spark, data_dir)
    return completeness.find_gaps(typed_df, Calendar.of(typed_df))


MISSING_RUNS_SQL = f"""
WITH {_GRID},
lacking AS (
    SELECT *, date_index - row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS run
    FROM grid WHERE close IS NULL AND trade_date > first_valid_date
)
SELECT ts_code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_dates,
    max(trade_date) = (SELECT max(trade_date) FROM calendar) AS is_ongoing
FROM lacking GROUP BY ts_code, run
"""


def close_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each symbol's closes."""
    return prices.compute_price_dispersion(load_typed_raw_bars(spark, data_dir))


CLOSE_STDDEV_SQL = f"WITH {_SYMBOLS} SELECT ts_code, close_stddev FROM symbols"


def top_price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by standard deviation of the close."""
    return prices.top_n_by_dispersion(load_typed_raw_bars(spark, data_dir))


TOP_PRICE_DISPERSION_SQL = f"WITH {_SYMBOLS} SELECT * FROM dispersed"


def rebase_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each symbol's close to 100 at its first row."""
    return prices.rebase(
        load_typed_raw_bars(spark, data_dir).select("row_id", *BAR_KEY, "close")
    )


REBASE_100_SQL = f"""
WITH {TYPED_CTE} SELECT row_id, ts_code, trade_date, close, {_REBASED} AS rebased_close FROM typed WHERE ts_code IS NOT NULL
"""


def volume_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median volume across all bars."""
    median_df = distributions.compute_exact_median(
        distributions.aggregate_weights(_load_volume_sample(spark, data_dir))
    )
    return median_df.withColumnRenamed("median", "median_volume")


VOLUME_MEDIAN_SQL = f"WITH {TYPED_CTE} SELECT count(volume) AS n, median(volume) AS median_volume FROM typed"


def volume_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a volume histogram with 60 equal-width bins on a log scale."""
    return distributions.compute_log_histogram(_load_volume_sample(spark, data_dir))


VOLUME_LOG_HISTOGRAM_SQL = f"""
WITH {_LOG_VOLUMES},
placed AS (SELECT (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) * 60 AS place FROM logs),
counts AS (SELECT least(floor(coalesce(place, 0)), 59)::INTEGER AS bin, count(*) AS n FROM placed GROUP BY ALL)
SELECT bin, pow(10, lo + bin * (hi - lo) / 60) AS lower, pow(10, lo + (bin + 1) * (hi - lo) / 60) AS upper,
    coalesce(n, 0) AS n
FROM (SELECT lo, hi, unnest(range(60))::INTEGER AS bin FROM extent WHERE n > 0) LEFT JOIN counts USING (bin)
"""


def volume_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate (KDE) of log volume, scaled to overlay the histogram."""
    kde_df = density.compute_log_kde(
        distributions.aggregate_weights(_load_volume_sample(spark, data_dir))
    )
    return kde_df.withColumnRenamed("value", "volume")


VOLUME_KDE_SQL = f"""
WITH {_LOG_VOLUMES},
points AS (
    SELECT *, lo + point * (hi - lo) / 199 AS g
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM extent WHERE lo < hi)
),
curve AS (
    SELECT *, (SELECT avg(exp(-0.5 * pow((g - x) / h, 2))) FROM logs) / (h * sqrt(2 * pi())) AS density FROM points
)
SELECT point, pow(10, g) AS volume, density, density * n * (hi - lo) / 60 AS scaled_count FROM curve
"""


def approx_volume_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDE of log volume, with error within 0.5% of the peak density."""
    kde_df = density.compute_binned_log_kde(
        load_typed_raw_bars(spark, data_dir), "volume"
    )
    return kde_df.withColumnRenamed("value", "volume").drop("scaled_count")


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five volume quantiles, overall and per month, with rank error within 0.1%."""
    return sketches.estimate_volume_quantiles(load_typed_raw_bars(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded symbols per day, month and year, and overall."""
    return sketches.estimate_active_symbols(load_typed_raw_bars(spark, data_dir))


def _load_volume_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.to_weighted_sample(
        load_typed_raw_bars(spark, data_dir), "volume"
    )
