"""Analytical queries over the stored daily bars: signals, risk, market statistics and the volatility screen."""

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import market, portfolios, screening, signals, strategies
from candlework.operators.features import FEATURES
from candlework.operators.listing import get_latest_quotes
from candlework.plans.backtest import run_backtest
from candlework.queries.inputs import load_daily_history
from candlework.queries.sql_terms import (
    DAILY_CTE,
    DAILY_FEATURES_CTE,
    LISTING_ENTRIES_CTE,
    expand_template,
)
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return signals.resample_bars(load_daily_history(spark, data_dir))


PERIOD_BARS_SQL = f"""
WITH {DAILY_CTE}
SELECT ts_code, period, date_trunc(period, trade_date)::DATE AS period_start,
    arg_min(open, trade_date) AS open, arg_max(close, trade_date) AS close, max(high) AS high, min(low) AS low,
    sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS n_bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM daily) GROUP BY ts_code, period, period_start
"""


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 5-bar moving average crosses its 20-bar moving average."""
    return signals.find_crossovers(load_daily_history(spark, data_dir))


MA_CROSSOVERS_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT ts_code, trade_date, CASE WHEN ma5 > ma20 THEN 'up' ELSE 'down' END AS direction, close, ma5, ma20
FROM features WHERE abs(ma5 - ma20) > 0.000001
QUALIFY direction <> lag(direction) OVER (PARTITION BY ts_code ORDER BY trade_date)
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose volume exceeds three times the mean of the previous five bars, with their daily return."""
    return signals.find_volume_spikes(load_daily_history(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT ts_code, trade_date, volume, avg(volume) OVER earlier AS prior_vma5,
    volume / prior_vma5 AS volume_ratio, daily_return
FROM returns WINDOW earlier AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 5 AND prior_vma5 > 0 AND volume > 3 * prior_vma5
"""


def symbol_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return, return standard deviation, 5th-percentile return and maximum drawdown."""
    return signals.summarize_risk(load_daily_history(spark, data_dir))


SYMBOL_RISK_SUMMARY_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT ts_code, count(daily_return) AS n_returns,
    (arg_max(close, trade_date) - arg_min(close, trade_date)) / arg_min(close, trade_date) AS total_return,
    stddev_samp(daily_return) AS return_stddev, quantile_cont(daily_return, 0.05) AS return_p05,
    max((peak - close) / peak) AS max_drawdown
FROM (SELECT *, max(close) OVER (PARTITION BY ts_code ORDER BY trade_date) AS peak FROM returns)
GROUP BY ts_code HAVING n_returns > 0
"""


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trading day: advancers, decliners, mean and median return, volume and an equal-weight index."""
    return market.summarize_trading_days(load_daily_history(spark, data_dir))


MARKET_DAILY_SUMMARY_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT trade_date, count(*) AS n_symbols,
    count(*) FILTER (daily_return > 0) AS n_up, count(*) FILTER (daily_return < 0) AS n_down,
    sum(volume) AS total_volume, avg(daily_return) AS mean_return, median(daily_return) AS median_return,
    100 * product(1 + coalesce(avg(daily_return), 0)) OVER (ORDER BY trade_date) AS index_level
FROM returns GROUP BY trade_date
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weight market return."""
    return market.compute_betas(load_daily_history(spark, data_dir))


MARKET_BETA_SQL = f"""
WITH {DAILY_FEATURES_CTE},
paired AS (
    SELECT ts_code, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM returns WHERE daily_return IS NOT NULL
)
SELECT ts_code, count(*) AS n_returns,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired GROUP BY ts_code HAVING n_returns >= 20
"""


def monthly_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 50 most volatile symbols per month, without look-ahead bias."""
    return screening.select_monthly_leaders(load_daily_history(spark, data_dir))


MONTHLY_VOLATILITY_LEADERS_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT date_trunc('month', trade_date)::DATE AS month_start, ts_code,
    avg(vol_20d) AS avg_volatility, count(*) AS n_bars,
    row_number() OVER (PARTITION BY month_start ORDER BY avg_volatility DESC, ts_code) AS rank
FROM features WHERE vol_20d IS NOT NULL GROUP BY month_start, ts_code QUALIFY rank <= 50
"""


def volatility_decile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-month return for each decile of month-end volatility."""
    return screening.compute_decile_returns(load_daily_history(spark, data_dir))


VOLATILITY_DECILE_OUTCOMES_SQL = f"""
WITH {DAILY_FEATURES_CTE},
month_ends AS (
    SELECT ts_code, date_trunc('month', trade_date)::DATE AS month_start, close, vol_20d FROM features
    QUALIFY row_number() OVER (PARTITION BY ts_code, month_start ORDER BY trade_date DESC) = 1
),
sorted AS (
    SELECT *, 1 + 10 * (row_number() OVER (peers ORDER BY vol_20d, ts_code) - 1) // count(*) OVER peers AS decile
    FROM month_ends WHERE vol_20d IS NOT NULL WINDOW peers AS (PARTITION BY month_start)
),
following AS (
    SELECT ts_code, (month_start - INTERVAL 1 MONTH)::DATE AS month_start, close AS next_close FROM month_ends
)
SELECT month_start, decile::INTEGER AS decile, count(*) AS n_symbols, avg(vol_20d) AS mean_volatility,
    count(next_close) AS n_outcomes, avg((next_close - close) / close) AS mean_outcome
FROM sorted LEFT JOIN following USING (ts_code, month_start) GROUP BY month_start, decile
"""


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-month return of each month's 50 most volatile symbols with that of all symbols."""
    return screening.backtest_leaders(load_daily_history(spark, data_dir))


SCREEN_BACKTEST_SQL = f"""
WITH {DAILY_FEATURES_CTE},
months AS (
    SELECT ts_code, date_trunc('month', trade_date)::DATE AS month_start,
        avg(vol_20d) AS score, arg_max(close, trade_date) AS last_close,
        score IS NOT NULL
            AND row_number() OVER (PARTITION BY month_start ORDER BY score DESC NULLS LAST, ts_code) <= 50 AS chosen
    FROM features GROUP BY ts_code, month_start
),
candidates AS (
    SELECT m.*, earlier.chosen IS NOT TRUE AS is_new, (later.last_close - m.last_close) / m.last_close AS outcome
    FROM months m
    LEFT JOIN months earlier ON earlier.ts_code = m.ts_code AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN months later ON later.ts_code = m.ts_code AND later.month_start = m.month_start + INTERVAL 1 MONTH
    WHERE m.score IS NOT NULL
)
SELECT month_start, count(*) FILTER (chosen) AS n_chosen, count(*) FILTER (chosen AND is_new) AS n_new,
    avg(outcome) FILTER (chosen) AS leaders_return, avg(outcome) AS market_return,
    100 * product(1 + coalesce(leaders_return, 0)) OVER (ORDER BY month_start) AS leaders_level,
    100 * product(1 + coalesce(market_return, 0)) OVER (ORDER BY month_start) AS market_level
FROM candidates GROUP BY month_start
"""


def valuation_vs_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volatility per board and P/E quintile."""
    quotes = get_latest_quotes(
        read_landed(spark, data_dir, "listing_payloads"), ["pe_ratio"]
    )
    return screening.compute_volatility_by_valuation(
        quotes, load_daily_history(spark, data_dir)
    )


VALUATION_VS_VOLATILITY_SQL = f"""
WITH {DAILY_FEATURES_CTE}, {LISTING_ENTRIES_CTE},
sorted AS (
    SELECT *, 1 + 5 * (row_number() OVER (peers ORDER BY pe_ratio, ts_code) - 1) // count(*) OVER peers AS quintile
    FROM quotes JOIN volatility USING (ts_code) WHERE board IS NOT NULL AND pe_ratio IS NOT NULL
    WINDOW peers AS (PARTITION BY board)
)
SELECT board, quintile::INTEGER AS quintile, count(*) AS n_symbols, min(pe_ratio) AS min_pe, max(pe_ratio) AS max_pe,
    avg(avg_volatility) AS mean_volatility
FROM sorted GROUP BY board, quintile
"""


def feature_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily cross-sectional rank correlation with the next bar's signed and absolute return."""
    return strategies.compute_predictive_power(load_daily_history(spark, data_dir))


FEATURE_PREDICTIVE_POWER_SQL = f"""
WITH {DAILY_FEATURES_CTE},
signals AS (
    SELECT trade_date, outcome, abs(outcome) AS size, unnest([{expand_template("'#'", FEATURES)}]) AS feature,
        round(unnest([daily_return, vol_20d, {expand_template("close / ma#", (5, 20, 60, 120))}, volume / nullif(vma5, 0)]), 9)
            AS signal
    FROM (
        SELECT *, round(lead(daily_return) OVER (PARTITION BY ts_code ORDER BY trade_date), 9) AS outcome FROM features
    )
),
ranks AS (
    SELECT *,
        {expand_template("rank() OVER (w ORDER BY #) - rank() OVER (w ORDER BY # DESC) AS by_#", ("signal", "outcome", "size"))}
    FROM signals WHERE signal IS NOT NULL AND outcome IS NOT NULL WINDOW w AS (PARTITION BY trade_date, feature)
)
SELECT trade_date, feature, count(*) AS n_symbols,
    CASE WHEN max(by_signal) > 0 AND max(by_outcome) > 0 THEN corr(by_signal, by_outcome) END AS return_correlation,
    CASE WHEN max(by_signal) > 0 AND max(by_size) > 0 THEN corr(by_signal, by_size) END AS size_correlation
FROM ranks GROUP BY trade_date, feature HAVING n_symbols >= 5
"""


def ma_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a crossover strategy against buy-and-hold for each symbol and pair of moving averages."""
    return run_backtest(
        load_daily_history(spark, data_dir), new_folder(spark, "ledger")
    )


MA_STRATEGY_BACKTEST_SQL = f"""
WITH {DAILY_FEATURES_CTE},
means AS (
    SELECT ts_code, trade_date, close, unnest([5, 20, 60, 120]) AS width, unnest([ma5, ma20, ma60, ma120]) AS mean
    FROM features
),
signals AS (
    SELECT ts_code, trade_date, a.close, a.width AS fast, b.width AS slow, a.mean - b.mean > 1e-6 AS bullish
    FROM means a JOIN means b USING (ts_code, trade_date) WHERE a.width < b.width
),
trades AS (
    SELECT *, bullish AND NOT lag(bullish, 1, false) OVER w AS buys,
        coalesce(first_value(CASE WHEN NOT bullish THEN close END IGNORE NULLS) OVER rest, last_value(close) OVER rest)
            AS sold
    FROM signals
    WINDOW w AS (PARTITION BY ts_code, fast, slow ORDER BY trade_date),
        rest AS (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT ts_code, fast, slow, count(*) FILTER (buys) AS n_trades, count(*) FILTER (buys AND sold > close) AS n_wins,
    100 * coalesce(product(sold / close) FILTER (buys), 1) AS strategy_level,
    100 * arg_max(close, trade_date) / arg_min(close, trade_date) AS hold_level
FROM trades GROUP BY ts_code, fast, slow
"""


def watchlist_risk_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's equal-weight portfolio volatility and each symbol's risk contribution."""
    return portfolios.compute_risk_contributions(
        read_landed(spark, data_dir, "watchlists"), load_daily_history(spark, data_dir)
    )


WATCHLIST_RISK_ATTRIBUTION_SQL = f"""
WITH {DAILY_FEATURES_CTE},
held AS (
    SELECT DISTINCT list_id, ts_code, trade_date, daily_return
    FROM watchlists JOIN returns USING (ts_code) WHERE daily_return IS NOT NULL
),
cells AS (
    SELECT list_id, ts_code, coalesce(daily_return, 0) AS own, count(*) OVER w AS n_members,
        avg(coalesce(daily_return, 0)) OVER w AS whole
    FROM (SELECT DISTINCT list_id, ts_code FROM held) members
    JOIN (SELECT DISTINCT list_id, trade_date FROM held) dates USING (list_id)
    LEFT JOIN held USING (list_id, ts_code, trade_date)
    WINDOW w AS (PARTITION BY list_id, trade_date)
)
SELECT list_id, ts_code, n_members, count(*) AS n_dates, stddev_samp(whole) AS list_volatility,
    CASE WHEN list_volatility >= 1e-9 THEN covar_samp(own, whole) / (n_members * var_samp(whole)) END AS risk_share
FROM cells GROUP BY list_id, ts_code, n_members
"""
