"""Evaluate the predictive power of features and backtest moving average crossover strategies."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.operators.features import (
    MOVING_AVERAGE_SPECS,
    FEATURES,
    by_day,
    get_features_by_name,
    with_daily_features,
)
from candlework.operators.market import INDEX_BASE
from candlework.operators.rank_correlation import compute_daily_rank_correlations

MIN_RANKED_SYMBOLS = 5
# Round features before ranking so floating-point error does not break ties.
RANKING_DECIMAL_PLACES = 9
STRATEGY_WINDOW_SIZES = (5, 20, 60, 120)
# The fast average must exceed the slow one by more than this, so floating-point error cannot open a trade.
BULLISH_MARGIN = 1e-6

_STRATEGY_KEY = ["ts_code", "fast", "slow"]


def compute_predictive_power(
    daily_bars: DataFrame, min_symbols: int = MIN_RANKED_SYMBOLS
) -> DataFrame:
    """Compute each feature's daily cross-sectional rank correlation with the next bar's return and absolute return.

    Moving average features are expressed as the ratio of the bar's value to the average. Ties get their average
    rank, and the correlation is null if either variable is constant.
    """
    feature_exprs = {
        name: (
            F.try_divide(MOVING_AVERAGE_SPECS[name][0], name)
            if name in MOVING_AVERAGE_SPECS
            else F.col(name)
        )
        for name in FEATURES
    }
    bars = with_daily_features(daily_bars).withColumns(
        {
            name: F.round(feature_exprs[name], RANKING_DECIMAL_PLACES)
            for name in feature_exprs
        }
    )
    bars = bars.select(
        "trade_date", *FEATURES, F.lead("daily_return").over(by_day()).alias("outcome")
    )
    next_return = F.col("outcome")
    correlations = compute_daily_rank_correlations(
        bars,
        list(FEATURES),
        return_correlation=next_return,
        size_correlation=F.abs(next_return),
    )
    return correlations.filter(F.col("n_symbols") >= min_symbols)


def generate_crossover_trades(daily_bars: DataFrame) -> DataFrame:
    """Generate one trade per symbol, moving average pair and run of consecutive bars with ``fast`` above ``slow``.

    Each trade enters at the run's first close and exits at the first close after the run, or at the symbol's
    last close if the run never ends.
    """
    bars = with_daily_features(
        daily_bars,
        get_features_by_name(*(f"ma{size}" for size in STRATEGY_WINDOW_SIZES)),
    )
    pair_signals = [
        _window_pair_struct(fast, slow).withField(
            "leads", F.col(f"ma{fast}") - F.col(f"ma{slow}") > BULLISH_MARGIN
        )
        for fast, slow in combinations(STRATEGY_WINDOW_SIZES, 2)
    ]
    bar = F.struct("trade_date", "close")
    strategy_window = Window.partitionBy(*_STRATEGY_KEY).orderBy("trade_date")
    runs = (
        bars.withColumn("exit", F.coalesce(F.lead(bar).over(by_day()), bar))
        .select(
            "ts_code", "trade_date", "close", "exit", F.inline(F.array(*pair_signals))
        )
        .withColumn("run", F.count_if(~F.col("leads")).over(strategy_window))
    )
    return (
        runs.filter("leads")
        .groupBy(*_STRATEGY_KEY, "run")
        .agg(
            F.min("trade_date").alias("buy_date"),
            F.min_by("close", "trade_date").alias("buy_price"),
            F.max("exit.trade_date").alias("sell_date"),
            F.max_by("exit.close", "trade_date").alias("sell_price"),
        )
        .drop("run")
    )


def summarize_strategy_results(daily_bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Return trade and win counts, and final strategy and buy-and-hold levels (base 100), per symbol and pair."""
    growth = F.max_by("close", "trade_date") / F.min_by("close", "trade_date")
    buy_and_hold = daily_bars.groupBy("ts_code").agg(
        (INDEX_BASE * growth).alias("hold_level")
    )
    strategies = buy_and_hold.select(
        "*",
        F.inline(
            F.array(
                *(
                    _window_pair_struct(*sizes)
                    for sizes in combinations(STRATEGY_WINDOW_SIZES, 2)
                )
            )
        ),
    )
    trade_stats = trades.groupBy(*_STRATEGY_KEY).agg(
        F.count("*").alias("n_trades"),
        F.count_if(F.col("sell_price") > F.col("buy_price")).alias("n_wins"),
        (INDEX_BASE * F.product(F.col("sell_price") / F.col("buy_price"))).alias(
            "strategy_level"
        ),
    )
    defaults = {"n_trades": 0, "n_wins": 0, "strategy_level": INDEX_BASE}
    return (
        strategies.join(trade_stats, _STRATEGY_KEY, "left")
        .fillna(defaults)
        .select(*trade_stats.columns, "hold_level")
    )


def _window_pair_struct(fast: int, slow: int) -> Column:
    return F.struct(F.lit(fast).alias("fast"), F.lit(slow).alias("slow"))
