"""Backtest job: run moving average crossover strategies on every symbol and write a trade ledger."""

from pyspark.sql import DataFrame

from candlework.operators.strategies import (
    generate_crossover_trades,
    summarize_strategy_results,
)
from candlework.schema import BAR_KEY
from candlework.scratch import materialize
from candlework.sources.tables import write_parquet


def run_backtest(daily_bars: DataFrame, ledger_path: str) -> DataFrame:
    """Overwrite the ledger with one row per trade, and return the results per symbol and moving average pair."""
    closes = materialize(daily_bars.select(*BAR_KEY, "close"))
    return summarize_strategy_results(
        closes, write_parquet(generate_crossover_trades(closes), ledger_path)
    )
