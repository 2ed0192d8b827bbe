"""Returns, rolling volatility and moving averages over each symbol's valid bars.

Window frames are row-based, not date-based, and have no minimum size: returns span calendar gaps, and a
120-bar moving average on a symbol's third bar is the mean of three closes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from candlework.functions.values import relative_change

type WindowValue = Callable[[WindowSpec], Column]

_BLOCK_SIZE = 20


@dataclass(frozen=True)
class Indicator:
    """A window expression with a bounded lookback.

    ``over`` builds the expression for an ordered window, using the current bar and at most ``reach`` preceding
    bars. ``terms`` are the helper columns it depends on. A term shared by several indicators is evaluated once.
    """

    reach: int
    over: WindowValue
    terms: Mapping[str, WindowValue] = field(default_factory=dict)


def lag_indicator(col_name: str) -> Indicator:
    """Build an indicator for a column's value in the previous bar. It is null on a symbol's first bar."""
    lag_col = f"_previous_{col_name}"
    return Indicator(
        1,
        lambda _: F.col(lag_col),
        {lag_col: lambda window: F.lag(col_name).over(window)},
    )


def simple_return() -> Indicator:
    """Build an indicator for the fractional close-to-close return. It is null on a symbol's first bar."""
    prev_close = lag_indicator("close")
    return Indicator(
        1,
        lambda window: relative_change(F.col("close"), prev_close.over(window)),
        prev_close.terms,
    )


def rolling_volatility(window_size: int) -> Indicator:
    """Build an indicator for the sample standard deviation of the last ``window_size`` returns.

    The value is not annualised, and is null with fewer than two returns.
    """
    returns = simple_return()
    return Indicator(
        window_size,
        lambda window: F.stddev_samp(returns.over(window)).over(
            _trailing_window(window, window_size)
        ),
        returns.terms,
    )


def moving_average(col_name: str, window_size: int) -> Indicator:
    """Build an indicator for a column's mean over the last ``window_size`` bars, including the current one.

    The column must not contain nulls.
    """
    if window_size % _BLOCK_SIZE:
        return Indicator(
            window_size - 1,
            lambda window: F.avg(col_name).over(_trailing_window(window, window_size)),
        )
    # Spark re-aggregates a sliding frame for every row. Large windows instead share one rolling block sum
    # and add up its lagged values, which is much cheaper and, unlike prefix sums, loses no precision.
    block_sum_col = f"_block_of_{col_name}"
    terms = {
        block_sum_col: lambda window: F.sum(col_name).over(
            _trailing_window(window, _BLOCK_SIZE)
        ),
        "_bars_so_far": lambda window: F.row_number().over(window),
    }

    def average_over(window: WindowSpec) -> Column:
        lagged_sums = (
            F.lag(block_sum_col, offset, 0.0).over(window)
            for offset in range(_BLOCK_SIZE, window_size, _BLOCK_SIZE)
        )
        return sum(lagged_sums, F.col(block_sum_col)) / F.least(
            "_bars_so_far", F.lit(window_size)
        )

    return Indicator(window_size - 1, average_over, terms)


def _trailing_window(window: WindowSpec, window_size: int) -> WindowSpec:
    return window.rowsBetween(1 - window_size, 0)
