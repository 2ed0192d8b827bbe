"""The trading calendar: the distinct dates on which any symbol has a bar.

The calendar's size is independent of the number of symbols or rows. Even every day of the years 1 to
9999 would fit in 15 MB, so it is the only dataset that is broadcast in full to every task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.scratch import checkpoint

DEFAULT_TICKS = 30


@dataclass(frozen=True)
class Calendar:
    """Trading days, indexed from 0. Create an instance with :meth:`of`."""

    summary: DataFrame
    """A single-row DataFrame containing all trading days as a sorted array."""

    @classmethod
    def of(cls, bars: DataFrame) -> "Calendar":
        """Build a calendar from the distinct non-null dates in typed bars."""
        dates = bars.select("trade_date").distinct()
        return cls(
            checkpoint(
                dates.agg(F.sort_array(F.collect_list("trade_date")).alias("days"))
            )
        )

    @property
    def days(self) -> Column:
        """The array of trading days as a scalar subquery, usable in any DataFrame without a join."""
        return self.summary.scalar()

    def table(self) -> DataFrame:
        """Return one row per trading day, with ``date_index`` and ``trade_date``."""
        return self.summary.select(
            F.posexplode("days").alias("date_index", "trade_date")
        )

    def axis(self, num_ticks: int = DEFAULT_TICKS) -> DataFrame:
        """Return the days as a chart axis, with month labels and about ``num_ticks`` evenly spaced ticks."""
        step = F.greatest(F.floor(F.size(self.days) / num_ticks), F.lit(1))
        return self.table().select(
            "trade_date",
            F.col("date_index").cast("long").alias("date_index"),
            F.date_format("trade_date", "yyyy-MM").alias("month_label"),
            (F.col("date_index") % step == 0).alias("is_tick"),
        )

    def with_date_index(self, bars: DataFrame) -> DataFrame:
        """Add each bar's ``date_index``. Bars whose date is not in the calendar are dropped."""
        return bars.join(F.broadcast(self.table()), "trade_date")

    def with_days_after(
        self, df: DataFrame, date_column: str, output_column: str
    ) -> DataFrame:
        """Add the number of trading days after ``date_column``, which need not be a trading day.

        Null dates get the total number of trading days.
        """
        n_days = F.size(self.days)
        day_before_next = F.date_sub(F.get(self.days, F.col("date_index") + 1), 1)
        lookup_df = self.table().select(
            F.explode(F.sequence("trade_date", day_before_next)).alias(date_column),
            (n_days - 1 - F.col("date_index")).alias(output_column),
        )
        fallback_count = F.when(
            F.col(date_column) >= F.get(self.days, n_days - 1), 0
        ).otherwise(n_days)
        joined_df = df.join(F.broadcast(lookup_df), date_column, "left")
        return joined_df.select(
            *df.columns,
            F.coalesce(output_column, fallback_count).cast("long").alias(output_column)
        )
