"""Exact, skew-tolerant window computations over groups of any size.

A Spark window processes each group in a single task. That does not scale to a frequently polled
symbol with a third of all rows, or to a global ranking. :class:`OrderedGroups` checks group sizes
first and uses a plain window if all are small. Otherwise it splits the large groups into segments
(see :mod:`candlework.operators.segments`) for separate tasks, and handles segment boundaries in two ways:

* trailing frames read overlap rows replicated from the end of the previous segment;
* running values are seeded from one-row summaries of the other segments.

In both cases the rows are shuffled once, and the result matches that of a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlework.operators.segments import (
    LENDS,
    SEGMENT,
    find_segment_boundaries,
    join_segment_lookup,
)
from candlework.scratch import materialize

_REPLICA_COLUMN = "_copy"


@dataclass(frozen=True)
class WindowCalculation:
    """A window function that may depend on any number of rows in its group and can be evaluated per segment."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own segment."""
    summary: Callable[[Column], Column]
    """Aggregates a whole segment to one value, given the rows' sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the other segments' contribution, given the summaries and a window over the segments."""
    combine: Callable[[Column, Column], Column]
    """Merges ``within`` and ``across`` into the final result. The latter is null if no segment contributes."""


def row_number() -> WindowCalculation:
    """Compute the 1-based row number within each group."""
    return WindowCalculation(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=lambda _: F.count("*"),
        across=lambda counts, segment_window: F.sum(counts).over(
            _preceding_frame(segment_window)
        ),
        combine=_null_safe_add,
    )


def running_total(col_name: str) -> WindowCalculation:
    """Compute the cumulative sum of a column, including the current row."""
    return WindowCalculation(
        within=lambda window: F.sum(col_name).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(col_name),
        across=lambda totals, segment_window: F.sum(totals).over(
            _preceding_frame(segment_window)
        ),
        combine=_null_safe_add,
    )


def group_total(col_name: str) -> WindowCalculation:
    """Compute the sum of a column over the whole group."""
    return WindowCalculation(
        within=lambda window: F.sum(col_name).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(col_name),
        across=lambda totals, segment_window: F.sum(totals).over(
            _unbounded_frame(segment_window)
        ),
        combine=lambda own, overall: F.coalesce(overall, own),
    )


def last_non_null(col_name: str) -> WindowCalculation:
    """Forward-fill a column with the last non-null value at or before the current row."""
    return WindowCalculation(
        within=lambda window: F.last(col_name, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(
            col_name, F.when(F.isnotnull(col_name), sort_key)
        ),
        across=lambda last_values, segment_window: F.last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(segment_window)),
        combine=F.coalesce,
    )


def next_non_null(col_name: str) -> WindowCalculation:
    """Find a column's first non-null value after the current row."""
    return WindowCalculation(
        within=lambda window: _lead_ignore_nulls(F.col(col_name)).over(window),
        summary=lambda sort_key: F.min_by(
            col_name, F.when(F.isnotnull(col_name), sort_key)
        ),
        across=lambda first_values, segment_window: _lead_ignore_nulls(
            first_values
        ).over(segment_window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped and ordered for windowing. Create with :meth:`of` and get the result with :meth:`frame`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    is_cut: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        reach: int = 0,
        most_rows: int | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``, including null keys, and sort each group by ``order`` ascending, nulls first.

        ``reach`` is the maximum lookback of :meth:`with_trailing`, in rows. Group sizes are computed eagerly,
        so either checkpoint ``df`` first if it is expensive to compute, or pass ``most_rows``, a known upper
        bound on group size.
        """
        order = [
            F.col(sort_col) if isinstance(sort_col, str) else sort_col
            for sort_col in order
        ]
        boundaries = find_segment_boundaries(
            df, keys, _sort_key_struct(order), reach, most_rows
        )
        if boundaries and boundaries.has_long_ties:
            # Add a unique tiebreaker so that boundaries can fall between tied rows, and materialize it
            # so that the IDs are stable across readers and task retries.
            df, order = materialize(
                df.withColumn(_REPLICA_COLUMN, F.monotonically_increasing_id())
            ), [*order, F.col(_REPLICA_COLUMN)]
            boundaries = find_segment_boundaries(
                df, keys, _sort_key_struct(order), reach
            )
        return (
            cls(boundaries.assign(df), keys, order, is_cut=True)
            if boundaries
            else cls(df, keys, order)
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, dropping internal helper columns."""
        return (
            self.rows.drop(SEGMENT, LENDS, _REPLICA_COLUMN)
            if self.is_cut
            else self.rows
        )

    def with_trailing(
        self, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> "OrderedGroups":
        """Apply ``transform(df, window)``, whose window frames may look back at most ``reach`` rows in total.

        ``transform`` must preserve all columns. It may end with a filter, in which case only
        :meth:`with_running` can be applied afterwards.
        """
        if not self.is_cut:
            return replace(self, rows=transform(self.rows, self._window))
        segment_offset = F.explode(
            F.when(F.col(LENDS), F.lit([0, 1])).otherwise(F.lit([0]))
        )
        padded_df = self.rows.withColumn("_borrowed", segment_offset).withColumn(
            SEGMENT, F.col(SEGMENT) + F.col("_borrowed")
        )
        result_df = transform(padded_df.repartition(*self._partition), self._window)
        return replace(self, rows=result_df.filter("_borrowed = 0").drop("_borrowed"))

    def with_running(self, **columns: WindowCalculation) -> "OrderedGroups":
        """Add or replace columns with running values, such as ``rank=row_number()``."""
        if not self.is_cut:
            expressions = {
                name: calculation.within(self._window)
                for name, calculation in columns.items()
            }
            return replace(self, rows=self.rows.withColumns(expressions))
        carry_cols = {name: f"_carried_{name}" for name in columns}
        segment_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        summaries = (
            self.rows.filter(F.isnotnull(SEGMENT))
            .groupBy(*self._partition)
            .agg(
                *(
                    calculation.summary(_sort_key_struct(self.order)).alias(
                        carry_cols[name]
                    )
                    for name, calculation in columns.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: columns[name].across(
                        F.col(carry_cols[name]), segment_window
                    )
                    for name in columns
                }
            )
        )
        joined_df = join_segment_lookup(
            self.rows.repartition(*self._partition), summaries, self._partition
        )
        expressions = {
            name: calculation.combine(
                calculation.within(self._window), F.col(carry_cols[name])
            )
            for name, calculation in columns.items()
        }
        return replace(
            self, rows=joined_df.withColumns(expressions).drop(*carry_cols.values())
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, SEGMENT] if self.is_cut else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order)


def _sort_key_struct(order: Sequence[Column]) -> Column:
    return F.struct(
        *(sort_col.alias(f"by{index}") for index, sort_col in enumerate(order))
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _lead_ignore_nulls(value: Column) -> Column:
    return F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True))


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)
