"""Per-symbol time series stored as date-ordered arrays, with vectorised NumPy processing over batches of rows.

Each array holds one symbol's daily values, so its length is bounded by the number of calendar days.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.operators.market import compute_daily_returns
from candlework.operators.relational import repartition_by_symbol
from candlework.session import get_target_parallelism

PANEL_ROWS = 512
_CHUNK_VALUES = 16_384


def collect_series(rows: DataFrame, **values: Column | str) -> DataFrame:
    """Aggregate to one row per symbol, with date-ordered arrays of epoch ``days`` and of each named value."""
    columns = [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in values.items()
    ]
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("days"), *columns))
    )
    series = rows.groupBy("ts_code").agg(points.alias("points"))
    return series.select("ts_code", *(f"points.{name}" for name in ("days", *values)))


def collect_return_series(
    daily: DataFrame, min_returns: int, moving_only: bool = True
) -> DataFrame:
    """Collect ``days`` and ``returns`` for symbols with enough returns. ``moving_only`` drops all-zero series."""
    series = collect_series(
        compute_daily_returns(repartition_by_symbol(daily)), returns="daily_return"
    )
    has_nonzero_return = (F.array_min("returns") != 0) | (F.array_max("returns") != 0)
    return series.where(
        (F.size("returns") >= min_returns)
        & (has_nonzero_return | F.lit(not moving_only))
    )


class Panel:
    """A batch of a few hundred series rows, exposed as matrices for vectorised computation."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch

    def __len__(self) -> int:
        return self.batch.num_rows

    def lengths(self, name: str) -> np.ndarray:
        """Return the length of each row's array."""
        return self.batch[name].value_lengths().to_numpy()

    def flat(self, name: str) -> np.ndarray:
        """Flatten an array column into a single array."""
        return self.batch[name].flatten().to_numpy(zero_copy_only=False)

    def by_step(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return an array column as a zero-padded step-by-row matrix, with a mask of the non-padding entries."""
        lengths = self.lengths(name)
        mask = np.arange(lengths.max())[:, None] < lengths
        matrix = np.zeros(mask.shape)
        matrix.T[mask.T] = self.flat(name)
        return matrix, mask

    def by_day(
        self, name: str, calendar: np.ndarray, days: str = "days", fill: float = 0.0
    ) -> np.ndarray:
        """Return an array column as a row-by-day matrix. ``calendar`` must be sorted and contain every row's days."""
        matrix = np.full((len(self), len(calendar)), fill)
        row_indices = np.repeat(np.arange(len(self)), self.lengths(name))
        matrix[row_indices, np.searchsorted(calendar, self.flat(days))] = self.flat(
            name
        )
        return matrix

    def per_bar(self, mask: np.ndarray, **matrices: np.ndarray) -> dict[str, pa.Array]:
        """Flatten step-by-row matrices into per-bar columns, preceded by the key columns. NaN becomes null."""
        row_indices = np.repeat(np.arange(len(self)), self.lengths("days"))
        return {
            "ts_code": self.batch["ts_code"].take(row_indices),
            "trade_date": self.batch["days"].flatten().cast(pa.date32()),
            **{
                name: pa.array(matrix.T[mask.T], from_pandas=True)
                for name, matrix in matrices.items()
            },
        }


def map_panels(
    series: DataFrame, func: Callable[[Panel], Mapping[str, object]], schema: str
) -> DataFrame:
    """Apply ``func`` to each panel and return the resulting columns as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(dict(func(panel))) for panel in _iter_panels(batches))

    return series.mapInArrow(map_partition, schema)


def sum_panels(
    series: DataFrame, func: Callable[[Panel], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to each panel and sum the resulting arrays, which must have the given ``shape``.

    Each task computes a partial sum, and the partial sums are merged chunk by chunk after a shuffle.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for panel in _iter_panels(batches):
            total += func(panel)
        starts = range(0, total.size, _CHUNK_VALUES)
        chunks = [
            total.ravel()[start : start + _CHUNK_VALUES].tobytes() for start in starts
        ]
        yield pa.record_batch({"start": list(starts), "chunk": chunks})

    def sum_chunks(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(chunk.as_buffer()) for chunk in partials["chunk"])
        return pa.table({"start": partials["start"][:1], "chunk": [total.tobytes()]})

    schema = "start BIGINT, chunk BINARY"
    partial_sums = series.coalesce(
        get_target_parallelism(series.sparkSession)
    ).mapInArrow(sum_partition, schema)
    total = np.zeros(shape)
    for start, chunk in (
        partial_sums.groupBy("start").applyInArrow(sum_chunks, schema).collect()
    ):
        total.ravel()[start : start + _CHUNK_VALUES] = np.frombuffer(chunk)
    return total


def _iter_panels(batches: Iterator[pa.RecordBatch]) -> Iterator[Panel]:
    """Split batches into panels, sorted by descending series length to minimise padding."""
    for batch in batches:
        longest_first = np.argsort(-Panel(batch).lengths("days"), kind="stable")
        for start in range(0, batch.num_rows, PANEL_ROWS):
            yield Panel(batch.take(longest_first[start : start + PANEL_ROWS]))
