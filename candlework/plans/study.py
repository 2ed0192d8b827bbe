"""End-to-end study pipeline in one output folder: universe, ingest, exploration, cleaning, features and report."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.operators.bars import DEFAULT_END, DEFAULT_LENGTH, cast_bars
from candlework.operators.cleaning import DEFAULT_FILL_THRESHOLDS, FillLimits
from candlework.operators.features import DEFAULT_TOP_N
from candlework.operators.listing import (
    DEFAULT_SCREEN,
    DEFAULT_UNIVERSE_SIZE,
    Screen,
    select_universe,
)
from candlework.operators.relational import count_rows
from candlework.plans.clean import run_cleaning_on_typed
from candlework.plans.explore import run_exploration_on_typed
from candlework.plans.features import run_features
from candlework.plans.ingest import run_ingest
from candlework.plans.report import run_report
from candlework.plans.stages import StageTracker, Stage
from candlework.schema import BAR_KEY
from candlework.scratch import materialized
from candlework.sources.csv import (
    create_empty_raw_bars,
    resolve_raw_bars,
    read_bars_csv,
    read_typed_csv,
    write_bars_csv,
)
from candlework.sources.tables import read_parquet, write_parquet

STAGE_NAMES = ("universe", "raw", "exploration", "cleaned", "features", "report")


@dataclass(frozen=True)
class Study:
    """A study's output folder and settings. Stages exchange data only through the outputs in that folder."""

    spark: SparkSession
    folder: str
    universe_size: int = DEFAULT_UNIVERSE_SIZE
    screen: Screen = DEFAULT_SCREEN
    end: date = DEFAULT_END
    length: int = DEFAULT_LENGTH
    limits: FillLimits = DEFAULT_FILL_THRESHOLDS
    leaders: int = DEFAULT_TOP_N
    focus: str | None = None

    def run(
        self,
        listing_df: DataFrame,
        klines_df: DataFrame,
        resume: bool = False,
        stop_after: str | None = None,
    ) -> list[str]:
        """Run the study from landed listing and K-line responses, and return the names of the stages that ran.

        Existing outputs are overwritten unless ``resume`` is set and they are complete and up to date.
        """
        exit_stack = ExitStack()
        get_typed_bars = _materialize_lazily(exit_stack, self._ingested_bars)
        stages = [
            Stage(
                "universe",
                partial(self._choose_universe, listing_df),
                (self.universe_size, self.screen),
            ),
            Stage("raw", partial(self._ingest, klines_df), (self.end, self.length)),
            Stage("exploration", partial(self._explore, get_typed_bars)),
            Stage("cleaned", partial(self._clean, get_typed_bars), self.limits),
            Stage("features", self._build_features, self.leaders),
            Stage("report", self._report, self.focus),
        ]
        with exit_stack:
            return self._progress.run(stages, resume, stop_after)

    def build_tables(
        self,
        source: DataFrame | str,
        resume: bool = False,
        stop_after: str | None = None,
    ) -> list[str]:
        """Build only the raw, cleaned and feature tables, from raw bars given as a DataFrame or a CSV path."""
        exit_stack = ExitStack()
        get_typed_bars = _materialize_lazily(
            exit_stack, lambda: cast_bars(self.raw_bars())
        )
        stages = [
            Stage("raw", partial(self._store_raw, source)),
            Stage("cleaned", partial(self._clean, get_typed_bars), self.limits),
            Stage("features", self._build_features, self.leaders),
        ]
        with exit_stack:
            return self._progress.run(stages, resume, stop_after)

    def path(self, output_name: str) -> str:
        """Where an output lies, such as ``cleaned`` or ``report/ranking``."""
        return f"{self.folder}/{output_name}"

    def table(self, output_name: str) -> DataFrame:
        """Read a stored Parquet output."""
        return read_parquet(self.spark, self.path(output_name))

    def raw_bars(self) -> DataFrame:
        """Read the raw bars. If the last ingest found none, return an empty DataFrame rather than a stale CSV."""
        return (
            read_bars_csv(self.spark, self.path("raw"))
            if self._has_bars()
            else create_empty_raw_bars(self.spark)
        )

    def row_counts(self) -> DataFrame:
        """Return the row count (``n_rows``) of the stored raw, cleaned and feature tables."""
        return count_rows(
            raw=self.raw_bars(),
            cleaned=self.table("cleaned"),
            features=self.table("features"),
        )

    @property
    def _progress(self) -> StageTracker:
        return StageTracker(self.spark, self.folder)

    def _choose_universe(self, listing_df: DataFrame) -> list[str]:
        write_parquet(
            select_universe(listing_df, self.universe_size, self.screen),
            self.path("universe"),
        )
        return ["universe"]

    def _ingest(self, klines_df: DataFrame) -> list[str]:
        symbols_df = self.table("universe")
        result = run_ingest(
            klines_df,
            symbols_df,
            self.path("raw"),
            self.path("ingest_status"),
            self.end,
            self.length,
        )
        return ["ingest_status", "raw"] if result.n_done else ["ingest_status"]

    def _store_raw(self, source: DataFrame | str) -> list[str]:
        write_bars_csv(
            resolve_raw_bars(self.spark, source), self.path("raw"), with_row_id=True
        )
        return ["raw"]

    def _has_bars(self) -> bool:
        return "raw" in self._progress.outputs_of("raw")

    def _ingested_bars(self) -> DataFrame:
        """Read the ingested bars in a single scan, since ingest writes typed values with a known header.

        The bars are unique per symbol and date, so ``row_id`` is a hash of that key and needs no line numbering.
        """
        if not self._has_bars():
            return cast_bars(create_empty_raw_bars(self.spark))
        return read_typed_csv(self.spark, self.path("raw")).withColumn(
            "row_id", F.xxhash64(*BAR_KEY)
        )

    def _explore(self, get_typed_bars: Callable[[], DataFrame]) -> list[str]:
        views = run_exploration_on_typed(get_typed_bars(), self.path("exploration"))
        return [f"exploration/{name}" for name in views]

    def _clean(self, get_typed_bars: Callable[[], DataFrame]) -> list[str]:
        run_cleaning_on_typed(
            get_typed_bars(),
            self.path("cleaned"),
            self.path("missing_report"),
            self.limits,
        )
        return ["cleaned", "missing_report"]

    def _build_features(self) -> list[str]:
        run_features(
            self.spark,
            self.path("cleaned"),
            self.path("features"),
            self.leaders,
            keep_row_id=False,
        )
        return ["features"]

    def _report(self) -> list[str]:
        views = run_report(
            self.spark, self.path("features"), self.path("report"), self.focus
        )
        return [f"report/{name}" for name in views]


def _materialize_lazily(
    exit_stack: ExitStack, load_df: Callable[[], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a loader that materializes the DataFrame on first call and reuses it for later stages."""
    return cache(lambda: exit_stack.enter_context(materialized(load_df())))
