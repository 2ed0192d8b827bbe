"""Run the study, one of its stages, a streaming job or a ready-made query from the command line."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from candlework.operators.bars import DEFAULT_END, DEFAULT_LENGTH
from candlework.operators.cleaning import DEFAULT_FILL_THRESHOLDS, FillLimits
from candlework.operators.features import DEFAULT_TOP_N
from candlework.operators.listing import (
    DEFAULT_SCREEN,
    DEFAULT_UNIVERSE_SIZE,
    Screen,
    get_listed_symbols,
)
from candlework.plans.clean import run_cleaning
from candlework.plans.explore import run_exploration
from candlework.plans.export import export_bars
from candlework.plans.features import run_features
from candlework.plans.ingest import run_ingest
from candlework.plans.refresh import FeatureStore
from candlework.plans.report import run_report
from candlework.plans.study import STAGE_NAMES, Study
from candlework.plans.upsert import BarStore
from candlework.queries.catalog import QUERIES
from candlework.schema import CSV_HEADER_NAMES, QUOTE_FIELDS
from candlework.session import build_session
from candlework.sources.csv import stream_csv_files
from candlework.sources.tables import (
    OccupiedPathError,
    UnreadableTableError,
    read_landed,
    read_parquet,
    stream_landed,
    write_parquet,
)
from candlework.streaming.features import LatestFeatures, VolatilityLeaders
from candlework.streaming.ingest import CsvLoader, ResponseLoader
from candlework.streaming.monitors import DailyTotals, MissingValueMonitor

# Each streaming job, and the landed table that it follows.
STREAM_LOADERS = {
    "responses": (ResponseLoader, "kline_payloads"),
    "files": (CsvLoader, "bar_files"),
    "missing": (MissingValueMonitor, "raw_bars"),
    "totals": (DailyTotals, "raw_bars"),
    "latest": (LatestFeatures, "bar_history"),
    "leaders": (VolatilityLeaders, "bar_updates"),
}

ARGUMENTS = {
    "data": {"help": "folder of landed Parquet tables"},
    "source": {"help": "path of the input"},
    "output": {"help": "path to write to"},
    "job": {"choices": STREAM_LOADERS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--size": {
        "type": int,
        "default": DEFAULT_UNIVERSE_SIZE,
        "help": "symbols in the universe",
    },
    "--sort-by": {
        "choices": QUOTE_FIELDS,
        "default": DEFAULT_SCREEN.by,
        "help": "quote field that ranks them",
    },
    "--ascending": {"action": "store_true", "help": "take the lowest values first"},
    "--board": {
        "default": DEFAULT_SCREEN.board,
        "help": "board to choose from; empty for all",
    },
    "--symbols": {"nargs": "+", "help": "codes to ingest instead of all listed ones"},
    "--end": {
        "type": date.fromisoformat,
        "default": DEFAULT_END,
        "help": "last date to ingest",
    },
    "--length": {
        "type": int,
        "default": DEFAULT_LENGTH,
        "help": "most bars per symbol",
    },
    "--price-limit": {
        "type": float,
        "default": DEFAULT_FILL_THRESHOLDS.price_percent,
        "help": "most missing %% to fill",
    },
    "--volume-limit": {
        "type": float,
        "default": DEFAULT_FILL_THRESHOLDS.volume_percent,
        "help": "most missing %% to fill",
    },
    "--leaders": {
        "type": int,
        "default": DEFAULT_TOP_N,
        "help": "most volatile symbols to keep",
    },
    "--focus": {"help": "symbol whose trend to report instead of the most volatile"},
    "--resume": {"action": "store_true", "help": "skip the stages that have finished"},
    "--stop-after": {"choices": STAGE_NAMES, "help": "last stage to run"},
    "--every": {
        "help": "keep running at an interval such as '1 minute' instead of only catching up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch, in place of the default bound",
    },
    "--output": {
        "help": "store the result as Parquet instead of showing its first rows"
    },
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the whole study, from landed responses to the report."""
    screen = Screen(args.sort_by, not args.ascending, args.board or None)
    limits = FillLimits(args.price_limit, args.volume_limit)
    study = Study(
        spark,
        args.output,
        args.size,
        screen,
        args.end,
        args.length,
        limits,
        args.leaders,
        args.focus,
    )
    listing, klines = (
        read_landed(spark, args.data, name)
        for name in ("listing_payloads", "kline_payloads")
    )
    study.run(listing, klines, args.resume, args.stop_after)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn landed responses into OUTPUT/raw, a bars CSV, and OUTPUT/ingest_status."""
    symbols = args.symbols or get_listed_symbols(
        read_landed(spark, args.data, "listing_payloads")
    )
    klines = read_landed(spark, args.data, "kline_payloads")
    run_ingest(
        klines,
        symbols,
        f"{args.output}/raw",
        f"{args.output}/ingest_status",
        args.end,
        args.length,
    )


def explore(spark: SparkSession, args: Namespace) -> None:
    """Store the exploration views of a bars CSV."""
    run_exploration(spark, args.source, args.output)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Turn a bars CSV into OUTPUT/cleaned and OUTPUT/missing_report."""
    limits = FillLimits(args.price_limit, args.volume_limit)
    run_cleaning(
        spark,
        args.source,
        f"{args.output}/cleaned",
        f"{args.output}/missing_report",
        limits,
    )


def features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table of the most volatile symbols from typed bars."""
    run_features(spark, args.source, args.output, args.leaders)


def report(spark: SparkSession, args: Namespace) -> None:
    """Store the ranking, trend and return histogram of a feature table."""
    run_report(spark, args.source, args.output, args.focus)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table of typed bars, such as the cleaned one, as a bars CSV."""
    export_bars(
        read_parquet(spark, args.source, required=list(CSV_HEADER_NAMES)), args.output
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Merge the waiting updates into the bar and feature stores, which start from the history."""
    history, updates = (
        read_landed(spark, args.data, name) for name in ("bar_history", "bar_updates")
    )
    bar_store = BarStore(spark, args.output)
    feature_store = FeatureStore(spark, f"{args.output}/features")
    if not bar_store.bars.exists():
        bar_store.load(history)
    if not feature_store.table.exists():
        feature_store.rebuild(history)
    bar_store.merge(updates)
    feature_store.refresh(updates)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over its landed table, resuming where it stopped."""
    job_type, table = STREAM_LOADERS[args.job]
    job = job_type(spark, args.output)
    if isinstance(job, VolatilityLeaders):
        job.seed(read_landed(spark, args.data, "bar_history"))
    job.start(
        stream_landed(spark, args.data, table, args.files_per_batch), args.every
    ).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load each bars CSV file that is dropped into a folder, exactly once."""
    files = stream_csv_files(spark, args.source, args.files_per_batch)
    CsvLoader(spark, args.output).start(files, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over the landed tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="candlework", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or the Spark defaults name one",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable[[SparkSession, Namespace], None], *names: str) -> None:
        texts = {"help": action.__doc__, "description": action.__doc__}
        command = commands.add_parser(
            action.__name__, formatter_class=ArgumentDefaultsHelpFormatter, **texts
        )
        command.set_defaults(action=action)
        for name in names:
            command.add_argument(name, **ARGUMENTS[name])

    screen = ("--size", "--sort-by", "--ascending", "--board")
    span = ("--end", "--length")
    limits = ("--price-limit", "--volume-limit")
    add(
        run,
        "data",
        "output",
        *screen,
        *span,
        *limits,
        "--leaders",
        "--focus",
        "--resume",
        "--stop-after",
    )
    add(ingest, "data", "output", "--symbols", *span)
    add(explore, "source", "output")
    add(clean, "source", "output", *limits)
    add(features, "source", "output", "--leaders")
    add(report, "source", "output", "--focus")
    add(export, "source", "output")
    add(update, "data", "output")
    add(stream, "job", "data", "output", "--every", "--files-per-batch")
    add(watch, "source", "output", "--every", "--files-per-batch")
    add(query, "name", "data", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("candlework").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (UnreadableTableError, OccupiedPathError) as error:
        raise SystemExit(str(error)) from error
