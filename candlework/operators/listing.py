"""Parse raw listing pages into quotes, run screens and select the symbol universe."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.ordering import highest_first, lowest_first
from candlework.functions.text import pad_code
from candlework.functions.values import to_number, utc_day
from candlework.operators.ranking import top_n, with_rank
from candlework.operators.relational import get_latest_per_key, with_expensive_column
from candlework.operators.responses import (
    LISTING_FEED,
    classify_responses,
    explode_response_items,
)
from candlework.schema import LISTING_CODE_FIELD, QUOTE_FIELDS
from candlework.scratch import checkpoint

DEFAULT_UNIVERSE_SIZE = 200
DEFAULT_PAGE_SIZE = 100

_ENTRY_SCHEMA = ", ".join(
    f"{field} STRING" for field in (LISTING_CODE_FIELD, *QUOTE_FIELDS.values())
)
_ENTRY_VERSION_COLUMNS = ("response_id", "entry_no")


@dataclass(frozen=True)
class Screen:
    """Criteria for ranking symbols: a quote field, a sort direction and a board (``None`` for all boards).

    Nulls sort last in both directions, and ties are broken by code.
    """

    by: str = "pe_ratio"
    descending: bool = True
    board: str | None = "star"

    def __post_init__(self) -> None:
        if self.by not in QUOTE_FIELDS:
            raise ValueError(
                f"Cannot sort by {self.by!r}; choose one of {', '.join(QUOTE_FIELDS)}."
            )

    @property
    def order(self) -> list[Column | str]:
        """The sort order of the ranking."""
        return [
            *(highest_first if self.descending else lowest_first)(self.by),
            "ts_code",
        ]

    def candidates(self, df: DataFrame) -> DataFrame:
        """Filter pages or entries to the screen's board, if it has one."""
        return df if self.board is None else df.filter(F.col("board") == self.board)


DEFAULT_SCREEN = Screen()


def parse_listing_entries(payloads: DataFrame) -> DataFrame:
    """Parse each entry that has a code into a typed quote, keeping ``response_id`` and ``entry_no`` for lineage."""
    items = explode_response_items(
        classify_responses(payloads, LISTING_FEED), LISTING_FEED
    )
    entries = with_expensive_column(items, "entry", F.from_json("item", _ENTRY_SCHEMA))
    code = F.col("entry")[LISTING_CODE_FIELD]
    return entries.filter(code != "").select(
        "response_id",
        F.col("item_no").alias("entry_no"),
        "board",
        "page",
        "fetched_at",
        pad_code(code).alias("ts_code"),
        *(
            to_number(F.col("entry")[field]).alias(name)
            for name, field in QUOTE_FIELDS.items()
        ),
    )


def get_listed_symbols(payloads: DataFrame) -> DataFrame:
    """Return every distinct ``ts_code`` ever listed on any board."""
    return parse_listing_entries(payloads).select("ts_code").distinct()


def get_latest_quotes(
    payloads: DataFrame, fields: Sequence[str] = tuple(QUOTE_FIELDS)
) -> DataFrame:
    """Return each code's board and quote ``fields`` from its last entry in its latest response."""
    entries = parse_listing_entries(payloads).select(
        "ts_code", "board", *fields, *_ENTRY_VERSION_COLUMNS
    )
    return get_latest_per_key(entries, ["ts_code"], _ENTRY_VERSION_COLUMNS).drop(
        *_ENTRY_VERSION_COLUMNS
    )


def get_quotes_by_crawl_date(
    payloads: DataFrame, fields: Sequence[str] = tuple(QUOTE_FIELDS)
) -> DataFrame:
    """Return each code's latest quote ``fields`` per ``crawl_date``, the UTC date of the fetch."""
    keys = ["crawl_date", "ts_code"]
    entries = parse_listing_entries(payloads).withColumn(
        "crawl_date", utc_day(F.col("fetched_at"))
    )
    return get_latest_per_key(
        entries.select(*keys, *fields, *_ENTRY_VERSION_COLUMNS),
        keys,
        _ENTRY_VERSION_COLUMNS,
    ).drop(*_ENTRY_VERSION_COLUMNS)


def select_universe(
    payloads: DataFrame,
    size: int = DEFAULT_UNIVERSE_SIZE,
    screen: Screen = DEFAULT_SCREEN,
) -> DataFrame:
    """Return the top ``size`` symbols of a screen, with their sort value and ``rank``."""
    return top_n(
        screen.candidates(get_latest_quotes(payloads, [screen.by])).drop("board"),
        screen.order,
        size,
    )


def get_ranking_page(
    payloads: DataFrame,
    page_no: int,
    page_size: int = DEFAULT_PAGE_SIZE,
    screen: Screen = DEFAULT_SCREEN,
) -> DataFrame:
    """Return one page of a screen's ranking. Page numbers are 1-based, and the last page may be partial."""
    if page_no < 1 or page_size < 1:
        raise ValueError("Page numbers and page sizes start at 1.")
    return select_universe(payloads, page_no * page_size, screen).filter(
        F.col("rank") > (page_no - 1) * page_size
    )


def paginate_rankings(
    payloads: DataFrame,
    page_size: int = DEFAULT_PAGE_SIZE,
    by: str = "pe_ratio",
    descending: bool = True,
) -> DataFrame:
    """Rank all symbols within each board and add their ``page_no``."""
    order = Screen(by, descending).order
    ranked = with_rank(
        get_latest_quotes(payloads, [by]).filter(F.isnotnull("board")), order, ["board"]
    )
    return ranked.withColumn("page_no", F.ceil(F.col("rank") / page_size))


def run_all_screens(payloads: DataFrame, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return the top ``size`` symbols for every combination of board, quote field and sort direction."""
    sort_values = (
        get_latest_quotes(payloads)
        .filter(F.isnotnull("board"))
        .unpivot(["board", "ts_code"], list(QUOTE_FIELDS), "sort_field", "sort_value")
        .withColumn("direction", F.explode(F.lit(["asc", "desc"])))
        .withColumn(
            "signed",
            F.when(F.col("direction") == "asc", 1).otherwise(-1) * F.col("sort_value"),
        )
    )
    screen_keys = ["board", "sort_field", "direction"]
    top_symbols = top_n(
        sort_values, [*lowest_first("signed"), "ts_code"], size, screen_keys
    )
    return top_symbols.select(*screen_keys, "rank", "ts_code", "sort_value")


def compute_universe_changes(
    payloads: DataFrame,
    size: int = DEFAULT_UNIVERSE_SIZE,
    screen: Screen = DEFAULT_SCREEN,
) -> DataFrame:
    """Report which symbols entered, stayed in or left the universe on each crawl date."""
    join_keys = ["crawl_date", "ts_code"]
    quotes = get_quotes_by_crawl_date(screen.candidates(payloads), [screen.by])
    members = checkpoint(
        top_n(quotes, screen.order, size, ["crawl_date"]).select(*join_keys, "rank")
    )
    # The unpartitioned window is safe because its input has one row per crawl date.
    next_crawl_dates = members.filter(F.col("rank") == 1).select(
        "crawl_date",
        F.lead("crawl_date").over(Window.orderBy("crawl_date")).alias("next_crawl"),
    )
    previous_members = members.join(next_crawl_dates.dropna(), "crawl_date").select(
        F.col("next_crawl").alias("crawl_date"),
        "ts_code",
        F.col("rank").alias("previous_rank"),
    )
    movement = (
        F.when(F.isnull("previous_rank"), "entered")
        .when(F.isnull("rank"), "left")
        .otherwise("stayed")
    )
    return members.join(previous_members, join_keys, "full").withColumn(
        "movement", movement
    )
