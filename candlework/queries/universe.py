"""Queries over the landed listing pages."""

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import listing
from candlework.queries.sql_terms import LISTING_ENTRIES_CTE, expand_template
from candlework.schema import QUOTE_FIELDS
from candlework.sources.tables import read_landed, read_landed_deduplicated


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of all valid listing pages into typed quotes."""
    pages = read_landed_deduplicated(spark, data_dir, "listing_payloads", "response_id")
    return listing.parse_listing_entries(pages).drop("fetched_at")


LISTING_EXTRACT_SQL = (
    f"WITH {LISTING_ENTRIES_CTE} SELECT * EXCLUDE (fetched_at) FROM entries"
)


def universe_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stock universe: the top 200 STAR board symbols by P/E ratio."""
    return listing.select_universe(read_landed(spark, data_dir, "listing_payloads"))


UNIVERSE_SELECT_SQL = f"WITH {LISTING_ENTRIES_CTE} SELECT * FROM universe"


def universe_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 symbols by turnover (traded value) across all boards."""
    turnover_screen = listing.Screen(by="turnover", board=None)
    return listing.select_universe(
        read_landed(spark, data_dir, "listing_payloads"), 100, turnover_screen
    )


UNIVERSE_TOP_N_SQL = f"""
WITH {LISTING_ENTRIES_CTE}
SELECT ts_code, turnover, row_number() OVER (ORDER BY turnover DESC NULLS LAST, ts_code) AS rank
FROM quotes QUALIFY rank <= 100
"""


def universe_page(spark: SparkSession, data_dir: str, page_no: int = 2) -> DataFrame:
    """Return one 100-row page of the STAR board's P/E ranking (page 2 by default)."""
    return listing.get_ranking_page(
        read_landed(spark, data_dir, "listing_payloads"), page_no
    )


UNIVERSE_PAGE_SQL = (
    f"WITH {LISTING_ENTRIES_CTE} SELECT * FROM universe WHERE rank > 100"
)


def universe_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each board's full P/E ranking into deterministic 100-row pages."""
    return listing.paginate_rankings(read_landed(spark, data_dir, "listing_payloads"))


UNIVERSE_PAGES_SQL = f"""
WITH {LISTING_ENTRIES_CTE}
SELECT ts_code, board, pe_ratio,
    row_number() OVER (PARTITION BY board ORDER BY pe_ratio DESC NULLS LAST, ts_code) AS rank,
    (rank + 99) // 100 AS page_no
FROM quotes WHERE board IS NOT NULL
"""


def universe_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 symbols per board for each quote field, in ascending and descending order."""
    return listing.run_all_screens(read_landed(spark, data_dir, "listing_payloads"))


UNIVERSE_SCREENS_SQL = f"""
WITH {LISTING_ENTRIES_CTE},
fields AS ({expand_template("SELECT board, ts_code, '#' AS sort_field, # AS sort_value FROM quotes", QUOTE_FIELDS, " UNION ALL ")})
SELECT board, sort_field, direction,
    row_number() OVER (screen ORDER BY sign * sort_value NULLS LAST, ts_code) AS rank,
    ts_code, sort_value
FROM (SELECT *, unnest(['asc', 'desc']) AS direction, unnest([1, -1]) AS sign FROM fields WHERE board IS NOT NULL)
WINDOW screen AS (PARTITION BY board, sort_field, direction) QUALIFY rank <= 100
"""


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that entered, stayed in or left the universe between consecutive crawls."""
    return listing.compute_universe_changes(
        read_landed(spark, data_dir, "listing_payloads")
    )


UNIVERSE_CHANGES_SQL = f"""
WITH {LISTING_ENTRIES_CTE},
crawled AS (
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS crawl_date, ts_code, pe_ratio FROM entries WHERE board = 'star'
    QUALIFY row_number() OVER (PARTITION BY crawl_date, ts_code ORDER BY response_id DESC, entry_no DESC) = 1
),
members AS (
    SELECT crawl_date, ts_code,
        row_number() OVER (PARTITION BY crawl_date ORDER BY pe_ratio DESC NULLS LAST, ts_code) AS rank
    FROM crawled QUALIFY rank <= 200
),
carried AS (
    SELECT (SELECT min(crawl_date) FROM crawled WHERE crawl_date > m.crawl_date) AS crawl_date,
        ts_code, rank AS previous_rank
    FROM members m
)
SELECT crawl_date, ts_code, rank, previous_rank,
    CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left' ELSE 'stayed' END AS movement
FROM members FULL JOIN carried USING (crawl_date, ts_code) WHERE crawl_date IS NOT NULL
"""
