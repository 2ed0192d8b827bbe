"""Parse and classify raw feed responses. A bad response never fails a job."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.functions.text import parse_jsonp
from candlework.operators.relational import with_expensive_column

MIN_HTTP_ERROR_STATUS = 400


@dataclass(frozen=True)
class FeedSpec:
    """The expected schema of a response's ``data``: an array of items and any required string fields."""

    name: str
    items: str
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The DDL schema for parsing. Items are kept as strings so that a malformed one does not affect the rest."""
        fields = [
            *(f"{name} STRING" for name in self.required),
            f"{self.items} ARRAY<STRING>",
        ]
        return f"data STRUCT<{', '.join(fields)}>"


KLINE_FEED = FeedSpec("kline", items="klines", required=("code",))
LISTING_FEED = FeedSpec("listing", items="diff")


def deduplicate_responses(payloads: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return payloads.dropDuplicates(["response_id"])


def classify_responses(payloads: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add each response's parsed ``data``, ``verdict`` and ``n_items`` (0 unless the verdict is ``ok``).

    The verdict is the first match among ``request_failed`` (a timeout or an HTTP error status),
    ``not_json``, ``no_data`` (required fields are missing), ``empty`` and ``ok``.
    """
    request_succeeded = F.col("http_status").isNotNull() & (
        F.col("http_status") < MIN_HTTP_ERROR_STATUS
    )
    parsed_df = with_expensive_column(
        payloads,
        "_parsed",
        F.when(request_succeeded, parse_jsonp(F.col("body"), feed.schema)),
    )
    data = F.col("_parsed.json.data")
    is_missing_data = data[feed.items].isNull()
    for name in feed.required:
        is_missing_data |= data[name].isNull()
    verdict = (
        F.when(~request_succeeded, "request_failed")
        .when(F.isnull("_parsed.is_valid"), "not_json")
        .when(is_missing_data, "no_data")
        .when(F.size(data[feed.items]) == 0, "empty")
        .otherwise("ok")
    )
    return parsed_df.select(
        *payloads.columns, data.alias("data"), verdict.alias("verdict")
    ).withColumn(
        "n_items",
        F.when(is_ok(), F.size(f"data.{feed.items}")).otherwise(0).cast("long"),
    )


def is_ok() -> Column:
    """Return whether a classified response is well-formed and has items."""
    return F.col("verdict") == "ok"


def is_usable() -> Column:
    """Return whether a classified response is well-formed, even if it is empty."""
    return F.col("verdict").isin("ok", "empty")


def explode_response_items(
    classified_responses: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Explode ``ok`` responses into one row per ``item``, with its 1-based array position in ``item_no``."""
    items = classified_responses.filter(is_ok()).select(
        "*", F.posexplode(f"data.{feed.items}").alias("item_no", "item")
    )
    return items.withColumn("item_no", F.col("item_no") + 1)
