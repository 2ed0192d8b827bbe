"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.corpus import WORD_PATTERN

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor bucket component_id copies count digest document domain file fingerprint group key length n node offset "
    "rate row score size toxic train winner"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: object, n_words: int, alphabet: str = "aeghknpruvw") -> str:
    """Generate seeded random words, about 10% of which end with a period."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of IDs and texts, plus extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_rows_with_edge_cases(texts: dict[int, str | None]) -> list[tuple]:
    """The rows of some documents, then a repeat of the first, and a row without an id."""
    rows = list(texts.items())
    return [*rows, rows[0], (None, "a row without an id")]
