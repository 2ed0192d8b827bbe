"""Shared helpers for normalising, joining and filtering a corpus.

A word is a run of characters other than ASCII whitespace. Null text is treated as empty. Operators that
reference rows by id first deduplicate their input with :func:`deduplicate_by_id`.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.scratch import materialize
from candlework.session import configured

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Row limit for broadcasting a table of a few numeric columns, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# A group is hot if it exceeds both _HOT_ROWS and 1 / _MOST_HOT_GROUPS of all rows, which caps the hot group count.
_HOT_ROWS, _MOST_HOT_GROUPS = 128, 100_000


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` value for each id.

    Duplicates are detected from the id column alone. If their ids can be broadcast, only those rows are shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids_df = (
        df.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col)
    )
    if not duplicate_ids_df.count():
        return df
    ids_df = broadcast_if_small(materialize(duplicate_ids_df))
    row_struct = F.struct("*")
    unique_df, duplicates_df = (
        df.join(ids_df, df[id_col] == ids_df[id_col], how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated_df = duplicates_df.groupBy(id_col).agg(
        F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
            "winner"
        )
    )
    return unique_df.union(deduplicated_df.select("winner.*"))


def get_document_texts(documents_df: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and a non-null ``text``."""
    documents_df = deduplicate_by_id(
        documents_df.select(F.col("doc_id").cast("long"), "text")
    )
    return documents_df.withColumn("text", sanitize_text())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    This avoids shuffling the texts on the other side of the join. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_join_groups(
    df: DataFrame, groups_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Skew-join rows to a materialized table that has one narrow row per group, with its row count in ``size``.

    Hot groups use a broadcast join, so their rows are not shuffled, and the rest use a shuffle join. Adaptive
    query execution is not enough: it is disabled in stateful streams, and it detects skew by compressed size,
    which is small for duplicate rows.
    """
    total_rows = groups_df.agg(F.sum("size")).first()[0] or 0
    is_hot = F.col("size") > max(_HOT_ROWS, total_rows // _MOST_HOT_GROUPS)
    hot_groups_df = F.broadcast(groups_df.filter(is_hot))
    on = list(join_keys)
    return df.join(hot_groups_df, on).unionByName(
        df.join(hot_groups_df, on, "left_anti").join(groups_df.filter(~is_hot), on, how)
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, with their columns unchanged."""
    ids_df = broadcast_if_small(materialize(excluded_df.select("doc_id")))
    return documents_df.join(
        ids_df, documents_df["doc_id"] == ids_df["doc_id"], "left_anti"
    )


def fold(n_folds: int) -> Column:
    """Return a document's fold for held-out evaluation: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that deletes shuffle files after each action, for steps that materialize results."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
