"""Incremental exact deduplication of documents using Structured Streaming with on-disk state.

One stream reads each new Parquet file once and appends a narrow row per document to a ledger: its digest, id,
length and locator (file path and row index). A second stream aggregates the ledger into keyed state in RocksDB.
There is no watermark, so state never expires: for every digest it retains the id and locator of the first document
seen. Any later document with that digest is a candidate duplicate. Both texts are then fetched by locator and
compared byte by byte, so a hash collision never merges different texts.

The state stores no text. To avoid skew, each digest's candidates are salted (the ``lane`` column) and the first text
is replicated per salt, so a large duplicate group is compared across many tasks. Everything runs in the JVM.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlework.llm.corpus import (
    WHITESPACE,
    skew_join_groups,
    deduplicate_by_id,
    exclude_documents,
)
from candlework.operators.relational import create_empty_df
from candlework.scratch import ScratchDirectory, ScratchTable, materialize, materialized
from candlework.session import configured, get_shuffle_partitions
from candlework.sources.filesystem import Location, literal_path

BATCH_BYTES = 64 * 2**30
# Defaults; values set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# Target candidates per salt, and the cap on a digest's salts per shuffle partition. The cap takes precedence.
_LANE_HITS, _LANES_PER_PARTITION = 16, 8
# Broadcast threshold for a batch's locators, and the estimated size of one locator excluding its file path.
_BROADCAST_BYTES, _LOCATOR_BYTES = 64 * 2**20, 100
_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
_LEDGER_SCHEMA = "digest BINARY, arrival TIMESTAMP, doc_id BIGINT, file STRING, row BIGINT, n_chars INT"
_VERIFICATION_SCHEMA = "digest BINARY, variant BINARY, doc_id BIGINT, n_chars INT"


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``."""
    return F.unhex(F.sha2(content, 256))


class ExactDeduplicator:
    """Finds exact duplicates across all documents ingested so far. All state is persisted under ``state_dir``.

    Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty and blank
    texts match each other. Texts are compared in full, regardless of length. Rows with a null id are dropped,
    rows with the same id and text count once, and other columns are not read. Ingested files must stay in place
    because the state references them. A new instance on the same directory resumes from the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark = spark
        self.folder = state_dir
        self._digest = digest

    def catch_up(self, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Ingest any new Parquet files at ``source`` and return the :meth:`result`."""
        self._record(source, batch_bytes).trigger(
            availableNow=True
        ).start().awaitTermination()
        self._start_with_state(
            self._judge().trigger(availableNow=True)
        ).awaitTermination()
        return self.result()

    def start(
        self, source: str, every: str, batch_bytes: int = BATCH_BYTES
    ) -> list[StreamingQuery]:
        """Ingest new files at the trigger interval ``every`` (e.g. ``"1 minute"``) until both queries are stopped."""
        ledger_query = (
            self._record(source, batch_bytes).trigger(processingTime=every).start()
        )
        return [
            ledger_query,
            self._start_with_state(self._judge().trigger(processingTime=every)),
        ]

    def result(self) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document ingested so far.

        Each duplicate group keeps the document with the most code points, breaking ties by lowest id.
        The result is empty if no documents have been ingested.
        """
        location = Location(self.spark, f"{self.folder}/verdicts")
        verified = create_empty_df(self.spark, _VERIFICATION_SCHEMA)
        if location.exists():
            verified = (
                self.spark.read.schema(_VERIFICATION_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(location.path)
            )
        members = materialize(
            verified.groupBy("digest", "variant", "doc_id").agg(
                F.max("n_chars").alias("n_chars")
            )
        )
        groups = members.groupBy("digest", "variant").agg(
            F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id")).alias("keep_id"),
            F.count("*").alias("size"),
        )
        duplicate_groups = materialize(groups.filter(F.col("size") > 1))
        keep_id = F.coalesce("keep_id", "doc_id")
        return skew_join_groups(
            members, duplicate_groups, "digest", "variant", how="left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "digest",
        )

    def _record(self, source: str, batch_bytes: int) -> DataStreamWriter:
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source requires a directory or glob, so wrap a single file in a glob that matches only it.
        parent, _, name = source.rpartition("/")
        input_path = (
            source
            if Location(self.spark, source).is_folder()
            else f"{parent}/{{{name}}}"
        )
        # By default, the file source skips files more than a week older than the newest one.
        documents = _with_locators(
            reader.option("maxFileAge", "36500d").parquet(input_path)
        )
        entries = documents.filter(F.col("doc_id").isNotNull()).select(
            self._digest(_normalized_content()).alias("digest"),
            F.current_timestamp().alias("arrival"),
            "doc_id",
            "file",
            "row",
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        )
        writer = entries.writeStream.format("parquet").option(
            "path", f"{self.folder}/ledger"
        )
        return writer.option("checkpointLocation", f"{self.folder}/position")

    def _judge(self) -> DataStreamWriter:
        """Build the verification stream. Each micro-batch has new ledger entries plus each digest's first-seen entry."""
        entries = self.spark.readStream.schema(_LEDGER_SCHEMA).option(
            "maxBytesPerTrigger", BATCH_BYTES // 64
        )
        entries = entries.option("maxFileAge", "36500d").parquet(
            f"{self.folder}/ledger"
        )
        state = entries.groupBy("digest").agg(
            F.min(F.struct("arrival", "doc_id", "file", "row")).alias("first")
        )
        writer = entries.unionByName(
            state, allowMissingColumns=True
        ).writeStream.outputMode("update")
        return writer.foreachBatch(self._verify_hits).option(
            "checkpointLocation", f"{self.folder}/state"
        )

    def _start_with_state(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_CONFIG.items()
        }
        with configured(self.spark, settings | _ROCKSDB_CONFIG):
            return writer.start()

    def _verify_hits(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a result per entry. ``variant`` is empty unless the content differs from the digest's first document."""
        with materialized(batch_df) as df, _group_locators_by_salt(
            df
        ) as salted, materialized(_with_contents(salted.rows)) as contents:
            verified = (
                _select_ledger_entries(df)
                .join(_find_hash_collisions(contents), ["file", "row"], "left")
                .select(
                    "digest",
                    F.coalesce("variant", F.lit(b"")).alias("variant"),
                    "doc_id",
                    "n_chars",
                )
            )
            # A replayed batch appends the same rows again; result() deduplicates them.
            verified.write.mode("append").parquet(f"{self.folder}/verdicts/{batch_id}")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the :meth:`ExactDeduplicator.result` for the Parquet documents at ``source``, using temporary state."""
    with ScratchDirectory(spark, "exact-dedup") as state_dir:
        return ExactDeduplicator(spark, state_dir.path).catch_up(source)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by :class:`ExactDeduplicator`, with all their columns and one row per id."""
    documents = deduplicate_by_id(documents)
    with ScratchTable(
        documents.select(F.col("doc_id").cast("long"), "text")
    ) as staging_table:
        results = find_exact_duplicates(documents.sparkSession, staging_table.path)
    return exclude_documents(documents, results.filter(~F.col("kept")))


def _normalized_content() -> Column:
    """Return the text as bytes with whitespace removed. Six literal replaces are several times faster than a regex."""
    text = F.coalesce("text", F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit("")), WHITESPACE, text
    ).cast("binary")


def _with_locators(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _select_ledger_entries(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.col("first").isNull()).drop("first")


def _group_locators_by_salt(batch_df: DataFrame) -> ScratchTable:
    """Return candidate locators by ``digest`` and salt (``lane``), plus the first document's locator (``is_first``)."""
    digests = batch_df.groupBy("digest").agg(
        F.count("doc_id").alias("size"),
        F.max("first.file").alias("first_file"),
        F.max("first.row").alias("first_row"),
    )
    is_candidate = (F.col("file") != F.col("first_file")) | (
        F.col("row") != F.col("first_row")
    )
    max_salts = _LANES_PER_PARTITION * get_shuffle_partitions(batch_df.sparkSession)
    salt = F.pmod(
        F.xxhash64("file", "row"),
        F.least(F.ceil(F.col("size") / _LANE_HITS), F.lit(max_salts)),
    )
    with materialized(digests) as first_seen:
        entries = skew_join_groups(
            _select_ledger_entries(batch_df), first_seen, "digest"
        )
        with materialized(
            entries.filter(is_candidate).withColumn("lane", salt)
        ) as candidates:
            candidate_locators = candidates.select(
                "digest", "lane", "file", "row", F.lit(False).alias("is_first")
            )
            first_locators = candidates.select(
                "digest", "lane", "first_file", "first_row", F.lit(True)
            ).distinct()
            return ScratchTable(candidate_locators.union(first_locators))


def _with_contents(locators: DataFrame) -> DataFrame:
    """Add the normalized ``content`` for each locator, reading only the referenced files.

    Other texts in those files are not shuffled if the locators can be broadcast; otherwise they are shuffled once.
    """
    counts_by_file = dict(locators.groupBy("file").count().collect())
    if not counts_by_file:
        return locators.withColumn("content", F.lit(b""))
    estimated_bytes = sum(
        count * (len(file.encode()) + _LOCATOR_BYTES)
        for file, count in counts_by_file.items()
    )
    docs = _with_locators(
        locators.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
            *map(literal_path, counts_by_file)
        )
    )
    joined = docs.join(
        F.broadcast(locators) if estimated_bytes <= _BROADCAST_BYTES else locators,
        ["file", "row"],
    )
    return joined.select(*locators.columns, _normalized_content().alias("content"))


def _find_hash_collisions(contents: DataFrame) -> DataFrame:
    """Return candidates whose content differs from their digest's first document, with that content in ``variant``."""
    originals = contents.filter("is_first").select(
        "digest", "lane", F.col("content").alias("first_content")
    )
    pairs = contents.filter(~F.col("is_first")).join(originals, ["digest", "lane"])
    collisions = pairs.filter(F.col("content") != F.col("first_content"))
    return collisions.select(
        "file", "row", F.concat(F.lit(b"="), "content").alias("variant")
    )
