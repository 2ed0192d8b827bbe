"""Read, parse and write WARC (ISO 28500) records, represented as a binary ``record`` column."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm.batches import SLICE_BYTES
from candlework.sources.tables import create_overwrite_writer

_RECORD_END = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class MalformedRecordError(ValueError):
    """Raised when the input is not a complete, valid WARC record."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse the headers and body, split at the first empty line. Accepts bare LF endings and folded headers."""
        stream = io.BytesIO(data)
        first_line = stream.readline().decode(errors="replace").strip()
        fields = []
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        return cls(first_line, fields, stream.read())

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def parse_record(record: bytes | None) -> Message:
    """Parse a record, using its content block as the body. Raises :class:`MalformedRecordError` if it is incomplete."""
    message = Message.parse(record or b"")
    length = _parse_content_length(message)
    if length > len(message.body):
        raise MalformedRecordError("the block is shorter than its Content-Length")
    return Message(message.first_line, message.fields, message.body[:length])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a complete record, adding its Content-Length. Fields whose value is None are omitted."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + _RECORD_END
    )


def format_digest(data: bytes) -> str:
    """Return a digest field value in the conventional format, Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(digest_field: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest field against the data. Returns None if it is missing or uses an unknown hash."""
    label, _, value = (digest_field or "").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(digest).decode().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at a path into one row per ``record``, with its source ``file``.

    Each task holds one file in memory at a time, as stored. A null record marks the unread remainder of a corrupt file.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for records in _iter_record_chunks(content.as_py()):
                    columns = {
                        "file": pa.repeat(file_path, len(records)),
                        "record": pa.array(records, pa.binary()),
                    }
                    yield pa.record_batch(columns)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(
        split_records, "file STRING, record BINARY"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write every non-null ``record`` to a directory of uncompressed WARC files, overwriting any existing output."""
    # The text writer passes bytes through unchanged and restores the record terminator as its line separator.
    stripped_record = F.substring(
        "record", 1, F.length("record") - len(_RECORD_END)
    ).cast("string")
    lines = records.filter(F.col("record").isNotNull()).select(stripped_record)
    create_overwrite_writer(lines, path).text(path, lineSep=_RECORD_END.decode())


def _parse_content_length(message: Message) -> int:
    length = message.get("Content-Length") or ""
    if not message.first_line.startswith("WARC/") or not (
        length.isascii() and length.isdigit() and len(length) < 19
    ):
        raise MalformedRecordError("there is no WARC header with a Content-Length")
    return int(length)


def _iter_record_chunks(content: bytes) -> Iterator[list[bytes | None]]:
    stream = io.BytesIO(content)
    records, size = [], 0
    try:
        for record in _iter_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            records.append(record)
            if (size := size + len(record)) > SLICE_BYTES:
                yield records
                records, size = [], 0
    except (MalformedRecordError, OSError, EOFError, zlib.error):
        records.append(None)
    yield records


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    parts = []
    for line in stream:
        if line.strip():
            parts.append(line)
        elif parts:
            parts.append(line)
            remaining_bytes = _parse_content_length(Message.parse(b"".join(parts)))
            while remaining_bytes and (
                part := stream.read(min(remaining_bytes, SLICE_BYTES))
            ):
                parts.append(part)
                remaining_bytes -= len(part)
            if remaining_bytes:
                break
            yield b"".join([*parts, _RECORD_END])
            parts = []
    if parts:
        raise MalformedRecordError("the file ends inside a record")
