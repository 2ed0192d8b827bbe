"""Generate a metadata record (WAT) and a plain-text conversion record (WET) for each response in a web archive.

Conversion requires no shuffle. Derivative ids are computed deterministically from the source record's bytes, so
task retries and reruns write identical records.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from candlework.llm.batches import iter_text_slices
from candlework.llm.warc import (
    MalformedRecordError,
    Message,
    digest_matches,
    format_record,
    format_digest,
    parse_record,
)
from candlework.llm.web_pages import Page, UnreadableBodyError, read_page

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri warc_date source_payload_digest block_digest problem".split()
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)


def derive_records(records: DataFrame) -> DataFrame:
    """Return one row per derivative of the responses in a binary ``record`` column.

    Each row contains the complete new ``record`` and its ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``warc_date``, ``block_digest`` and ``source_payload_digest``. Both derivatives reference their source response,
    and the metadata record also references the conversion record. The metadata is JSON containing all WARC and HTTP
    headers of the source, its digests and their validity, and the page's title, meta elements and links.

    A response that is not HTML or plain text produces only a metadata record. So does one whose body cannot be
    decoded, with the error message in ``problem``. An empty page produces an empty conversion record, and long pages
    are never truncated. A null or malformed record produces one row with only ``problem`` set. Other record types are
    skipped, duplicates are preserved, and other columns are ignored. Empty input returns an empty result.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["record"]):
                derived = [
                    row
                    for record in batch["record"][rows].to_pylist()
                    for row in _derive_from_record(record)
                ]
                yield pa.RecordBatch.from_pylist(derived, _SCHEMA)

    return records.select("record").mapInArrow(
        convert_batches, from_arrow_schema(_SCHEMA)
    )


def _derive_from_record(record: bytes | None) -> list[dict]:
    try:
        source = parse_record(record)
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type") != "response":
        return []
    http = Message.parse(source.body) if source.body.startswith(b"HTTP/") else None
    page = error_message = None
    try:
        page = http and read_page(http)
    except UnreadableBodyError as error:
        error_message = str(error)

    blocks = {
        "metadata": (
            "application/json",
            json.dumps(
                _build_envelope(source, http, page), ensure_ascii=False
            ).encode(),
        )
    }
    if page:
        blocks["conversion"] = "text/plain; charset=utf-8", page.text.encode()
    source_digest = format_digest(record)
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:{source_digest}#{warc_type}').urn}>"
        for warc_type in blocks
    }
    source_info = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_payload_digest": source.get("WARC-Payload-Digest"),
        "problem": error_message,
    }
    return [
        _build_derivative(warc_type, *content, ids, source_info)
        for warc_type, content in blocks.items()
    ]


def _build_derivative(
    warc_type: str,
    content_type: str,
    block: bytes,
    ids: dict[str, str],
    source_info: dict,
) -> dict:
    digest = format_digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": ids[warc_type],
        "WARC-Date": source_info["warc_date"],
        "WARC-Target-URI": source_info["target_uri"],
        "WARC-Refers-To": source_info["refers_to"],
        "WARC-Concurrent-To": (
            ids.get("conversion") if warc_type == "metadata" else None
        ),
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    record = format_record(fields, block)
    return source_info | {
        "warc_type": warc_type,
        "record_id": ids[warc_type],
        "block_digest": digest,
        "record": record,
    }


def _build_envelope(source: Message, http: Message | None, page: Page | None) -> dict:
    payload: dict = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest-Valid": digest_matches(
            source.get("WARC-Block-Digest"), source.body
        ),
    }
    if http:
        response = payload["HTTP-Response-Metadata"] = {
            "Response-Message": dict(
                zip(
                    ("Version", "Status", "Reason"),
                    http.first_line.split(" ", 2),
                    strict=False,
                )
            ),
            "Headers": _group_fields_by_name(http.fields),
            "Entity-Length": len(http.body),
            "Entity-Digest-Valid": digest_matches(
                source.get("WARC-Payload-Digest"), http.body
            ),
        }
        if page:
            response["HTML-Metadata"] = {
                "Head": {"Title": page.title, "Metas": page.metas},
                "Links": page.links,
            }
    headers = _group_fields_by_name(source.fields)
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": headers,
            "Payload-Metadata": payload,
        }
    }


def _group_fields_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Convert header fields to a JSON-serializable dict, mapping each repeated field to a list of its values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if values[1:] else values[0]
        for name, values in values_by_name.items()
    }
