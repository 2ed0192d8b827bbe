"""Extract the text, title, meta elements and links from an archived HTTP response."""

import codecs
import html
import io
import re
import zlib
from dataclasses import dataclass, field

from candlework.llm.warc import Message

# Bodies that decompress to more than this size are rejected rather than truncated.
MAX_DECOMPRESSED_BYTES = 2**27
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Block-level elements, which start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "base": "href",
    "img": "src",
    "iframe": "src",
}
# Every alternative can also terminate at end of input, so unclosed markup cannot cause quadratic matching time.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class UnreadableBodyError(ValueError):
    """Raised when a response's transfer or content encoding is corrupt or unsupported."""


@dataclass
class Page:
    """A parsed page's visible ``text`` (one line per block element) and metadata. Link URLs are left unresolved."""

    text: str
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def read_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response, or return None for other types. Content-Type defaults to HTML."""
    content_type = response.get("Content-Type") or _HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = _decode_text(_extract_entity_body(response), content_type)
    return parse_html(text) if media_type in _HTML_TYPES else Page(text)


def parse_html(markup: str) -> Page:
    """Parse HTML in a single pass. Malformed markup never raises an error."""
    leading_text, *parts = _MARKUP_PATTERN.split(markup)
    page, lines = Page(""), [[leading_text]]
    for hidden_tag, content, closing_slash, tag, attributes, text in zip(
        *[iter(parts)] * 6, strict=True
    ):
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                lines.append([])
            elif tag == "meta" and not closing_slash:
                page.metas.append(_parse_attributes(attributes))
            elif (
                (url_attr := _LINK_ATTRIBUTES.get(tag))
                and not closing_slash
                and (url := _parse_attributes(attributes).get(url_attr))
            ):
                page.links.append({"path": f"{tag.upper()}@/{url_attr}", "url": url})
        elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
            page.title = _normalize_text(content)
        if text:
            lines[-1].append(text)
    page.text = "\n".join(
        filter(None, (_normalize_text("".join(line)) for line in lines if line))
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    # Python raises when parsing an integer with thousands of digits, and no valid code point is that long.
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(text)
    }


def _extract_entity_body(response: Message) -> bytes:
    """Return the response body after dechunking and decompression."""
    body = response.body
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _dechunk(body)
    if content_encoding == "identity":
        return body
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadableBodyError(f"the content coding {content_encoding} is unknown")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise UnreadableBodyError("the compressed body is damaged") from error
    if not decompressor.eof:
        raise UnreadableBodyError("the compressed body is cut short or too large")
    return body


def _dechunk(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError) as error:
        raise UnreadableBodyError("the chunked body is damaged") from error
    return b"".join(chunks)


def _decode_text(body: bytes, content_type: str) -> str:
    """By the byte-order mark, else the header's charset, else one that the first kilobyte declares, else UTF-8."""
    for bom, charset in (
        (codecs.BOM_UTF8, "utf-8-sig"),
        (codecs.BOM_LE, "utf-16"),
        (codecs.BOM_BE, "utf-16"),
    ):
        if body.startswith(bom):
            return body.decode(charset, "replace")
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:1024].decode("latin-1")
    )
    if charset_match and charset_match[1].lower() != "utf-8":
        try:
            body = body.decode(charset_match[1], "replace").encode(errors="replace")
        except (LookupError, UnicodeError):
            return body.decode(errors="replace")
    return body.decode(errors="replace")
