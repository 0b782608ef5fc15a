"""Parse an archived HTTP response into its headers and its page title, links and text."""

import base64
import codecs
import hashlib
import re
import zlib
from contextlib import suppress
from html import unescape

import pyarrow as pa

FIELDS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
LINKS_TYPE = pa.list_(
    pa.struct({"tag": pa.string(), "url": pa.string(), "text": pa.string()})
)
RESPONSE_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "headers": FIELDS_TYPE,
        "payload_length": pa.int64(),
        "payload_digest": pa.string(),
        "title": pa.string(),
        "metas": FIELDS_TYPE,
        "links": LINKS_TYPE,
        "text": pa.string(),
    }
)

# The HTML elements that start a new line.
BLOCK_ELEMENTS = """
    address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr li main nav ol option p pre section table td th title tr ul
""".split()

# No pattern scans past the next "<" and then fails, which limits backtracking on malformed HTML.
_TAG_REST = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_TAG = re.compile(rf"<[/!?a-zA-Z]{_TAG_REST}>")
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(BLOCK_ELEMENTS)})(?![\w-]){_TAG_REST}>", re.I
)
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_METADATA_TAG = re.compile(
    rf"<(title|meta|a|link|img)(?![\w-])({_TAG_REST})>([^<]*)", re.I
)
_ATTRIBUTE = re.compile(
    r"""([\w:-]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+) *(?:;[^\n]*)?\r?\n")


def read_response(block: bytes) -> dict:
    """Parse a block into ``RESPONSE_TYPE`` fields. A non-HTTP block is treated as payload only.

    Chunked, gzip and deflate payloads are decoded. The text is empty if the payload is neither HTML
    nor text, or cannot be decompressed. Bytes that are invalid in the charset become U+FFFD.
    """
    status_match, headers, payload = _STATUS_LINE.match(block), [], block
    if status_match:
        raw_headers, payload, *_ = *_BLANK_LINE.split(block, maxsplit=1), b""
        lines = (
            line.partition(":")
            for line in raw_headers.decode("latin-1").split("\n")[1:]
        )
        headers = [
            {"name": name.strip(), "value": value.strip()} for name, _, value in lines
        ]
    header_map = {field["name"].lower(): field["value"].lower() for field in headers}
    response = {
        "status": int(status_match[1]) if status_match else None,
        "headers": headers,
        "payload_length": len(payload),
        "payload_digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "text": "",
    }
    content_type = header_map.get("content-type", "text/html")
    if "html" in content_type:
        return response | parse_html(
            _decode_text(_decode_http_body(payload, header_map), content_type)
        )
    if content_type.startswith("text/"):
        return response | {
            "text": _decode_text(_decode_http_body(payload, header_map), content_type)
        }
    return response


def parse_html(html: str) -> dict:
    """Extract ``title``, ``metas``, ``links`` and ``text`` (one line per block element)."""
    visible_html = _HIDDEN_CONTENT.sub("", html)
    titles, metas, links = [], [], []
    for tag, raw_attrs, content in _METADATA_TAG.findall(visible_html):
        pairs = _ATTRIBUTE.findall(raw_attrs)
        tag = tag.lower()
        attrs = {
            name.lower(): _normalize_whitespace("".join(rest)) for name, *rest in pairs
        }
        if tag == "title":
            titles.append(_normalize_whitespace(content))
        elif tag == "meta" and (name := attrs.get("name") or attrs.get("property")):
            metas.append({"name": name, "value": attrs.get("content")})
        elif url := attrs.get("href") or attrs.get("src"):
            link_text = (
                _normalize_whitespace(content) if tag == "a" else attrs.get("alt")
            )
            links.append({"tag": tag, "url": url, "text": link_text})
    lines = (
        _normalize_whitespace(_TAG.sub("", part))
        for part in _BLOCK_TAG.split(visible_html)
        if part
    )
    text = "\n".join(filter(None, lines))
    return {
        "title": next(iter(titles), None),
        "metas": metas,
        "links": links,
        "text": text,
    }


def _normalize_whitespace(text: str) -> str:
    # html.unescape raises ValueError on a character reference with thousands of digits.
    with suppress(ValueError):
        text = unescape(text)
    return " ".join(text.split())


def _decode_http_body(payload: bytes, headers: dict[str, str]) -> bytes:
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and int(
            size_match[1], 16
        ):
            offset = min(size_match.end() + int(size_match[1], 16), len(payload))
            chunks.append(payload[size_match.end() : offset])
        payload = b"".join(chunks)
    if headers.get("content-encoding", "identity") == "identity":
        return payload
    # Try a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            return zlib.decompressobj(wbits).decompress(payload)
    return b""


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode with the header's charset, else one declared in the first 1024 bytes, else UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    if charset_match and not payload.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            payload = payload.decode(charset_match[1], "replace").encode(
                errors="replace"
            )
    return payload.decode("utf-8-sig", "replace")
