"""Derives WARC metadata and conversion records from web responses.

Each response gives two records that refer to it: ``conversion`` holds its plain text, ``metadata``
its title, language and links. Both keep the response's address, date, headers and digest, and name
each other, so either can be traced back without the response.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<!--|<(script|style|template|noscript|head)\b", re.I)
_UNSEEN_ENDS = {"": re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head")}}
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|pre|blockquote|td|th)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-z][^>]*>", re.I)
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
# A tag without the attribute is matched too, so that no part of it is read again as the start of another.
_LANGUAGE = re.compile(r"<html\b(?:[^>]*?\blang\s*=\s*[\"']?([\w-]+)|[^>]*)", re.I)
_LINK = re.compile(r"<a\b(?:[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|[^>]*)", re.I)
COLUMNS = ("record_id", "record_type", "refers_to", "concurrent_to", "target_uri", "date", "source_headers",
           "source_digest", "content_type", "block_digest", "content", "record")


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def _without_unseen(page: str) -> str:
    """The page with a space for each comment and each element that is not shown. One that never ends stays.

    An end that is missing once is not looked for again, so the time is in proportion to the page.
    """
    parts, kept, at, endless = [], 0, 0, set()
    while begin := _UNSEEN.search(page, at):
        at, name = begin.end(), (begin[1] or "").lower()
        end = None if name in endless else _UNSEEN_ENDS[name].search(page, at)
        if end:
            parts += [page[kept: begin.start()], " "]
            kept = at = end.end()
        else:
            endless.add(name)
    return "".join([*parts, page[kept:]])


def plain_text(page: str) -> str:
    """The text a reader sees: a line for each block of the page, without markup or empty lines."""
    seen = _without_unseen(page)
    closed = seen.rfind(">") + 1  # no tag ends after it
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", seen[:closed])) + seen[closed:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def page_fields(page: str) -> str:
    """The page's title, language and links as WARC fields, one a line."""
    one_line = lambda value: " ".join(html.unescape(value).split())
    fields = []
    title = _TITLE.search(page, 0, page.rfind(">") + 1)
    if title and (end := _TITLE_END.search(page, title.end())):
        fields.append(("title", one_line(page[title.end(): end.start()])))
    fields += [("language", found[1]) for found in _LANGUAGE.finditer(page) if found[1]][:1]
    fields += [("outlink", one_line(found[found.lastindex])) for found in _LINK.finditer(page) if found.lastindex]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _record(kind: str, own: str, other: str, response: str, uri: str, date: str, headers: str, source: str, content_type: str, content: str) -> tuple:
    block = content.encode("utf-8")
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{own}>"), ("WARC-Refers-To", f"<{response}>"), ("WARC-Concurrent-To", f"<{other}>"),
             ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date),
             ("X-Source-Payload-Digest", source), *(("X-Source-Header", h) for h in headers.splitlines() if h.strip()),
             ("Content-Type", content_type), ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in lines if value) + "\r\n"
    return own, kind, response, other, uri, date, headers, source, content_type, digest(block), content, head.encode("utf-8") + block + b"\r\n\r\n"


def derive_records(responses: DataFrame, key: str, uri: str, body: str, record_id: str | None = None,
                   headers: str | None = None, date: str | None = None) -> DataFrame:
    """Two rows for each response, its metadata and its conversion: key and ``COLUMNS``.

    ``record`` is the whole WARC record, ready to be written one after the other. The columns for
    the response's record id, HTTP headers and date are optional; without a record id it is derived
    from key and address. A null counts as empty, an empty page gives records with an empty block.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, out = [], []
            for own_key, address, page, response, head, when in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                response = response.strip("<>") or uuid.uuid5(uuid.NAMESPACE_URL, f"{own_key} {address}").urn
                ids = {kind: uuid.uuid5(uuid.NAMESPACE_URL, f"{response} {kind}").urn for kind in ("metadata", "conversion")}
                shared = (response, address, when, head, digest(page.encode("utf-8")))
                keys += [own_key] * 2
                out.append(_record("metadata", ids["metadata"], ids["conversion"], *shared, "application/warc-fields", page_fields(page)))
                out.append(_record("conversion", ids["conversion"], ids["metadata"], *shared, "text/plain; charset=UTF-8", plain_text(page)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), *(pa.array(c) for c in zip(*out, strict=True))], [key, *COLUMNS])

    column = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")
    kind = responses.schema[key].dataType.simpleString()
    return responses.select(F.col(key), *(column(c).alias(f"c{i}") for i, c in enumerate((uri, body, record_id, headers, date)))).mapInArrow(
        derive, f"`{key}` {kind}, " + ", ".join(f"{c} {'binary' if c == 'record' else 'string'}" for c in COLUMNS))
