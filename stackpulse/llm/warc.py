"""Derived WARC records: metadata and plain text of archived HTTP responses.

Each response record gives two records that name it in WARC-Refers-To and keep
its target URI and date.  The metadata record lists the response's status, HTTP
headers and digests and the page's title.  The conversion record holds the
visible text.  Record ids are derived from the source's id, so a rerun writes
the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

OPENING = re.compile(r"<(?:!--|/?([A-Za-z][A-Za-z0-9]*)|[!/?])")
TAG_REST = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""")
TAG_SIGN = re.compile(r"""['">]""")
# Elements whose content isn't shown, with their ends, and elements that start a new line.
HIDDEN = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript", "template")}
BREAKS = frozenset("""p div br li ul ol tr table h1 h2 h3 h4 h5 h6 section article header footer nav main pre
                      blockquote title head body dd dt figure form hr""".split())
TITLE, TITLE_END = re.compile(r"(?i)<title\b[^<>]*>"), re.compile(r"(?i)</title")
CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w.:-]+)""")
KEPT_FIELDS = ("WARC-Target-URI", "WARC-Date")


def digest(data: bytes) -> str:
    """The SHA-1 of some bytes as WARC writes it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP message; a message without a blank line is all head."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def _tag_ends(page: str) -> tuple[list[int], list[int | None]]:
    """The places of all quotes and '>', and where a tag ends that is open before each, if it does."""
    signs = [m.start() for m in TAG_SIGN.finditer(page)]
    ends: list[int | None] = [None] * (len(signs) + 1)
    closing: dict[str, int] = {}
    for k in range(len(signs) - 1, -1, -1):
        sign = page[signs[k]]
        if sign == ">":
            ends[k] = signs[k] + 1
        else:
            # A quote leads past the next one of its kind, if there is one.
            ends[k] = ends[closing[sign] + 1] if sign in closing else None
            closing[sign] = k
    return signs, ends


def _shown(page: str) -> Iterator[str]:
    """The pieces of a page outside its markup, with line breaks where blocks start and end.

    A comment or hidden element without an end counts as a tag, and a tag without
    an end as text.  Each kind of end is searched in vain once at most, so the
    time grows with the length of the page.
    """
    at, start, absent, known = 0, 0, set(), None
    while opening := OPENING.search(page, at):
        name, end, shown = (opening[1] or "").lower(), None, ""
        hidden = "!--" if opening[0] == "<!--" else name if name in HIDDEN and opening[0][1] != "/" else None
        if hidden and hidden not in absent:
            if hidden == "!--":
                end = page.find("-->", opening.end()) + 3
                end = end if end > 2 else None
            elif closing := HIDDEN[hidden].search(page, opening.end()):
                end = closing.end()
            if end is None:
                absent.add(hidden)
            shown = " "
        if end is None:
            shown = "\n" if name in BREAKS else ""
            if known:
                end = known[1][bisect_left(known[0], opening.end())]
            elif rest := TAG_REST.match(page, opening.end()):
                end = rest.end()
            else:
                known = _tag_ends(page)
        if end is None:
            at = opening.end()
        else:
            yield page[start:opening.start()]
            yield shown
            at = start = end
    yield page[start:]


def page_text(page: str) -> str:
    """The visible text of a page, one line for each block of it."""
    lines = (" ".join(line.split()) for line in html.unescape("".join(_shown(page))).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    """The text of a page's first title element; '' if it has none or doesn't close it."""
    opening = TITLE.search(page)
    closing = opening and TITLE_END.search(page, opening.end())
    return page_text(page[opening.end():closing.start()]).replace("\n", " ") if closing else ""


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body, as far as it goes; a body that isn't in chunks stays as it is."""
    parts, at = [], 0
    while at < len(body):
        size = CHUNK.match(body, at)
        if not size:
            return body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts)


def _decoded(body: bytes, headers: dict[str, str]) -> str:
    """The body as text; what can't be unpacked or decoded is read as it is."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    try:
        if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif headers.get("content-encoding", "").lower() == "deflate":
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    charset = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, content_type: str, source: dict[str, str], block: bytes) -> tuple:
    source_id = source.get("WARC-Record-ID")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>",
        **({"WARC-Refers-To": source_id} if source_id else {}),
        **{name: source[name] for name in KEPT_FIELDS if source.get(name)},
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return kind, fields["WARC-Record-ID"], source_id, source.get("WARC-Target-URI"), list(fields.items()), block


def derive(source: dict[str, str], block: bytes) -> tuple[tuple, tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_response(block)
    page = _decoded(body, {name.lower(): value for name, value in headers})
    lines = [("source-status", status), *((f"source-header-{name.lower()}", value) for name, value in headers),
             ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)),
             ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(body)),
             ("title", page_title(page))]
    about = "".join(f"{name}: {value}\r\n" for name, value in lines)
    return (_record("metadata", "application/warc-fields", source, about.encode()),
            _record("conversion", "text/plain; charset=utf-8", source, page_text(page).encode()))


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response of (fields map<string,string>, block binary).

    Returns record_type, record_id, refers_to, target_uri, fields (all WARC
    fields) and block.  Null fields or a null block count as empty: the records
    then lack what the source lacks, and the text is empty.  Records of other
    types than response are left out; one without a type counts as a response.
    Repeated responses give repeated records; other columns are ignored.
    """
    kind = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                      ("target_uri", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
                      ("block", pa.binary())])

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                records = []
                for fields, block in zip(part.column("fields").to_pylist(), part.column("block").to_pylist()):
                    source = dict(fields or ())
                    if source.get("WARC-Type", "response") == "response":
                        records += derive(source, block or b"")
                columns = zip(*records) if records else [[]] * len(kind)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    return responses.select("fields", "block").mapInArrow(
        derived, "record_type string, record_id string, refers_to string, target_uri string, "
                 "fields map<string,string>, block binary")
