"""Write pages as WARC archives and read archives back, damaged ones included.

Archives are ordinary .warc.gz files: one gzip member per record. Pages whose
payload was archived before become revisit records. The reader checks every
member and record; where a check fails it looks for the next valid gzip member
or version line, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import new_folder, stored, table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member. Spark's text writer puts it after each row, which keeps the file a valid gzip stream.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SMALLEST_SHARED = 100
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_CHUNK = 1 << 16


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record; a revisit of page ``first`` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(data: memoryview, at: int) -> tuple[bytes, int | None, bool]:
    """What inflates of the gzip member at ``at``, its end (None if that isn't reached), and whether a check failed."""
    inflate, parts, pos = zlib.decompressobj(31), [], at
    while not inflate.eof:
        if pos >= len(data):
            return b"".join(parts), None, False
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(data[pos : pos + _CHUNK]))
        except zlib.error:
            # The error hides what came before it in this piece, so go through it byte by byte.
            with contextlib.suppress(zlib.error):
                for i in range(pos, pos + _CHUNK):
                    parts.append(before.decompress(data[i : i + 1]))
            return b"".join(parts), None, True
        pos += _CHUNK
    return b"".join(parts), min(pos, len(data)) - len(inflate.unused_data), False


def _digest_holds(digest: str, block: bytes) -> bool | None:
    """Whether a block has the digest that its record names; None if it names none of a known kind."""
    kind, _, value = digest.partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return None
    found = hashlib.new(kind.lower(), block, usedforsecurity=False)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def _before_damage(data: memoryview, at: int, inner: bytes, failed: bool) -> tuple[list, int]:
    """Good records from the beginning of a damaged member, and where the bytes after them start.

    After a failed check any byte may be wrong, so then only records with a digest count.
    """
    found = list(salvage(inner))
    if failed:
        found = [x if x[2] and _digest_holds(x[2].get("warc-block-digest", ""), x[3]) else (*x[:2], None, b"") for x in found]
    while found and found[-1][2] is None:
        found.pop()
    if not found:
        return [], at
    inflate = zlib.decompressobj(31)
    inflate.decompress(data[at:], found[-1][1] - 1)  # a byte less, to stop before the checksum
    end = len(data) - len(inflate.unconsumed_tail)
    return [(at, end, h, b) for _, _, h, b in found], end


def _record(data: bytes | memoryview, at: int) -> tuple[dict, bytes, int] | None:
    """Headers, block and end of the record at ``at``; None if a check fails."""
    head, size = b"", 4096
    while b"\r\n\r\n" not in head:
        if len(head) == len(data) - at or size > 1 << 24:
            return None
        head, size = bytes(data[at : at + size]), size * 4
    head = head[: head.index(b"\r\n\r\n")]
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    fields = {k.lower(): v.strip() for k, v in fields.items()}
    if not re.fullmatch(r"\d{1,15}", fields.get("content-length", ""), re.ASCII) or "warc-type" not in fields:
        return None
    start = at + len(head) + 4
    end = start + int(fields["content-length"])
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        return None
    block = bytes(data[start:end])
    if _digest_holds(fields.get("warc-block-digest", ""), block) is False:
        return None
    return fields, block, end + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes]]:
    """(start, end, headers, block) of each good record, and of each gap with headers None.

    Records in a gzip member carry the member's span. Of a damaged or cut-off member,
    the complete records before the damage are good, and only the rest is a gap.
    Reading goes on at the next valid member or version line after damage; touching
    gaps are joined. Empty input gives nothing.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found, end, rest = [], None, at
        if view[at : at + 3] == b"\x1f\x8b\x08":
            inner, end, failed = _member(view, at)
            if end is None:
                found, rest = _before_damage(view, at, inner, failed)
            else:
                found = [(at, end, h, b) for _, _, h, b in salvage(inner)]
        elif view[at : at + 5] == b"WARC/" and (record := _record(view, at)):
            end, found = record[2], [(at, record[2], *record[:2])]
        if gap is not None and (found or end is not None):
            yield gap, at, None, b""
            gap = None
        yield from found
        if end is None:
            gap = rest if gap is None else gap
            following = _START.search(data, max(at + 1, rest))
            end = following.start() if following else len(data)
            if gap == end:
                gap = None
        at = end
    if gap is not None:
        yield gap, len(data), None, b""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 10_000, file_bytes: int = 1 << 29) -> None:
    """Write a record for each row of page_id, url, html below ``folder``.

    Null html is an empty payload and null url leaves out the target. Among equal
    payloads of at least 100 bytes the smallest page_id is stored in full and the
    others refer to it; rows that repeat that page_id are stored in full as well.
    An empty table gives no records. No file has more than ``records_per_file`` records or
    ``file_bytes`` before compression, unless a single record is larger, since readers load a file at a time.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    long_ones = rows.where(F.octet_length("html") >= SMALLEST_SHARED)
    shared = long_ones.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stored(shared.select("digest", "first"), "warc-shared"), "digest", "left")

    def members(batches):
        for batch in batches:
            out = []
            for page_id, url, text, digest, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "first"))):
                record = record_bytes(page_id, url, text.encode("utf-8"), digest, None if first == page_id else first, date)
                out.append(gzip.compress(record, 6, mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    writer = rows.mapInArrow(members, "member binary").select(F.col("member").cast("string")).write
    writer = writer.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
    largest = pages.agg(F.max(F.coalesce(F.octet_length("html"), F.lit(0)) + 3 * F.coalesce(F.octet_length("url"), F.lit(0)))).first()[0] or 0
    writer.option("maxRecordsPerFile", max(1, min(records_per_file, file_bytes // (largest + 1000)))).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and gap of the archives in ``folder``, one row each.

    All files are read, whatever their names, except those that Spark takes as hidden.
    Gaps have record_type 'gap' and null in the other record columns. A revisit
    has no content of its own, but the size and digest of the payload it repeats.
    """
    kinds = "file string, start long, end long, record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"

    def parsed(start, end, fields, block):
        if fields is None:
            return start, end, "gap", None, None, None, None, None, None
        http, _, body = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
        size, digest = len(body), hashlib.sha256(body).hexdigest()
        if fields["warc-type"] == "revisit":
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
            size, digest, body = int(length[1]) if length else None, fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, None
        return start, end, fields["warc-type"], fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest, body

    def records(batches):
        names = [x.split()[0] for x in kinds.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for item in salvage(content.as_py()):
                    rows.append((path, *parsed(*item)))
                    held += len(item[3])
                    if held > 1 << 25:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(records, kinds)


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold of each page."""
    folder = new_folder(spark, "warc")
    write_archives(table(spark, base_dir, "pages"), folder)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "file", "start",
    )
