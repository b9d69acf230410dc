"""WARC archives of web pages, and a reader that salvages damaged ones.

Archives are gzip files with a member for each record. Pages with equal bodies
are stored once: the others become revisit records that refer to it.

The reader checks each record: the member's own checksum, the header lines, the
stated length and the payload's digest. Where a check fails, it searches for
the next gzip member or version line that passes, goes on there, and reports
the bytes between as a gap. Inside a member it searches in the same way, so a
bad record costs no other one there, and it uses what inflates before an error.
It also reads archives that aren't compressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are always stored, as a revisit record would save nothing.
LEAST_REVISIT = 1_000
#: Records in an archive at most, so that one fits into a task's memory.
ARCHIVE_RECORDS = 10_000
#: Spark puts this between records: an empty gzip member, which readers skip.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LINE_END = re.compile(rb"\r\n")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_DATE = b"1970-01-01T00:00:00Z"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` of ``page_id, url, html``.

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, that with the largest
    ``page_id`` is stored and the others refer to it.
    """
    df = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                      F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    df = df.withColumn("digest", F.sha1("payload"))
    stored = (df.where(F.length("payload") >= LEAST_REVISIT).groupBy(F.col("digest").alias("of"))
              .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return df.join(stored, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to"))


def record_id(page_id: int | None) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id is None else b"%d" % page_id)


def page_of(record: bytes | None) -> int | None:
    found = re.fullmatch(rb"<urn:page:(-?\d+)>", record or b"")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record, not compressed."""
    block = _HTTP + (payload if refers_to is None else b"")
    lines = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
             b"WARC-Record-ID: " + record_id(page_id), b"WARC-Date: " + _DATE,
             b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)),
             b"WARC-Payload-Length: %d" % len(payload)]
    if url is not None:
        lines.append(b"WARC-Target-URI: " + re.sub(rb"[\r\n]+", b"%0A", url.encode()))
    if refers_to is not None:
        lines += [b"WARC-Refers-To: " + record_id(refers_to),
                  b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [b"Content-Type: application/http;msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as WARC archives to the new folder ``path``.

    A null ``html`` is an empty payload, a null ``url`` is left out, and a null
    ``page_id`` gives a record without a number. Repeated rows are all written.
    """

    def members(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [gzip.compress(record(**row), 6, mtime=0) for row in batch.to_pylist()], pa.binary())], names=["member"])

    # The text writer stores the bytes as they are and handles retried tasks on every file system.
    (with_revisits(pages).mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def inflate(data: memoryview, start: int) -> tuple[bytes, int, str]:
    """What inflates of the gzip member at ``start``, where that ends, and the damage there, if any."""
    member, out, at = zlib.decompressobj(31), [], start
    try:
        while not member.eof:
            if at >= len(data):
                return b"".join(out), at, "the member is cut off"
            out.append(member.decompress(data[at:at + 65_536]))
            at = min(at + 65_536, len(data))
    except zlib.error as error:
        # The failed call gave nothing back, so its part is read again in single bytes.
        member = zlib.decompressobj(31)
        out = [member.decompress(data[start:at])]
        with suppress(zlib.error):
            while at < len(data):
                out.append(member.decompress(data[at:at + 1]))
                at += 1
        return b"".join(out), at, str(error)
    return b"".join(out), at - len(member.unused_data), ""


def parse(data: bytes | memoryview, start: int) -> tuple[dict, int]:
    """The fields and the end of the record at ``start``; an error if a check fails."""
    version = _VERSION.match(data, start)
    if not version:
        raise ValueError("no record header")
    fields, begin = {}, version.end()
    while True:
        end = _LINE_END.search(data, begin)
        if not end:
            raise ValueError("no record header")
        line, begin = bytes(data[begin:end.start()]), end.end()
        if not line:
            break
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("a header line without a name")
        fields[name.strip().lower()] = value.strip()
    size = int(fields[b"content-length"])
    block = bytes(data[begin:begin + size])
    if size < 0 or bytes(data[begin + size:begin + size + 4]) != b"\r\n\r\n":
        raise ValueError("the length is wrong")
    payload = block.partition(b"\r\n\r\n")[2] if b"application/http" in fields.get(b"content-type", b"") else block
    named = fields.get(b"warc-payload-digest", b"")
    digest = base64.b32decode(named[5:]) if named.startswith(b"sha1:") else hashlib.sha1(payload).digest()
    kind = fields.get(b"warc-type", b"")
    if kind != b"revisit" and hashlib.sha1(payload).digest() != digest:
        raise ValueError("the payload's digest is wrong")
    length = int(fields.get(b"warc-payload-length", len(payload))) if kind == b"revisit" else len(payload)
    return {"page_id": page_of(fields.get(b"warc-record-id")), "record_type": kind.decode("utf-8", "replace"),
            "url": fields[b"warc-target-uri"].decode("utf-8", "replace") if b"warc-target-uri" in fields else None,
            "refers_to": page_of(fields.get(b"warc-refers-to")), "payload_bytes": length,
            "payload_digest": digest.hex(), "payload": None if kind == b"revisit" else payload}, begin + size + 4


def member_records(data: memoryview, start: int) -> tuple[list[dict | str], int, str]:
    """The records and the gaps in the gzip member at ``start``, its end, and its own damage; an error if no record is left."""
    content, end, damage = inflate(data, start)
    found = list(salvage(content, members=False))
    gaps = [x[2] for x in found if isinstance(x[2], str)]
    # Where a member's only record passes its checks and the member doesn't, the damage is in that record's header.
    if (gaps or damage) and len(found) - len(gaps) <= (not gaps):
        raise ValueError(damage or gaps[0])
    return [f"{x} (bytes {a} to {b} of the member's contents)" if isinstance(x, str) else x for a, b, x in found], end, (
        damage and f"{damage} (after {len(content)} bytes of the member's contents)")


def salvage(data: bytes, members: bool = True):
    """``(start, end, fields)`` of each record, and ``(start, end, reason)`` of each gap, in order.

    What a gzip member holds has the member's place, and the reason of a gap in
    it says where in the contents it is. Without ``members``, only records that
    aren't compressed are searched for.
    """
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        found, damage, end = [], "", at + 1
        try:
            if members and data.startswith(_MEMBER, at):
                found, end, damage = member_records(view, at)
            else:
                fields, end = parse(view, at)
                found = [fields]
        except (ValueError, KeyError) as error:
            damage = str(error)
        if gap is not None and (found or not damage):
            yield gap, at, reason
            gap = None
        yield from ((at, end, x) for x in found)
        if not damage:
            at = end
            continue
        if gap is None:
            gap, reason = at, damage
        # A damaged member may seem to go on into the next one, but records that were read from it aren't read again.
        version = _VERSION.search(data, end)
        starts = [x for x in (data.find(_MEMBER, at + 1) if members else -1, version.start() if version else -1) if x >= 0]
        at = min(starts, default=len(data))
    if gap is not None:
        yield gap, len(data), reason


RECORDS = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("damage", pa.string()), ("page_id", pa.int64()),
    ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC archives in ``path``, damaged ones included.

    Returns a row for each record and for each gap: ``file``, ``start`` and
    ``end`` in it, ``damage`` (why a gap was quarantined; null for records),
    ``page_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in hex) and ``payload`` (null for revisits).
    """

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for start, end, found in salvage(content.as_py()):
                    rows.append({"file": name.as_py(), "start": start, "end": end}
                                | ({"damage": found} if isinstance(found, str) else found))
                    size += len(rows[-1].get("payload") or b"") + 200
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        read, "file string, start bigint, end bigint, damage string, page_id bigint, record_type string, url string, "
              "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")
