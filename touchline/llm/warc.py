"""Writing web pages as WARC archives, and reading archives back even where they are damaged.

Spark's own text writer lays out the records. In a plain archive a record is one value, and
the empty lines that end it are the separator. In a gzip archive every record is a member of
its own, so that damage to one leaves the others readable; the separator is the zero byte
that a member ends with. The reader checks every record.
Where a check fails it searches for the next valid gzip member or version line, goes on
there, and reports the bytes between as a gap.
"""

import base64
import gzip
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.workers import batch, ship_package, written

RECORDS = "file string, offset bigint, length bigint, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary, damage string"
_RECORDS = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORDS.split(", "))])
_VERSION, _MEMBER = re.compile(rb"WARC/\d\.\d\r\n"), re.compile(rb"\x1f\x8b\x08")
_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_END = b"\r\n\r\n"
#: How many pages an archive takes, by their size class.
_MOST_RECORDS = (4096, 256, 16, 1)


@F.arrow_udf(T.StringType())
def _base32(hexadecimal: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(bytes.fromhex(x.as_py())).decode() for x in hexadecimal], pa.string())


@F.arrow_udf(T.BinaryType())
def _member(records: pa.Array) -> pa.Array:
    """Each record as a gzip member without its last byte, which is zero."""
    out = []
    for record in records:
        packed = gzip.compress(record.as_buffer(), 6, mtime=0)
        # The last byte counts the record's size in units of 16 MiB; an empty member behind a larger one ends in zero again.
        out.append((packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1])
    return pa.array(out, pa.binary())


def write_pages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write one record for each row of `pages` (page_id, url, html) into archives in a new folder.

    With `compression` gzip, every record is a gzip member; the files then still end in .txt.
    The payload is the html in UTF-8, a null one is empty. Of rows with equal payloads, that
    with the least page_id becomes a response and the others revisit it without the payload.
    Rows that repeat a page_id get a record each, and a table without rows gives archives without records.

    Equal payloads are found by their digests alone, so no html is gathered with its copies.
    Large pages go to archives of their own with fewer records, so that every archive holds up to
    256 MiB before packing, or a single page.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("sha"))
    digests = written(pages.select("page_id", "size", "sha"), "payload-digests")
    firsts = digests.groupBy("sha", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    copies = digests.join(written(firsts, "repeated-payloads"), ["sha", "size"]).where("NOT page_id <=> first")
    copies = written(copies.select(F.col("page_id").alias("copy"), F.col("sha").alias("same"), "first").distinct(), "revisits")
    pages = pages.join(copies, F.col("page_id").eqNullSafe(F.col("copy")) & (F.col("sha") == F.col("same")), "left").withColumn("digest", _base32("sha"))
    response = F.col("first").isNull() | F.col("page_id").eqNullSafe(F.col("first"))
    name = F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END.decode()))
    fields = {
        "WARC-Type": F.when(response, "response").otherwise("revisit"),
        "WARC-Record-ID": name,
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(~response, F.format_string("<urn:page:%s>", F.col("first").cast("string"))),
        "WARC-Profile": F.when(~response, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.when(response, F.col("size")).otherwise(0)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    record = F.concat(header, F.lit(_END.decode()), http, F.when(response, F.col("html")).otherwise(""))
    separator = _END.decode()
    if compression == "gzip":
        record, separator, compression = _member(F.concat(record, F.lit(separator))).cast("string"), "\0", "none"
    sizes = digests.select(_size_class().alias("class")).distinct().collect() or [(0,)]
    for (number,) in sizes:
        writer = pages.where(_size_class() == number).select(record.alias("value")).write.mode("append")
        writer.option("lineSep", separator).option("compression", compression).option("maxRecordsPerFile", _MOST_RECORDS[number]).text(folder)


def _size_class() -> Column:
    """The place in _MOST_RECORDS of a page's size: up to 64 KiB, 1 MiB, 16 MiB, or more."""
    return F.when(F.col("size") <= 1 << 16, 0).when(F.col("size") <= 1 << 20, 1).when(F.col("size") <= 1 << 24, 2).otherwise(3)


def _record(data: bytes, at: int) -> tuple[int, tuple] | str:
    """The end and the fields of the record at a place, or what is wrong with it."""
    if not _VERSION.match(data, at):
        return "no version line"
    head = data.find(_END, at)
    if head < 0:
        return "header without end"
    fields = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, v in _FIELD.findall(data, at, head)}
    size = fields.get(b"content-length", "")
    if not (size.isascii() and size.isdigit()):
        return "no content length"
    start = head + len(_END)
    end = start + int(size)
    if data[end : end + len(_END)] != _END:
        return "content length does not meet the end of the record"
    kind, payload, full = fields.get(b"warc-type"), data[start:end], int(size)
    if fields.get(b"content-type", "").startswith("application/http") and _END in payload:
        http, payload = payload.split(_END, 1)
        declared = re.search(rb"^content-length:[ \t]*(\d+)", http, re.IGNORECASE | re.MULTILINE)
        full = int(declared[1]) if declared and kind == "revisit" else len(payload)
    digest = fields.get(b"warc-payload-digest", "").removeprefix("sha1:") or None
    if digest and kind != "revisit" and len(digest) == 32 and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return "payload does not match its digest"
    ids = [fields.get(k) for k in (b"warc-record-id", b"warc-target-uri", b"warc-refers-to")]
    return end + len(_END), (kind, *ids, digest, full, payload, None)


def _members(data: bytes):
    """The parts of an archive: offset, end, bytes and damage. A plain archive is one part; of a damaged gzip member, what could be unpacked."""
    if not _MEMBER.match(data) and (_VERSION.search(data) or not _MEMBER.search(data)):
        yield 0, len(data), data, None
        return
    at = 0
    while at < len(data):
        stream, out, damage = zlib.decompressobj(31), [], None
        try:
            for i in range(at, len(data), 1 << 16):
                before = stream.copy()
                out.append(stream.decompress(data[i : i + (1 << 16)]))
                if stream.eof:
                    break
            end = min(i + (1 << 16), len(data)) - len(stream.unused_data)
            damage = None if stream.eof else "gzip member without end"
        except zlib.error:
            damage = "damaged gzip member"
            out.append(_until_damage(before, data[i : i + (1 << 16)]))
        if damage:
            after = _MEMBER.search(data, at + 1)
            while after and not _starts_record(data, after.start()):
                after = _MEMBER.search(data, after.start() + 1)
            end = after.start() if after else len(data)
        yield at, end, b"".join(out), damage
        at = end


def _until_damage(stream, packed: bytes) -> bytes:
    """What can be unpacked before the damaged place; a failing call returns nothing of its input."""
    out = []
    try:
        for i in range(len(packed)):
            out.append(stream.decompress(packed[i : i + 1]))
    except zlib.error:
        pass
    return b"".join(out)


def _starts_record(data: bytes, at: int) -> bool:
    try:
        return bool(_VERSION.match(zlib.decompressobj(31).decompress(data[at : at + 4096], 64)))
    except zlib.error:
        return False


def read_archive(data: bytes):
    """All records and gaps of an archive, as tuples of the fields of RECORDS behind `file`.

    Offsets and lengths count unpacked bytes of the gzip member from its own offset on;
    a gap of a packed archive that could not be unpacked counts packed bytes.
    """
    for base, end, part, damage in _members(data):
        at = 0
        while at < len(part):
            found = _record(part, at)
            if isinstance(found, str):
                after = _VERSION.search(part, at + 1)
                while after and part[after.start() - 1 : after.start()] != b"\n" and isinstance(_record(part, after.start()), str):
                    after = _VERSION.search(part, after.start() + 1)
                stop = after.start() if after else len(part)
                yield base + at, stop - at, "gap", None, None, None, None, None, None, found
                at = stop
            else:
                yield base + at, found[0] - at, *found[1]
                at = found[0]
        if damage:
            yield base, end - base, "gap", None, None, None, None, None, None, damage


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under a path, plain or gzip, and their gaps (`record_type` gap, with `damage`).

    An archive is read by one task, so it has to fit into memory; `write_pages` bounds their size.
    """
    ship_package(spark)

    def read(batches):
        for rows in batches:
            for name, content in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                held, size = [], 0
                for record in read_archive(content.as_py()):
                    held.append((name, *record))
                    size += len(record[8] or b"")
                    if size > 1 << 22 or len(held) > 1000:
                        yield batch(_RECORDS, *zip(*held, strict=True))
                        held, size = [], 0
                if held:
                    yield batch(_RECORDS, *zip(*held, strict=True))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)
