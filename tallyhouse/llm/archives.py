"""Web archives: older ARC files are converted to WARC files, and these are read back.

An ARC file starts with a version block.  Its version decides which fields the line before every document has; the last
field declares the document's length.  The converter makes up what WARC asks for besides: record ids (from the archive's
name and the place in it, so that a repeated task gives the same ones), timestamps, record types and digests.  Where
several documents have the same payload, only the first one keeps it and the others are written as revisits.

Archives are read and written by Spark, so they may lie in any store that it reaches.  One task reads an archive from
front to back and holds it as stored, mostly compressed; documents are passed on in small batches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_arrow, saved

#: The line before each document, by the first number of the version block.
ARC_LINES = {
    b"1": re.compile(rb"(?P<url>.+) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<type>.*) (?P<length>\d+)"),
    b"2": re.compile(
        rb"(?P<url>.+) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<type>.*) (?P<code>\S+) (?P<checksum>\S+) (?P<location>\S+)"
        rb" (?P<offset>\d+) (?P<file>\S+) (?P<length>\d+)"
    ),
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "archive string, place long, record_id string, record_type string, captured string, url string, ip string, media_type string, "
    "head binary, payload binary, payload_bytes long, payload_digest string, block_digest string, head_digest string"
)
READ_BACK = (
    "archive string, place long, record_id string, record_type string, captured string, url string, refers_to_id string, "
    "head binary, payload binary, payload_bytes long, payload_digest string"
)
BATCH_BYTES = 4 << 20


def sha1(*parts: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    found = hashlib.sha1()
    for part in parts:
        found.update(part)
    return base64.b32encode(found.digest()).decode()


def instant(digits: str) -> str:
    """``20050309170000`` as ``2005-03-09T17:00:00Z``; missing digits stand for the start of the hour or day."""
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, its blank line included, and the payload."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _open(content: bytes):
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def arc_records(content: bytes, archive: str):
    """Yields every document of an ARC file as a row of ``RECORD``.

    The version block becomes a ``warcinfo`` record.  Lines that are no document's header are passed over, which leads
    back to the next document after a wrong length.
    """
    stream, layout = _open(content), None
    while line := stream.readline():
        place = stream.tell() - len(line)
        line = line.rstrip(b"\r\n")
        if layout is None:
            found = re.fullmatch(rb"(?P<url>filedesc:\S+) (?P<ip>\S+) (?P<date>\d{8,14}) .*?(?P<length>\d+)", line)
            if not found:
                raise ValueError(f"{archive} does not start with the version block of an ARC file")
        else:
            found = layout.fullmatch(line)
            if not found:
                continue
        block = stream.read(int(found["length"]))
        url, media = found["url"].decode(errors="replace"), found["type"].decode(errors="replace") if layout else ""
        if layout is None:
            version, origin = (block.split(b"\n")[0].split(b" ", 2) + [b""] * 2)[:3:2]
            layout = ARC_LINES.get(version)
            if layout is None:
                raise ValueError(f"{archive} has the unknown version {version.decode(errors='replace')}")
            kind, head = "warcinfo", b""
            payload = b"isPartOf: %s\r\nformat: ARC %s\r\noperator: %s\r\n" % (url.removeprefix("filedesc://").encode(), version, origin.strip())
        elif block.startswith(b"HTTP/"):
            kind, (head, payload) = "response", split_http(block)
        else:
            kind, head, payload = "resource", b"", block
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive.rsplit('/', 1)[-1]}#{place}")
        yield (
            archive, place, f"<urn:uuid:{name}>", kind, instant(found["date"].decode()), url, found["ip"].decode(errors="replace"), media,
            head, payload, len(payload), sha1(payload), sha1(head, payload), sha1(head),
        )


def warc_records(content: bytes, archive: str):
    """Yields every record of a WARC file as a row of ``READ_BACK``; revisits have neither payload nor its size."""
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        place, fields = stream.tell() - len(line), {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        head, payload = split_http(block) if "application/http" in fields.get("content-type", "") else (b"", block)
        kind = fields["warc-type"]
        stored = (None, None, fields.get("warc-payload-digest", "").removeprefix("sha1:")) if kind == "revisit" else (payload, len(payload), sha1(payload))
        yield (archive, place, fields["warc-record-id"], kind, fields["warc-date"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), head, *stored)


def _parse(batches, parse, names: list[str], payloads: bool):
    kept = names.index("payload")
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows, size = [], 0
            for row in parse(content.as_py(), path):
                size += len(row[kept] or b"") if payloads else 256
                rows.append(row if payloads else (*row[:kept], None, *row[kept + 1 :]))
                if size > BATCH_BYTES:
                    yield _batch(rows, names)
                    rows, size = [], 0
            yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.binary() if n in ("head", "payload") else pa.int64() if n in ("place", "payload_bytes") else pa.string() for n in names]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def _archives(spark: SparkSession, path: str, parse, schema: str, payloads: bool) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_arrow(files, partial(_parse, parse=parse, names=names, payloads=payloads), schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The documents of all ARC files under ``path``; without ``payloads`` only what is known about them."""
    return _archives(spark, path, arc_records, RECORD, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under ``path``."""
    return _archives(spark, path, warc_records, READ_BACK, payloads)


def http_field(name: str) -> Column:
    """The value of a field in the HTTP head of a record, null if it has none."""
    value = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*(.*?)\r?$", 1)
    return F.when(value != "", value)


def revisits(records: DataFrame, order: list[Column], least_bytes: int = 0) -> DataFrame:
    """Responses whose payload an earlier one in ``order`` has too: (archive, place) and that one's id, url and time.

    Payloads under ``least_bytes`` are never revisits.
    """
    pages = records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes))
    one = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], "archive", "place", "record_id", "url", "captured")
    same = ["payload_digest", "payload_bytes"]
    firsts = pages.groupBy(*same).agg(F.min(one).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = pages.select("archive", "place", "record_id", *same).join(firsts, same).where("record_id != first.record_id")
    return later.select("archive", "place", *(F.col(f"first.{c}").alias(f"first_{c}") for c in ("record_id", "url", "captured")))


def _header() -> Column:
    """The lines in front of a record's block; lines without a value are left out."""
    again = F.col("first_record_id").isNotNull()
    http = F.col("record_type") == "response"
    known = ~F.col("ip").isin("0.0.0.0", "-")
    lines = {
        "WARC-Type": F.when(again, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("captured"),
        "WARC-Target-URI": F.when(F.col("record_type") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when(known & (F.col("record_type") != "warcinfo"), F.col("ip")),
        "WARC-Payload-Digest": F.when(http, F.concat(F.lit("sha1:"), "payload_digest")),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), F.when(again, F.col("head_digest")).otherwise(F.col("block_digest"))),
        "WARC-Profile": F.when(again, REVISIT),
        "WARC-Refers-To": F.col("first_record_id"),
        "WARC-Refers-To-Target-URI": F.col("first_url"),
        "WARC-Refers-To-Date": F.col("first_captured"),
        "Content-Type": F.when(http, "application/http; msgtype=response").when(F.col("record_type") == "warcinfo", "application/warc-fields").otherwise(F.col("media_type")),
        "Content-Length": (F.length("head") + F.when(again, 0).otherwise(F.col("payload_bytes"))).cast("string"),
    }
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()), F.lit("\r\n"))


def convert_arc(
    spark: SparkSession, source: str, target: str, order: list[Column] | None = None, least_bytes: int = 0, archive_bytes: int = 256 << 20
) -> None:
    """Writes the documents of all ARC files under ``source`` as compressed WARC files into the new folder ``target``.

    Among responses with equal payloads of at least ``least_bytes`` the first in ``order`` (by default the earliest
    capture) is written whole.  Archives hold about ``archive_bytes`` before compression.  A source without documents
    gives archives without any.
    """
    facts = saved(read_arc(spark, source, payloads=False), "archive-facts")
    later = saved(revisits(facts, order or [F.col("captured"), F.col("url")], least_bytes), "archive-revisits")
    mean = facts.agg(F.avg(F.col("payload_bytes") + F.length("head") + 600)).first()[0] or archive_bytes
    records = read_arc(spark, source).join(later, ["archive", "place"], "left")
    payload = F.when(F.col("first_record_id").isNull(), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(_header().cast("binary"), "head", payload).cast("string")
    writer = records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(archive_bytes / mean))).text(target)


def resolve(records: DataFrame) -> DataFrame:
    """Responses and revisits of ``records``; a revisit gets the payload size of the response that it refers to.

    Adds first_head: the HTTP head of that response, null for responses themselves.
    """
    pages = records.where(F.col("record_type").isin("response", "revisit"))
    named = pages.where("refers_to_id is not null").select("refers_to_id").distinct()
    firsts = pages.join(named.withColumnRenamed("refers_to_id", "record_id"), "record_id").select(
        F.col("record_id").alias("refers_to_id"), F.col("head").alias("first_head"), F.col("payload_bytes").alias("_bytes")
    )
    return pages.join(firsts, "refers_to_id", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes")
