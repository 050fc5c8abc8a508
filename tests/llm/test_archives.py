"""ARC files written here byte by byte, converted and read back."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import archives as a

BLOCK = {
    1: b"1 0 Old Crawler\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 Old Crawler\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def arc(version, documents):
    """A made-up ARC file; documents are (url, date, content type, bytes)."""
    def line(url, ip, date, kind, size):
        more = b"" if version == 1 else b" 200 - - 0 old.arc"
        return b"%s %s %s %s%s %d\n" % (url.encode(), ip, date.encode(), kind.encode(), more, size)

    out = line("filedesc://old.arc", b"0.0.0.0", "20040102", "text/plain", len(BLOCK[version])) + BLOCK[version]
    for url, date, kind, body in documents:
        out += b"\n" + line(url, b"10.0.0.9", date, kind, len(body)) + body
    return out + b"\n"


def http(payload, number):
    return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % number + payload


TRAP = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\nhttp://x/ 1.1.1.1 20040101000000 text/html 5\n"
PAGES = {
    5: ("http://a.example/one two", "20040102030405", b"same text"),
    3: ("http://b.example/", "20040102030406", b"same text"),
    9: ("http://c.example/", "20050102030405", b"same text"),
    4: ("http://d.example/", "20040102", b""),
    2: ("http://e.example/", "20040102030405", b""),
    7: ("http://f.example/\xfc", "20040102030405", bytes(range(256)) * 3),
    8: ("http://g.example/", "20040102030405", TRAP),
}


@pytest.fixture(scope="module")
def old(tmp_path_factory):
    folder = tmp_path_factory.mktemp("arc")
    rows = [(url, date, "text/html; charset=x", http(body, n)) for n, (url, date, body) in PAGES.items()]
    (folder / "first.arc").write_bytes(arc(1, rows[:4]))
    (folder / "second.arc.gz").write_bytes(gzip.compress(arc(2, rows[4:] + [("dns:g.example", "20040102030405", "text/dns", b"10.0.0.9")])))
    return str(folder)


@pytest.mark.parametrize("least", [0, 1])
def test_documents_come_back_byte_by_byte(spark, old, tmp_path, least):
    number = a.http_field("X-Number").cast("long")
    a.convert_arc(spark, old, str(tmp_path / "warc"), [number], least)
    records = a.resolve(a.read_warc(spark, str(tmp_path / "warc"))).withColumn("n", number)
    found = {r.n: r for r in records.withColumn("first", F.expr("regexp_extract(cast(first_head as string), 'X-Number: ([0-9]+)', 1)")).collect()}
    assert found.keys() == PAGES.keys()
    for n, (url, date, body) in PAGES.items():
        r = found[n]
        same = [k for k, p in PAGES.items() if p[2] == body and len(body) >= least]
        first = min(same, default=n)
        assert (r.record_type, r.first) == (("response", None) if n == first else ("revisit", str(first)))
        assert r.payload == (body if n == first else None)
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.url, r.captured) == (url, a.instant(date))


def test_other_records_and_stable_ids(spark, old, tmp_path):
    for name in ("one", "two"):
        a.convert_arc(spark, old, str(tmp_path / name), archive_bytes=1)
    one, two = (a.read_warc(spark, str(tmp_path / n)).where("record_type not in ('response', 'revisit')") for n in ("one", "two"))
    assert sorted((r.record_type, r.url) for r in one.collect()) == [("resource", "dns:g.example"), ("warcinfo", None), ("warcinfo", None)]
    assert {r.record_id for r in one.collect()} == {r.record_id for r in two.collect()}
    assert one.where("record_type = 'resource'").first().payload == b"10.0.0.9"


def test_archive_without_documents(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "empty.arc").write_bytes(arc(1, []))
    a.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert a.resolve(a.read_warc(spark, str(tmp_path / "warc"))).count() == 0
