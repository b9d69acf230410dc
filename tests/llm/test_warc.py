"""Pages written to archives and read back, also from archives damaged on purpose."""

import gzip
import hashlib

from tavola.llm.warc import read_archives, record, salvage, write_archives


def test_round_trip(spark, tmp_path):
    big, other = "<p>é</p>" * 200, "x" * 999
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/\n3", big), (4, "u", other), (5, "u", other),
            (6, "u", None), (7, "u", ""), (8, "u", "a\r\n\r\nWARC/1.1\r\nb"), (None, "u", "no id"), (9, "u", "y" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as digest")
    write_archives(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == len(rows)
    for page, url, html in rows:
        raw, row = (html or "").encode(), got[page]
        revisit = page in (1, 2)
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == raw
        assert row.damage is None
    write_archives(pages.where("false"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_damage_costs_only_the_damaged_records():
    plain = [record(i, "u", b"page %d " % i * 50, hashlib.sha1(b"page %d " % i * 50).hexdigest(), None) for i in range(6)]
    for parts in (plain, [gzip.compress(x) for x in plain]):
        starts = [sum(map(len, parts[:i])) for i in range(7)]
        broken = bytearray(b"".join(parts))
        broken[starts[2] + len(parts[2]) // 2] ^= 0xFF  # damage made up for this test
        data = bytes(broken[: starts[5] + 40])
        got = list(salvage(data))
        assert [x[2]["page_id"] for x in got if isinstance(x[2], dict)] == [0, 1, 3, 4]
        assert [x[:2] for x in got if isinstance(x[2], str)] == [(starts[2], starts[3]), (starts[5], len(data))]
    assert list(salvage(b"")) == []
    assert [x[:2] for x in salvage(b"noise")] == [(0, 5)]


def test_a_member_with_many_records_loses_only_the_damaged_ones():
    bodies = [hashlib.sha512(b"%d" % i).hexdigest().encode() * 20 for i in range(6)]
    plain = [record(i, "u", x, hashlib.sha1(x).hexdigest(), None) for i, x in enumerate(bodies)]

    def pages(data):
        found = list(salvage(data))
        return [x[2]["page_id"] for x in found if isinstance(x[2], dict)], [x for x in found if isinstance(x[2], str)]

    # The damage in these archives is made up for this test.
    bad = [*plain[:2], plain[2].replace(bodies[2][:9], b"x" * 9), *plain[3:]]
    whole, after = gzip.compress(b"".join(bad)), gzip.compress(record(9, "u", b"z", hashlib.sha1(b"z").hexdigest(), None))
    kept, gaps = pages(whole + after)
    start = len(plain[0] + plain[1])
    assert kept == [0, 1, 3, 4, 5, 9]
    assert [x[:2] for x in gaps] == [(0, len(whole))] and f"bytes {start} to {start + len(plain[2])} " in gaps[0][2]
    for level in (0, 6):
        packed = gzip.compress(b"".join(plain), level)
        kept, gaps = pages(packed[: len(packed) * 3 // 4] + after)
        assert kept == [0, 1, 2, 3, 9] and gaps
        kept, gaps = pages(packed[:-8] + b"12345678" + after)
        assert kept == [0, 1, 2, 3, 4, 5, 9] and len(gaps) == 1


def test_long_headers_are_read_back():
    data = gzip.compress(record(1, "u" * 100_000, b"page", hashlib.sha1(b"page").hexdigest(), None))
    assert [len(x[2]["url"]) for x in salvage(data)] == [100_000]
