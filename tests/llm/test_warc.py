import collections

import pytest

from quarry.llm import warc


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    html = [None, "", "<p>é</p>", "x" * 100_000, "<p>é</p>", "WARC/1.1\r\n\r\n", "\r\n\r\n", "<p>é</p>", "a\x00b"]
    rows = [(i, f"https://site.example/{i % 3}\r\nX: y" if i else None, h, "extra") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows + [(None, "u", "v", "w")], "page_id long, url string, html string, payload string")
    warc.register(spark)
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.archive_pages(pages.repartition(3), path)
    return html, path


def test_round_trip(spark, archive):
    html, path = archive
    groups = collections.defaultdict(list)
    for i, h in enumerate(html):
        groups[h or ""].append(i)
    rows = {warc_id(r): r for r in spark.read.format("warc").load(path).collect()}
    assert sorted(rows) == list(range(len(html)))
    for i, h in enumerate(html):
        data, stored = (h or "").encode(), groups[h or ""][-1]
        r = rows[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.payload_digest(data))
        assert (r.record_type, r.refers_to) == (("response", None) if i == stored else ("revisit", f"urn:page:{stored}"))
        assert r.payload == (data if i == stored else None)


def warc_id(row):
    return int(row.record_id.rpartition(":")[2])


def test_filters_and_skipped_payloads(spark, archive):
    _, path = archive
    records = spark.read.format("warc").option("payload", "skip").load(path)
    revisits = records.where("record_type = 'revisit' and payload_bytes > 0")
    assert sorted(map(warc_id, revisits.collect())) == [2, 4]
    assert records.where("record_id in ('urn:page:3', 'urn:page:5')").count() == 2
    assert all(r.payload is None for r in records.collect())
    reader = warc.WarcReader(path, "skip")
    left = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 3)]))
    assert len(left) == 1 and reader.wanted == [("record_type", frozenset(["revisit"]))]


def test_short_payloads_are_all_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.register(spark)
    warc.archive_pages(pages, f"{tmp_path}/a", least_revisit_bytes=3)
    assert {r.record_type for r in spark.read.format("warc").load(f"{tmp_path}/a").collect()} == {"response"}
    warc.archive_pages(pages.limit(0), f"{tmp_path}/b")
    assert spark.read.format("warc").load(f"{tmp_path}/b").count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """Plain and compressed files, other digests, a damaged payload, and records without an HTTP header."""
    import gzip
    import hashlib

    body = "<p>é</p>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 9999\r\nTransfer-Encoding: chunked\r\n\r\n"

    def record(number, digest, block=http + body, kind="response", content="application/http; msgtype=response"):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nContent-Type: {content}\r\n"
        head += f"WARC-Payload-Digest: {digest}\r\n" if digest else ""
        return head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    records = [
        record(1, f"sha256:{hashlib.sha256(body).hexdigest()}"), record(2, "sha1:" + warc.payload_digest(b"other")),
        record(3, "crc99:1234"), record(4, None, b"software: x\r\n", "warcinfo", "application/warc-fields"),
        record(5, "sha1:" + warc.payload_digest(body)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    expected = [(1, True, body), (2, False, body), (3, None, body), (4, None, b"software: x\r\n"), (5, True, body)]
    assert sorted(((warc_id(r), r.intact, bytes(r.payload)) for r in rows), key=lambda e: e[0]) == sorted(expected * 2, key=lambda e: e[0])
    assert all(r.payload_bytes == len(r.payload) for r in rows)
    skipped = spark.read.format("warc").option("payload", "skip").load(str(tmp_path)).where("record_type = 'warcinfo'").collect()
    assert [r.payload_bytes for r in skipped] == [13, 13]
