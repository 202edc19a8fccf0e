import hashlib
import io
import tempfile
import zlib

from pyspark.sql import functions as F

from commentpulse.llm.warc import read_archives, read_records, record_bytes, with_revisits, write_archives

BIG = b"<p>same page</p>" * 100
# Made-up pages.
PAGES = [(1, "http://a.example/1", BIG), (2, "http://a.example/2\r\nWARC-Type: fake", BIG), (3, None, BIG), (4, "u", b"small"),
         (5, "u", b"small"), (6, "u", None), (7, "u", b""), (8, "u", bytes(range(256)) * 20000), (3, None, BIG), (None, "u", BIG)]


def test_round_trip(table):
    pages = table(PAGES, "record_id long, uri string, payload binary")
    archives = write_archives(with_revisits(pages), tempfile.mkdtemp(prefix="archives-"), archive_bytes=20_000)
    got = read_archives(archives).collect()
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest) for r in got) == sorted(
        ("" if i is None else str(i), len(p or b""), hashlib.sha1(p or b"").hexdigest()) for i, _, p in PAGES)
    assert all(r.problem is None for r in got)
    kinds = {r.record_id: (r.record_type, r.refers_to) for r in got}
    assert kinds["1"] == kinds["2"] == kinds[""] == ("revisit", "3")
    assert all(kinds[k] == ("response", None) for k in "345678")
    assert next(r.payload for r in got if r.record_id == "8") == PAGES[7][2]


def test_no_pages(table):
    archives = write_archives(with_revisits(table([], "record_id long, uri string, payload binary")), tempfile.mkdtemp(prefix="archives-"))
    assert read_archives(archives).count() == 0


def member(data):
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def test_faults_are_reported():
    # Records that were damaged on purpose.
    good = record_bytes("1", "u", b"payload")
    assert [r["problem"] for r in read_records(io.BytesIO(member(good) * 2))] == [None, None]
    changed = member(good.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))
    assert [r["problem"] for r in read_records(io.BytesIO(changed + member(good)))] == ["the block's digest differs", None]
    for broken in (member(good)[:-20], member(good[:-10]), b"not gzip", member(b"no header\r\n\r\n")):
        found = list(read_records(io.BytesIO(member(good) + broken)))
        assert found[0]["problem"] is None and found[-1]["problem"] and len(found) == 2


def test_hot_payload_is_kept_once(spark):
    pages = spark.range(500).select(F.col("id").alias("record_id"), F.lit("u").alias("uri"), F.lit(BIG).alias("payload"))
    assert with_revisits(pages).groupBy("refers_to").count().orderBy("refers_to").collect() == [(None, 1), (499, 499)]
