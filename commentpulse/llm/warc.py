"""WARC archives: write records with payload de-duplication, and read them back.

An archive is a sequence of gzip members, one per record. The reader goes through
it front to back: it inflates a member in small steps, takes the record's header
up to the blank line, then exactly as many bytes as ``Content-Length`` says, and
checks the digests. Memory stays at one record, whatever the archive's size.

Archives are files in a folder that all executors share and that ``pyarrow.fs``
can open (a mounted folder, ``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import work_folder
from commentpulse.sources.tables import landed

ARCHIVE_BYTES = 64_000_000  # a new archive is begun beyond this size
REVISIT_BYTES = 1000  # payloads from this size on are stored once
CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class BrokenArchive(ValueError):
    """The archive ends early or doesn't follow the format."""


# --- writing ---------------------------------------------------------------

def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(text: str) -> str:
    """``text`` on one line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in text)


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None,
                 date: str = UNKNOWN_DATE) -> bytes:
    """One record: a response, or with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:record:{_header_value(record_id)}>", "WARC-Date": date}
    if uri:
        fields["WARC-Target-URI"] = _header_value(uri)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:record:{_header_value(refers_to)}>"}
    fields |= {"WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def with_revisits(records: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to`` to ``records (record_id, uri, payload)``.

    Of records with equal payloads of at least ``revisit_bytes``, the one with
    the largest id keeps its payload (null ``refers_to``); the others refer to it.
    """
    keyed = records.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn(
        "digest", F.when(F.length("payload") >= revisit_bytes, F.sha2("payload", 256)))
    shared = (keyed.filter("digest is not null").groupBy("digest")
              .agg(F.max("record_id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return keyed.join(shared, "digest", "left").select(
        "record_id", "uri", "payload", F.when(~F.col("record_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records (record_id, uri, payload, refers_to)``; return the stored list of archives.

    Rows: ``archive`` (path), ``records``, ``bytes``. Only listed archives are
    complete; a task that is repeated after a failure writes new files and
    lists those.
    """
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, count, size, done = None, "", 0, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = record_bytes(*("" if row[k] is None and k == "record_id" else row[k]
                                        for k in ("record_id", "uri", "payload", "refers_to")))
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count, size))
        paths, counts, sizes = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64()),
                                          pa.array(sizes, pa.int64())], ["archive", "records", "bytes"])

    rows = records.select(F.col("record_id").cast("string"), "uri", "payload", F.col("refers_to").cast("string"))
    return landed(rows.mapInArrow(write, "archive string, records long, bytes long"), "archive-list")


# --- reading ---------------------------------------------------------------

class Members:
    """The inflated bytes of a file of gzip members, read in small steps."""

    def __init__(self, source):
        self.source, self.raw, self.ready, self.member = source, b"", bytearray(), None

    def _more(self) -> bool:
        """Inflate one more step of the current member; False at its end."""
        if self.member is None or self.member.eof:
            return False
        self.raw = self.raw or self.source.read(CHUNK)
        if not self.raw:
            raise BrokenArchive("the archive ends within a record")
        try:
            self.ready += self.member.decompress(self.raw, CHUNK)
        except zlib.error as e:
            raise BrokenArchive(f"not a gzip member: {e}") from e
        self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the file."""
        while self._more():
            self.ready.clear()
        self.ready.clear()
        if not self.raw:
            self.raw = self.source.read(CHUNK)
        self.member = zlib.decompressobj(31) if self.raw else None
        return bool(self.raw)

    def until(self, mark: bytes) -> bytes:
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self._more():
                raise BrokenArchive("a record's header doesn't end")
        found = bytes(self.ready[:at])
        del self.ready[:at + len(mark)]
        return found

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise BrokenArchive("a record is shorter than its Content-Length")
        found = bytes(self.ready[:n])
        del self.ready[:n]
        return found


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _id(value: str | None) -> str | None:
    return value and value.strip("<>").removeprefix("urn:record:")


def read_records(source):
    """Dicts of the records of an open archive, in order.

    ``problem`` tells what is wrong with a record: a digest that differs, or a
    framing error, after which nothing more of the archive can be read.
    """
    members = Members(source)
    while True:
        try:
            if not members.next_member():
                return
            head = members.until(b"\r\n\r\n")
            fields = _fields(head)
            if not head.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
                raise BrokenArchive("a member doesn't begin with a WARC header")
            block = members.take(int(fields["content-length"]))
            if members.take(4) != b"\r\n\r\n":
                raise BrokenArchive("a record is longer than its Content-Length")
        except BrokenArchive as e:
            yield {"problem": str(e)}
            return
        http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
        said, revisit, problem = fields.get("warc-payload-digest"), fields.get("warc-type") == "revisit", None
        if "warc-block-digest" in fields and fields["warc-block-digest"] != _digest(block):
            problem = "the block's digest differs"
        elif not revisit and said and said != _digest(payload):
            problem = "the payload's digest differs"
        size = _fields(http).get("content-length", "") if revisit else str(len(payload))
        yield {"record_id": _id(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
               "uri": fields.get("warc-target-uri"), "refers_to": _id(fields.get("warc-refers-to")),
               "payload_bytes": int(size) if size.isdigit() else None,
               "payload_digest": _hex(said) if said else hashlib.sha1(payload).hexdigest(),
               "payload": None if revisit else payload, "problem": problem}


def _hex(digest: str) -> str | None:
    """Lower-case hex of a ``sha1:`` digest in base 32; None for other forms."""
    kind, _, value = digest.partition(":")
    try:
        return base64.b32decode(value).hex() if kind == "sha1" else None
    except ValueError:
        return None


RECORD = {"record_id": pa.string(), "record_type": pa.string(), "uri": pa.string(), "refers_to": pa.string(),
          "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "problem": pa.string()}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives listed in column ``archive``, each read by one task.

    Rows: ``archive, record_id, record_type, uri, refers_to, payload_bytes,
    payload_digest`` (hex SHA-1), ``payload`` (null for revisits, or without
    ``payloads``) and ``problem`` (null for sound records).
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_stream(at, compression=None) as source:
                    rows, size = [], 0
                    for record in read_records(source):
                        size += len(record.get("payload") or b"")
                        rows.append(record if payloads else record | {"payload": None})
                        if len(rows) >= 5000 or size > 16_000_000:
                            yield _records(path, rows)
                            rows, size = [], 0
                    yield _records(path, rows)

    tasks = max(1, archives.count())  # a row is a whole archive: spread them evenly
    return archives.select("archive").repartition(tasks).mapInArrow(
        read, "archive string, record_id string, record_type string, uri string, refers_to string, "
              "payload_bytes long, payload_digest string, payload binary, problem string")


def _records(path: str, rows: list[dict]):
    return pa.RecordBatch.from_arrays([pa.array([path] * len(rows), pa.string()),
                                       *(pa.array([r.get(k) for r in rows], t) for k, t in RECORD.items())],
                                      ["archive", *RECORD])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, equal ones once, and report each page as the archives hold it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    archives = write_archives(with_revisits(pages), work_folder(spark, "archives"))
    return read_archives(archives, payloads=False).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"), "problem")
