"""Web archives (WARC): writing, normalising and reading.

An archive compressed as one gzip stream can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip
member of its own, and lists the members' offsets in a file beside the
archive.  Any record can then be read on its own, and a large archive by
many tasks.

Archives lie in a folder that all executors reach, named by a path or URI.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import shared_table

# Payloads below this size are always stored, even if an equal one is.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 10_000
_CHUNK = 1 << 20
INDEX_SCHEMA = "archive string, number long, offset long, length long"


def _open(path: str, mode: str) -> BinaryIO:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name) if mode == "r" else store.open_output_stream(name, compression=None)


def record_bytes(record: dict) -> bytes:
    """One WARC record.

    A ``refers_to`` makes it a revisit: it names the record that has the
    payload and keeps only the reply's head.
    """
    payload = record["payload"]
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n").encode()
    revisit = record["refers_to"] is not None
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if record['page_id'] is None else record['page_id']}>"),
              ("WARC-Date", record["date"]),
              ("WARC-Target-URI", "".join(c if " " < c else f"%{ord(c):02X}" for c in record["url"] or "")),
              ("WARC-Payload-Digest", f"sha256:{record['payload_digest']}")]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{record['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What ``record_bytes`` was given, but for the payload of a revisit; digest and size of the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    reply, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    said = next(int(line[15:]) for line in reply.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    page = fields["WARC-Record-ID"][10:-1]
    return {"page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": said if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
            "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
            "payload": None if revisit else payload}


# --- writing -----------------------------------------------------------------

def _write_batches(folder: str, date: str, records: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, stream, written = "", None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if stream is None:
                    # A task that runs again writes new files; only those named in the result count.
                    archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    target = _open(archive, "w")
                    stream, written = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=6, mtime=0), 0
                stream.write(record_bytes({k: batch.column(k)[row].as_py() for k in batch.schema.names} | {"date": date}))
                written += 1
                if written == records:
                    stream.close()
                    target.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [written]})
        if stream is not None:
            stream.close()
            target.close()
            yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [written]})
    return run


def write_archives(pages: DataFrame, folder: str, date: str, records_per_archive: int = RECORDS_PER_ARCHIVE) -> DataFrame:
    """Write a record per page (page_id, url, html) to archives in ``folder``, each one gzip stream.

    Of equal payloads of at least 100 bytes, the page with the smallest id
    is stored and the others revisit it.  NULL html is empty.  Rows that
    repeat an id with its payload are all stored, and so are rows without an id.  Returns (archive, records).
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    full = pages.select("page_id", "url", F.encode(html, "UTF-8").alias("payload"),
                        F.octet_length(html).cast("long").alias("payload_bytes"), F.sha2(html, 256).alias("payload_digest"))
    sizes = shared_table(full.select("page_id", "payload_bytes", "payload_digest"), "page_digests")
    stored = (sizes.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisits = shared_table(sizes.join(stored, "payload_digest").where(F.col("page_id") != F.col("first"))
                            .select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"),
                                    F.col("first").alias("refers_to")).distinct(), "revisits")
    ready = full.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("payload_digest") == F.col("_digest")), "left")
    records = ready.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                           "payload_bytes", "payload_digest", "refers_to")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    return shared_table(records.mapInArrow(_write_batches(folder, date, records_per_archive), "archive string, records long"),
                        "archives")


# --- normalising -------------------------------------------------------------

class _Counted(io.RawIOBase):
    """An output stream that knows how much was written."""

    def __init__(self, target: BinaryIO):
        self.target, self.size = target, 0

    def write(self, data: bytes) -> int:
        self.target.write(data)
        self.size += len(data)
        return len(data)


def split_members(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copy the records of a gzipped archive to ``target`` as one gzip member each.

    Yields each member's offset and length.  The source is inflated once, from
    start to end, and no more than a chunk of it is held, however long a
    record is.
    """
    out = _Counted(target)
    with gzip.GzipFile(fileobj=source) as stream, io.BufferedReader(stream, _CHUNK) as records:
        while True:
            head = []
            while (line := records.readline()) not in (b"\r\n", b""):
                head.append(line)
            if not head:
                if not line:
                    return
                continue  # blank lines between records
            if not line:
                raise EOFError("the archive ends within a record's head")
            left = next(int(x[15:]) for x in head if x.lower().startswith(b"content-length:")) + 4
            begin = out.size
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            out.write(member.compress(b"".join(head) + b"\r\n"))
            while left:
                data = records.read(min(left, _CHUNK))
                if not data:
                    raise EOFError("the archive ends within a record")
                out.write(member.compress(data))
                left -= len(data)
            out.write(member.flush())
            yield begin, out.size - begin


def _normalise_batches(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with _open(archive, "r") as source, _open(name, "w") as target:
                    members = list(split_members(source, target))
                with _open(f"{name}.idx", "w") as index:
                    index.write("".join(f"{offset} {length}\n" for offset, length in members).encode())
                yield pa.RecordBatch.from_pydict({"archive": [name], "records": [len(members)]})
    return run


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive named in ``archives`` with a gzip member per record, and an index beside it.

    The index, ``NAME.idx``, has a line "offset length" per record.  A
    stream cannot be entered half-way, so an archive is one task's work.
    Returns (archive, records) of the new archives.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    names = archives.select("archive")
    return shared_table(names.repartition(max(1, names.count())).mapInArrow(_normalise_batches(folder), "archive string, records long"),
                        "normalised_archives")


# --- reading -----------------------------------------------------------------

def archive_index(archives: DataFrame) -> DataFrame:
    """The members of normalised archives, from their index files: archive, number, offset and length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with _open(f"{archive}.idx", "r") as index:
                    rows = [tuple(map(int, line.split())) for line in index.read().splitlines()]
                yield pa.RecordBatch.from_pydict({"archive": [archive] * len(rows), "number": list(range(len(rows))),
                                                  "offset": [r[0] for r in rows], "length": [r[1] for r in rows]},
                                                 schema=pa.schema([("archive", pa.string()), ("number", pa.int64()),
                                                                   ("offset", pa.int64()), ("length", pa.int64())]))
    return archives.select("archive").mapInArrow(run, INDEX_SCHEMA)


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    opened, source = None, None
    for batch in batches:
        rows, size = [], 0
        for archive, _, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if archive != opened:
                if source is not None:
                    source.close()
                opened, source = archive, _open(archive, "r")
            source.seek(offset)
            rows.append(parse_record(zlib.decompress(source.read(length), 31)))
            size += rows[-1]["payload_bytes"]
            if size > 16 * _CHUNK:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if source is not None:
        source.close()


def read_records(archives: DataFrame, records_per_task: int = 5_000) -> DataFrame:
    """The records of normalised archives, read by their index so that one archive can be many tasks' work.

    Returns page_id, url, record_type, payload_bytes, payload_digest (of the
    full payload, also for revisits), refers_to and payload (NULL for revisits).
    """
    index = archive_index(archives).withColumn("part", F.floor(F.col("number") / records_per_task))
    return (index.repartition("archive", "part").sortWithinPartitions("archive", "number").drop("part")
            .mapInArrow(_read_batches, "page_id long, url string, record_type string, payload_bytes long, "
                                       "payload_digest string, refers_to long, payload binary"))
