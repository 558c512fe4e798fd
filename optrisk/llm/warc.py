"""Write web pages as WARC archives and read archives in parallel byte ranges.

Every record is a gzip member of its own. The reader gives each task a byte
range of a file: the task looks for gzip's magic number, tries each candidate by
decoding its header, and owns the records that start inside its range, whose
last one may end beyond it. So one large archive is read by many tasks.

Spark has no writer or reader for bytes at an offset, so tasks open the archives
with ``pyarrow.fs``, which reaches local and shared folders, HDFS and object
stores by their URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm.tables import read_table, work_path

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
CHUNK = 1 << 16
#: Smaller payloads are always stored.
MIN_REVISIT_BYTES = 0

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = (
    "page_id long, record_id string, record_type string, uri string, payload_bytes long, payload_digest string,"
    " refers_to long, refers_to_id string, payload binary"
)


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def build_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of the response ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": record_uri(first)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict | None:
    """The fields of a response or revisit record; None for other types.

    A response without a digest gets that of its payload; a revisit without one, or without an
    HTTP header that tells the length, has null there. Digests other than SHA-1 are returned with their name, unchecked.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = block[: int(fields.get("content-length", len(block)))]
    http, found, payload = block.partition(b"\r\n\r\n")
    if not found and not http.startswith(b"HTTP/"):
        http, payload = b"", block
    stored = kind == "response"
    stated = re.search(rb"(?im)^Content-Length: *(\d+)", http)
    claimed = fields.get("warc-payload-digest")
    algorithm, _, value = (claimed or "").rpartition(":")
    if algorithm.lower() in ("", "sha1"):
        claimed = value or None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored else claimed
        if stored and claimed and digest != claimed.upper():
            raise ValueError(f"{fields.get('warc-record-id')}: the payload does not match its digest")
        claimed = digest
    return {
        "page_id": page_of(fields.get("warc-record-id")),
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "payload_bytes": len(payload) if stored else stated and int(stated[1]),
        "payload_digest": claimed,
        "refers_to": page_of(fields.get("warc-refers-to")),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload": payload if stored else None,
    }


def members_in_range(source: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """The contents of WARC gzip members that begin from ``start`` to before ``stop``."""
    source.seek(start)
    data = source.read(stop - start + len(MAGIC) - 1)
    view, at = memoryview(data), data.find(MAGIC)
    while 0 <= at < stop - start:
        unpacker, parts, end = zlib.decompressobj(31), [], at
        source.seek(start + len(data))
        try:
            while not unpacker.eof:
                chunk = view[end : end + CHUNK] if end < len(data) else source.read(CHUNK)
                if not len(chunk):
                    break
                parts.append(unpacker.decompress(chunk))
                end += len(chunk)
                if parts[0] and not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                    break
            found = unpacker.eof and b"".join(parts)
        except zlib.error:
            found = False
        if found and found.startswith(b"WARC/"):
            yield found
            end -= len(unpacker.unused_data)
        else:  # the magic number stood inside another member
            end = at + 1
        at = data.find(MAGIC, end)


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row to gzipped archives in ``folder``, one file per task.

    Null html is empty. Of rows with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest page id holds the
    payload; the others revisit it. A repeated row with that same id holds it too, and so
    does a row without an id. A retried task replaces its file.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_path(folder)
        task = TaskContext.get()
        name = f"{root}/pages-{task.partitionId():06d}.warc.gz"
        part, n = f"{name}.{task.taskAttemptId()}.part", 0
        with files.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    number, address, payload, first = row
                    out.write(build_record(number, address, payload, first, date))
                    n += 1
        if n:
            files.move(part, name)
        else:
            files.delete_file(part)
        yield pa.RecordBatch.from_pydict({"records": pa.array([n], pa.int64())})

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    copies = (
        rows.where(long_enough)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first is not null")
    )
    revisits = F.when(long_enough & (F.col("page_id") > F.col("first")), F.col("first"))
    records = rows.join(copies, "digest", "left").select("page_id", "url", "payload", revisits.alias("first"))
    files, root = open_path(folder)
    files.create_dir(root, recursive=True)
    records.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payload: bool = True) -> DataFrame:
    """The response and revisit records of all ``*.warc.gz`` files in ``folder``.

    ``page_id, record_id, record_type, uri, payload_bytes, payload_digest, refers_to,
    refers_to_id, payload``; a revisit gives the length and digest of the payload that it refers
    to, and no payload. Archives of other writers have record ids but no ``page_id``. ``payload=False`` leaves that column out. Damaged members are
    skipped; a payload that does not match its digest stops the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, name = open_path(path)
                with files.open_input_file(name) as source:
                    rows, size = [], 0
                    for row in filter(None, map(parse_record, members_in_range(source, start, stop))):
                        size += len(row["payload"] or b"") if payload else 100
                        rows.append({k: row[k] for k in columns.names})
                        if size > CHUNK * 64:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, columns)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in _RECORD.split(", ") if payload or not f.startswith("payload binary")]
    columns = pa.schema([(name, kinds[kind]) for name, kind in fields])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("length > 0").select("path", "length", starts.alias("start"))
    ranges = ranges.select("path", "start", F.least("length", F.col("start") + range_bytes).alias("stop"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks).mapInArrow(read, ", ".join(map(" ".join, fields)))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder, and list the records read back from them."""
    folder = work_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder, payload=False).drop("uri", "record_id", "refers_to_id")
