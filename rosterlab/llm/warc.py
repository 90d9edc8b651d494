"""Web archives written and read through an index of record positions.

Pages become gzip members in WARC files, one file per task.  While a task
writes, it returns one index row per record: file, offset, length, URL and
digest.  Reading starts from the index, never from the files.  The wanted
records are sorted by position, neighbours are merged into byte ranges, and
each range is one read, wherever the archive is stored.

If a task is repeated, it writes another file.  The index names only files of
the attempt whose rows were kept, so a half-written file is never read.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlab.session import checkpoint_dir, stored

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string())])
#: Bytes of archives that a task reads back.
TASK_BYTES = 1 << 23

PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

#: Payloads below this many bytes are written in full even if they repeat.
LEAST_REVISIT_BYTES = 0

#: Bytes that a read may skip to reach the next wanted record, and bytes after which a range ends.
MAX_GAP, RANGE_BYTES = 64 << 10, 8 << 20

#: An archive file ends after so many bytes.
FILE_BYTES = 1 << 30

#: Level of gzip; higher ones take much longer and save little.
COMPRESSION = 2

RECORDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORDS, str(page_id))}>"


def record(page: dict) -> bytes:
    """One WARC record as a gzip member; a revisit names the page it repeats and has no payload."""
    payload = page["payload"]
    revisit = page["refers_to"] is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page["page_id"] is None else page["page_id"],
        "Payload-Length": len(payload),
    }
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": record_id(page["refers_to"]), "Refers-To-Page-ID": page["refers_to"]}
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head["Content-Length"] = len(body)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", COMPRESSION, mtime=0)


def parse(member: bytes) -> dict:
    """The page of one record; ``payload`` is empty for a revisit."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": int(fields["Page-ID"]) if fields["Page-ID"] else None,
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": int(fields["Payload-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to) if refers_to else None,
    }


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the pages of one task and yield the index rows of their records."""
    fs, path = FileSystem.from_uri(folder)
    out, file, offset = None, "", 0
    try:
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{path}/{file}", compression=None)
                page["payload_digest"] = b32encode(bytes.fromhex(page["sha1"])).decode()
                member = record(page)
                out.write(member)
                rows.append({"file": f"{folder}/{file}", "offset": offset, "length": len(member),
                             "url": page["url"], "payload_digest": page["payload_digest"]})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX)
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to ``folder``; return the stored index.

    The payload is the page's html in UTF-8, empty if null.  Of pages with equal
    payloads the one with the smallest ``page_id`` is written in full and the
    others become revisits of it; rows that share that smallest id are all
    written in full.  A null ``page_id`` never comes first if there is another.
    """
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    repeated = (rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("sha1")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(repeated, "sha1", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"), "sha1", refers_to.alias("refers_to"))
    return stored(rows.mapInArrow(lambda batches: _write(batches, folder), from_arrow_schema(INDEX)))


def ranges(index: DataFrame) -> DataFrame:
    """Merge the index rows into byte ranges: file, start, end and the records inside."""
    by_file = Window.partitionBy("file").orderBy("offset")
    far = F.col("offset") - F.lag(F.col("offset") + F.col("length"), 1, 0).over(by_file) > MAX_GAP
    return (index.withColumn("far", far.cast("int"))
            .withColumn("run", F.sum("far").over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("file", "run", F.floor(F.col("offset") / RANGE_BYTES).alias("part"))
            .agg(F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("end"),
                 F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            fs, path = FileSystem.from_uri(part["file"])
            with fs.open_input_file(path) as source:
                data = source.read_at(part["end"] - part["start"], part["start"])
            starts = [(r["offset"] - part["start"], r["length"]) for r in part["records"]]
            for i in range(0, len(starts), 256):
                yield pa.RecordBatch.from_pylist([parse(data[start : start + n]) for start, n in starts[i : i + 256]], PAGES)


def read_archives(index: DataFrame) -> DataFrame:
    """The pages of the records in ``index``, which may be any selection of its rows.

    The index is tiny beside the archives, so the ranges are dealt to tasks by the bytes that they stand for.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    dealt = ranges(index).repartition(size // TASK_BYTES + 1, "file", "run", "part")
    return dealt.mapInArrow(_read, from_arrow_schema(PAGES))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to fresh archives in the shared scratch folder and read every record back."""
    archives = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
