"""Web pages as WARC archives whose records can be read one by one.

Writers often compress a whole archive as one gzip stream, which can only be
read from its start.  The normaliser inflates such a stream once, compresses
every record as a gzip member of its own, and writes an index of their places
beside it.  Pages with equal payloads are stored once: the others are revisit
records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.llm.batches import broadcast_if_small, open_folder, slices

LEVEL = 5
CHUNK = 1 << 20
BROADCAST_ROWS = 1_000_000
FILES_SCHEMA = "name string, records long"
RECORDS_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """A response record, or a revisit record that leaves the payload out; ``date`` is when it was written, in UTC."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if is_revisit:
        lines[4:4] = [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS_SCHEMA``; the payload of a revisit record is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    is_revisit = warc["warc-type"] == "revisit"
    return (
        _page_of(warc.get("warc-record-id")), warc.get("warc-target-uri"), int(_headers(http)["content-length"]),
        warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"], _page_of(warc.get("warc-refers-to")), None if is_revisit else payload,
    )


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    stream = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            yield stream.decompress(chunk, CHUNK)
            chunk = stream.unconsumed_tail
            if stream.eof:
                chunk = stream.unused_data
                stream = zlib.decompressobj(31)


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an archive's inflated content; holds one record and one piece at a time."""
    held, wanted = bytearray(), 0
    for piece in pieces:
        held += piece
        while len(held) >= wanted:
            if not wanted:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                wanted = end + 8 + int(_headers(bytes(held[:end]))["content-length"])
            else:
                yield bytes(held[:wanted])
                del held[:wanted]
                wanted = 0
    if held:
        raise ValueError("the archive ends inside a record")


def _per_file(work: Callable[[str], tuple[str, int]]) -> Callable:
    """A task that runs ``work`` on each name and lists the files it made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                made, n = work(name)
                yield pa.RecordBatch.from_arrays([pa.array([made]), pa.array([n], pa.int64())], names=["name", "records"])

    return run


def _listed(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """The files that committed tasks have listed, one to a partition."""
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/{part}")
    return files.repartitionByRange(max(1, files.count()), "name")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``), one gzip stream a task.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    smallest ``page_id`` is a response, the others revisit it; smaller ones are
    all responses.  Null html is an empty payload.  Rows that share the
    smallest id are responses each; a null id comes after all others.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    keyed = rows.select("page_id", F.sha1("html").alias("sha1"), F.octet_length("html").alias("size")).where(F.col("size") >= least_bytes)
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    first = broadcast_if_small(first.select("sha1", "refers_to"), BROADCAST_ROWS)
    sized = rows.withColumn("sha1", F.sha1("html")).join(first, "sha1", "left").drop("sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, n = f"part-{TaskContext.get().taskAttemptId()}.warc.gz", None, 0
        for batch in slices(batches, "html"):
            if out is None:
                files, path = open_folder(f"{folder}/whole")
                out, stream = files.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=31)
            for page_id, url, text, refers_to in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "html", "refers_to"))):
                out.write(stream.compress(record(page_id, url, text.encode(), refers_to, refers_to is not None and refers_to != page_id, date)))
            n += batch.num_rows
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], names=["name", "records"])

    sized.mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/whole-files")


def normalise_archives(spark: SparkSession, folder: str) -> None:
    """Rewrite the archives of :func:`write_archives` with a gzip member for each record, and index them.

    Each line of an index has a record's offset and length in the compressed
    file.  A stream is read once, from start to end; a file of an attempt that
    did not commit is not listed, so it is never read.
    """

    def normalise(name: str) -> tuple[str, int]:
        made, places, at = f"{TaskContext.get().taskAttemptId()}-{name}", [], 0
        files, source = open_folder(f"{folder}/whole")
        _, target = open_folder(f"{folder}/records")
        with files.open_input_stream(f"{source}/{name}", compression=None) as file, files.open_output_stream(f"{target}/{made}", compression=None) as out:
            for data in split_records(inflate(iter(lambda: file.read(CHUNK), b""))):
                packer = zlib.compressobj(LEVEL, wbits=31)
                member = packer.compress(data) + packer.flush()
                out.write(member)
                places.append(f"{at}\t{len(member)}\n")
                at += len(member)
        with files.open_output_stream(f"{target}/{made}.idx") as out:
            out.write("".join(places).encode())
        return made, len(places)

    _listed(spark, folder, "whole-files").mapInArrow(_per_file(normalise), FILES_SCHEMA).write.parquet(f"{folder}/record-files")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of normalised archives, each read by its place in the index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(f"{folder}/records")
        types = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()
        names = [part.split()[0] for part in RECORDS_SCHEMA.split(", ")]
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            with files.open_input_file(f"{path}/{name}.idx") as file:
                places = [tuple(map(int, line.split())) for line in file.read().splitlines()]
            with files.open_input_file(f"{path}/{name}") as file:
                for first in range(0, len(places), 200):
                    rows = [parse_record(zlib.decompress(file.read_at(size, at), 31)) for at, size in places[first : first + 200]]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    return _listed(spark, folder, "record-files").mapInArrow(read, RECORDS_SCHEMA)
