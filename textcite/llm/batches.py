"""Shared helpers of the text operators: slices of Arrow batches, chunk codes and work files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.session import checkpoint_dir

SLICE_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def filled(name: str) -> Column:
    """The text column ``name`` with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` into slices of about ``limit`` bytes of ``column``, one row at least.

    Bounds what a task holds besides its input when texts are very long.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start, taken = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, taken + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, taken = stop, int(ends[stop - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of ``column`` on end, and where each text starts (and the last ends)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


class ChunkCodes:
    """Codes texts chunk by chunk and keeps the codes of chunks seen before.

    ``split`` cuts a text into chunks that are coded independently; ``code``
    turns a list of chunks into their codes.  The first ``limit`` codes are
    kept from one call to the next: frequent words are among them, and dropping
    them for others would only code them again.
    """

    def __init__(self, split: Callable[[str], list[str]], code: Callable[[list[str]], list[bytes]], limit: int = 1_500_000):
        self.split, self.code, self.limit = split, code, limit
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self.known
        parts = [self.split(text) for text in texts]
        missing = list(set().union(*parts).difference(known))
        known.update(zip(missing, self.code(missing)))
        coded = [b"".join(map(known.__getitem__, part)) for part in parts]
        if len(known) > self.limit:
            for chunk in missing:
                del known[chunk]
        return coded


def words_and_breaks(text: str) -> list[str] | None:
    """The words of a text whose words are parted by single blanks or line feeds, None for other texts.

    A word at the start of a line has a line feed before it, and each line
    break stands between the words as a line feed of its own.
    """
    line = text.replace("\n", " ")
    if "  " in line or line[0] == " " or line[-1] == " " or not line.isprintable():
        return None
    return text.replace("\n", " \n \n").split(" ")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder, which every executor reaches."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; makes the folder if it is missing."""
    if uri.startswith("file:") or "://" not in uri:
        files, path = fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    else:
        files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(path, recursive=True)
    return files, path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder below the shared checkpoint folder, compressed, and read from there."""
    folder = work_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


#: Column that tells rows apart while a stage picks some of them.
ROW_KEY = "__row_key"


def keyed(rows: DataFrame) -> DataFrame:
    """``rows``, written out with a ``ROW_KEY`` of their own each, as ids can be null or repeated."""
    return stored(rows.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")


def broadcast_if_small(rows: DataFrame, most_rows: int) -> DataFrame:
    """``rows``, marked for broadcast if there are ``most_rows`` or fewer; else Spark picks the join."""
    return F.broadcast(rows) if rows.count() <= most_rows else rows
