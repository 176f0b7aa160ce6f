"""Token ids of documents as flat binary files with 64-bit document offsets.

Each shard has three files, little-endian and without headers, that can be
mapped into memory as they are: ``.ids`` (unsigned 16-bit or 32-bit token ids,
documents on end), ``.off`` (64-bit offsets, one more than documents) and
``.doc`` (64-bit document ids).  Documents ascend by id within a shard and
from shard to shard.  The Parquet table ``manifest`` lists the shards of
committed tasks only, so files of a failed or repeated attempt are never read.
A token's place in the whole corpus is its place in the shard plus the number
of tokens of all shards before it, a prefix sum over the manifest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcite.llm.batches import SLICE_BYTES, ChunkCodes, filled, open_folder, slices, words_and_breaks

MANIFEST_SCHEMA = "shard int, name string, width int, n_docs long, n_tokens long"
TOKENS_SCHEMA = "doc_id long, start long, ids binary"
NULL_ID = -(2**63)

# The tokenizer cuts a text at white space before it codes the parts.  Texts
# whose only white space is a single blank or line feed between words are cut
# alike by a plain split; other texts take the tokenizer's own rule, or are
# coded whole if they hold rarer white space, control characters or one of the
# tokens that the tokenizer cuts out before all else.
_RARE = r"\x00-\x08\x0b-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f\u2060\u3000\ufeff"
_IS_RARE = re.compile(f"[{_RARE}]")
_CHUNK = re.compile(r" ?[^\t\n ]+|[\t\n ]+(?![^\t\n ])|[\t\n ]")
_JOINED = 2000


def _chunks(text: str, added: tuple[str, ...] = ()) -> list[str]:
    """Chunks: a word after a blank, a line feed with or without a word after it, or a blank with any text."""
    if not text:
        return []
    if any(token in text for token in added):
        return [" " + text]
    words = words_and_breaks(text)
    if words:
        return ["\n" + words[0], *words[1:]]
    return [" " + part for part in ([text] if _IS_RARE.search(text) else _CHUNK.findall(text))]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int) -> tuple[ChunkCodes, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    width = np.zeros(max(tokenizer.get_vocab_size(), end_id + 1), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)  # byte-level tokens have a letter for each byte

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def code(chunks: list[str]) -> list[bytes]:
        """Words are coded many at a time and told apart by their bytes."""
        words = [c for c in chunks if c[:1] != " "]
        rest = [c for c in chunks if c[:1] == " "]
        codes = dict(zip(rest, (ids.tobytes() for ids in encode([c[1:] for c in rest]))))
        spaced = [c if c[:1] == "\n" else " " + c for c in words]
        ids = encode(["".join(spaced[at : at + _JOINED]) for at in range(0, len(words), _JOINED)])
        if words:
            ids = np.concatenate(ids)
            ends = np.cumsum([len(c.encode()) for c in spaced])
            stops = (np.searchsorted(np.cumsum(width[ids]), ends) + 1) * dtype.itemsize
            data, start = ids.tobytes(), 0
            for word, stop in zip(words, stops.tolist()):
                # the line feed before a word at the start of a line is not part of it
                codes[word] = data[start + dtype.itemsize * (word[0] == "\n" != word) : stop]
                start = stop
        return [codes[c] for c in chunks]

    added = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    return ChunkCodes(lambda text: _chunks(text, added), code), dtype.itemsize


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files in ``folder``; return the manifest.

    Each document is its token ids, without special ones, then ``end_id``.  A
    null text counts as empty and leaves the end id alone.  A null ``doc_id``
    sorts first and is stored as the smallest 64-bit integer.  Repeated rows
    are stored repeatedly, other columns ignored; no documents give an empty
    manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _encoder(tokenizer_file, end_id)
        end, task = int(end_id).to_bytes(width, "little"), TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        ids, lengths, files, out = [], [np.zeros(1, np.int64)], None, None
        for batch in slices(batches, "text"):
            if out is None:
                files, path = open_folder(folder)
                out = files.open_output_stream(f"{path}/{name}.ids")
            coded = encode(batch.column("text").to_pylist())
            for code in coded:
                out.write(code)
                out.write(end)
            lengths.append(np.fromiter(map(len, coded), np.int64, len(coded)) // width + 1)
            ids.append(np.asarray(batch.column("doc_id").fill_null(NULL_ID), dtype="<i8"))
        if out is None:
            return
        out.close()
        offsets = np.cumsum(np.concatenate(lengths)).astype("<u8")
        for kind, values in (("off", offsets), ("doc", np.concatenate(ids))):
            with files.open_output_stream(f"{path}/{name}.{kind}") as file:
                file.write(values.tobytes())
        row = [task.partitionId()], [name], [width], [len(offsets) - 1], [int(offsets[-1])]
        types = pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64()
        names = "shard", "name", "width", "n_docs", "n_tokens"
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc()).sortWithinPartitions("doc_id")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids of all documents before this one, ``ids``
    the document's ids as little-endian unsigned 32-bit integers.  Local files
    are mapped into memory; files of other stores are read piece by piece.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _documents(folder, shard)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return based.repartitionByRange(max(1, manifest.count()), "shard").mapInArrow(read, TOKENS_SCHEMA)


def _documents(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    files, path = open_folder(folder)
    stem = f"{path}/{shard['name']}"
    kind, is_local = f"<u{shard['width']}", files.type_name == "local"

    def whole(ending: str, kind: str) -> np.ndarray:
        if is_local:
            return np.memmap(f"{stem}.{ending}", dtype=kind, mode="r")
        with files.open_input_file(f"{stem}.{ending}") as file:
            return np.frombuffer(file.read(), dtype=kind)

    offsets, doc_ids = whole("off", "<u8").astype(np.int64), whole("doc", "<i8")
    ids = whole("ids", kind) if is_local else files.open_input_file(f"{stem}.ids")
    first = 0
    while first < len(doc_ids):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES // 4, side="right")) - 1)
        at, to = int(offsets[first]), int(offsets[last])
        part = ids[at:to] if is_local else np.frombuffer(ids.read_at((to - at) * shard["width"], at * shard["width"]), kind)
        ends = ((offsets[first : last + 1] - at) * 4).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(part.astype("<u4"))])
        keys = np.array(doc_ids[first:last])
        columns = [pa.array(keys, mask=keys == NULL_ID), pa.array(offsets[first:last] + shard["base"]), found]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])
        first = last
