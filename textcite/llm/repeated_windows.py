"""Passages that occur earlier in the corpus, found by a depth-limited radix sort of suffixes.

A suffix matters only through its first 100 bytes: suffixes that agree there
are the repeated windows.  They are ordered by most-significant-digit passes,
and whatever a pass leaves alone in its group drops out.

The first digit is chosen so that neighbouring suffixes share it: of the
40-byte strings inside a window, the one with the smallest hash, its anchor.
Equal windows have equal anchors, and about 30 windows in a row share one, so
this pass sorts blocks of windows instead of single ones.  The second digit is
the text of a whole block, which settles exact copies.  Only blocks that share
their anchor but not their text are sorted on, eight bytes a pass, up to the
hundredth byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import broadcast_if_small, filled, slices, stored, text_bytes

WINDOW, ANCHOR = 100, 40
PICKS = WINDOW - ANCHOR + 1
PLACE_BITS = 17  # of an anchor's sort key, the others are its hash; texts are worked on in parts of so many bytes, which fit a core's cache
MAP_BITS = 26  # size of the tables that say which blocks matter; a false entry costs work, not correctness
PART_BYTES = 4096  # of such a table, made in one task
COUNT_BITS = 30  # of an anchor's hash that are counted to fill such a table
#: Blocks of one anchor that are sorted in one task; the windows of others are grouped one by one across the cluster.
MOST_BLOCKS = 2_000
BATCH_BLOCKS = 20_000
#: Starts and ends of removed spans are broadcast up to this many; beyond, the join shuffles.
BROADCAST_SPANS = 4_000_000
#: So many ids with several texts are broadcast at most; beyond, the join shuffles.
BROADCAST_IDS = 1_000_000

_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93
PLACE = "doc_id long, version long, start int"
BLOCKS = f"anchor long, block long, {PLACE}, n int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> np.uint64(32)
    return x * np.uint64(_STEP)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), np.uint64, padded, strides=(1,))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``_STEP`` and of its inverse, for each place of a part of the texts."""
    return tuple(np.cumprod(np.full(1 << PLACE_BITS, step, np.uint64)) for step in (_STEP, pow(_STEP, -1, 1 << 64)))


def _blocks(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of windows in texts that stand on end: ``at`` (first window), ``n``, ``anchor`` and ``block`` (hashes)."""
    reach = (1 << PLACE_BITS) - WINDOW
    parts = [_blocks_from(data[at : at + reach + WINDOW - 1], starts - at, at) for at in range(0, max(len(data), 1), reach)]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _blocks_from(data: np.ndarray, starts: np.ndarray, offset: int) -> dict[str, np.ndarray]:
    n = len(data) - WINDOW + 1
    if n <= 0:
        return {"at": np.empty(0, np.int64), "n": np.empty(0, np.int64), "anchor": np.empty(0, np.int64), "block": np.empty(0, np.int64)}
    grams = _mixed(_eights(data))
    last = len(data) - ANCHOR + 1
    pairs = _mixed(grams[:-8] ^ grams[8:] * np.uint64(3))
    anchors = _mixed(pairs[:last] ^ pairs[16 : last + 16] * np.uint64(3) ^ grams[32 : last + 32] * np.uint64(5))
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width = anchors & ~low | np.arange(last, dtype=np.uint64), 1
    while 2 * width <= PICKS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n], least[PICKS - width :][:n])
    place = (least & low).astype(np.int64)
    # a block ends where the anchor changes or the text does; windows that cross a text's end don't count
    cuts = starts[(starts > 0) & (starts < n)]
    first = np.union1d(np.flatnonzero(np.diff(place, prepend=-1)), cuts)
    stop = np.append(first[1:], n)
    end = starts[np.searchsorted(starts, first, side="right").clip(max=len(starts) - 1)]
    stop = np.minimum(stop, end - WINDOW + 1)
    keep = stop > first
    first, stop = first[keep], stop[keep]
    # hash of a block's bytes, from running sums of its eight-byte strings
    powers, inverse = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers[: len(grams)])])
    content = (sums[stop + WINDOW - 8] - sums[first]) * inverse[first]
    shape = ((place[first] - first) << 8 | (stop - first)).astype(np.uint64)
    return {
        "at": first + offset, "n": stop - first,
        "anchor": anchors[place[first]].view(np.int64), "block": _mixed(content ^ _mixed(shape)).view(np.int64),
    }


def _marked(numbers: DataFrame) -> np.ndarray:
    """A table of bits of fixed size, set where the last bits of a ``number`` say."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << MAP_BITS, bool)
        for batch in batches:
            flags[batch.column("slot").to_numpy()] = True
        parts = np.packbits(flags, bitorder="little").reshape(-1, PART_BYTES)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[k].tobytes() for k in used], pa.binary())], names=["part", "bits"])

    slot = F.col("number").cast("long").bitwiseAND((1 << MAP_BITS) - 1).alias("slot")
    dealt = numbers.select(slot).repartition(F.floor(F.col("slot") / (8 * PART_BYTES)))
    table = np.zeros((1 << (MAP_BITS - 3)) // PART_BYTES * PART_BYTES, np.uint8).reshape(-1, PART_BYTES)
    for part, bits in dealt.mapInArrow(pack, "part long, bits binary").toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _has(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slots = numbers & ((1 << MAP_BITS) - 1)
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def repeated_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of windows of ``texts`` whose anchor occurs twice or more (and a few others), with their places."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _blocks(*text_bytes(batch.column("text")))["anchor"] & ((1 << COUNT_BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], names=["number"])

    counts = texts.select("text").mapInArrow(anchors, "number int").groupBy("number").count()
    table = texts.sparkSession.sparkContext.broadcast(_marked(counts.where("count > 1")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            found = _blocks(data, starts)
            keep = _has(table.value, found["anchor"])
            found = {name: values[keep] for name, values in found.items()}
            found["row"] = np.searchsorted(starts, found["at"], side="right") - 1
            yield _rows(batch, starts, found)

    return stored(texts.mapInArrow(blocks, BLOCKS), "blocks")


def _rows(batch: pa.RecordBatch, starts: np.ndarray, found: dict[str, np.ndarray]) -> pa.RecordBatch:
    ids = [batch.column(k).take(pa.array(found["row"])) for k in ("doc_id", "version")]
    start = (found["at"] - starts[found["row"]]).astype(np.int32)
    columns = [pa.array(found["anchor"]), pa.array(found["block"]), *ids, pa.array(start), pa.array(found["n"].astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "block", "doc_id", "version", "start", "n"])


def block_texts(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """``blocks`` (as :func:`repeated_blocks` gives them) with the bytes that their windows cover as ``text``."""
    number = F.col("block").bitwiseXOR(F.col("doc_id")).bitwiseXOR(F.col("start").cast("long"))
    table = texts.sparkSession.sparkContext.broadcast(_marked(blocks.select(number.alias("number"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            found = _blocks(data, starts)
            row = np.searchsorted(starts, found["at"], side="right") - 1
            doc_ids = batch.column("doc_id").to_numpy()[row]
            keep = _has(table.value, found["block"] ^ doc_ids ^ (found["at"] - starts[row]))
            found = {name: values[keep] for name, values in (found | {"row": row}).items()}
            whole, rows = data.tobytes(), _rows(batch, starts, found)
            cuts = [whole[at : at + n + WINDOW - 1] for at, n in zip(found["at"].tolist(), found["n"].tolist())]
            yield rows.append_column("text", pa.array(cuts, pa.binary()))

    keys = ["anchor", "block", "doc_id", "version", "start"]
    return texts.mapInArrow(cut, BLOCKS + ", text binary").join(blocks.select(keys), keys, "left_semi").drop("n")


def sort_windows(texts: list[bytes], groups: np.ndarray, depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``texts`` that equal another window of the same group: text number, place in the text, class.

    Most-significant-digit passes of eight bytes; windows alone in their class
    drop out after each pass, and no pass looks past ``depth`` bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes - depth + 1)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes - depth + 1) - (sizes - depth + 1), sizes - depth + 1)
    eights, kind = _eights(data), groups[text]
    for digit in [*range(0, depth - 8, 8), depth - 8]:
        value = eights[begins[text] + place + digit]
        order = np.lexsort((value, kind))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (value[order][1:] != value[order][:-1]) | (kind[order][1:] != kind[order][:-1])
        kind = np.cumsum(fresh)
        keep = np.bincount(kind)[kind] > 1
        text, place, kind = text[order][keep], place[order][keep], kind[keep]
    return text, place, kind


def _earlier(rows: pa.Table) -> np.ndarray:
    """For each block a row of flags: windows that occur earlier, in another of the blocks of its anchor."""
    texts = rows["text"].to_pylist()
    flags = np.zeros((len(texts), PICKS), bool)
    text, place, kind = sort_windows(texts, np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1])
    ids, versions, starts = (rows[k].to_numpy() for k in ("doc_id", "version", "start"))
    order = np.lexsort((starts[text] + place, versions[text], ids[text], kind))
    later = np.zeros(len(order), bool)
    later[1:] = kind[order][1:] == kind[order][:-1]
    flags[text[order][later], place[order][later]] = True
    return flags


def _first_flags(firsts: DataFrame) -> DataFrame:
    """``anchor``, ``block`` and ``flags`` (a bit for each window that occurs earlier) of blocks that share an anchor."""
    names = ["anchor", "block", "flags"]

    def packed(rows: pa.Table) -> pa.RecordBatch:
        flags = np.packbits(_earlier(rows), axis=1)
        columns = [rows[k].combine_chunks() for k in names[:2]]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        return pa.RecordBatch.from_arrays([*columns, pa.array([f.tobytes() for f in flags], pa.binary())], names=names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor; the last anchor of a batch may go on in the next."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BATCH_BLOCKS:
                rows = pa.Table.from_batches(held)
                anchors = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield packed(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held and sum(b.num_rows for b in held):
            yield packed(pa.Table.from_batches(held))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_BLOCKS // 10):
                part = batch.slice(at, BATCH_BLOCKS // 10)
                texts = part.column("text").to_pylist()
                row = np.repeat(np.arange(len(texts)), [len(t) - WINDOW + 1 for t in texts])
                place = np.concatenate([np.arange(len(t) - WINDOW + 1, dtype=np.int32) for t in texts])
                digests = [hashlib.blake2b(t[k : k + WINDOW], digest_size=16).digest() for t in texts for k in range(len(t) - WINDOW + 1)]
                columns = [part.column(k).take(pa.array(row)) for k in ("anchor", "block", "doc_id", "version")]
                start = pa.array(part.column("start").to_numpy()[row] + place)
                yield pa.RecordBatch.from_arrays([*columns, start, pa.array(place), pa.array(digests, pa.binary())], schema=window_schema)

    window_schema = pa.schema(
        [(k, pa.int64()) for k in ("anchor", "block", "doc_id", "version")] + [("start", pa.int32()), ("place", pa.int32()), ("digest", pa.binary())]
    )
    sizes = firsts.groupBy("anchor").count()
    crowded = stored(sizes.where(F.col("count") > MOST_BLOCKS).select("anchor"), "crowded")
    few = firsts.join(crowded, "anchor", "left_anti")
    sorted_rows = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "anchor long, block long, flags binary")
    many = firsts.join(crowded, "anchor", "left_semi")
    single = stored(many.mapInArrow(windows, f"anchor long, block long, {PLACE}, place int, digest binary"), "windows")
    place = F.struct("doc_id", "version", "start")
    earliest = stored(single.groupBy("digest").agg(F.min(place).alias("first")), "earliest")
    later = single.join(earliest, "digest").where(place != F.col("first"))

    @F.pandas_udf("binary")
    def bits(places):
        flags = np.zeros((len(places), PICKS), bool)
        for row, found in zip(flags, places):
            row[found] = True
        return type(places)([f.tobytes() for f in np.packbits(flags, axis=1)])

    flagged = later.groupBy("anchor", "block").agg(F.collect_list("place").alias("places"))  # PICKS places at most
    return sorted_rows.unionByName(flagged.select("anchor", "block", bits("places").alias("flags")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Bytes that windows occurring earlier cover: ``doc_id``, ``version`` and ``spans`` (start, end, start, end, ...)."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], _covered(part.column("blocks"))], names=["doc_id", "version", "spans"])

    blocks = repeated_blocks(texts)
    place = F.struct("doc_id", "version", "start")
    firsts = stored(blocks.groupBy("anchor", "block").agg(F.min(place).alias("first")).select("anchor", "block", "first.*"), "firsts")
    shared = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    unsettled = stored(firsts.join(shared, "anchor", "left_semi"), "unsettled")
    flags = _first_flags(stored(block_texts(texts, unsettled), "texts"))
    known = firsts.join(flags, ["anchor", "block"], "left").select("anchor", "block", place.alias("first"), "flags")
    joined = blocks.join(stored(known, "known"), ["anchor", "block"])
    is_first = F.struct("doc_id", "version", "start") == F.col("first")
    repeated = joined.where(~is_first | F.col("flags").isNotNull())
    marked = F.struct("start", "n", F.when(is_first, F.col("flags")).alias("flags"))
    places = repeated.groupBy("doc_id", "version").agg(F.collect_list(marked).alias("blocks"))
    return stored(places.mapInArrow(merge, "doc_id long, version long, spans array<int>"), "repeated")


def _covered(blocks: pa.ListArray) -> pa.ListArray:
    """The spans that the repeated windows of each text's blocks cover, merged where they meet."""
    text = np.repeat(np.arange(len(blocks)), pc.list_value_length(blocks).to_numpy())
    start, n, flags = blocks.flatten().flatten()
    # places of all texts on one scale, so that texts never meet
    at, n, whole = start.to_numpy() + (text << 32), n.to_numpy(), flags.is_null().to_numpy(False)
    packed = np.frombuffer(b"".join(flags.drop_null().to_pylist()), np.uint8).reshape(-1, -(-PICKS // 8))
    edges = np.diff(np.unpackbits(packed, axis=1).astype(np.int8), axis=1, prepend=0, append=0)
    (up, first), (down, stop) = np.nonzero(edges > 0), np.nonzero(edges < 0)
    begins = np.concatenate([at[whole], at[~whole][up] + first])
    ends = np.concatenate([at[whole] + n[whole], at[~whole][down] + stop]) + WINDOW - 1
    order = np.argsort(begins)
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    # no window at all may repeat: blocks can share their anchor alone
    fresh = np.flatnonzero(np.append(True, begins[1:] > ends[:-1])[: len(begins)])
    spans = np.stack([begins[fresh], ends[np.append(fresh[1:], len(ends))[: len(fresh)] - 1]], axis=1)
    sizes = 2 * np.bincount(spans[:, 0] >> 32, minlength=len(blocks))
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array((spans & 0xFFFFFFFF).ravel(), pa.int32()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text of ``docs`` (``doc_id``, ``text``) the bytes of 100-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one;
    overlaps count, matches don't cross documents, and strings are judged on
    the texts as given.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes).  Null and
    short texts stay whole.  A null id comes before all others.  Rows of one
    id are ordered by a hash of their texts; rows that are alike count as one.
    """
    smallest = F.lit(-(2**63)).cast("long")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), filled("text"))
    # a hash of the text goes along only where it tells rows of one id apart: in shuffles it doesn't compress
    version = F.xxhash64("text")
    several = rows.groupBy("doc_id").agg(F.min(version).alias("least"), F.max(version).alias("most")).where("least != most")
    several = broadcast_if_small(stored(several.select("doc_id", F.lit(True).alias("several")), "several"), BROADCAST_IDS)
    keyed = rows.join(several, "doc_id", "left").select("doc_id", "text", F.when(F.col("several"), version).otherwise(F.lit(0)).alias("version"))
    found = repeated_spans(keyed)
    if found.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0] <= BROADCAST_SPANS:
        found = F.broadcast(found)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                edges = [0, *(spans or ()), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), len(text) - len(kept), len(edges) // 2 - 1, kept))
            types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
            columns = [pa.array(values, t) for values, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(found, ["doc_id", "version"], "left").select(F.nullif("doc_id", smallest).alias("doc_id"), "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
