"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents that share most of their word shingles have fingerprints that
differ in few bits.  To find all pairs of fingerprints within that distance, a
vantage-point tree parts them: each node splits by the Hamming distance to one
fingerprint.  A fingerprint lives in one leaf, and is looked up in every leaf
that can hold a neighbour by the triangle inequality, so no pair is lost
between leaves.  Inside a leaf the same tree goes on in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import ROW_KEY, filled, keyed, slices
from textcite.operators.graph import connected_components
from textcite.session import materialize

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
#: Fingerprints that the tree is fitted on, at most, and those a leaf should hold.
SAMPLE_ROWS, LEAF_ROWS, SMALLEST_LEAF = 32_768, 4_096, 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that more than half of the hashes of the text's shingles have; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    spans = [words[at:] for at in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, zip(*spans))), np.uint64)
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += part.sum(0, dtype=np.uint16)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (64 bits as a long) of each row of ``docs``; letters A to Z count as lower case."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def grow_tree(sample: np.ndarray, depth: int, seed: int = 11):
    """A tree over ``sample``: (vantage point, radius, near side, far side), or None for a leaf.

    Of a few random vantage points the one whose distances spread most is
    taken, as its border is crossed least.
    """
    if depth == 0 or len(sample) < 16:
        return None
    rng = np.random.default_rng(seed)
    points = rng.choice(sample, min(12, len(sample)), replace=False)
    spread = [_distance(p, sample[:2000]).std() for p in points]
    point = points[int(np.argmax(spread))]
    far = _distance(point, sample)
    radius = int(np.median(far))
    if not (far > radius).any():
        radius -= 1
    near = far <= radius
    if not near.any():
        return None
    return point, radius, grow_tree(sample[near], depth - 1, 2 * seed), grow_tree(sample[~near], depth - 1, 2 * seed + 1)


def route(tree, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves that ``points`` go to: number, places in ``points``, and which of them live there.

    The others only lie within ``reach`` of a point that could live there.
    """
    parts = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while parts:
        node, number, at, lives = parts.pop()
        if not len(at):
            continue
        if node is None:
            yield number, at, lives
            continue
        point, radius, near, far = node
        away = _distance(point, points[at]).astype(np.int16)
        inside, outside = away <= radius + reach, away > radius - reach
        parts.append((near, 2 * number, at[inside], (lives & (away <= radius))[inside]))
        parts.append((far, 2 * number + 1, at[outside], (lives & (away > radius))[outside]))


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links ``a``-``b`` by one link from each end to the smallest point it reaches through them."""
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(points))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return points, points[root]
        root = new


def links_within(residents: np.ndarray, visitors: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever the pairs of a visitor and a resident within ``reach`` bits join.

    There are no more of them than points, however many pairs there are.
    """
    points, roots = np.empty(0, np.uint64), np.empty(0, np.uint64)
    block = max(1, (4 << 20) // max(1, len(residents)))
    for at in range(0, len(visitors), block):
        some = visitors[at : at + block]
        i, j = np.nonzero(_distance(some[:, None], residents[None, :]) <= reach)
        apart = some[i] != residents[j]
        if apart.any():
            a, b = some[i[apart]], residents[j[apart]]
            points, roots = stars(np.concatenate([points, a]), np.concatenate([roots, b]))
    return points, roots


def near_links(points: DataFrame, reach: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct values ``fp`` of ``points`` within ``reach`` bits.

    Two values are joined by a chain of links exactly if they are joined by a
    chain of pairs within ``reach`` bits.  The tree is fitted on a bounded
    sample; every value is looked up.
    """
    n = points.count()
    sample = points.orderBy(F.xxhash64("fp")).limit(SAMPLE_ROWS).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    tree = grow_tree(sample, max(0, int(np.ceil(np.log2(max(1, n / LEAF_ROWS))))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("fp")).view(np.uint64)
            for leaf, at, lives in route(tree, values, reach):
                columns = [pa.array(np.full(len(at), leaf, np.int64)), pa.array(values[at].view(np.int64)), pa.array(lives)]
                yield pa.RecordBatch.from_arrays(columns, names=["leaf", "fp", "lives"])

    def search(group: pa.Table) -> pa.Table:
        values = group["fp"].to_numpy().view(np.uint64)
        lives = group["lives"].to_numpy(zero_copy_only=False)
        found = [(np.empty(0, np.uint64),) * 2]
        inner = grow_tree(values[lives], int(np.log2(max(1, lives.sum() / SMALLEST_LEAF))))
        # a visitor of this leaf is a resident of none of the inner leaves
        for _, at, own in route(inner, values, reach):
            found.append(links_within(values[at[own & lives[at]]], values[at], reach))
        src, dst = (np.concatenate(x) for x in zip(*found))
        linked = src != dst
        return pa.table({"src": src[linked].view(np.int64), "dst": dst[linked].view(np.int64)})

    dealt = points.select("fp").mapInArrow(deal, "leaf long, fp long, lives boolean")
    return dealt.groupBy("leaf").applyInArrow(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``fp`` and ``component_id``, one row per row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Texts without words, null ones too, have the
    fingerprint 0 and are linked like any other.  Equal fingerprints are
    compared once, so any number of copies costs one row each.
    """
    printed = materialize(fingerprints(docs, shingle_words))
    classes = materialize(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = materialize(near_links(classes, max_bits))
    joined = connected_components(links).select(F.col("id").alias("fp"), F.col("component").alias("root"))
    rooted = materialize(classes.join(joined, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = materialize(rooted.join(smallest, "root").select("fp", "component_id"))
    return printed.join(found, "fp").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group, that with the smallest ``doc_id``, with all its columns; null ids come last."""
    rows = keyed(docs)
    groups = near_duplicates(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), shingle_words, max_bits)
    ids = rows.select(ROW_KEY, F.col("doc_id").cast("long").alias("id"))
    members = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(ids, ROW_KEY)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("id").alias("last"), "id", ROW_KEY)).alias("first"))
    return rows.join(first.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(*docs.columns)
