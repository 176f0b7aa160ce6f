"""Benchmark items that occur inside training documents.

An item is found in a document when the document holds at least a given share
of the item's shingles (runs of five words; an item of fewer words is one run,
of its own length).  A MinHash sketch finds the
candidates: of an item with n shingles, any n - ceil(share * n) + 1 must
include one that the document holds, so the item's smallest hashes, that many
of them, miss no document.  Each length of runs is searched only below the highest
hash that a sketch has there.  Within a length items need no classes by size:
shingles meet sketches by equal hashes, so none is compared beyond the reach of
an item's own sketch.  Candidates are then verified by comparing the shingles
themselves.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import ROW_KEY, broadcast_if_small, keyed
from textcite.session import materialize

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Sketches and shingles of the items are broadcast up to this many rows (about 32 bytes each); beyond, joins shuffle.
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    """Lower-cased words, parted by blanks and the control characters tab to carriage return."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), "")


def shingles(rows: DataFrame, key: str, text: str, short: tuple[int, ...] = ()) -> DataFrame:
    """One row per run of five words: ``key``, ``at`` (its first word's place), ``length`` and ``words`` (all words of the text).

    A text of fewer words gives one row at 0; a text without words gives none.
    Runs of the lengths in ``short`` are added.
    """
    split = rows.select(F.col(key), _words(text).alias("words")).where(F.size("words") > 0)
    length = F.explode(F.array(*map(F.lit, (SHINGLE_WORDS, *short)))) if short else F.lit(SHINGLE_WORDS)
    runs = split.select(key, "words", length.alias("length"))
    if short:
        runs = runs.where((F.size("words") >= F.col("length")) | (F.col("length") == SHINGLE_WORDS))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - F.col("length"), F.lit(0)))
    return runs.select(key, "words", "length", F.explode(starts).alias("at"))


def _run(short: tuple[int, ...] = ()) -> list[Column]:
    """The words of a run, null after its end."""
    words = [F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS)]
    return [F.when(F.col("length") > k, word) for k, word in enumerate(words)] if short else words


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Items held by documents: ``doc_id``, ``item_id``, ``containment`` (share of the item's distinct shingles).

    One row per pair with at least ``containment``.  Letter case and white
    space don't matter.  An item of fewer than five words is found wherever its
    words stand in a row; items and documents without words, null texts or null ids
    are never found.  Repeated rows count once, other columns are ignored.
    """
    wanted = items.where(F.col("item_id").isNotNull()).select("item_id", "text")
    parts = materialize(
        shingles(wanted, "item_id", "text")
        .select("item_id", F.least(F.size("words"), F.col("length")).alias("length"), F.xxhash64(*_run()).alias("hash"), F.concat_ws(" ", *_run()).alias("shingle"))
        .distinct()
    )
    sizes = parts.groupBy("item_id", "length").agg(F.count("*").alias("n"), F.sort_array(F.collect_set("hash")).alias("hashes"))
    missing = F.floor((1 - F.lit(containment)) * F.col("n") + 1e-9).cast("int")
    sketch = materialize(
        sizes.select("item_id", "n", "length", F.explode(F.slice("hashes", F.lit(1), missing + 1)).alias("hash"))
    )
    tops = dict(sketch.groupBy("length").agg(F.max("hash")).collect())  # SHINGLE_WORDS rows at most
    short = tuple(sorted(tops.keys() - {SHINGLE_WORDS}))
    reach = F.lit(tops.get(SHINGLE_WORDS)).cast("long")
    for length in short:
        reach = F.when(F.col("length") == length, F.lit(tops[length])).otherwise(reach)

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    runs = shingles(texts, "doc_id", "text", short).select("doc_id", "length", F.xxhash64(*_run(short)).alias("hash"))
    low = runs.where(F.col("hash") <= reach).select("doc_id", "hash")
    candidates = materialize(low.join(broadcast_if_small(sketch.select("item_id", "hash", "n"), BROADCAST_ROWS), "hash").select("doc_id", "item_id", "n").distinct())

    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = shingles(suspects, "doc_id", "text", short).select("doc_id", F.concat_ws(" ", *_run(short)).alias("shingle"))
    matched = held.join(broadcast_if_small(parts.select("item_id", "shingle"), BROADCAST_ROWS), "shingle").distinct()
    found = matched.groupBy("doc_id", "item_id").agg(F.count("*").alias("held"))
    share = found.join(candidates, ["doc_id", "item_id"]).withColumn("containment", F.col("held") / F.col("n"))
    return share.where(F.col("containment") >= containment - 1e-9).select("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that hold none of ``items``, with all their columns.

    Each row is judged by its own text, also if its id is null or repeated.
    """
    rows = keyed(docs)
    found = find_items(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), items, containment).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(found, ROW_KEY, "left_anti").select(*docs.columns)
