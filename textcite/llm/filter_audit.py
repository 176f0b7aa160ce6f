"""How document filters overlap: what each one removes, whatever order they are applied in.

Each filter has posting lists: the ascending ids of the documents that fail it,
one list for each part of the corpus and range of ids.  Merging the lists of
some filters gives what these remove together; what one more filter adds is
its list without that union.  All ranges are merged on their own and their
sizes summed, so no list is ever longer than a range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.llm.batches import ROW_KEY, broadcast_if_small, filled, keyed, slices, stored

#: Documents whose ids differ in the last so many bits share a range.
RANGE_BITS = 16
#: Ids that are sought at once; each search starts where the one before ended.
BLOCK = 1024
#: Texts held more than once that are sent to all tasks, at most.
BROADCAST_ROWS = 200_000

#: The filters of :func:`judge_texts`: too few words, too few different ones, too many capitals, symbols, copies.
FILTERS = ("A", "B", "C", "D", "E")
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3  # words, percent of words, percent of characters
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def judge_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of the five ``FILTERS`` each document fails, and its labels: ``part``, A to E, ``good``, ``toxic``.

    ``part`` is the document's language, empty if null; a null text is the empty
    one.  A copy (E) has the text of a document with a smaller id, so rows with a
    null id or the same id are no copies of each other.  A document without a
    label, or whose label is null, is neither good nor toxic; of several labels
    one is enough.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            chars = pc.utf8_length(batch.column("text")).to_pylist()
            fails: list[list[bool]] = [[], [], [], []]
            for text, n_chars in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), chars):
                words = text.split()  # at blanks and the control characters tab to carriage return
                fails[0].append(len(words) < FEWEST_WORDS)
                fails[1].append(100 * len(set(words)) < LEAST_DISTINCT * len(words))
                fails[2].append(100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * n_chars)
                fails[3].append(len(text.translate(None, SYMBOLS)) < len(text))
            columns = [*(batch.column(name) for name in ("doc_id", "part", "digest")), *map(pa.array, fails)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "digest", *FILTERS[:4]])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), filled("lang").alias("part"), filled("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = "doc_id long, part string, digest binary, A boolean, B boolean, C boolean, D boolean"
    judged = stored(texts.mapInArrow(judge, schema), "judged")
    copies = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # written out, so that Spark can split the rows of a text held very often
    judged = judged.join(broadcast_if_small(stored(copies.drop("n"), "copies"), BROADCAST_ROWS), "digest", "left")
    marks = [F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(to) for name, to in (("quality", "good"), ("toxic", "toxic"))]
    marked = stored(labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks), "marks")
    judged = judged.join(broadcast_if_small(marked, BROADCAST_ROWS), "doc_id", "left")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E")
    return judged.select("part", *FILTERS[:4], copy, *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")))


def posting_lists(judged: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """For each ``part`` and range of ids: its number of ``docs``, and the ascending ids of those with each flag in ``names``.

    The ids are row numbers given here, as ids of documents can be null or repeated.
    """
    lists = [F.sort_array(F.collect_list(F.when(F.col(name), F.col(ROW_KEY)))).alias(name) for name in names]
    return keyed(judged).groupBy("part", F.shiftright(ROW_KEY, RANGE_BITS)).agg(F.count(F.lit(1)).alias("docs"), *lists).select("part", "docs", *names)


def gallop(ids: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """The place of each of the ascending ``sought`` ids in the ascending ``ids``.

    From the last place found, steps of doubling length lead past the next
    block of sought ids; only that stretch is searched.
    """
    places, low = np.empty(len(sought), dtype=np.int64), 0
    for start in range(0, len(sought), BLOCK):
        block, step = sought[start : start + BLOCK], BLOCK
        while low + step < len(ids) and ids[low + step] < block[-1]:
            step *= 2
        found = low + np.searchsorted(ids[low : low + step + 1], block)
        places[start : start + BLOCK], low = found, int(found[-1])
    return places


def held(ids: np.ndarray, sought: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the ``sought`` ids stand in ``ids`` at their ``places``."""
    return np.append(ids, -1)[places] == sought


def merge_lists(fails: list[np.ndarray], marks: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """What each filter removes after each set of other filters.

    Gives rows of: the filter's number, the set of earlier filters as bits, how
    many ids these removed, how many fail the filter, how many of them it
    removes, how many fail it alone, its removals summed over all orders of the
    filters, and how many of the removed ids have each mark.
    """
    every = (1 << len(fails)) - 1
    unions, removed = {0: np.empty(0, dtype=np.int64)}, {}
    for earlier in range(every):
        gone = unions[earlier]
        for k, ids in enumerate(fails):
            if not earlier >> k & 1:
                places = gallop(gone, ids)
                new = ~held(gone, ids, places)
                removed[k, earlier] = ids[new]
                if (both := earlier | 1 << k) not in unions:
                    unions[both] = np.insert(gone, places[new], ids[new])
    for (k, earlier), ids in removed.items():
        orders = 0
        for (other, before), found in removed.items():
            if other == k:  # orders of the filters before it times orders of those after it
                orders += math.factorial(before.bit_count()) * math.factorial(len(fails) - 1 - before.bit_count()) * len(found)
        lost = [int(held(marked, ids, gallop(marked, ids)).sum()) for marked in marks]
        yield k, earlier, len(unions[earlier]), len(fails[k]), len(ids), len(removed[k, every ^ 1 << k]), orders, *lost


def filter_orders(spark: SparkSession, filters: tuple[str, ...]) -> DataFrame:
    """Each step of each order of ``filters``: ``filter_order``, ``step``, the filter's number ``k`` and the set ``earlier``."""
    rows = [
        ("".join(filters[k] for k in order), step + 1, k, sum(1 << j for j in order[:step]))
        for order in permutations(range(len(filters)))
        for step, k in enumerate(order)
    ]
    return spark.createDataFrame(rows, "filter_order string, step int, k int, earlier int")


def audit_filters(judged: DataFrame, filters: tuple[str, ...] = FILTERS, marks: tuple[str, ...] = ("good", "toxic")) -> DataFrame:
    """What each of a few ``filters`` removes at each step of each order, by ``part``.

    ``judged`` has a row for each document: its ``part``, a flag for each filter
    that it fails and one for each of ``marks``.  Columns returned: ``part``,
    ``filter_order``, ``step``, and numbers of documents of that part: ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter, removed
    earlier), ``unique_fails`` (fail no other filter), ``MARK_lost`` (removed by
    it, with that mark) and ``shapley`` (removed by its filter, summed over all
    orders).  No documents give no rows; other columns are ignored.
    """
    sums = ["docs", "gone", "failing", "removed", "unique_fails", "shapley", *(f"{mark}_lost" for mark in marks)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, docs = batch.column("part")[i].as_py(), batch.column("docs")[i].as_py()
                fails, marked = ([batch.column(name)[i].values.to_numpy() for name in names] for names in (filters, marks))
                k, earlier, *numbers = np.array(list(merge_lists(fails, marked)), dtype=np.int64).T
                columns = [pa.array([part] * len(k), pa.string()), *map(pa.array, (k, earlier, np.full(len(k), docs), *numbers))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "k", "earlier", *sums])

    schema = ", ".join(["part string", *(f"{name} long" for name in ("k", "earlier", *sums))])
    sizes = posting_lists(judged, (*filters, *marks)).mapInArrow(merge, schema)
    sizes = sizes.groupBy("part", "k", "earlier").agg(*(F.sum(name).alias(name) for name in sums))
    # as many rows as the filters have steps in all their orders
    steps = sizes.join(F.broadcast(filter_orders(judged.sparkSession, filters)), ["k", "earlier"])
    kept = (F.col("docs") - F.col("gone") - F.col("removed")).alias("kept")
    redundant = (F.col("failing") - F.col("removed")).alias("redundant")
    return steps.select("part", "filter_order", "step", kept, "removed", redundant, "unique_fails", *sums[6:], "shapley")
