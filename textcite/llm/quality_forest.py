"""Document quality: rule statistics judged by an isolation forest.

Simple counts describe each document.  An isolation forest splits all labelled
documents at random places; a document whose shares of symbols, capitals or
repetitions are unusual ends up alone after few splits.  Documents with equal
shares are counted together, so every tree sees all of them.  The threshold
between usual and unusual is read from the scores of all labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import ROW_KEY, filled, keyed, slices
from textcite.session import materialize

SYMBOLS = "#*$%&|<>"
SHARES = ["symbols", "upper", "marks", "pairs"]
SPACES = " \t\n\x0b\x0c\r"
FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of words
TREES = 200
#: All labelled bad documents together weigh at most this part of the good ones: unusual ones must be rare.
GOOD_PER_BAD = 30
#: So many symbols or exclamation marks a word, or more, count alike.
MOST_PER_WORD = 10
#: Steps of the score that a threshold can take, and how many bad documents one lost good one weighs.
STEPS, GOOD_WEIGHT = 1000, 10

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_pairs"]
STATS_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
_UPPER = re.compile("[A-ZÀ-Þ]")


def _counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    seen = Counter(triples)
    repeated = 0
    if len(seen) < len(triples):
        covered = 0  # words before this place are counted
        for at, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(_UPPER.findall(text)),
        text.count("!"),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def rule_counts(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Counts of each row of ``docs`` (``doc_id``, ``text``), one row each; a null text has no words.

    Words are runs of characters other than blanks and the control characters
    tab to carriage return.  ``n_repeat_words`` counts the words in three-word
    windows that the text holds twice or more, ``n_dup_lines`` the lines with
    a word that equal an earlier line.  Columns of longs in ``carried`` come along.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = np.array([_counts(text) for text in batch.column("text").to_pylist()], dtype=np.int64)
            columns = [batch.column("doc_id"), *map(pa.array, rows.T), *map(batch.column, carried)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, *carried])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text"), *carried).mapInArrow(count, _schema(carried))


def _schema(carried: tuple[str, ...]) -> str:
    return ", ".join([STATS_SCHEMA, *(f"{name} long" for name in carried)])


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: shares that don't depend on a document's length.

    Repeated lines and windows are left to the base rule: good documents
    quote themselves too, and a word right after itself tells more.  Shares are
    taken in tenths, so that small differences among good ones isolate nobody.
    """
    n = dict(zip(COUNTS, np.asarray(counts, dtype=np.float64).T))
    words, chars = (np.maximum(n[k], 1) for k in ("n_words", "word_chars"))
    shares = [n["n_symbols"] / words, n["n_upper"] / chars, n["n_marks"] / words, n["n_pairs"] / words]
    return np.round(np.minimum(np.column_stack(shares), MOST_PER_WORD), 1)


def labelled_shares(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All different :func:`features` of ``labelled`` (counts and ``quality``), and the weight of each.

    A good document weighs 1; bad ones weigh less if there are too many of them.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(np.column_stack([np.asarray(batch.column(name)) for name in COUNTS]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T), batch.column("good")], names=[*SHARES, "good"])

    rows = labelled.where("quality in (0, 1)").select(*COUNTS, (F.col("quality") == 1).alias("good"))
    found = rows.mapInArrow(shares, ", ".join(f"{name} double" for name in SHARES) + ", good boolean")
    found = found.groupBy(*SHARES, "good").count().toPandas().sort_values([*SHARES, "good"])
    good, n = found["good"].to_numpy(bool), found["count"].to_numpy(np.float64)
    n[~good] *= min(1.0, n[good].sum() / GOOD_PER_BAD / max(n[~good].sum(), 1))
    return found[SHARES].to_numpy(np.float64), n


def _path_length(n: float) -> float:
    """Mean path of an unsuccessful search among ``n`` rows of a binary tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


class IsolationForest:
    """Trees of random splits of weighted rows; :meth:`score` is near 1 for rows that few splits isolate."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, trees: int = TREES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.norm = max(_path_length(weights.sum()), 1e-9)
        depth = int(np.ceil(np.log2(max(2, weights.sum()))))
        self.trees = [self._grow(rows, weights, depth, rng) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, weights: np.ndarray, depth: int, rng: np.random.Generator):
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        wide = np.flatnonzero(high > low)
        if depth == 0 or not len(wide):
            return _path_length(weights.sum())
        k = rng.choice(wide)
        at = rng.uniform(low[k], high[k])
        left = rows[:, k] < at
        return k, at, self._grow(rows[left], weights[left], depth - 1, rng), self._grow(rows[~left], weights[~left], depth - 1, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            parts = [(tree, np.arange(len(rows)), 0)]
            while parts:
                node, at, depth = parts.pop()
                if isinstance(node, tuple):
                    left = rows[at, node[0]] < node[1]
                    parts += [(node[2], at[left], depth + 1), (node[3], at[~left], depth + 1)]
                else:
                    total[at] += depth + node
        return 2.0 ** (-total / max(len(self.trees), 1) / self.norm)


def threshold(scores: DataFrame) -> float:
    """The score that parts good from bad best, over all rows of ``scores`` (``quality``, ``score``).

    A share of the good documents lost weighs ``GOOD_WEIGHT`` times as much as
    the same share of the bad ones kept; of scores that do equally well the
    middle one is taken.  Without rows of both kinds nothing is rejected.
    """
    step = F.floor(F.col("score") * STEPS).cast("int").alias("step")
    rows = scores.groupBy("quality", step).count().collect()  # two rows a step at most
    good, bad = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
    for row in rows:
        (good if row["quality"] else bad)[row["step"]] += row["count"]
    if not good.sum() or not bad.sum():
        return 2.0
    gain = GOOD_WEIGHT * np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best[len(best) // 2] + 1) / STEPS


def judge_quality(docs: DataFrame, labels: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Judge each row of ``docs`` (``doc_id``, ``text``) with the help of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id``, the counts of :func:`rule_counts`, ``base_failed`` (too
    few words, or too many of them repeated), ``score`` and ``kept``.  A
    document that fails the base rules is not kept whatever its score.  Labels
    that are null or name no document are left out; without labels only the
    base rules decide.  Repeated rows are judged alike.
    Columns of longs in ``carried`` come along.
    """
    counts = materialize(rule_counts(docs, carried))
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    forest = IsolationForest(*labelled_shares(counts.join(known, "doc_id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([np.asarray(batch.column(name)) for name in COUNTS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(features(rows)))], names=[*batch.schema.names, "score"])

    scored = counts.mapInArrow(score, _schema(carried) + ", score double")
    limit = threshold(scored.join(known, "doc_id").select("quality", "score"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") < limit))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    rows = keyed(docs)
    kept = judge_quality(rows, labels, (ROW_KEY,)).where("kept").select(ROW_KEY)
    return rows.join(kept, ROW_KEY, "left_semi").select(*docs.columns)
