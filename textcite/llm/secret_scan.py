"""Secrets in documents: patterns, and a small convolutional network over what looks like one.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Every other long string with a digit is a candidate: a
character-level convolutional network, written in numpy, reads it with its
surroundings and learns what secrets look like from the pattern matches, and
what harmless strings look like from addresses, numbers and plain paths.  All
others are unknown and teach it nothing.  It never sees the keywords by which
the patterns find secrets.  Its threshold is set on kinds of secrets that were
left out of training, as those it is there to find are of no known kind.

All labelled strings take part in both.  They are dealt to tasks, each of which
goes on training the network on its part; after each round the networks of all
parts are averaged.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from copy import copy
from itertools import islice
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import filled, slices
from textcite.session import materialize

KINDS = "assign", "access", "hex", "model"
KEYWORDS = "password", "passwd", "secret", "token", "apikey", "api_key"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
SHORTEST = 16
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=@-])[A-Za-z0-9+/_.=@-]{%d,}" % SHORTEST)
COULD_BE_RANDOM = re.compile("[0-9]|[a-z][A-Z]")
# What stands before an assigned secret.
KEYWORD = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]?\x20*["']?""", re.IGNORECASE | re.ASCII)
LONGEST_KEYWORD = 16
# Addresses, card numbers and plain paths consist of numbers and of words that may end in a short number.
DIVIDING = "+/_.=@-"
DIVIDERS = re.compile(f"[{DIVIDING}]+")
PLAIN_PART = re.compile("[0-9]{0,19}|([A-Z]?[a-z]{1,14}|[A-Z]{1,6})[0-9]{0,4}")
HARMLESS = "harmless"
ALPHABETS = "0123456789abcdef", digits + ascii_lowercase, digits + ascii_uppercase, digits + ascii_letters

#: Characters of a window that the network reads: before a part of a candidate, of this part, and after it.
BEFORE, INSIDE, AFTER = 16, 40, 8
#: From one part to the next; parts overlap, so that a key of up to the difference is whole in one of them.
NEXT = 20
READ_AT_ONCE = 512
#: Windows that one task trains a network on, about, how often it reads them in all, and how often networks of several parts are averaged.
PART_WINDOWS, READINGS, ROUNDS = 5_000, 12, 3
#: Harmless windows weigh as much as this many times the secret ones, at most.
HARMLESS_WEIGHT = 3
#: Steps of the chance that a threshold can take.
STEPS = 1000
#: Share of secrets of a kind left out of training that the threshold should find, and the lowest threshold: even odds.
RECALL, LEAST_CHANCE = 0.98, 0.5

SPANS = "spans array<struct<kind:string,start:int,end:int>>"
FOUND = f"doc_id long, {SPANS}, candidates array<struct<start:int,end:int,shown:string,label:string>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches as (kind, start, end), ordered by start and then kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def is_harmless(candidate: str) -> bool:
    """Whether a string has the form of an address, a number or a plain path."""
    return all(map(PLAIN_PART.fullmatch, DIVIDERS.split(candidate)))


def _without_dividers(text: str, start: int, end: int) -> tuple[int, int]:
    """A range of ``text`` without the dividers at its ends."""
    while start < end and text[start] in DIVIDING:
        start += 1
    while start < end and text[end - 1] in DIVIDING:
        end -= 1
    return start, end


def candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str | None]]:
    """Long strings that could be random: (start, end, the string with its surroundings, label).

    They hold a digit or a capital after a small letter.  What a pattern matched
    has that pattern's kind as its label; what stands before and after it in the
    same string are candidates of their own.  Others are ``HARMLESS`` or have
    no label.
    """
    found = []
    if not COULD_BE_RANDOM.search(text):
        return found
    for m in CANDIDATE.finditer(text):
        if not COULD_BE_RANDOM.search(m[0]):
            continue
        at, end = m.span()
        parts = []
        for kind, a, b in spans:
            if a < end and at < b:
                parts += [(*_without_dividers(text, at, a), None), (max(a, at), min(b, end), kind)]
                at = min(b, end)
        parts.append((*(_without_dividers(text, at, end) if parts else (at, end)), None))
        for a, b, kind in parts:
            if kind is None and (b - a < SHORTEST or not COULD_BE_RANDOM.search(text, a, b)):
                continue
            label = kind or (HARMLESS if is_harmless(text[a:b]) else None)
            before = KEYWORD.sub("", text[max(0, a - BEFORE - LONGEST_KEYWORD) : a])[-BEFORE:]
            shown = before.rjust(BEFORE, "\0") + KEYWORD.sub("", text[a:b]) + text[b : b + AFTER].ljust(AFTER, "\0")
            found.append((a, b, shown, label))
    return found


def windows(shown: str) -> Iterator[str]:
    """Windows over a whole candidate, given with its surroundings."""
    end = len(shown) - AFTER
    for at in range(BEFORE, max(end - INSIDE, BEFORE) + NEXT, NEXT):
        stop = min(at + INSIDE, end)
        yield shown[at - BEFORE : at] + shown[at:stop].ljust(INSIDE, "\0") + shown[stop : stop + AFTER]


class CharNetwork:
    """Embedded characters, one convolution, the largest response of each filter and a logistic output."""

    def __init__(self, windows: list[str], labels: np.ndarray, filters: int = 24, width: int = 5, size: int = 8, rounds: int = READINGS):
        rng = np.random.default_rng(3)
        self.width = width
        self.weights = [
            rng.normal(0, 0.3, (97, size)), rng.normal(0, 0.2, (width * size, filters)), np.zeros(filters), rng.normal(0, 0.2, filters), np.zeros(1)
        ]
        self.fit(windows, labels, np.ones(len(windows)), rounds)

    def fit(self, windows: list[str], labels: np.ndarray, shares: np.ndarray, rounds: int, seed: int = 3) -> None:
        """Go on training on ``windows``, each of which weighs its share; steps get smaller, so that the last few don't decide."""
        if not windows:
            return
        rng = np.random.default_rng(seed)
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        codes, step, groups = self._codes(windows), 0, max(1, len(windows) // 64)
        for _ in range(rounds):
            for at in np.array_split(rng.permutation(len(codes)), groups):
                pace = 0.02 * (1 - step / (rounds * groups))
                step += 1
                for weight, moment, slope in zip(self.weights, moments, self._slopes(codes[at], labels[at], shares[at])):
                    moment[0] += 0.1 * (slope - moment[0])
                    moment[1] += 0.01 * (slope**2 - moment[1])
                    weight -= pace * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights])

    def with_weights(self, flat: np.ndarray) -> CharNetwork:
        """A network like this one with the weights of :meth:`flat`."""
        other = copy(self)
        parts = np.split(flat, np.cumsum([w.size for w in self.weights])[:-1])
        other.weights = [part.reshape(w.shape).copy() for part, w in zip(parts, self.weights)]
        return other

    @staticmethod
    def _codes(windows: list[str]) -> np.ndarray:
        """A number for each printable ASCII character, 0 for padding, 96 for others."""
        points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1).astype(np.int64)
        return np.where(points == 0, 0, np.where((points > 31) & (points < 127), points - 31, 96))

    def _forward(self, codes: np.ndarray):
        embedding, kernel, bias, output, offset = self.weights
        letters = embedding[codes]
        runs = np.lib.stride_tricks.sliding_window_view(letters, self.width, axis=1).transpose(0, 1, 3, 2)
        runs = runs.reshape(len(codes), -1, kernel.shape[0])
        responses = runs @ kernel + bias
        best = responses.argmax(1)
        top = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0], 0)
        return runs, best, top, 1 / (1 + np.exp(-np.clip(top @ output + offset, -30, 30)))

    def _slopes(self, codes: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> list[np.ndarray]:
        embedding, kernel, _, output, _ = self.weights
        runs, best, top, chance = self._forward(codes)
        error = shares * (chance - labels) / len(codes)
        back = error[:, None] * output * (top > 0)
        rows = np.arange(len(codes))[:, None]
        chosen = runs[rows, best]  # the run each filter responded to most
        to_letters = (back[:, :, None] * kernel.T).reshape(*best.shape, self.width, -1)
        slope = np.zeros_like(embedding)
        np.add.at(slope, codes[rows[:, :, None], best[:, :, None] + np.arange(self.width)], to_letters)
        return [slope, np.einsum("nfk,nf->kf", chosen, back), back.sum(0), top.T @ error, error.sum(keepdims=True)]

    def score(self, shown: list[str]) -> np.ndarray:
        """The chance that each candidate holds a secret: the highest of its windows."""
        best = np.zeros(len(shown))
        cuts = ((k, window) for k, candidate in enumerate(shown) for window in windows(candidate))
        while part := list(islice(cuts, READ_AT_ONCE)):
            owners, read = zip(*part)
            np.maximum.at(best, list(owners), self._forward(self._codes(read))[3])
        return best


def recoded(window: str, rng: random.Random) -> str:
    """``window`` with a random secret of the same length, in one of the usual alphabets, instead of its own."""
    alphabet = rng.choice(ALPHABETS)
    inside = (rng.choice(alphabet) if c.isalnum() else c for c in window[BEFORE : BEFORE + INSIDE])
    return window[:BEFORE] + "".join(inside) + window[BEFORE + INSIDE :]


def lessons(found: DataFrame) -> DataFrame:
    """What the labelled strings of ``found`` teach: each different ``window`` with its ``label``, once.

    Harmless strings are read whole, secrets at their start.  Each secret is also
    shown recoded: its kind has one alphabet and a fixed start, but what makes it
    a secret is that it is random.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shown"):
            rows = set()
            for label, shown in zip(batch.column("label").to_pylist(), batch.column("shown").to_pylist()):
                if label == HARMLESS:
                    rows.update((label, window) for window in windows(shown))
                else:
                    first = next(windows(shown))
                    rng = random.Random(first)
                    rows.update((label, window) for window in (first, recoded(first, rng), recoded(first, rng)))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in (0, 1)], names=["label", "window"])

    return _labelled(found).mapInArrow(cut, "label string, window string").distinct()


def _labelled(found: DataFrame) -> DataFrame:
    return found.select(F.explode("candidates").alias("c")).select("c.label", "c.shown").where("label is not null")


def train(taught: DataFrame) -> dict[str, CharNetwork]:
    """Networks trained on all of ``taught`` (``label``, ``window``) but the secrets of one kind, by that kind; ``HARMLESS``: on all.

    Without both secrets and harmless strings there are none.
    """
    taught = materialize(taught)
    sizes = {row["label"]: row["count"] for row in taught.groupBy("label").count().collect()}
    kinds = [kind for kind in KINDS if kind in sizes]
    if HARMLESS not in sizes or not kinds:
        return {}
    new = CharNetwork([], np.empty(0))
    networks = {left_out: new.flat() for left_out in [HARMLESS, *(kinds if len(kinds) > 1 else [])]}
    weight = {k: min(1.0, HARMLESS_WEIGHT * sum(sizes[kind] for kind in kinds if kind != k) / sizes[HARMLESS]) for k in networks}
    parts = -(-sum(sizes.values()) // PART_WINDOWS)
    rounds = 1 if parts == 1 else ROUNDS
    dealt = taught.select("*", F.pmod(F.xxhash64("window"), F.lit(parts)).alias("part"), F.explode(F.array(*map(F.lit, networks))).alias("left_out"))
    dealt = dealt.where((F.col("label") != F.col("left_out")) | (F.col("label") == HARMLESS))
    for at in range(rounds):

        def go_on(part: pa.Table) -> pa.Table:
            """A network after more training on one part, whatever the order of its rows."""
            read, labels = zip(*sorted(zip(part.column("window").to_pylist(), part.column("label").to_pylist())))
            secret = np.array([label != HARMLESS for label in labels], float)
            ids = {name: part.column(name)[0].as_py() for name in ("part", "left_out")}
            network = new.with_weights(networks[ids["left_out"]])
            network.fit(read, secret, np.where(secret > 0, 1.0, weight[ids["left_out"]]), READINGS // rounds, seed=3 + at)
            return pa.table({**{k: [v] for k, v in ids.items()}, "n": [len(read)], "weights": [network.flat().tolist()]})

        # a few thousand numbers for each part
        after = dealt.groupBy("part", "left_out").applyInArrow(go_on, "part long, left_out string, n long, weights array<double>").collect()
        after.sort(key=lambda row: row.part)
        networks = {k: np.average([r.weights for r in after if r.left_out == k], 0, [r.n for r in after if r.left_out == k]) for k in networks}
    return {left_out: new.with_weights(flat) for left_out, flat in networks.items()}


def threshold(found: DataFrame, networks: dict[str, CharNetwork]) -> float:
    """The chance that ``RECALL`` of the secrets of each kind reach with a network that was not trained on this kind.

    All secrets of ``found`` are scored.  If there is one kind only, the network knows it.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shown"):
            labels, shown = np.array(batch.column("label").to_pylist()), batch.column("shown").to_pylist()
            steps = np.zeros(len(shown), np.int32)
            for kind in set(labels.tolist()):
                own = np.flatnonzero(labels == kind)
                steps[own] = np.array(networks.get(kind, networks[HARMLESS]).score([shown[k] for k in own])) * STEPS
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(steps)], names=["label", "step"])

    scores = _labelled(found).where(F.col("label") != HARMLESS).mapInArrow(score, "label string, step int")
    counts = {}
    for row in scores.groupBy("label", "step").count().collect():  # a row for each kind and step at most
        counts.setdefault(row["label"], np.zeros(STEPS + 1))[row["step"]] = row["count"]
    reached = [np.flatnonzero(np.cumsum(n[::-1])[::-1] >= RECALL * n.sum())[-1] / STEPS for n in counts.values()]
    return max(LEAST_CHANCE, float(min(reached)))


class SecretModel:
    """A trained network with its threshold; without both secrets and harmless strings it finds nothing."""

    def __init__(self, found: DataFrame):
        networks = train(lessons(found))
        self.network, self.threshold = networks.get(HARMLESS), threshold(found, networks) if networks else 2.0

    def added(self, found: list[tuple[int, int, str, str | None]]) -> list[tuple[str, int, int]]:
        """Spans of candidates that no pattern matched but the network takes for secrets."""
        unknown = [c for c in found if c[3] in (None, HARMLESS)]
        if not unknown or self.network is None:
            return []
        scores = self.network.score([c[2] for c in unknown])
        return [("model", c[0], c[1]) for c, score in zip(unknown, scores) if score >= self.threshold]


def scan(docs: DataFrame) -> DataFrame:
    """Pattern spans and candidates of each row of ``docs``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end"), ("start", "end", "shown", "label")
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        others = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("shown", pa.string()), ("label", pa.string())]))
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = [pattern_spans(text) for text in texts]
            more = [candidates(text, s) for text, s in zip(texts, found)]
            columns = [[[dict(zip(keys, x)) for x in row] for row in rows] for keys, rows in zip(names, (found, more))]
            arrays = [batch.column("doc_id"), pa.array(columns[0], spans), pa.array(columns[1], others)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "spans", "candidates"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), filled("text")).mapInArrow(search, FOUND)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``.

    A span has a kind (``assign``, ``access``, ``hex`` or ``model``), start and
    end (exclusive) in code points; spans are ordered by start, then kind.  The
    pattern matches are all kept; the network, trained on them, only adds to
    them.  Null and empty texts have no spans; repeated rows are scanned alike.
    """
    found = materialize(scan(docs))
    model = SecretModel(found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans, others in zip(batch.column("spans").to_pylist(), batch.column("candidates").to_pylist()):
                more = model.added([tuple(c.values()) for c in others]) if others else []
                spans += [dict(zip(("kind", "start", "end"), s)) for s in more]
                rows.append(sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, batch.column("spans").type)], names=["doc_id", "spans"])

    return found.mapInArrow(add, f"doc_id long, {SPANS}")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Texts without secrets, and null ones, stay as they are; ``n_chars``, where
    there is such a column, follows the new text.
    """
    model = SecretModel(materialize(scan(docs)))

    def masked(text: str) -> str:
        spans = pattern_spans(text)
        spans += model.added(candidates(text, spans))
        parts, at = [], 0
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text and masked(text) for text in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))

    found = docs.mapInArrow(rewrite, docs.schema)
    if "n_chars" not in docs.columns:
        return found
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return found.withColumn("n_chars", length)
