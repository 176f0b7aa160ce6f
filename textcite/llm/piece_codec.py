"""Encoding and decoding with a SentencePiece byte-pair model.

A merge model's encoding is determined by its adjacent pairs: a sequence of
pieces is the model's encoding exactly if each pair of neighbours would be
left alone by the merges.  So every prefix of a text has one last piece: of
the pieces that end there, the one that is compatible with the last piece of
the prefix before it.  An automaton finds the pieces that end at each place, a
table keeps each prefix's last piece, and the ids are read from the table from
the end of the text to its start.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import ChunkCodes, slices, text_bytes, words_and_breaks

SPACE = "▁"
KEPT_PAIRS = 1_000_000
KEPT_WORDS = 600_000

# Pieces hold the space mark only at their start or alone, and no line feed,
# so these chunks are encoded independently.  Texts with single blanks between
# their words are cut alike by a plain split.
_CHUNK = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def _chunks(text: str) -> list[str]:
    """Chunks: a word after a blank, a line feed with or without a word after it, or a blank with any text."""
    if not text:
        return []
    words = None if SPACE in text else words_and_breaks(text)
    return words or [" " + part for part in _CHUNK.findall(SPACE + text.replace(" ", SPACE))]


class PieceModel:
    """The pieces of a model file, ranked by score, and how merges build them."""

    def __init__(self, model_file: str):
        import sentencepiece

        with open(model_file, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.bytes_at = model.piece_to_id("<0x00>")
        plain = [i for i in size if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.text = {i: model.id_to_piece(i) for i in plain}
        self.output = [b""] * len(size)
        for i in size:
            if i in self.text:
                self.output[i] = self.text[i].replace(SPACE, " ").encode()
            elif model.is_byte(i):
                self.output[i] = bytes([i - self.bytes_at])
            elif model.is_unknown(i):
                self.output[i] = " ⁇ ".encode()
        self.length = {i: len(text) for i, text in self.text.items()}
        self.id_of = {text: i for i, text in self.text.items()}
        self.spaces = max((len(x) for x in self.id_of if not x.strip(SPACE)), default=1)
        # runs of spaces merge after everything else; they are coded apart
        words = [i for i in plain if len(self.text[i]) == 1 or self.text[i].strip(SPACE)]
        by_score = sorted(words, key=lambda i: (-model.get_score(i), i))
        self.rank = {i: at for at, i in enumerate((i for i in by_score if len(self.text[i]) > 1), 1)}
        self.halves: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in words:
            if len(self.text[i]) == 1 or self._is_built(i):
                self.automaton.add_word(self.text[i], (i, len(self.text[i])))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.outputs = pa.array(self.output, pa.large_binary())

    def _merged(self, left: int, right: int) -> int | None:
        found = self.id_of.get(self.text[left] + self.text[right])
        return found if found in self.rank else None

    def _is_built(self, piece: int) -> bool:
        """Whether the merges turn the piece's own text into it; notes its last merge."""
        parts = [self.id_of.get(c) for c in self.text[piece]]
        while len(parts) > 1 and None not in parts:
            merges = [(self.rank[m], at, m) for at in range(len(parts) - 1) if (m := self._merged(*parts[at : at + 2]))]
            if not merges:
                return False
            _, at, merged = min(merges)
            if merged == piece:
                self.halves[piece] = parts[0], parts[1]
            parts[at : at + 2] = [merged]
        return parts == [piece]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave the border between two neighbouring pieces alone.

        Takes both pieces apart again, latest merge first; if the parts that
        touch at some moment would have merged before that moment's next
        merge, the border would not have survived.
        """
        rank, bound = self.rank, (len(self.rank) + 1, 0)
        while True:
            merged = self._merged(left, right)
            # of merges of equal rank the one further left comes first
            if merged is not None and (rank[merged], 1) < bound:
                return False
            a, b = rank.get(left, 0), rank.get(right, 0)
            if not a and not b:
                return True
            if a > b:
                bound, left = (a, 0), self.halves[left][1]
            else:
                bound, right = (b, 2), self.halves[right][0]

    def last_pieces(self, text: str) -> list[int]:
        """For each place of ``text`` the last piece of the text up to there, -1 where no piece ends."""
        last, pairs, size = [-1] * (len(text) + 1), self.pairs, len(self.output)
        for at, (piece, length) in self.automaton.iter(text):
            end = at + 1
            if last[end] < 0:
                before = last[end - length]
                if before >= 0:
                    pair = before * size + piece
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= KEPT_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(before, piece)
                    if not fits:
                        continue
                last[end] = piece
        return last

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each chunk that :func:`_chunks` makes, as unsigned 32-bit integers."""
        return self.encode_chunks([w if w == "\n" else w[1:] if w[:1] in (" ", "\n") and w else SPACE + w for w in words])

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as unsigned 32-bit integers."""
        starts = [len(c) - len(c.lstrip(SPACE)) for c in chunks]
        # of the spaces before a word only the last can merge with it
        cores = [c[max(0, n - 1) :] if n < len(c) else "" for c, n in zip(chunks, starts)]
        text = "\n".join(cores)
        last, length_of = self.last_pieces(text), self.length
        coded, at = [], 0
        for chunk, core, n in zip(chunks, cores, starts):
            ids, to = [], at + len(core)
            while to > at:
                piece = last[to]
                if piece < 0:
                    ids += [self.bytes_at + b for b in reversed(text[to - 1].encode())]
                    to -= 1
                else:
                    ids.append(piece)
                    to -= length_of[piece]
            ids.reverse()
            at += len(core) + 1
            if n > 1 or not core:
                alone = not core or ids[0] == self.id_of.get(SPACE)
                ids = self._run(n if alone else n - 1) + (ids[1:] if core and alone else ids)
            coded.append(array("I", ids).tobytes())
        return coded

    def _run(self, n: int) -> list[int]:
        """A run of ``n`` spaces: as many longest pieces as fit, then the rest."""
        full, rest = divmod(n, self.spaces)
        return [self.id_of[SPACE * self.spaces]] * full + ([self.id_of[SPACE * rest]] if rest else [])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The texts of all ``lists`` of ids: their pieces' bytes on end, cut where each list ends."""
        if not lists.null_count:
            data, starts = text_bytes(self.outputs.take(lists.flatten()))
            ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            buffers = [None, pa.py_buffer(starts[ends]), pa.py_buffer(data)]
            try:
                texts = pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(pa.large_string())
            except pa.ArrowInvalid:  # some bytes are not UTF-8
                pass
            else:
                rest = pc.utf8_slice_codeunits(texts, 1)
                return pc.if_else(pc.starts_with(texts, " "), rest, texts).cast(pa.string())
        return pa.array([self.decode(ids) if ids else "" for ids in lists.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _model(model_file: str) -> tuple[PieceModel, ChunkCodes]:
    model = PieceModel(model_file)
    return model, ChunkCodes(_chunks, model.encode_words, KEPT_WORDS)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``): ``doc_id``, ``ids`` (array of int, the end id last).

    The ids equal those of the sentencepiece library for byte-pair models with
    byte fallback, no normalisation and a space put before the text.  Null and
    empty texts give the end id alone.  Rows keep their number, so repeated
    rows and null ids stay; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, codes = _model(model_file)
        end = array("I", [model.end_id]).tobytes()
        for batch in slices(batches, "text", 2 << 20):
            coded = codes([text or "" for text in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *(len(c) // 4 + 1 for c in coded)]).astype(np.int32)
            ids = np.frombuffer(b"".join(x for c in coded for x in (c, end)), dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the rows of ``encoded`` (``doc_id``, ``ids``).

    Null ids decode to the empty text; bytes that are not UTF-8 become U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _model(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = model.decode_lists(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
