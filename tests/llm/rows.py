"""Small tables of made-up texts with odd rows: nulls, empty and very long texts, repeated rows, clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SPACES = " \t\n\x0b\x0c\r"


def words_of(text: str | None) -> list[str]:
    """Runs of characters other than blank and tab to carriage return, found one character at a time."""
    found, word = [], ""
    for c in (text or "") + " ":
        if c in SPACES:
            found += [word] if word else []
            word = ""
        else:
            word += c
    return found


def texts(seed: int = 5) -> list[str | None]:
    """Invented prose and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéßthñ") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(3, 150))).capitalize() + "." for _ in range(40)]
    odd = [None, "", " ", "\n", "a", "a  b", "a\n\n b \t", "中文 😀　x y", "x\x00y \x1c", "▁a ▁▁b", "don't I'LL", "=" * 300, "word " * 3000]
    return [*prose, prose[0], prose[0], prose[1] + " More.", *odd, "\n".join(prose[:30])]


def documents(spark: SparkSession, values: list[str | None] | None = None) -> DataFrame:
    """Documents 0, 1, ... with ``values``, and columns whose names operators use themselves."""
    rows = [(i, t, "en", "s", i, float(i), "k") for i, t in enumerate(texts() if values is None else values)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, score double, word string")
