"""Frequent phrases against a count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from textcite.functions.tokens import NGRAM_TOKEN
from textcite.operators.phrases import frequent_phrases


def plain_phrases(lines: list[str], min_freq: int) -> dict[str, tuple[int, int]]:
    seen = Counter()
    for line in lines:
        words = [word.lower() for word in re.findall(NGRAM_TOKEN, line)]
        seen.update((" ".join(words[i:j]), j - i) for i in range(len(words)) for j in range(i + 2, len(words) + 1))
    return {phrase: (n, freq) for (phrase, n), freq in seen.items() if freq >= min_freq}


@pytest.mark.parametrize("word_by_word", [2, 4])
def test_phrases_of_all_lengths(spark, word_by_word):
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefghijklmnopq") for _ in range(37))
    lines = [" ".join(rng.choice("AbcdE") for _ in range(rng.randint(0, 12))) for _ in range(60)]
    lines += [f"x{i} {passage} y{i}" for i in range(3)] + ["z z z z z z z", "one", "", "a.b, (c) a:b"]
    table = spark.createDataFrame([(line,) for line in lines], "value string").repartition(3)
    found = frequent_phrases(table, 3, word_by_word=word_by_word).collect()
    assert {r.phrase: (r.words, r.freq) for r in found} == plain_phrases(lines, 3)
    assert len(found) == len({r.phrase for r in found})


@pytest.mark.parametrize("min_freq", [1, 0, -5, 2.5, "5", True, None])
def test_bad_minimum(spark, min_freq):
    with pytest.raises(ValueError):
        frequent_phrases(spark.createDataFrame([("a b",)], "value string"), min_freq)
