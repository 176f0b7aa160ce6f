"""Searches answered from a stored index equal searches over all abstracts."""

from __future__ import annotations

import os
import random

import pytest

from tests.test_plans import plan_text
from textcite.operators.words import search
from textcite.plans.search_index import build_index, search_index

TEXTS = ["a b", "c", "B, a b!", "the", "", "unknown words", "a unknown", "q z", "a b"]


@pytest.mark.parametrize("block_papers", [1, 5, 128])
def test_index_gives_the_rows_of_a_full_search(spark, scratch_dir, block_papers):
    rng = random.Random(block_papers)
    vocabulary = "aaaabbbcccddefghijklmnopqrstuvwxyz"
    papers = [(str(i % 190), " ".join(["the", *(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))])) for i in range(200)]
    papers += [("none", ""), ("", "a a a a a a")]
    table = spark.createDataFrame(papers, "key string, value string")
    index = os.path.join(scratch_dir, "index")
    build_index(table, index, block_papers=block_papers)
    found = {}
    for row in search_index(spark, index, TEXTS, 7).collect():
        found.setdefault(row.search, []).append((row["rank"], row.paper_id, pytest.approx(row.score)))
    for text in set(TEXTS):
        assert found.get(text, []) == [(r["rank"], r.paper_id, r.score) for r in search(table, text, 7).collect()]
    with pytest.raises(FileExistsError):
        build_index(table, index)


def test_only_entries_of_the_words_sought_are_read(spark, scratch_dir):
    # one paper of many words, then many of few: only the first block can hold the best
    papers = [("long", "a " * 50)] + [(f"p{i:03d}", "a b") for i in range(300)] + [(f"q{i:03d}", "c") for i in range(300)]
    index = os.path.join(scratch_dir, "index")
    build_index(spark.createDataFrame(papers, "key string, value string"), index, block_papers=10)
    found = search_index(spark, index, ["a"], 1)
    assert [r.paper_id for r in found.collect()] == ["long"]
    assert "In(word, [a])" in plan_text(found) or "EqualTo(word,a)" in plan_text(found)
    assert "LessThanOrEqual(block,0)" in plan_text(found)
