"""Streaming counters and incremental upkeep on small inputs built here."""

from __future__ import annotations

import datetime as dt
import os

from tests.builders import file_rows
from textcite.operators import words
from textcite.plans import incremental
from textcite.sources.lines import visible_lines

SCHEMA = "path string, byte_offset bigint, line string"


def count(rows):
    return words.word_count(visible_lines(rows))


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, kind string, modified_at timestamp, arrived_at timestamp")


def test_incremental_merge_each_file_once(spark, scratch_dir):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame(
        file_rows("c/1", "a b\n") + file_rows("c/2", "b c\n") + file_rows("c/_tmp", "zzz\n"), SCHEMA
    )
    store = os.path.join(scratch_dir, "store")
    first = _listing(spark, [("c/1", "corpus", t, t), ("c/_tmp", "corpus", t, t)])
    both = _listing(spark, [("c/1", "corpus", t, t), ("c/2", "corpus", t, t), ("c/2", "corpus", t, t)])
    assert incremental.merge_new_files(spark, first, raw, "corpus", store, count, "word") == 1
    assert incremental.merge_new_files(spark, both, raw, "corpus", store, count, "word") == 1
    assert incremental.merge_new_files(spark, both, raw, "corpus", store, count, "word") == 0
    got = dict(tuple(r) for r in incremental.current_table(spark, store, "word", "word string, freq bigint").collect())
    assert got == {"a": 1, "b": 2, "c": 1}
