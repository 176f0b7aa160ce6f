"""Property checks on generated text: counts agree with a plain-Python count
of the same rules, and the counting laws hold."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import file_rows, line_table
from textcite.operators import citations, words
from textcite.sources.lines import visible_kv, visible_lines

WORD = re.compile(r"[^\r\n\t,|()<> ']+")
NGRAM = re.compile(r"[^\r\n\t,|()<> '.:]+")

# characters that exercise the delimiters, case mapping and non-ASCII text
ALPHABET = list("aAbBzZ \u03a3\u03c3\u039f\u0394\u0130\u0131\u00df\u00e9.,:'|()<>\t\r\"") + ["\u00a0", "\u200b", "\u0301", "\U0001f642"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=0, max_size=12).map("\n".join)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_lines(text: str) -> list[str]:
    """The lines a line reader returns for a file holding ``text``."""
    out = []
    for _, _, row in file_rows("f", text):
        if row.endswith("\r"):
            row = row[:-1]
        out.extend(row.split("\r"))
    return out


@SETTINGS
@given(text=texts)
def test_word_count_law_and_brute_force(spark, text):
    lines = visible_lines(line_table(spark, {"f.txt": text}, copies=2))
    counts = dict(words.word_count(lines).collect())
    expected = Counter(w.lower() for line in python_lines(text) for w in WORD.findall(line))
    assert counts == dict(expected)
    stats = words.word_stats(words.word_count(lines)).first()
    assert stats.total_words == sum(expected.values())
    assert stats.unique_words == len(expected)


@SETTINGS
@given(text=texts)
def test_in_degrees_sum_to_lines(spark, text):
    kv = visible_kv(line_table(spark, {"c": text}, copies=3))
    total = sum(r.freq for r in citations.citation_count(kv).collect())
    assert total == len(python_lines(text))


@SETTINGS
@given(text=texts)
def test_results_do_not_depend_on_partitioning(spark, text):
    raw = line_table(spark, {"f.txt": text})
    one = sorted(words.word_count(visible_lines(raw.coalesce(1))).collect())
    many = sorted(words.word_count(visible_lines(raw.repartition(7))).collect())
    assert one == many


ids = st.sampled_from(["1", "01", "2", "1 ", ""])
title_text = st.sampled_from(["A", "B", "a", "", "T\tx"])
count_text = st.sampled_from(["5", "n/a", "", "7\tmore"])


@SETTINGS
@given(
    title_rows=st.lists(st.tuples(title_text, ids), max_size=8),
    count_rows=st.lists(st.tuples(ids, count_text), max_size=8),
)
def test_title_joins_match_brute_force(spark, title_rows, count_rows):
    from textcite.operators import titles

    t = spark.createDataFrame(title_rows, "title string, id string")
    c = spark.createDataFrame(count_rows, "id string, count string")
    inner = sorted(tuple(r) for r in titles.join_titles(t, c).collect())
    assert inner == sorted((f"{ti}[{i}]", co) for ti, i in title_rows for j, co in count_rows if i == j)
    groups = {}
    for ti, i in title_rows:
        groups.setdefault(i, ([], []))[0].append(ti)
    for i, co in count_rows:
        groups.setdefault(i, ([], []))[1].append(co)
    expected = []
    for i, (ts, cs) in groups.items():
        if len(ts) + len(cs) == 2:
            expected.append((f"{max(ts)}[{i}]" if ts else "", max(cs) if cs else ""))
    assert sorted(tuple(r) for r in titles.pair_join(t, c).collect()) == sorted(expected)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "é", "B"]), st.integers(-5, 5)), max_size=15), n=st.integers(1, 6))
def test_top_n_matches_sorting(spark, rows, n):
    from textcite.operators import ranking

    df = spark.createDataFrame(rows, "item string, freq bigint")
    got = [tuple(r) for r in ranking.top_n(df, "item", "freq", n).collect()]
    assert got == sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))[:n]
    summed = {}
    for item, freq in rows:
        summed[item] = summed.get(item, 0) + freq
    got_summed = [tuple(r) for r in ranking.top_n_summed(df, "item", "freq", n).collect()]
    assert got_summed == sorted(summed.items(), key=lambda r: (-r[1], r[0].encode("utf-8")))[:n]
