"""Operators on small tables built here, checked against hand-derived results
or brute-force Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import line_table
from textcite.operators import citations, counts, ranking, titles, words
from textcite.sources.lines import visible_kv, visible_lines

WORD = re.compile(r"[^\r\n\t,|()<> ']+")
NGRAM = re.compile(r"[^\r\n\t,|()<> '.:]+")


def kv(spark, text, path="f"):
    return visible_kv(line_table(spark, {path: text}))


def test_word_count_and_totals(spark):
    lines = visible_lines(line_table(spark, {"f": "The cat, the DOG.\ndon't (cat)|<dog>\n\n\"cat\"\ta:b\n"}))
    counts_ = words.word_count(lines)
    got = sorted(counts_.collect())
    assert got == [
        ('"cat"', 1), ("a:b", 1), ("cat", 2), ("dog", 1), ("dog.", 1), ("don", 1), ("t", 1), ("the", 2)
    ]
    assert words.word_stats(counts_).collect()[0].asDict() == {"total_words": 10, "unique_words": 8}


def test_empty_corpus_gives_zero_totals(spark):
    lines = visible_lines(line_table(spark, {"f": "\n  \n"}))
    assert words.word_stats(words.word_count(lines)).collect()[0].asDict() == {
        "total_words": 0,
        "unique_words": 0,
    }


def test_word_count_matches_brute_force(spark):
    # made-up text with the tokenizer's edge cases
    text = "A b,c|d(e)f<g>h i'j k.l m:n \"o\" p q r​s ΣΑΣ Ὀδυσσεύς\n\n\t x\ty\nÉcole ÉCOLE ｆｕｌｌ 🙂🙂\n"
    lines = visible_lines(line_table(spark, {"f": text}))
    expected = Counter(w.lower() for line in text.split("\n") for w in WORD.findall(line))
    assert dict(words.word_count(lines).collect()) == dict(expected)


def test_citation_count(spark):
    got = sorted(citations.citation_count(kv(spark, "1\t10\n2\t10\n2\t10\n10\t10\n1\t9\n3\t9\n4\t09\n5\n")).collect())
    assert got == [("", 1), ("09", 1), ("10", 4), ("9", 2)]


def test_citation_statistics(spark):
    edges = kv(spark, "1\t10\n2\t10\n2\t10\n10\t10\n1\t9\n3\t9\n4\t09\n5\n\t\n7\t7\tx\n")
    assert sorted(citations.out_degree(edges).collect()) == [
        ("", 1), ("1", 2), ("10", 1), ("2", 2), ("3", 1), ("4", 1), ("5", 1), ("7", 1)
    ]
    assert sorted(citations.self_citations(edges).collect()) == [("10", 1)]
    assert sorted(citations.duplicate_citations(edges).collect()) == [("2", "10", 2)]
    canon = sorted(citations.canonical_citation_count(edges).collect())
    assert canon == [("10", 4), ("9", 3)]


def test_canonical_ids(spark):
    df = spark.createDataFrame([(" 0042 ",), ("42",), ("000",), ("4 2",), ("x",), ("",), ("\t42",)], "v string")
    got = [r.id for r in df.select(citations.canonical_id(F.col("v")).alias("id")).collect()]
    assert got == ["42", "42", "0", None, None, None, None]


@pytest.mark.parametrize(
    "rows,n,expected",
    [
        ([("a", 5), ("b", 9), ("c", -1), ("d", 7)], 2, [("b", 9), ("d", 7)]),
        ([("a", 5), ("b", 9), ("c", -1), ("d", 7)], 10, [("b", 9), ("d", 7), ("a", 5), ("c", -1)]),
        ([("z", 3), ("y", 3), ("x", 3)], 2, [("x", 3), ("y", 3)]),
        ([("a", 5), ("b", 4), ("b", 4)], 1, [("a", 5)]),
    ],
)
def test_top_n(spark, rows, n, expected):
    df = spark.createDataFrame(rows, "item string, freq bigint")
    assert [tuple(r) for r in ranking.top_n(df, "item", "freq", n).collect()] == expected


def test_top_n_summed_and_ascending_report(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("b", 4)], "item string, freq bigint")
    assert [tuple(r) for r in ranking.top_n_summed(df, "item", "freq", 1).collect()] == [("b", 8)]
    top = ranking.top_n(spark.createDataFrame([("a", 5), ("b", 9), ("d", 7)], "item string, freq bigint"), n=2)
    assert [tuple(r) for r in ranking.ascending(top).collect()] == [("d", 7), ("b", 9)]


@pytest.mark.parametrize("n", [0, -1])
def test_top_n_rejects_non_positive(spark, n):
    df = spark.createDataFrame([("a", 1)], "item string, freq bigint")
    with pytest.raises(ValueError):
        ranking.top_n(df, n=n)


def test_sum_overflow_is_an_error(spark):
    df = spark.createDataFrame([("a", 2**63 - 1), ("a", 1)], "item string, freq bigint")
    with pytest.raises(Exception, match="overflow"):
        ranking.sum_by_key(df).collect()


def test_strict_count_parsing(spark):
    # made-up stored counts, most of them deliberately malformed
    values = ["5", "+5", "-3", "007", " 5", "5.0", "", "x\t3", "9223372036854775808", "-9223372036854775808", "٣", "1e3"]
    text = "".join(f"k{i}\t{v}\n" for i, v in enumerate(values))
    parsed = counts.parse_counts(kv(spark, text)).orderBy("byte_offset").collect()
    assert [r.freq for r in parsed] == [5, 5, -3, 7, None, None, None, None, None, -(2**63), None, None]
    assert [r.valid for r in parsed] == [r.freq is not None for r in parsed]


def _title_and_count_rows(spark):
    t = titles.titles_of(kv(spark, "Alpha\t1\nBeta\t2\nGamma\t4\nGamma\t4\nDelta\t6\nDelta2\t6\nEps\t7\n", "t"))
    c = titles.counts_of(kv(spark, "1\t12\n3\t5\n5\t8\n5\t8\n6\t2\n7\tn/a\n", "c"))
    return t, c


def test_pair_join_rule(spark):
    t, c = _title_and_count_rows(spark)
    got = sorted(titles.pair_join(t, c).collect())
    assert got == sorted([("Alpha[1]", "12"), ("Eps[7]", "n/a"), ("Gamma[4]", ""), ("", "8")])


def test_inner_title_join(spark):
    t, c = _title_and_count_rows(spark)
    got = sorted(titles.join_titles(t, c).collect())
    assert got == sorted([("Alpha[1]", "12"), ("Eps[7]", "n/a"), ("Delta[6]", "2"), ("Delta2[6]", "2")])


def test_pair_join_keeps_tab_in_count(spark):
    t = titles.titles_of(kv(spark, "T\t1\n", "t"))
    c = titles.counts_of(kv(spark, "1\t3\tmore\n", "c"))
    assert titles.pair_join(t, c).collect()[0].asDict() == {"label": "T[1]", "value": "3\tmore"}


def test_pair_join_equals_inner_join_on_unique_ids(spark):
    t = titles.titles_of(kv(spark, "A\t1\nB\t2\nC\t3\n", "t"))
    c = titles.counts_of(kv(spark, "1\t5\n3\t7\n4\t1\n", "c"))
    assert sorted(titles.pair_join(t, c).collect()) == sorted(titles.join_titles(t, c).collect())


def test_titles_by_length(spark):
    t = spark.createDataFrame([("hello",), ("Hello World",), ("hi",), ("abcdefg",), ("hi",), ("",)], "title string")
    got = [tuple(r) for r in titles.titles_by_length(t).orderBy("pos").collect()]
    assert got == [("", 1), ("hi", 2), ("hello", 3), ("abcdefg", 4), ("Hello World", 5)]


def test_sort_by_length(spark):
    df = spark.createDataFrame([("hello",), ("Hello World",), ("hi",), ("abcdefg",)], "value string")
    got = [r.value for r in ranking.sort_by_length(df, "value").collect()]
    assert got == ["hi", "hello", "abcdefg", "Hello World"]


def test_positions_span_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("title")).repartition(7)
    got = titles.titles_by_length(df).collect()
    expected = sorted((str(i) for i in range(5000)), key=lambda s: (len(s), s))
    assert sorted((r.pos, r.title) for r in got) == [(i + 1, s) for i, s in enumerate(expected)]


def test_conflicting_titles(spark):
    t = titles.titles_of(kv(spark, "B\t1\nA\t1\nA\t1\nC\t2\nx\t3\nX\t3\n", "t"))
    assert sorted(titles.conflicting_titles(t).collect()) == [("1", ["A", "B"]), ("3", ["X", "x"])]


def test_malformed_lines(spark):
    # made-up key/value lines with deliberately broken layouts
    lines = visible_lines(line_table(spark, {"f": "a\tb\n\nsolo\na\tb\tc\n"}))
    got = sorted((r.byte_offset, r.problem) for r in counts.malformed_lines({"src": lines}).collect())
    assert got == [(4, "empty"), (5, "no_tab"), (10, "extra_tab")]


def test_tfidf_matches_brute_force(spark):
    text = "p1\tcat dog cat\np2\tdog bird\np3\tcat\np1\tfish\np4\t\n"
    docs = kv(spark, text)
    per_doc = {}
    for line in text.strip("\n").split("\n"):
        key, value = line.split("\t", 1)
        per_doc.setdefault(key, Counter()).update(w.lower() for w in WORD.findall(value))
    with_words = {k: c for k, c in per_doc.items() if c}
    df = Counter(w for c in with_words.values() for w in c)
    expected = []
    for key, c in with_words.items():
        scored = sorted(((-tf * math.log(len(with_words) / df[w]), w) for w, tf in c.items()))
        expected += [(key, i + 1, w, -s) for i, (s, w) in enumerate(scored[:5])]
    got = sorted(tuple(r) for r in words.tfidf_top_terms(docs).collect())
    assert [g[:3] for g in got] == [e[:3] for e in sorted(expected)]
    assert [g[3] for g in got] == pytest.approx([e[3] for e in sorted(expected)])


def test_count_reconciliation(spark):
    stored = spark.createDataFrame([("1", 3), ("2", 5), ("4", 1)], "item string, freq bigint")
    computed = spark.createDataFrame([("1", 3), ("2", 6), ("3", 2)], "id string, freq bigint")
    got = sorted(citations.count_reconciliation(stored, computed).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in got] == [("2", 5, 6), ("3", None, 2), ("4", 1, None)]


@pytest.mark.parametrize("share", [0.05, 0.01])
def test_heavy_hitters_match_exact_threshold(spark, share):
    import random

    from textcite.operators import sketches

    rng = random.Random(5)
    # skewed made-up item stream: a few very common items and a long tail
    items = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    got = dict(sketches.heavy_hitters_bounded(df, "word", share).collect())
    expected = {w: c for w, c in Counter(items).items() if c >= share * len(items)}
    assert got == expected and expected


def test_running_max_before_spans_partitions(spark):
    rows = [(i // 3, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, v long").repartition(5)
    got = {r.t: r.max_before for r in ranking.running_max_before(df, "t", "v").select("t", "max_before").distinct().collect()}
    best, expected = None, {}
    per_t = {}
    for t, v in rows:
        per_t[t] = max(per_t.get(t, v), v)
    for t in sorted(per_t):
        expected[t] = best
        best = per_t[t] if best is None else max(best, per_t[t])
    assert got == expected


def test_word_stats_by_file_counts_cr_lines(spark):
    from textcite.sources.lines import text_rows

    raw = spark.createDataFrame(
        [("f", 0, "a b\r"), ("f", 5, "c\rd e\r\r"), ("f", 5, "c\rd e\r\r"), ("g", 0, ""), ("_h", 0, "x")],
        "path string, byte_offset bigint, line string",
    )
    got = sorted(tuple(r) for r in words.word_stats_by_file(text_rows(raw)).collect())
    # f holds the lines 'a b', 'c', 'd e', '' (the copied row counts once); g one empty line
    assert got == [("f", 4, 5, 5), ("g", 1, 0, 0)]


def test_sum_by_key_only_rejects_totals_out_of_range(spark):
    top = 2**63 - 1
    rows = spark.createDataFrame([("a", top), ("a", 1), ("a", -5)], "item string, freq long")
    assert ranking.sum_by_key(rows).collect()[0].freq == top - 4
    with pytest.raises(Exception, match="overflows"):
        ranking.sum_by_key(rows.where("freq > 0")).collect()
