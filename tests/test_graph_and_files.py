"""Graph algorithms against brute force; file listing rules against hand-made listings."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.builders import line_table
from tests.test_plans import plan_text
from textcite.operators import files, graph
from textcite.sources.lines import visible_kv, visible_lines

EDGE_TEXT = "a\tb\na\tc\nb\tc\nc\ta\nd\tc\nd\td\ne\tf\n\tz\ng\t\nh\n"


def _edges(spark):
    return graph.citation_edges(visible_kv(line_table(spark, {"cites": EDGE_TEXT})))


def test_citation_edges_rules(spark):
    got = sorted(tuple(r) for r in _edges(spark).collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "f")]


def _pagerank_by_solve(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in pairs:
        out[idx[s]] += 1
    m = np.zeros((n, n))
    for s, t in pairs:
        m[idx[t], idx[s]] += 1 / out[idx[s]]
    m += np.outer(np.ones(n), (out == 0).astype(float)) / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {x: r[idx[x]] for x in nodes}


def test_pagerank_matches_linear_solve(spark):
    edges = _edges(spark)
    expected = _pagerank_by_solve([tuple(r) for r in edges.collect()])
    got = {r.id: r.rank for r in graph.pagerank(edges).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("error", [0.2, 1e-3, 1e-6])
def test_each_rank_is_within_the_error(spark, error):
    rng = random.Random(4)
    pairs = sorted({(str(rng.randrange(60)), str(rng.randrange(60) if i % 3 else 0)) for i in range(300)})
    pairs = [(a, b) for a, b in pairs if a != b]
    expected = _pagerank_by_solve(pairs)
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.id: r.rank for r in graph.pagerank(edges, error=error, check_every=2).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[key] - value) <= error * value for key, value in expected.items())


def test_few_rounds_give_exact_ranks(spark, monkeypatch):
    rng = random.Random(8)
    pairs = sorted({(str(a), str(b)) for a in range(80) for b in rng.sample(range(80), 12) if a != b})
    rounds, one_round = [], graph._pagerank_round
    monkeypatch.setattr(graph, "_pagerank_round", lambda *tables: rounds.append(1) or one_round(*tables))
    got = {r.id: r.rank for r in graph.pagerank(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got == pytest.approx(_pagerank_by_solve(pairs), rel=1e-11)
    # amounts that shrink to 0.85 of themselves each round would take 170 rounds
    assert len(rounds) <= 40


@pytest.mark.parametrize("error", [0, 1, -0.1, 2])
def test_bad_errors_are_refused(spark, error):
    with pytest.raises(ValueError):
        graph.pagerank(_edges(spark), error=error)


def test_pagerank_rounds_shuffle_no_edges(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = spark.range(5000).selectExpr("id src", "id + 1 dst", "0.5D w").repartition(parts, "src").persist()
    weighted.count()
    state = spark.range(5000).selectExpr("id", "1D new", "0D y")
    for _ in range(3):
        state = graph._pagerank_round(state, weighted)
    state.collect()
    plan = plan_text(state)
    # what is kept was partitioned once; each round then shuffles its sums, the first one also its start
    assert plan.split("Initial Plan")[-1].count("ENSURE_REQUIREMENTS") <= 4
    weighted.unpersist()


def test_connected_components_smallest_member(spark):
    got = dict(tuple(r) for r in graph.connected_components(_edges(spark)).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e"}


def test_components_on_a_long_chain(spark):
    # a path whose labels run against the id order needs many label-propagation rounds
    ids = [f"n{i:03d}" for i in range(60)]
    order = ids[::2] + ids[1::2][::-1]
    rows = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    edges = spark.createDataFrame(rows, "src string, dst string")
    got = dict(tuple(r) for r in graph.connected_components(edges).collect())
    assert got == {i: "n000" for i in ids}


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_watermark_late_files_and_day_counts(spark):
    listing = spark.createDataFrame(
        [
            ("c/a", "citations", _ts(1), _ts(1, 1)),
            ("c/b", "citations", _ts(5), _ts(5, 1)),
            # written 4 days before the newest earlier file: late, its lines drop
            ("c/late", "citations", _ts(1, 12), _ts(6)),
            # within a day of the newest earlier file: counted
            ("c/ok", "citations", _ts(4, 12), _ts(7)),
            # a second listing of c/ok arrives later and is ignored
            ("c/ok", "citations", _ts(4, 12), _ts(9)),
        ],
        "path string, kind string, modified_at timestamp, arrived_at timestamp",
    )
    lines = visible_lines(
        line_table(spark, {"c/a": "1\t2\n3\t4\n", "c/b": "5\t6\n", "c/late": "7\t8\n", "c/ok": "9\t1\n"})
    )
    flags = {r.path: r.late for r in files.late_by_watermark(listing, "citations").collect()}
    assert flags == {"c/a": False, "c/b": False, "c/late": True, "c/ok": False}
    got = sorted(tuple(r) for r in files.lines_per_write_day(lines, listing, "citations").collect())
    assert got == [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 4), 1), (dt.date(2024, 1, 5), 1)]


def test_late_files_delay(spark):
    listing = spark.createDataFrame(
        [("x", "corpus", _ts(1), _ts(2, 0)), ("y", "corpus", _ts(1), _ts(2, 1)), ("y", "corpus", _ts(1), _ts(1, 1))],
        "path string, kind string, modified_at timestamp, arrived_at timestamp",
    )
    got = [(r.path, r.delay_seconds) for r in files.late_files(listing).collect()]
    # exactly 24 hours is not late; y's first listing is only an hour after writing
    assert got == []
    listing2 = spark.createDataFrame(
        [("z", "corpus", _ts(1), dt.datetime(2024, 1, 2, 0, 0, 1, 500000, tzinfo=dt.timezone.utc))],
        "path string, kind string, modified_at timestamp, arrived_at timestamp",
    )
    assert [(r.path, r.delay_seconds) for r in files.late_files(listing2).collect()] == [("z", 86401)]
