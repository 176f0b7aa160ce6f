"""Citation bursts against every possible sequence of states."""

from __future__ import annotations

import datetime
import math
import random
from itertools import groupby, product

import pytest

from tests.test_plans import plan_text
from textcite.operators.bursts import citation_bursts


def plain_bursts(counts: dict[str, list[int]]) -> dict[tuple[str, int], tuple[int, int, float]]:
    """Start of each burst: its last month, citations and weight; ``counts`` has a number for each month."""
    months = [sum(column) for column in zip(*counts.values())]
    kept = [i for i, n in enumerate(months) if n]
    found = {}
    for paper, cites in counts.items():
        p = sum(cites) / sum(months)
        if p >= 0.5 or not p:
            continue
        cost = [[-(cites[i] * math.log(q) + (months[i] - cites[i]) * math.log(1 - q)) for q in (p, 2 * p)] for i in kept]

        def price(states: tuple[int, ...]) -> tuple[float, int]:
            starts = sum(b > a for a, b in zip((0, *states), states))
            return round(sum(c[s] for c, s in zip(cost, states)) + starts * math.log(len(kept)), 9), sum(states)

        best = min(product((0, 1), repeat=len(kept)), key=price)
        for state, run in groupby(range(len(kept)), key=lambda i: best[i]):
            if state:
                run = list(run)
                weight = sum(cost[i][0] - cost[i][1] for i in run)
                found[paper, kept[run[0]]] = (kept[run[-1]], sum(cites[kept[i]] for i in run), pytest.approx(weight))
    return found


def test_bursts_are_the_cheapest_states(spark):
    rng = random.Random(9)
    counts = {f"p{i}": [rng.choice([0, 0, 1, 2, 30]) for _ in range(9)] for i in range(60)} | {"most": [900] * 9, "even": [7] * 9}
    counts = {paper: [0 if i == 4 else n for i, n in enumerate(cites)] for paper, cites in counts.items()}  # a month without any
    months = [datetime.date(2024, i + 1, 1) for i in range(9)]
    rows = [(month, paper, n) for paper, cites in counts.items() for month, n in zip(months, cites) if n]
    monthly = spark.createDataFrame(rows, "month date, id string, cites long")
    found = citation_bursts(monthly)
    expected = plain_bursts(counts)
    assert len(expected) > 20
    assert {(r.id, r.first_month.month - 1): (r.last_month.month - 1, r.cites, r.weight) for r in found.collect()} == expected
    assert "Python" not in plan_text(found)
    assert citation_bursts(monthly.limit(0)).count() == 0
