"""Periods in which a paper was cited far more than usual.

A paper is calm or bursting in each month.  Bursting, it draws twice its usual
share of all citations; each start of a burst costs something, so that chance
makes none.  The cheapest sequence of states explains the monthly counts best.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcite.session import rewritten

#: How many times its usual share a bursting paper draws.
RISE = 2


def _cost(cites: Column, all_cites: Column, share: Column) -> Column:
    """How unlikely a month's citations are if the paper draws ``share`` of them, as a negative logarithm."""
    return -(cites * F.ln(share) + (all_cites - cites) * F.ln(1 - share))


def _cheapest(months: str, start_cost: float) -> Column:
    """The cheapest sequence of states, a character per month: 1 for bursting.

    ``months`` is an array of ``calm`` and ``burst`` costs.  For either state the
    cheapest way to it so far is kept, and of equally cheap ones that with fewer
    months of burst.
    """

    def way(cost: Column, bursts: Column, path: Column) -> Column:
        return F.struct(cost.alias("cost"), bursts.alias("bursts"), path.alias("path"))

    def extended(before: Column, cost: Column, state: int) -> Column:
        return way(before["cost"] + cost, before["bursts"] + state, F.concat(before["path"], F.lit(str(state))))

    def step(ways: Column, month: Column) -> Column:
        calm, burst = ways["calm"], ways["burst"]
        return F.struct(
            F.least(extended(calm, month["calm"], 0), extended(burst, month["calm"], 0)).alias("calm"),
            F.least(extended(calm, month["burst"] + start_cost, 1), extended(burst, month["burst"], 1)).alias("burst"),
        )

    nothing = way(F.lit(0.0), F.lit(0), F.lit(""))
    impossible = way(F.lit(math.inf), F.lit(0), F.lit(""))
    return F.aggregate(months, F.struct(nothing.alias("calm"), impossible.alias("burst")), step, lambda ways: F.least(ways["calm"], ways["burst"])["path"])


def citation_bursts(monthly: DataFrame) -> DataFrame:
    """Bursts of citations: ``id``, ``first_month``, ``last_month``, ``cites``, ``weight``.

    ``monthly`` holds the ``cites`` of each ``id`` in each ``month``; months without
    any are skipped.  ``weight`` is how much cheaper the burst explains its months
    than calm would.  Ids with half of all citations or more never burst.
    """
    monthly = rewritten(monthly)
    # one row for each month of the calendar
    months = monthly.groupBy("month").agg(F.sum("cites").alias("n")).orderBy("month").collect()
    if not months:
        return monthly.select("id", F.col("month").alias("first_month"), F.col("month").alias("last_month"), "cites", F.lit(0.0).alias("weight"))
    total = sum(row.n for row in months)
    calendar = F.array(*(F.struct(F.lit(row.month).alias("month"), F.lit(row.n).alias("n")) for row in months))

    own = F.map_from_entries(F.collect_list(F.struct("month", "cites"))).alias("own")
    papers = monthly.groupBy("id").agg(F.sum("cites").alias("sum"), own).select("id", "own", (F.col("sum") / F.lit(total)).alias("share")).where(F.col("share") * RISE < 1)

    def costs(month: Column) -> Column:
        cites = F.coalesce(F.try_element_at("own", month["month"]), F.lit(0).cast("long"))
        both = [_cost(cites, month["n"], F.col("share") * rise).alias(name) for name, rise in (("calm", 1), ("burst", RISE))]
        return F.struct(month["month"].alias("month"), cites.alias("cites"), *both)

    papers = papers.select("id", F.transform(calendar, costs).alias("months"))
    papers = papers.select("id", "months", _cheapest("months", math.log(len(months))).alias("states")).where(F.instr("states", "1") > 0)
    # where a burst starts, and how long it lasts
    starts = F.filter(F.sequence(F.lit(1), F.length("states")), lambda i: (F.substr("states", i, F.lit(1)) == "1") & ((i == 1) | (F.substr("states", i - 1, F.lit(1)) == "0")))
    bursts = papers.select("id", "months", "states", F.explode(starts).alias("start"))
    length = F.length(F.regexp_extract(F.substr("states", F.col("start")), "^1+", 0))
    bursts = bursts.select("id", F.slice("months", F.col("start"), length).alias("burst"))
    cites = F.aggregate("burst", F.lit(0).cast("long"), lambda sum_, month: sum_ + month["cites"])
    weight = F.aggregate("burst", F.lit(0.0), lambda sum_, month: sum_ + month["calm"] - month["burst"])
    first, last = F.element_at("burst", 1)["month"], F.element_at("burst", -1)["month"]
    return bursts.select("id", first.alias("first_month"), last.alias("last_month"), cites.alias("cites"), weight.alias("weight"))
