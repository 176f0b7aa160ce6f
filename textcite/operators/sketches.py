"""Estimates: distinct words, heavy hitters and in-degree quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna summary (``percentile_approx``): both keep a
fixed-size state per partition, merge partial states across the shuffle and
do not depend on row order.

Heavy hitters use Spark's frequent-items summary (``approx_top_k``), whose
size does not grow with the number of distinct items; the few candidates it
leaves are then counted exactly in a second pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.session import materialize

# Relative standard deviation asked of HyperLogLog++: a 5% bound holds with wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: 1/20000 of the rows, far inside 0.1%.
QUANTILE_ACCURACY = 20000
IN_DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(items: DataFrame, col: str, alias: str) -> DataFrame:
    """One row: the estimated number of distinct values of ``col`` (0 for none)."""
    return items.agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("double").alias(alias))


def quantiles(values: DataFrame, col: str, qs=IN_DEGREE_QUANTILES, out: str = "value") -> DataFrame:
    """One row per quantile ``q`` with a value near that rank; no rows for no input."""
    summary = values.agg(
        F.percentile_approx(col, list(qs), QUANTILE_ACCURACY).alias("vals"), F.count(F.lit(1)).alias("n")
    )
    rows = summary.where("n > 0").select(
        F.posexplode(F.col("vals")).alias("i", "v"),
    )
    q = F.element_at(F.array(*[F.lit(float(x)) for x in qs]), F.col("i") + 1)
    return rows.select(q.alias("q"), F.col("v").cast("long").alias(out))


def heavy_hitters_bounded(items: DataFrame, col: str, share: float, out: str = "est_freq") -> DataFrame:
    """Values of ``col`` making up at least ``share`` of all rows, with their exact counts.

    Pass one keeps a frequent-items summary of 16/share counters, whose
    estimates are off by less than a quarter of ``share`` of all rows.  So at
    most 2/share values can seem to reach the share, every value that does
    reach it is among them, and they are few enough to broadcast.  Pass two
    counts only these candidates, exactly; those below the share are dropped.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must be between 0 and 1, got {share}")
    values = items.select(F.col(col).cast("string").alias(col)).where(F.col(col).isNotNull())
    top = F.call_function("approx_top_k", F.col(col), F.lit(math.ceil(2 / share)), F.lit(math.ceil(16 / share)))
    summary = materialize(values.agg(top.alias("top"), F.count(F.lit(1)).alias("n")))
    candidates = summary.select(F.explode("top.item").alias(col))
    exact = values.join(F.broadcast(candidates), col, "left_semi").groupBy(col).agg(F.count(F.lit(1)).alias(out))
    return exact.where(F.col(out) >= F.lit(share) * summary.select("n").scalar())
