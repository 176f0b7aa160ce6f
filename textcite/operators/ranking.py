"""Top-N, summing, and global ordering positions.

Top-N is ``orderBy(...).limit(n)``, which Spark runs as a per-partition
bounded heap followed by one small merge (``TakeOrderedAndProject``): no task
ever holds more than n rows of a partition.  Ties are broken by the item in
code-point order so the answer never depends on arrival order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcite.session import materialize

DEFAULT_N = 10


def check_n(n: int) -> None:
    """Reject a non-positive ranking size before any data is read."""
    if not isinstance(n, int) or n <= 0:
        raise ValueError(f"n must be a positive integer, got {n!r}")


def top_n(df: DataFrame, item: str = "item", freq: str = "freq", n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` rows with the largest ``freq``, ties to the smaller ``item``.

    Rows are ranked as they are (a repeated item may appear twice); rows with
    a NULL count take no part.  At most n rows come out.
    """
    check_n(n)
    ranked = df.where(F.col(freq).isNotNull()).orderBy(F.col(freq).desc(), F.col(item).asc())
    return ranked.limit(n).select(item, freq)


def sum_by_key(df: DataFrame, key: str = "item", value: str = "freq") -> DataFrame:
    """Sum ``value`` per ``key``: (``key``, ``freq``).

    Sums are taken as decimals, so only a total beyond 64 bits is an error,
    whatever the partial sums on the way to it.
    """
    total = F.sum(F.col(value).cast("decimal(28,0)"))
    summed = df.where(F.col(value).isNotNull()).groupBy(key).agg(total.alias("_sum"))
    in_range = F.col("_sum").between(F.lit(Decimal(-(2**63))), F.lit(Decimal(2**63 - 1)))
    error = F.raise_error(F.concat(F.lit("sum overflows 64 bits for key "), F.col(key)))
    return summed.select(key, F.when(in_range, F.col("_sum").cast("long")).otherwise(error.cast("long")).alias("freq"))


def top_n_summed(df: DataFrame, item: str = "item", freq: str = "freq", n: int = DEFAULT_N) -> DataFrame:
    """Sum repeated items first, then take the ``n`` largest sums."""
    check_n(n)
    return top_n(sum_by_key(df, item, freq), item, "freq", n)


def ascending(top: DataFrame, item: str = "item", freq: str = "freq") -> DataFrame:
    """Order a top-N result smallest count first (equal counts: smaller item first)."""
    return top.orderBy(F.col(freq).asc(), F.col(item).asc())


def sort_by_length(df: DataFrame, col: str) -> DataFrame:
    """Rows ordered by the length of ``col`` in code points, shortest first, ties by value."""
    return df.orderBy(F.char_length(col).asc(), F.col(col).asc())


def with_positions(df: DataFrame, order: list, pos: str = "pos") -> DataFrame:
    """Add a 1-based position in the global order given by ``order``.

    A window without a partition would move every row into one task.
    Instead the rows are range-partitioned and sorted by Spark, each row gets
    its index inside its partition, the written result is reused, and every
    partition's starting position comes from a tiny per-partition count.
    """
    sorted_rows = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    sorted_rows = materialize(sorted_rows)
    part = F.shiftright(F.col("_row"), 33)
    local = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition (a few thousand at most): rows in all earlier partitions
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("_part", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    placed = sorted_rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn(pos, (F.col("_start") + local + 1).cast("long")).drop("_row", "_part", "_start")



def running_max_before(df: DataFrame, order: str, value: str, out: str = "max_before") -> DataFrame:
    """Add the largest ``value`` among rows whose ``order`` is strictly smaller.

    Rows sharing an ``order`` value are first reduced to one row, so ties
    never see each other.  The scan runs without one global task: rows are
    range-partitioned and sorted, each partition's maximum is combined with
    those of the earlier partitions (a table of one row per partition), and
    the running maximum inside a partition is a window over that partition
    alone.  NULL marks rows with no earlier row.
    """
    per_key = df.groupBy(order).agg(F.max(value).alias("_v"))
    sorted_rows = materialize(per_key.orderBy(order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row"), 33)
    tops = sorted_rows.groupBy(part.alias("_part")).agg(F.max("_v").alias("_pmax"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_part", F.max("_pmax").over(earlier_parts).alias("_carry"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    local = sorted_rows.withColumn("_part", part).withColumn("_local", F.max("_v").over(inside))
    marks = local.join(F.broadcast(carried), "_part").select(order, F.greatest("_local", "_carry").alias(out))
    return df.join(marks, order, "left")
