"""Titles: joining titles to counts, title conflicts and ordering by length.

Title lines are ``title TAB id`` (the title first); count lines are
``id TAB count``.  Both arrive as visible key/value lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.functions.tokens import label
from textcite.operators.ranking import with_positions


def titles_of(title_kv: DataFrame) -> DataFrame:
    """(``title``, ``id``) from title lines: title is the key, id the value."""
    return title_kv.select(F.col("key").alias("title"), F.col("value").alias("id"))


def counts_of(count_kv: DataFrame) -> DataFrame:
    """(``id``, ``count``) from count lines, the count kept as unparsed text."""
    return count_kv.select(F.col("key").alias("id"), F.col("value").alias("count"))


def join_titles(titles: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join by exact id: ``label`` = ``title[id]``, ``freq`` = the count.

    An id with a titles and b counts gives a*b rows.  Catalyst picks the join
    strategy from sizes; adaptive execution splits a hot id's partition.
    """
    joined = titles.join(counts, "id", "inner")
    return joined.select(label(F.col("title"), F.col("id")).alias("label"), F.col("count").alias("freq"))


def pair_join(titles: DataFrame, counts: DataFrame) -> DataFrame:
    """The two-line join rule: an id is reported only when exactly two lines carry it.

    Both inputs are tagged and unioned, then grouped once by id.  One title
    plus one count gives ``title[id]`` and the count; two titles give the
    larger title's label and ``''``; two counts give ``''`` and the larger
    count.  Other group sizes give nothing.  Count text is copied intact.
    """
    tagged = titles.select("id", F.col("title").alias("t"), F.lit(None).cast("string").alias("c")).unionByName(
        counts.select("id", F.lit(None).cast("string").alias("t"), F.col("count").alias("c"))
    )
    groups = tagged.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("title"), F.max("c").alias("count")
    )
    pairs = groups.where("n = 2")
    return pairs.select(
        F.when(F.col("title").isNotNull(), label(F.col("title"), F.col("id"))).otherwise(F.lit("")).alias("label"),
        F.coalesce(F.col("count"), F.lit("")).alias("value"),
    )


def conflicting_titles(titles: DataFrame) -> DataFrame:
    """Ids carrying two or more distinct titles: ``id``, ``titles`` (sorted).

    Distinct pairs are formed first, so the list holds each title once.
    """
    distinct_pairs = titles.select("id", "title").distinct()
    grouped = distinct_pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("title")).alias("titles")
    )
    return grouped.where("n >= 2").select("id", "titles")


def titles_by_length(titles: DataFrame) -> DataFrame:
    """Every distinct title with its 1-based place, shortest first, ties by value."""
    distinct_titles = titles.select("title").distinct()
    order = [F.char_length("title").asc(), F.col("title").asc()]
    return with_positions(distinct_titles, order).select("title", "pos")
