"""Citation-graph statistics over ``citing TAB cited`` edge lines.

Input is visible key/value lines (``textcite.sources.lines.visible_kv``):
``key`` is the citing id, ``value`` the cited id.  Ids are opaque strings, so
``9``, ``09`` and ``9 `` are three ids, except in the canonical count which
folds them on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def citation_count(edges: DataFrame) -> DataFrame:
    """In-degree of every cited id: ``id``, ``freq``.

    Every line counts: repeated edges, self-citations, header lines and lines
    with no tab (cited id ``''``).  Ids that are never cited do not appear.
    """
    return edges.groupBy(F.col("value").alias("id")).agg(F.count(F.lit(1)).alias("freq"))


def out_degree(edges: DataFrame) -> DataFrame:
    """Number of lines made by every citing id: ``id``, ``refs``."""
    return edges.groupBy(F.col("key").alias("id")).agg(F.count(F.lit(1)).alias("refs"))


def in_degree_histogram(counts: DataFrame) -> DataFrame:
    """How many cited ids have each in-degree: ``in_degree``, ``ids``."""
    return counts.groupBy(F.col("freq").alias("in_degree")).agg(F.count(F.lit(1)).alias("ids"))


def self_citations(edges: DataFrame) -> DataFrame:
    """Ids citing themselves, with the number of such lines: ``id``, ``lines``."""
    own = edges.where(F.col("has_tab") & (F.col("key") == F.col("value")) & (F.col("key") != ""))
    return own.groupBy(F.col("key").alias("id")).agg(F.count(F.lit(1)).alias("lines"))


def duplicate_citations(edges: DataFrame) -> DataFrame:
    """Edges listed on two or more distinct lines: ``citing``, ``cited``, ``lines``."""
    pairs = edges.where("has_tab").groupBy(F.col("key").alias("citing"), F.col("value").alias("cited"))
    return pairs.agg(F.count(F.lit(1)).alias("lines")).where("lines >= 2")


def dangling_citations(counts: DataFrame, titled_ids: DataFrame) -> DataFrame:
    """Cited ids with no title line, with their in-degree: ``id``, ``freq``.

    ``titled_ids`` has one column ``id``; the anti join needs no distinct.
    """
    return counts.join(titled_ids, "id", "left_anti")


def uncited_titles(titles: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct (``id``, ``title``) pairs of titles whose id nobody cites."""
    return titles.select("id", "title").distinct().join(counts.select("id"), "id", "left_anti")


def canonical_id(value: F.Column) -> F.Column:
    """Numeric ids without padding: blanks trimmed, leading zeros dropped.

    Returns NULL for anything that is not digits once its surrounding ASCII
    spaces are removed; an all-zero id becomes ``0``.
    """
    trimmed = F.trim(value, F.lit(" "))
    return F.when(trimmed.rlike(r"\A[0-9]+\z"), F.regexp_replace(trimmed, r"\A0+(?=[0-9])", ""))


def canonical_citation_count(edges: DataFrame) -> DataFrame:
    """In-degree after folding ``'0042'``, ``'42'`` and ``' 42 '`` into ``'42'``."""
    ids = edges.where("has_tab").select(canonical_id(F.col("value")).alias("id")).where("id IS NOT NULL")
    return ids.groupBy("id").agg(F.count(F.lit(1)).alias("freq"))


def count_reconciliation(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Ids whose stored count differs from the recomputed in-degree.

    ``stored`` is (``item``, ``freq``) from a count snapshot, ``computed`` is
    (``id``, ``freq``).  A full outer join by exact id keeps ids missing on
    either side, which show as NULL.
    """
    s = stored.select(F.col("item").alias("id"), F.col("freq").alias("stored"))
    c = computed.select("id", F.col("freq").alias("computed"))
    joined = s.join(c, "id", "full_outer")
    return joined.where(~F.col("stored").eqNullSafe(F.col("computed"))).select("id", "stored", "computed")
