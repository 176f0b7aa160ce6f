"""Citation-graph algorithms: PageRank and connected components.

Both iterate joins and aggregations over an edge table and cut the lineage
with checkpoints in the shared checkpoint folder, so a long loop neither grows
an unbounded plan nor loses work when an executor goes away.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.operators.ranking import with_positions
from textcite.session import materialize, rewritten

DAMPING = 0.85


def dense_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the nodes of ``edges`` (``src``, ``dst``) 1..N in code-point order of their ids.

    Returns the numbered edges (``src``, ``dst`` as longs) and the mapping
    (``id``, ``node``).  The loops below then join and aggregate on longs,
    and because the numbering keeps the id order, "smallest id" is "smallest
    number".
    """
    edges = rewritten(edges)  # read three times
    ids = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    mapping = materialize(with_positions(ids, [F.col("id").asc()], "node"))
    src = mapping.select(F.col("id").alias("src"), F.col("node").alias("s"))
    dst = mapping.select(F.col("id").alias("dst"), F.col("node").alias("d"))
    numbered = edges.join(src, "src").join(dst, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"))
    return materialize(numbered), mapping


def kept_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` partitioned and sorted by ``key`` once and kept, so that no join of a loop on ``key`` shuffles or sorts them again.

    The caller unpersists them after the loop.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)


def citation_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``src -> dst`` pairs of lines with a tab, both ids non-empty, no self-citations."""
    kept = edges.where(F.col("has_tab") & (F.col("key") != "") & (F.col("value") != "") & (F.col("key") != F.col("value")))
    return kept.select(F.col("key").alias("src"), F.col("value").alias("dst")).distinct()


def pagerank(edges: DataFrame, damping: float = DAMPING, error: float = 1e-12, check_every: int = 5) -> DataFrame:
    """PageRank of every node of ``edges`` (``src``, ``dst``): ``id``, ``rank``.

    The ranks solve r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) +
    sum over nodes u without out-edges of r(u)/N), summing to 1.  Because
    teleport and dangling mass are both spread uniformly, r is proportional
    to the solution y of y = 1/N + d * sum over u->v of y(u)/out(u), which
    needs no global sum inside the loop; r = y / sum(y) at the end.

    y is summed up from what arrives over 0, 1, 2, ... edges.  What arrives soon
    shrinks almost alike everywhere from round to round, so after each
    ``check_every`` rounds the sum of the rounds to come is estimated from the last
    one, and the loop goes on with what the estimate left over or took too much.
    Once that is at most m/N everywhere, no y is wrong by more than the share m, so
    the loop ends when every rank is within the relative ``error``.  The edges are
    partitioned by source once and kept; a round shuffles only what arrives, summed by node.
    """
    if not 0 < error < 1:
        raise ValueError(f"error must lie between 0 and 1, got {error!r}")
    edges, mapping = dense_ids(edges)
    nodes = mapping.select(F.col("node").alias("id"))
    n = nodes.count()
    if n == 0:
        return mapping.select("id", F.lit(0.0).alias("rank"))
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = edges.join(out_degree, "src").select("src", "dst", (F.lit(damping) / F.col("out")).alias("w"))
    # a link of no weight to itself carries on what a node has received so far
    weighted = weighted.union(nodes.select("id", F.col("id").alias("dst"), F.lit(0.0)))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = materialize(weighted).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    state = materialize(nodes.select("id", F.lit(1.0 / n).alias("new"), F.lit(0.0).alias("y")))
    most = 1.0
    while most > error / (2 + error):
        for _ in range(check_every):
            state = _pagerank_round(state, weighted)
        state, largest = _foreseen(materialize(state))
        most = largest * n
    weighted.unpersist()
    total = state.agg(F.sum(F.col("y") + F.col("new"))).first()[0]
    ranks = state.select(F.col("id").alias("node"), ((F.col("y") + F.col("new")) / total).alias("rank"))
    return mapping.join(ranks, "node").select("id", "rank")


def _pagerank_round(state: DataFrame, weighted: DataFrame) -> DataFrame:
    """Pass on what was ``new`` at each node ``id`` and add it to its ``y``; ``last`` is what was passed on."""
    own = F.col("w") == 0
    passed = state.join(weighted, state["id"] == weighted["src"]).groupBy("dst")
    sums = passed.agg(
        F.sum(F.col("new") * F.col("w")).alias("new"),
        F.sum(F.when(own, F.col("y") + F.col("new")).otherwise(0.0)).alias("y"),
        F.sum(F.when(own, F.col("new")).otherwise(0.0)).alias("last"),
    )
    return sums.select(F.col("dst").alias("id"), "new", "y", "last")


def _foreseen(state: DataFrame) -> tuple[DataFrame, float]:
    """Add to ``y`` the multiple of ``last`` that leaves least to pass on; also returns the largest amount left at a node.

    Passing on ``last`` gave ``new``, so a multiple of it can be added without
    another round.  It is only added if less is left in all than without it.
    """
    step = F.col("new") - F.col("last")
    sizes = F.max(F.abs("new")), F.sum(F.abs("new")), F.sum(F.col("last") * step), F.sum(step * step)
    largest, left, along, square = state.agg(*sizes).first()
    if largest == 0 or square == 0:
        return state, largest
    more = F.lit(-along / square - 1)
    moved = state.select("id", (F.col("new") + more * step).alias("new"), (F.col("y") + more * F.col("last")).alias("y"))
    moved_largest, moved_left = moved.agg(F.max(F.abs("new")), F.sum(F.abs("new"))).first()
    return (moved, moved_largest) if moved_left < left else (state, largest)


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, as (``u``, ``v``) with ``u != v``, each once."""
    pairs = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node, ignoring direction: ``id``, ``component`` (smallest id).

    Node ids are numbered first, in id order, so every round groups and joins
    longs.  Alternates the large-star and small-star steps of Kiveris et al.
    (2014) until neither
    changes the edge set.  Every step is a grouped minimum and a join, so a
    node of very high degree is handled by partial aggregation and skew-aware
    joins; the rounds grow with the logarithm of the component size, not its
    diameter.
    """
    edges, mapping = dense_ids(edges)
    g = materialize(undirected(edges).select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct())
    for _ in range(max_rounds):
        large = _large_star(g)
        small = materialize(_small_star(large))
        # one pass: an edge present on only one side means the round changed the graph
        differ = small.withColumn("_new", F.lit(True)).join(g.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
        changed = differ.where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
        g = small
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # at convergence every edge joins a node to its component's smallest id
    members = g.select(F.col("b").alias("node"), F.col("a").alias("root"))
    roots = g.select(F.col("a").alias("node"), F.col("a").alias("root"))
    labels = members.union(roots).groupBy("node").agg(F.min("root").alias("root"))
    names = mapping.select(F.col("node").alias("root"), F.col("id").alias("component"))
    return mapping.join(labels, "node").join(names, "root").select("id", "component")


def _neighbour_min(pairs: DataFrame) -> DataFrame:
    """(``u``, ``m``): the smallest of u and its neighbours in ``pairs`` (``u``, ``v``).

    Checkpointed, so that a join with it reads both sides from plain shuffles:
    only then does Spark split the rows of a node of very high degree.
    """
    return materialize(pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))


def _large_star(g: DataFrame) -> DataFrame:
    """Link every larger neighbour v of u to the smallest node of u's neighbourhood."""
    both = g.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        g.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = _neighbour_min(both)
    larger = both.where(F.col("v") > F.col("u")).join(mins, "u")
    linked = larger.select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
    return linked.where(F.col("a") != F.col("b")).distinct()


def _small_star(g: DataFrame) -> DataFrame:
    """Link u and every smaller neighbour of u to the smallest of them."""
    down = g.select(F.col("b").alias("u"), F.col("a").alias("v"))
    mins = _neighbour_min(down)
    linked = down.join(mins, "u").select(F.col("v").alias("x"), "m").union(mins.select(F.col("u").alias("x"), "m"))
    edges = linked.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
    return edges.where(F.col("a") != F.col("b")).distinct()
