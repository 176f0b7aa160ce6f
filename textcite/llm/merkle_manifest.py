"""A manifest that proves what a dataset holds: a tree of SHA-256 digests over all its rows.

Each part of the dataset has a tree over its rows' digests, and a last tree over
the parts gives one root.  While a parent is hashed, it keeps a copy of the hash
state it had before each child.  To see what root another row would give, the
state before that row's place is resumed with the new digest and the siblings to
its right; nothing to its left is hashed again.

Trees are built in blocks, each by one task: a block's top is a node of the tier
above, which is cut into blocks again, until one node is left.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import broadcast_if_small, stored
from textcite.operators.ranking import with_positions

#: Children of a node, and levels of the tree that one task builds at a time.
RUN, LEVELS = 2, 10
#: Parts of the dataset that are sent to all tasks, at most.
BROADCAST_ROWS = 100_000

NODES = "tree long, pos long, n long, digest string"
PATHS = "tree long, pos long, left array<string>, right array<string>"
PROOFS = "doc_id long, leaf string, tree long, proof_sha256 string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: of ``-`` for each null, else of the value's length in bytes, a colon and the value as text."""
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields), 256)


class Block:
    """A tree over ``nodes`` (digests), ``levels`` high or else up to its single top."""

    def __init__(self, nodes: list[bytes], levels: int | None = None):
        self.nodes, self.states = [nodes], []
        while len(nodes) > 1 if levels is None else len(self.states) < levels:
            parents, states = [], []
            for start in range(0, len(nodes), RUN):
                state = sha256()
                for node in nodes[start : start + RUN]:
                    states.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.nodes.append(parents)
            nodes = parents

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """On each level, the digests to the left and to the right of the node on the way up from ``at``."""
        found = []
        for nodes in self.nodes[:-1]:
            start = at - at % RUN
            found.append((b"".join(nodes[start:at]), b"".join(nodes[at + 1 : start + RUN])))
            at //= RUN
        return found

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top that the tree would have with ``digest`` at the place ``at``."""
        for nodes, states in zip(self.nodes, self.states):
            state = states[at].copy()
            state.update(digest + b"".join(nodes[at + 1 : at - at % RUN + RUN]))
            digest, at = state.hexdigest().encode(), at // RUN
        return digest


def _block_of(rows: pa.Table, levels: int) -> tuple[Block, pa.Table]:
    """The tree over one block of nodes, and the nodes in order."""
    rows = rows.sort_by("pos")
    whole = rows["n"][0].as_py() <= RUN**levels
    return Block([digest.encode() for digest in rows["digest"].to_pylist()], None if whole else levels), rows


def _tops(rows: pa.Table, levels: int) -> pa.Table:
    block, rows = _block_of(rows, levels)
    tree, pos, n = (rows[name][0].as_py() for name in ("tree", "pos", "n"))
    top = block.nodes[-1][0].decode()
    return pa.table({"tree": [tree], "pos": [pos // RUN**levels], "n": [-(-n // RUN**levels)], "digest": [top]})


def _paths(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """What stands beside each node of a block and beside its ancestors, up to the root."""
    block, rows = _block_of(rows, levels)
    upper = list(zip(above["left"][0].as_py(), above["right"][0].as_py()))
    paths = [[(a.decode(), b.decode()) for a, b in block.siblings(at)] + upper for at in range(rows.num_rows)]
    sides = [pa.array([[pair[side] for pair in path] for path in paths], pa.list_(pa.string())) for side in (0, 1)]
    return pa.table({"tree": rows["tree"], "pos": rows["pos"], "left": sides[0], "right": sides[1]})


def _proofs(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The proof of each row of a block, and the root that its offered digest leads to."""
    block, rows = _block_of(rows, levels)
    upper = [(a.encode(), b.encode()) for a, b in zip(above["left"][0].as_py(), above["right"][0].as_py())]
    resumed = [(sha256(left), right) for left, right in upper]
    beside = b"".join(left + right for left, right in upper)

    @cache
    def root_over(top: bytes) -> str:
        for before, right in resumed:
            state = before.copy()
            state.update(top + right)
            top = state.hexdigest().encode()
        return top.decode()

    proofs, roots = [], []
    for at, offered in enumerate(rows["offered"].to_pylist()):
        proofs.append(sha256(b"".join(left + right for left, right in block.siblings(at)) + beside).hexdigest())
        roots.append(root_over(block.fold(at, offered.encode())))
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"], "tree": rows["tree"], "proof_sha256": proofs, "folded_root": roots})


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / RUN**levels).cast("long"))


def _climb(nodes: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """All tiers above ``nodes``, trees of ``most`` nodes or fewer, up to one node for each tree."""
    tiers = [nodes]
    while len(tiers) == 1 or most > 1:
        blocks = _in_blocks(tiers[-1].select("tree", "pos", "n", "digest"), levels).groupBy("tree", "block")
        tiers.append(stored(blocks.applyInArrow(lambda rows: _tops(rows, levels), NODES), "tops"))
        most = -(-most // RUN**levels)
    return tiers


def _with_paths(nodes: DataFrame, paths: DataFrame, levels: int, work: Callable = _paths, schema: str = PATHS) -> DataFrame:
    """``work`` on each block of ``nodes`` and the path of the node above it."""
    above = paths.withColumnRenamed("pos", "block").groupBy("tree", "block")
    return _in_blocks(nodes, levels).groupBy("tree", "block").cogroup(above).applyInArrow(lambda rows, up: work(rows, up, levels), schema)


def prove_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """A manifest of ``rows`` (``doc_id``, ``part``, ``leaf``, ``offered``), and the root that each row's offered digest leads to.

    ``leaf`` is a row's digest (see :func:`row_digest`), ``offered`` the one that
    is to be checked in its place, for instance that of a copy of the row found
    elsewhere.  The leaves of a part ascend by ``doc_id``, null first and then by
    digest where ids are repeated; parts ascend too, null first.  Returned for
    each row: ``doc_id``, ``leaf``, ``subroot`` (of its part), ``root``,
    ``proof_sha256`` (digest of all siblings on the way to the root),
    ``folded_root`` and ``verified`` (whether that is the root).  No rows give
    none; other columns are ignored.  A task builds ``levels`` levels at a time.
    """
    rows = stored(rows.select(F.col("doc_id").cast("long").alias("doc_id"), "part", "leaf", "offered"), "leaves")
    placed = with_positions(rows, [F.col(name).asc_nulls_first() for name in ("part", "doc_id", "leaf")], "place")
    parts = stored(placed.groupBy("part").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n")), "parts")
    n_parts, most = parts.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    parts = broadcast_if_small(with_positions(parts, [F.col("part").asc_nulls_first()], "tree"), BROADCAST_ROWS)
    leaves = placed.join(parts.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part")))
    leaves = leaves.select("doc_id", "tree", (F.col("place") - F.col("start")).alias("pos"), "n", F.col("leaf").alias("digest"), "offered")

    tiers = _climb(leaves, most, levels)
    tops = tiers.pop().select("tree", F.col("digest").alias("subroot"))
    numbers = F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(n_parts).cast("long").alias("n")
    over_parts = _climb(tops.select(*numbers, F.col("subroot").alias("digest")), n_parts, levels)
    top = over_parts.pop()
    none = F.array().cast("array<string>")
    paths = top.select("tree", "pos", none.alias("left"), none.alias("right"))
    for nodes in reversed(over_parts):
        paths = _with_paths(nodes, paths, levels)
    paths = paths.select((F.col("pos") + 1).alias("tree"), F.lit(0).cast("long").alias("pos"), "left", "right")
    for nodes in reversed(tiers[1:]):
        paths = _with_paths(nodes, paths, levels)
    proofs = _with_paths(leaves, paths, levels, _proofs, PROOFS)

    root = F.lit(next((row.digest for row in top.take(1)), None)).cast("string")
    found = proofs.join(broadcast_if_small(tops, BROADCAST_ROWS), "tree")
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
