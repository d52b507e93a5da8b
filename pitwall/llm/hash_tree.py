"""A manifest of a table: one hash tree over all rows, with a proof for each.

Every row is a leaf. The leaves of a group form a tree of their own, and the
roots of all groups form the tree above them. Trees of any size are built in
blocks: a block holds the leaves below one node seven levels up, so blocks are
hashed apart from each other, and their tops are the leaves of the next round.

Trees are never changed. A changed leaf makes a new version of its block, in which
only the nodes above the leaf are new and all others are shared. The version then
goes on through the levels above the block, whose other nodes it takes from the
table of the tops.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ranking import numbered
from pitwall.llm.storage import stored

WIDTH = 3
BLOCK_LEVELS = 7

_SIDES = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Node(NamedTuple):
    """A node with its children; a leaf has none."""

    digest: str
    children: tuple[Node, ...] = ()


def joined(children: tuple[Node, ...]) -> Node:
    """The node above ``children``."""
    return Node(sha256("".join([c.digest for c in children]).encode()).hexdigest(), children)


def grown(digests: list[str], width: int, levels: int | None = None) -> tuple[Node, int]:
    """The tree over ``digests`` and its height: ``levels``, or as many as it takes to reach a single node."""
    nodes = [Node(d) for d in digests]
    height = 0
    while height < levels if levels is not None else len(nodes) > 1:
        nodes = [joined(tuple(nodes[k: k + width])) for k in range(0, len(nodes), width)]
        height += 1
    return nodes[0], height


def with_leaf(node: Node, place: int, digest: str, width: int, height: int) -> Node:
    """The version of a tree in which the leaf at ``place`` is ``digest``. All nodes but those above it are shared."""
    if not height:
        return Node(digest)
    child, place = divmod(place, width ** (height - 1))
    changed = with_leaf(node.children[child], place, digest, width, height - 1)
    return joined((*node.children[:child], changed, *node.children[child + 1:]))


def beside(node: Node, place: int, width: int, height: int) -> list[tuple[str, str]]:
    """Digests before and after each node on the way up from the leaf at ``place``."""
    sides = []
    while height:
        height -= 1
        child, place = divmod(place, width ** height)
        digests = [c.digest for c in node.children]
        sides.append(("".join(digests[:child]), "".join(digests[child + 1:])))
        node = node.children[child]
    return sides[::-1]


def climbed(digest: str, sides: list[tuple[str, str]]) -> str:
    """The root that follows from a node and the digests beside its way up."""
    for before, after in sides:
        digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def _block(table: pa.Table, width: int) -> tuple[pa.Table, Node, int]:
    """The rows of a block in order, and its tree. Only the first block of a tree can be the whole tree."""
    table = table.sort_by("place")
    first = table.column("place")[0].as_py()
    partial = first == 0 and len(table) < width ** BLOCK_LEVELS
    return table, *grown(table.column("digest").to_pylist(), width, None if partial else BLOCK_LEVELS)


def _in_blocks(nodes: DataFrame, width: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / width ** BLOCK_LEVELS).cast("long")).groupBy("tree", "block")


def _tops(nodes: DataFrame, width: int, label: str) -> DataFrame:
    """The top of each block, as a node of the next round."""

    def top(table: pa.Table) -> pa.Table:
        table, root, _ = _block(table, width)
        return pa.table({"tree": table.column("tree")[:1], "place": table.column("block")[:1], "digest": [root.digest]})

    return stored(_in_blocks(nodes.select("tree", "place", "digest"), width).applyInArrow(top, "tree string, place long, digest string"), label)


def ways_up(nodes: DataFrame, width: int, label: str) -> DataFrame:
    """``tree``, ``place``, ``sides`` (what lies beside the way up from a node) and ``root`` for all nodes of some trees."""
    tops = _tops(nodes, width, f"{label}-tops")
    if not tops.where("place > 0").isEmpty():
        above = ways_up(tops, width, label)
    else:
        above = tops.select("tree", "place", F.array().cast(_SIDES).alias("sides"), F.col("digest").alias("root"))

    def ways(table: pa.Table, above: pa.Table) -> pa.Table:
        table, top, height = _block(table, width)
        higher = [(s["before"], s["after"]) for s in above.column("sides")[0].as_py()]
        sides = [[dict(zip(("before", "after"), s)) for s in beside(top, k, width, height) + higher] for k in range(len(table))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": table.column("tree"), "place": table.column("place"), "sides": pa.array(sides, kind),
                         "root": pa.array(above.column("root").to_pylist() * len(table), pa.string())})

    pairs = _in_blocks(nodes.select("tree", "place", "digest"), width).cogroup(
        above.withColumnRenamed("place", "block").groupBy("tree", "block"))
    return stored(pairs.applyInArrow(ways, f"tree string, place long, sides {_SIDES}, root string"), f"{label}-ways")


def manifest(
    rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf",
    changed_col: str = "changed_leaf", width: int = WIDTH,
) -> DataFrame:
    """Prove each row's place in the tree over all rows, and rebuild the root from changed rows.

    Leaves ascend by ``id_col`` in each group, and groups by name, the null group
    first. Every ``width`` neighbours share a node, until one is left. Returns
    ``id_col``, ``leaf_col``, ``subroot`` (of the group), ``root``, ``proof`` (digests beside
    the way up, level by level from left to right) and ``changed_root``: the root of the
    version with ``changed_col`` instead of the leaf; where that is null, with the leaf itself.

    Rows with a null id come first in their group. Repeated ids are further leaves, in the
    order of their digests. An empty table gives an empty result; other columns are ignored.
    """
    # A prefix keeps the order of the names and sets an empty name apart from none.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                                F.col(changed_col).alias("changed")), "tree-rows")
    leaves = numbered(leaves, [F.col("id"), F.col("digest"), F.col("changed")], "tree-leaves", group="tree")
    tops = _tops(leaves, width, "tree-tops")
    ways = ways_up(tops, width, "tree-groups")
    groups = numbered(ways.where("place = 0").select("tree", F.col("root").alias("digest")), [F.col("tree")], "tree-roots")
    across = ways_up(groups.select(F.lit("").alias("tree"), "place", "digest"), width, "tree-all")
    across = groups.join(across.select("place", F.col("sides").alias("across"), F.col("root").alias("whole")), "place")
    above = ways.join(across.select("tree", "across", "whole"), "tree").withColumnRenamed("place", "block")

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({c: pa.array([], t) for c, t in kinds.items()})
        table, top, height = _block(table, width)
        higher = [(s["before"], s["after"]) for c in ("sides", "across") for s in above.column(c)[0].as_py()]
        shared = [d[k: k + 64] for side in higher for d in side for k in range(0, len(d), 64)]
        proofs, roots = [], []
        for place, (leaf, changed) in enumerate(zip(table.column("digest").to_pylist(), table.column("changed").to_pylist())):
            sides = beside(top, place, width, height)
            proofs.append([d[k: k + 64] for side in sides for d in side for k in range(0, len(d), 64)] + shared)
            version = with_leaf(top, place, leaf if changed is None else changed, width, height)
            roots.append(climbed(version.digest, higher))
        count = len(table)
        return pa.table({
            "id": table.column("id"), "leaf": table.column("digest"), "subroot": above.column("root").to_pylist() * count,
            "root": above.column("whole").to_pylist() * count, "proof": pa.array(proofs, kinds["proof"]), "changed_root": roots})

    texts = pa.list_(pa.string())
    kinds = {"id": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string(), "proof": texts, "changed_root": pa.string()}
    proved = _in_blocks(leaves.withColumn("id", F.col("id").cast("long")), width).cogroup(above.groupBy("tree", "block")).applyInArrow(
        prove, "id long, leaf string, subroot string, root string, proof array<string>, changed_root string")
    return proved.withColumnsRenamed({"id": id_col, "leaf": leaf_col})
