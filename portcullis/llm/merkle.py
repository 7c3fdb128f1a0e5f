"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Rows become leaves; the leaves of each group form a tree in which every
``FAN`` consecutive nodes are hashed to one, level by level, until one is left; the groups'
roots form such a tree again, and its root stands for the whole dataset.

Trees are cut into superblocks of ``FAN ** HEIGHT`` consecutive nodes, whatever
group they belong to, so a large group is spread over many tasks.  On the way up
each superblock is reduced to one node, and these nodes are cut into superblocks
again.  On the way down the nodes of a superblock meet, in one cogrouped exchange,
the nodes outside it that their proofs need: one short row per superblock.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize
from portcullis.operators.numbering import number_rows

FAN = 3
HEIGHT = 8

_NODE = "tree string, position long, nodes long, digest string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in UTF-8 bytes, a colon and its text; a null field is ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], nodes: int, fan: int, height: int) -> list[list[str]]:
    """A superblock's nodes, level by level, up to the single node that replaces it.

    ``nodes`` counts the nodes of the whole tree beside these: while it is more than one,
    a node without neighbours is hashed too.
    """
    levels = [digests]
    while nodes > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([_hash("".join(below[k:k + fan])) for k in range(0, len(below), fan)])
        nodes = -(-nodes // fan)
    return levels


def _steps(levels: list[list[str]], place: int, fan: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a node in its run, for each level below the top one."""
    for level in levels[:-1]:
        first = place - place % fan
        yield "".join(level[first:place]), "".join(level[place + 1:first + fan])
        place //= fan


def _blocks_up(nodes: DataFrame, fan: int, height: int) -> DataFrame:
    """One node for each superblock, with the columns of ``nodes``."""
    size = fan ** height

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        top = _levels(block["digest"].tolist(), int(first["nodes"]), fan, height)[-1]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // size], "nodes": [-(-first["nodes"] // size)], "digest": top})

    return nodes.select("tree", "position", "nodes", "digest").groupBy("tree", F.expr(f"position div {size}")).applyInPandas(reduce, _NODE)


def _climb(leaves: DataFrame, fan: int, height: int) -> list[DataFrame]:
    """The leaves, the nodes of their superblocks, and so on up to one node a tree."""
    floors = [leaves]
    while (floors[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        floors.append(materialize(_blocks_up(floors[-1], fan, height), "merkle_nodes"))
    return floors


def _meet(nodes: DataFrame, outer: DataFrame, fan: int, height: int, finish, schema: str) -> DataFrame:
    """Cogroup each superblock's nodes with the row of ``outer`` that leads from it to the root.

    ``finish(block, steps, top)`` gets the nodes in order, an iterator of each
    one's steps to the root, and the row of ``outer``.
    """
    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame(columns=[field.split()[0] for field in schema.split(", ")])
        block = block.sort_values("position").reset_index(drop=True)
        top = above.iloc[0]
        rest = list(zip(top["path"][::2], top["path"][1::2]))
        levels = _levels(block["digest"].tolist(), int(block["nodes"][0]), fan, height)
        return finish(block, ([*_steps(levels, place, fan), *rest] for place in range(len(block))), top)

    return (nodes.groupBy("tree", F.expr(f"position div {fan ** height}").alias("block"))
            .cogroup(outer.groupBy("tree", "position")).applyInPandas(join, schema))


def _descend(floors: list[DataFrame], outer: DataFrame, fan: int, height: int) -> DataFrame:
    """The way to the root for each node of the lowest of ``floors`` that stands for a superblock of the next."""
    def paths(block, steps, top):
        flat = [[text for step in way for text in step] for way in steps]
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "path": flat, "subroot": top["subroot"], "root": top["root"]})

    for nodes in reversed(floors):
        outer = _meet(nodes, outer, fan, height, paths, "tree string, position long, path array<string>, subroot string, root string")
    return outer


def prove(leaves: DataFrame, group: str, order: str, fan: int = FAN, height: int = HEIGHT) -> DataFrame:
    """Root, proof and recomputed root for each leaf.

    ``leaves`` has the column ``leaf``, a digest, and ``found``, the digest of
    the row as it is found now; where that is null the row is taken as unchanged.  Leaves
    are ordered by the column ``order`` in each group, and groups by their name;
    nulls come first, and leaves that tie are ordered by their digests.  A null group is a group.

    Returned are ``group``, ``order``, ``leaf``, ``subroot`` (the group's root), ``root``,
    ``proof_sha256`` (of all neighbours on the way to the root, left to right,
    lowest level first), ``folded_root`` (computed from ``found`` and these
    neighbours) and ``verified``, whether it equals the root.  Repeated leaves each
    keep a row.  No leaves give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("s"), F.col(group).cast("string")), F.lit("n"))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("_order"), F.col("leaf").alias("digest"), "found")
    placed = number_rows(rows, ["_order", "digest"], "tree").withColumnRenamed("position_of", "nodes")
    floors = _climb(materialize(placed, "merkle_leaves"), fan, height)

    subroots = floors[-1].select(F.col("tree").alias("name"), "digest")
    groups = _climb(materialize(number_rows(subroots, ["name"]).withColumnRenamed("position_of", "nodes").withColumn("tree", F.lit("")), "merkle_groups"),
                    fan, height)
    top = groups[-1].select("tree", "position", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    ways = _descend(groups[:-1], top, fan, height).join(groups[0].select("position", "name", "digest"), "position")
    outer = ways.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    outer = _descend(floors[1:-1], outer, fan, height)

    def fold(block, steps, top):
        proofs, folded = [], []
        for node, way in zip(block["found"].fillna(block["digest"]), steps):
            proofs.append(_hash("".join(left + right for left, right in way)))
            for left, right in way:
                node = _hash(left + node + right)
            folded.append(node)
        return pd.DataFrame({"tree": block["tree"], "order": block["order"], "leaf": block["digest"], "subroot": top["subroot"], "root": top["root"],
                             "proof_sha256": proofs, "folded_root": folded})

    nodes = floors[0].withColumn("order", F.col("_order").cast("string")).drop("_order")
    proven = _meet(nodes, outer, fan, height, fold,
                   "tree string, order string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    types = dict(leaves.dtypes)
    name = F.when(F.col("tree") != "n", F.substring("tree", 2, 1 << 30))
    return proven.select(name.cast(types[group]).alias(group), F.col("order").cast(types[order]).alias(order), "leaf", "subroot", "root",
                         "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def prove_documents(docs: DataFrame, found_text: str = "found_text") -> DataFrame:
    """Check each document, as its text is found now, against the root of the documents as they were.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, and the present text in
    ``found_text``; any of them may be null.  Sources are the groups.  The result is that of ``prove``.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, F.col(found_text)).alias("found"))
    return prove(leaves, "source", "doc_id")
