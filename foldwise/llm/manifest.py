"""Merkle manifest: one digest that pins every row of a table, with a proof for each row.

Rows become leaves. In each group (such as a language) they are ordered by id,
and every FANOUT neighbours are hashed to one node, level by level, up to the
group's root; the roots of the groups are joined to the table's root likewise.

Only every STEP-th level is stored. A proof needs the levels in between too, so
each subtree over one stored node is computed again from the stored nodes below
it, hands out the siblings of its members, and is forgotten. A task thus never
holds more than one subtree of FANOUT ** STEP nodes, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise.llm.support import prepare, stored

FANOUT = 8
STEP = 3
SPAN = FANOUT ** STEP
NODES = "tree string, place long, size long, digest string"
PATHS = "tree string, place long, path array<struct<left:string,right:string>>, top string, root string"
PROOFS = ("id long, leaf string, subroot string, root string, proof string, folded_root string")


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: '-' for a null, else UTF-8 length, colon and value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def subtree_levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels from stored nodes up to the next stored one; a whole tree ends at one node."""
    levels = [nodes]
    while len(levels) <= STEP and (len(levels[-1]) > 1 or not whole):
        row = levels[-1]
        levels.append([_joined(row[i:i + FANOUT]) for i in range(0, len(row), FANOUT)])
    return levels


def siblings(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """Per level, the digests to the left and right of a node in its run."""
    for row in levels[:-1]:
        first = at - at % FANOUT
        yield "".join(row[first:at]), "".join(row[at + 1:first + FANOUT])
        at //= FANOUT


def _subtree(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    table = table.sort_by("place")
    return table, subtree_levels(table.column("digest").to_pylist(), table.column("size")[0].as_py() <= SPAN)


def _raise_nodes(key: tuple, table: pa.Table) -> pa.Table:
    """The next stored node above an aligned subtree."""
    table, levels = _subtree(table)
    size = -(-table.column("size")[0].as_py() // SPAN)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size],
                     "digest": levels[-1]})


def _hand_down(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of each stored node, from the path of the node above its subtree."""
    nodes, levels = _subtree(nodes)
    row = above.to_pylist()[0]
    paths = [[{"left": a, "right": b} for a, b in siblings(levels, i)] + row["path"]
             for i in range(nodes.num_rows)]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"),
                     "path": pa.array(paths, kind), "top": [row["top"]] * len(paths),
                     "root": [row["root"]] * len(paths)})


def _prove(key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Siblings of each leaf up to the root, and the root that its received version leads to."""
    leaves, levels = _subtree(leaves)
    row = above.to_pylist()[0]
    upper = [(p["left"], p["right"]) for p in row["path"]]
    rest = "".join(a + b for a, b in upper)
    proofs, folded = [], []
    for i, digest in enumerate(leaves.column("received").to_pylist()):
        own = list(siblings(levels, i))
        proofs.append("".join([a + b for a, b in own]) + rest)
        for left, right in own + upper:
            digest = _joined([left, digest, right])
        folded.append(digest)
    n = leaves.num_rows
    return pa.table({"id": leaves.column("id"), "leaf": leaves.column("digest"),
                     "subroot": [row["top"]] * n, "root": [row["root"]] * n, "proof": proofs,
                     "folded_root": folded})


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with each one's place in its tree along `order`, and the tree's size.

    Rows are dealt in ranges, so a tree of very many rows is spread over tasks.
    Only one row per tree and range is needed to turn row numbers into places.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    rows = rows.withColumn("part", F.shiftright("row", 33))  # these ids count up within a partition
    tree = W.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift")


def _by_subtree(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("above"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every STEP-th level of all trees, from placed leaves up to one node per tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = levels[-1].select("tree", "place", "size", "digest")
        levels.append(stored(_by_subtree(nodes).applyInArrow(_raise_nodes, NODES), "manifest-nodes"))
    return levels


def _paths(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Paths to the root for the nodes one stored level above the lowest; `top` has those of the roots."""
    for nodes in levels[-2:0:-1]:
        top = _by_subtree(nodes).cogroup(top.groupBy("tree", "place")).applyInArrow(_hand_down, PATHS)
    return top


def prove_rows(rows: DataFrame, fields: tuple[str, ...], id_col: str = "doc_id", group_col: str = "lang",
               received: dict[str, str] | None = None) -> DataFrame:
    """The manifest of `rows` and each row's proof: id, leaf, subroot, root, proof, folded_root.

    A leaf is the digest of `fields`. `proof` holds the digests beside the
    row's path, from its leaf to the root, joined as text. `received` names, for
    some fields, the columns with the values that were received and are to be
    checked; `folded_root` is what they and the proof lead to, and equals `root`
    only if nothing has changed.

    Null ids come first, and so does the group of rows without one; rows that
    share an id are ordered by their digests. A repeated row has a leaf for each
    copy. An empty table gives no rows. Texts of any length are only read once,
    where they are stored, and further columns play no part.
    """
    prepare(rows.sparkSession)
    col = lambda name: F.col(f"`{name}`")
    as_sent = row_digest(*map(col, fields))
    as_received = row_digest(*[col((received or {}).get(f, f)) for f in fields])
    # '' names the group without a name; other names keep their order behind a letter.
    tree = F.coalesce(F.concat(F.lit("g"), col(group_col).cast("string")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), col(id_col).cast("long").alias("id"),
                                 as_sent.alias("digest"), as_received.alias("received")),
                     "id", "digest", "received")
    levels = stored_levels(leaves)
    groups = _placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                     "group")
    group_levels = stored_levels(groups)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = group_levels[-1].select("tree", "place", no_path.alias("path"), F.col("digest").alias("top"),
                                   F.col("digest").alias("root"))
    if len(group_levels) > 1:
        root = _by_subtree(groups).cogroup(_paths(group_levels, root).groupBy("tree", "place")).applyInArrow(
            _hand_down, PATHS)
    tops = root.select("place", "path", "root").join(groups.select("place", "group", "digest"), "place")
    tops = tops.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                       F.col("digest").alias("top"), "root")
    return _by_subtree(leaves).cogroup(_paths(levels, tops).groupBy("tree", "place")).applyInArrow(
        _prove, PROOFS)
