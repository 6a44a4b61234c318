"""Near-duplicate embeddings from a forest of random-projection trees.

Each tree cuts the vectors again and again along random directions, near the
median of a bounded sample, until parts are small; vectors closer to a cut than
linked ones usually lie apart go to both sides. Where that would double nearly
all of a part, as in a group of near copies, the part stays whole. Within the
leaves of all trees every pair is compared, in large ones by pairs of blocks. A
pair that meets in several leaves counts in the first of them only, so links
are counted without listing pairs, and each leaf hands on a spanning forest of
its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.graph import components
from foldwise.llm.support import prepare, stored
from foldwise.llm.vectors import finite_vectors
from foldwise.sources.tables import read_table

SIMILARITY = 0.95
TREES = 8
LEAF_ROWS = 2_048
WORTH = 0.9  # a cut leaves at most this share of a node's pairs together
TURNS = 3  # directions tried before a node stays whole
SAMPLE_ROWS = 4_096  # of a node, to place its cuts
LEVELS = 5  # of cuts placed at once
CHUNK = 1_024


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1: only their directions are compared."""
    x = np.stack(vectors)
    x = x / np.abs(x).max(axis=1)[:, None]  # so that no square leaves the range of a double
    return x / np.linalg.norm(x, axis=1)[:, None]


def _direction(node: int, at: int, turn: int, size: int) -> np.ndarray:
    """A random direction for cut `at` below a node; the same wherever it is asked for."""
    return np.random.default_rng([node & (1 << 63) - 1, at, turn]).normal(size=size)


def _place_cuts(similarity: float):
    # Along such a direction, vectors of this similarity differ by this much (root mean square).
    reach = np.sqrt(max(2 - 2 * similarity, 0))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Lower edge, upper edge and turn of each cut of a node's next levels, from a sample.

        Edges are NaN where no cut is worth its doubled rows.
        """
        x, node = _units(rows["vector"]), int(key[0])
        levels = int(np.clip(np.ceil(np.log2(rows["size"].iloc[0] / LEAF_ROWS * 1.2)), 1, LEVELS))
        edges = np.full((2 ** levels, 3), np.nan)
        members = {1: np.arange(len(x))}
        for at in range(1, 2 ** levels):
            inside = members.pop(at, ())
            for turn in range(TURNS if len(inside) else 0):
                along = x[inside] @ _direction(node, at, turn, x.shape[1])
                low, high = np.median(along) - reach / 2, np.median(along) + reach / 2
                left, right = inside[along <= high], inside[along > low]
                if len(left) ** 2 + len(right) ** 2 <= WORTH * len(inside) ** 2:
                    edges[at] = low, high, turn
                    members[2 * at], members[2 * at + 1] = left, right
                    break
        return pd.DataFrame({"node": [node], "edges": [edges.ravel()]})
    return run


def _descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send rows down the cuts of their node; a row near a cut is doubled."""
    for batch in batches:
        for node, rows in batch.groupby("node"):
            x, edges = _units(rows["vector"]), rows["edges"].iloc[0].reshape(-1, 3)
            members = {1: np.arange(len(x))}
            for at in range(1, len(edges)):
                low, high, turn = edges[at]
                if at in members and not np.isnan(low):
                    inside = members.pop(at)
                    along = x[inside] @ _direction(int(node), at, int(turn), x.shape[1])
                    members[2 * at] = inside[along <= high]
                    members[2 * at + 1] = inside[along > low]
            for at, inside in members.items():
                # Names of nodes: a hash chain from the tree's number.
                child = (int(node) * 6364136223846793005 + at * 1442695040888963407 + 1) % (1 << 63)
                yield rows.iloc[inside].assign(node=child, whole=at < len(edges)).drop(
                    columns="edges")


def grow_leaves(classes: DataFrame, similarity: float = SIMILARITY,
                trees: int = TREES) -> DataFrame:
    """(vec_id, node): each of `classes` (vec_id, vector) once for every leaf it falls in.

    Leaves of more than LEAF_ROWS rows are those that no cut parts well.
    """
    fields = "vec_id long, vector array<double>, node long, whole boolean"
    # Vectors of each length have trees of their own.
    first = F.size("vector").cast("long") * trees
    start = F.explode(F.sequence(first, first + trees - 1))
    open_rows = classes.select("vec_id", "vector", start.alias("node"), F.lit(False).alias("whole"))
    leaves = None
    while True:
        open_rows = stored(open_rows, "tree-nodes")
        full = open_rows.where("not whole").groupBy("node").agg(F.count("*").alias("size")).where(
            F.col("size") > LEAF_ROWS)
        closed = open_rows.join(full, "node", "left_anti").select("vec_id", "node")
        leaves = closed if leaves is None else leaves.union(closed)
        if not full.take(1):
            return leaves
        rest = open_rows.join(full, "node")
        pick = F.pmod(F.xxhash64("vec_id", "node"), F.lit(1 << 20)) < F.lit(
            SAMPLE_ROWS * float(1 << 20)) / F.col("size")
        cuts = stored(rest.where(pick).groupBy("node").applyInPandas(
            _place_cuts(similarity), "node long, edges array<double>"), "tree-cuts")
        open_rows = (rest.drop("size", "whole").join(cuts, "node")
                     .select("vec_id", "vector", "node", "edges")
                     .mapInPandas(_descend, fields))


def paired_blocks(members: DataFrame) -> DataFrame:
    """(vec_id, node, low, high, block): the rows of each two blocks of a leaf to be compared.

    `members` are (vec_id, node). A small leaf is one block. The rows of a large
    one are blocked by the first large leaf that has them, so that blocks which
    have met there need not meet again.
    """
    large = members.groupBy("node").count().where(F.col("count") > LEAF_ROWS).select("node")
    large = stored(large, "large-leaves")
    zero = F.lit(0).cast("long")
    small = members.join(large, "node", "left_anti").select(
        "vec_id", "node", zero.alias("low"), zero.alias("high"), zero.alias("block"))
    inside = members.join(large, "node")
    inside = inside.join(inside.groupBy("vec_id").agg(F.min("node").alias("first")), "vec_id")
    parts = inside.groupBy("node", "first").agg(
        F.ceil(F.count("*") / LEAF_ROWS).cast("long").alias("parts"))
    name = F.xxhash64("first", "part")
    placed = inside.join(parts, ["node", "first"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")).select("vec_id", "node", name.alias("block"))
    blocks = stored(parts.select("node", "first", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).select(
            "node", "first", name.alias("low")), "leaf-blocks")
    pairs = blocks.join(blocks.toDF("node", "other", "high"), "node").where(
        "low <= high and (first != other or first = node)")
    ends = pairs.select("node", "low", "high", F.explode(
        F.array_distinct(F.array("low", "high"))).alias("block"))
    return small.union(placed.join(ends, ["node", "block"]).select(*small.columns))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links lead to, for all rows, after linking rows a with rows b."""
    a, b = root[a], root[b]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = root[a[apart]], root[b[apart]]
    return root


def _links_in_leaf(similarity: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each row that no earlier leaf has counted, and a root linked to it.

        The rows are one block of a leaf, or two whose rows are compared across.
        """
        leaf, low, high = key
        rows = rows.sort_values("block", kind="stable")
        n, cut = len(rows), int((rows["block"] == low).sum())
        x = _units(rows["vector"])
        copies = rows["copies"].to_numpy(float)
        earlier = [a[a < leaf] for a in rows["leaves"]]
        names, at = np.unique(np.concatenate(earlier), return_inverse=True)
        met = np.zeros((n, len(names)), np.float32)
        met[np.repeat(np.arange(n), [len(a) for a in earlier]), at] = 1
        links, root = np.zeros(n), np.arange(n)
        for i in range(0, cut, CHUNK):
            for j in range(i if low == high else cut, n, CHUNK):
                near = x[i:min(i + CHUNK, cut)] @ x[j:j + CHUNK].T >= similarity
                if i == j:
                    np.fill_diagonal(near, False)
                a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                if not len(a):
                    continue
                near, a, b = near[np.ix_(a, b)], a + i, b + j
                fresh = near & ~(met[a] @ met[b].T > 0)
                links[a] += fresh @ copies[b]
                if i != j:
                    links[b] += copies[a] @ fresh
                p, q = np.nonzero(near & (root[a][:, None] != root[b]))
                root = _joined(root, a[p], b[q])
        ids = rows["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": ids, "n_links": links.astype(int), "root": ids[root]})
        return out[(out["n_links"] > 0) | (out["vec_id"] != out["root"])]
    return run


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY,
                 trees: int = TREES) -> DataFrame:
    """vec_id, n_links and component_id of each of `vectors` (vec_id, vector) that has a link.

    Equal vectors are one class from the start, however many there are; zero
    vectors link with nothing.
    """
    prepare(vectors.sparkSession)
    rows = stored(vectors.where(F.exists("vector", lambda x: x != 0)), "vectors")
    classes = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"),
                                         F.count("*").alias("copies"))
    classes = stored(classes.select("vec_id", "vector", "copies"), "vector-classes")
    members = stored(grow_leaves(classes, similarity, trees), "tree-leaves")
    where = members.groupBy("vec_id").agg(F.collect_set("node").alias("leaves"))
    held = classes.join(where, "vec_id")
    compared = paired_blocks(members).join(held, "vec_id").groupBy("node", "low", "high")
    found = stored(compared.applyInPandas(
        _links_in_leaf(similarity), "vec_id long, n_links long, root long"), "leaf-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    judged = (classes.join(counts, "vec_id", "left")
              .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select(F.col("vec_id").alias("class_id"), "vector",
                      (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    return rows.join(judged, "vector").select("vec_id", "n_links", "component_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding; the smallest id of each group is kept."""
    table = read_table(spark, data_dir, "embeddings")
    linked = link_vectors(finite_vectors(table))
    component = F.coalesce("component_id", "vec_id")
    return table.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
