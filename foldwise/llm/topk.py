"""Exact top-k search by inner product in three phases with a uniform threshold.

The dimensions are split into bands, each a source of partial scores. First,
every band of every block of rows names its best rows for a query; the k-th
best full score among them is a safe cutoff, as at least k rows reach it. A row
that reaches the cutoff has at least an equal share of it in some band, so each
band then hands over only rows with that share, and the remaining bands of
those few rows are resolved exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise.llm.support import prepare, stored
from foldwise.llm.vectors import finite_vectors
from foldwise.sources.tables import read_table

K = 5
BANDS = 2
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 2_048
EXACT = 1 << 53  # whole numbers below it are exact in doubles
LOW = -(1 << 61)  # partial score of a query's own row


def _partial_scores(queries: pd.DataFrame, rows: pd.DataFrame) -> tuple:
    """Row ids, and per band a matrix of integer partial scores; own rows score lowest.

    Rows are in ascending id order.
    """
    rows = rows.sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    x, q = np.stack(rows["vector"]).astype(np.int64), np.stack(queries["vector"]).astype(np.int64)
    largest = [int(np.abs(v.astype(float)).max()) for v in (x, q)]
    if largest[0] * largest[1] * x.shape[1] < EXACT:  # much faster than with integers
        x, q = x.astype(float), q.astype(float)
    cuts = np.array_split(np.arange(x.shape[1]), min(BANDS, x.shape[1]))
    parts = [q[:, c] @ x[:, c].T for c in cuts]
    own = queries["vec_id"].to_numpy()[:, None] == ids
    for p in parts:
        p[own] = LOW
    return ids, parts


def _first_lists(k: int) -> Callable:
    """Phase one: full scores of the rows that lead in some band, k at most for each query."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "score": []})
        _, parts = _partial_scores(queries, rows)
        n = min(k, parts[0].shape[1])
        lead = np.hstack([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts])
        lead.sort(axis=1)
        score = np.take_along_axis(sum(parts), lead, axis=1)
        score[:, 1:][lead[:, 1:] == lead[:, :-1]] = LOW  # a row that leads twice counts once
        score = -np.sort(-score, axis=1)[:, :n]
        out = pd.DataFrame({"query_id": np.repeat(queries["vec_id"].to_numpy(), score.shape[1]),
                            "score": score.ravel()})
        return out[out["score"] > LOW].astype("int64")
    return run


def _resolve(k: int) -> Callable:
    """Phases two and three: rows with a band's share of the cutoff, scored in full."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, parts = _partial_scores(queries, rows)
            for i, (query, least) in enumerate(zip(queries["vec_id"], queries["cutoff"], strict=True)):
                enough = np.zeros(len(ids), bool)
                for p in parts:
                    enough |= p[i] >= least // len(parts)
                at = np.flatnonzero(enough)
                score = sum(p[i, at] for p in parts)
                good = np.flatnonzero(score >= least)
                good = good[np.argsort(-score[good], kind="stable")[:k]]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[good]],
                                         "score": score[good]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def nearest_rows(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k best rows of `vectors` for each of `queries`: query_id, rank, vec_id, score.

    Both hold vec_id (unique) and vector, an array of long; rows of a query's
    length are its candidates, but for its own id. Equal scores go to the smaller
    id; fewer rows than k give as many. Scores must fit 60 bits. Queries meet rows block by block, so no
    task holds more than one block of either.
    """
    spark = vectors.sparkSession
    prepare(spark)
    n_rows, n_queries = vectors.count(), queries.count()
    row_blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    held = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int").alias("rb"),
                          every(query_blocks, "qb"), F.size("vector").alias("length"), "vec_id", "vector").groupBy(
                               "length", "qb", "rb")
    asked = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("qb"),
                           F.size("vector").alias("length"), F.col("vec_id").alias("vec_id"),
                           F.col("vector").alias("vector"))
    in_blocks = lambda df: df.select("*", every(row_blocks, "rb")).groupBy("length", "qb", "rb")
    lists = in_blocks(asked).cogroup(held).applyInPandas(
        _first_lists(k), "query_id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (lists.withColumn("n", F.row_number().over(best)).where(F.col("n") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    limited = asked.join(stored(cutoffs, "cutoffs"), "vec_id", "left").fillna(LOW // 2, ["cutoff"])
    found = in_blocks(limited).cogroup(held).applyInPandas(_resolve(k), "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five best matches of each embedding whose id is divisible by `every`.

    Components are scaled to whole numbers, floor(256 * x).
    """
    whole = F.transform("vector", lambda x: F.floor(x * 256))
    vectors = stored(finite_vectors(read_table(spark, data_dir, "embeddings"))
                     .select("vec_id", whole.alias("vector")), "whole-vectors")
    return nearest_rows(vectors, vectors.where(F.col("vec_id") % every == 0))
