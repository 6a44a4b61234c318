"""Uniform shuffle of rows into shards of exact sizes.

Every row first lies in a source cell, fixed by a hash of its key. Every shard
is cut into blocks, and one draw from a multivariate hypergeometric law per
cell says how many of its rows go to each block, so that all blocks come out
exactly full. Cells permute their rows and deal them out by these counts,
blocks permute what they receive: together a uniform random permutation, in
which no task holds more than a cell or a block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise.llm.support import stored
from foldwise.sources.tables import read_table

# Rows that a source cell or a block of a shard holds at about; at most so many cells and blocks.
CELL_ROWS = 200_000
MAX_CELLS = 2_048


def communication_matrix(have: np.ndarray, want: np.ndarray, seed: int) -> np.ndarray:
    """Rows that go from each cell to each block when all rows are permuted uniformly.

    Row sums equal `have`, column sums equal `want`.
    """
    rng = np.random.default_rng(seed)
    left, out = want.astype(np.int64).copy(), np.zeros((len(have), len(want)), np.int64)
    for i, n in enumerate(have):
        out[i] = rng.multivariate_hypergeometric(left, int(n), method="marginals")
        left -= out[i]
    return out


def shard_rows(rows: DataFrame, key_col: str, shards: int, seed: int = 17,
               cell_rows: int = CELL_ROWS) -> DataFrame:
    """`rows` with shard (0 to shards - 1) and slot, the row's place in its shard from 0.

    Shard sizes differ by one row at most. Rows with equal or null keys are
    told apart by their order in the stored copy and may go to any shard. An
    empty table gives no rows. The columns _cell, _block, _turn are used inside.
    """
    spark = rows.sparkSession
    total = rows.count()
    cells = min(MAX_CELLS, max(1, math.ceil(total / cell_rows)) * 8)
    placed = stored(rows.withColumn("_cell", F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)),
                                                    F.lit(cells)).cast("int")), "shard-cells")
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    have = np.array([counts.get(i, 0) for i in range(cells)], np.int64)
    # Shard sizes, and each shard's cut into blocks of nearly equal size.
    cuts = max(1, min(MAX_CELLS // shards, math.ceil(total / shards / cell_rows)))
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    want = np.array([n // cuts + (b < n % cuts) for n in sizes for b in range(cuts)], np.int64)
    matrix = communication_matrix(have, want, seed)
    # Ranges of local places: cell i sends its places [from, to) to a block.
    cell, block = np.nonzero(matrix)
    n = matrix[cell, block]
    upto = np.cumsum(matrix, axis=1)[cell, block]
    base = np.concatenate([np.concatenate([[0], np.cumsum(want[s * cuts:(s + 1) * cuts])[:-1]])
                           for s in range(shards)])
    deal = spark.createDataFrame(pd.DataFrame({
        "_cell": cell.astype(np.int32), "_from": upto - n, "_to": upto,
        "_block": block.astype(np.int32), "_base": base[block]}),
        "_cell int, _from long, _to long, _block int, _base long")
    deal = deal.groupBy("_cell").agg(F.array_sort(F.collect_list(
        F.struct("_to", "_from", "_block", "_base"))).alias("_deal"))
    order = F.xxhash64(F.lit(seed + 1), F.col(key_col))
    local = placed.withColumn("_turn", F.row_number().over(
        W.partitionBy("_cell").orderBy(order, key_col)) - 1)
    sent = (local.join(deal, "_cell")
            .withColumn("_hit", F.filter("_deal", lambda d: (d["_from"] <= F.col("_turn"))
                                         & (F.col("_turn") < d["_to"]))[0])
            .withColumn("_block", F.col("_hit._block")).withColumn("_base", F.col("_hit._base")))
    again = F.xxhash64(F.lit(seed + 2), F.col(key_col))
    place = F.row_number().over(W.partitionBy("_block").orderBy(again, key_col, "_cell", "_turn")) - 1
    return sent.select(*rows.columns, F.floor(F.col("_block") / cuts).cast("int").alias("shard"),
                       (F.col("_base") + place).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents dealt into equal shards by row count, with each text's size and checksum."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
