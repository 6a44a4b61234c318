"""What the vector operators share: which vectors take part, and in what form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector (array of double) of rows whose vector is whole.

    Vectors that are null, empty, or hold null or non-finite components are
    left out. A repeated id keeps its smallest vector. Vectors of different
    lengths all stay; operators compare those of equal length.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
