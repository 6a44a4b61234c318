"""Helpers shared by the operators: stored intermediates and bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise import session

# Text bytes handled at once inside a Python task; bounds the numpy buffers.
SLICE_BYTES = 1 << 21


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = session.scratch_path(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session."""
    session.ship_package(spark)


def key_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 missing: str | None = None) -> DataFrame:
    """The id as a long and the text, as doc_id and text; other columns are left out.

    `missing` replaces a null text.
    """
    text = F.col(f"`{text_col}`").cast("string")
    if missing is not None:
        text = F.coalesce(text, F.lit(missing))
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("text"))


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `limit` text bytes, one row at least."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if i > start and size + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)
