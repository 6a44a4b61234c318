"""Tables that grow by one folder per micro-batch.

A batch that runs again after a stop overwrites its own folder, so nothing is
lost or doubled. Rows are never changed in place: readers take the newest row
of each key, and a batch job may store that result from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwise.session import path_exists


PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def start_stateful(spark: SparkSession, writer: DataStreamWriter, available_now: bool = True,
                   partitions: int | None = None) -> StreamingQuery:
    """Start a stream that keeps state, dealt over `partitions` tasks: by default one per core.

    Each micro-batch loads and stores the state of every partition, however few
    rows arrive, so spare partitions cost time in each batch. The number is kept
    in the checkpoint: a restarted stream goes on with the one it began with.
    """
    usual = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, partitions or min(int(usual), spark.sparkContext.defaultParallelism))
    try:  # the stream takes a copy of these settings when it starts
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(PARTITIONS_CONF, usual)


def write_batch(df: DataFrame, table: str, batch_id: int, *partition_by: str) -> None:
    """Write (or rewrite, on replay) one micro-batch's rows."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str, upto: int | None = None) -> DataFrame:
    """The rows of all micro-batches (up to number `upto`), with the column batch; none if none ran."""
    fields = f"{schema}, batch long"
    if not path_exists(spark, table):
        return spark.createDataFrame([], fields)
    rows = spark.read.schema(fields).parquet(table)
    return rows if upto is None else rows.where(F.col("batch") <= upto)
