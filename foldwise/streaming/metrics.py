"""Metric-log streams: a live per-run summary and a compacted metric table.

Each micro-batch is reduced to the rows that count and appended. Which row of a
key is the last one does not depend on arrival, so readers find it by one
aggregation, however late or often rows landed. `store_current` writes that
result as a plain table, for readers who ask more often than rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from foldwise.operators.tracking import null_nan
from foldwise.streaming import sinks

SUMMARY_SCHEMA = "run_id string, key string, last struct<step:bigint,ts:timestamp,value:double>"
METRIC_SCHEMA = "run_id string, key string, step bigint, last struct<ts:timestamp,value:double>"
OUTPUT_COLUMNS = ["experiment_name", "run_id", "key", "step", "value", "ts"]


def _start(df: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append each micro-batch that `df`, an aggregation, updates."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: sinks.write_batch(batch, table, number)))
    return sinks.start_stateful(df.sparkSession, writer, available_now)


def start_live_run_summary(metrics: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the last logged row of each run and metric current while the metric log streams in.

    The last row has the highest step, then the latest ts, then the largest value.
    """
    last = F.max(F.struct("step", "ts", "value")).alias("last")
    return _start(metrics.groupBy("run_id", "key").agg(last), table, checkpoint, available_now)


def live_run_summary(spark: SparkSession, table: str, runs: DataFrame) -> DataFrame:
    """The current summary: one row per metric of each run that `runs` knows by now."""
    rows = sinks.read_batches(spark, table, SUMMARY_SCHEMA)
    return _known(rows.groupBy("run_id", "key").agg(F.max("last").alias("last")), runs,
                  F.col("last.step").alias("step"))


def reduce_metric_batch(batch: DataFrame) -> DataFrame:
    """Of each run, metric and step the row with the latest ts, then the largest value."""
    return batch.groupBy("run_id", "key", "step").agg(F.max(F.struct("ts", "value")).alias("last"))


def start_metric_compaction(metrics: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Merge arriving metric rows into the compacted table; no state is kept between batches."""
    writer = (metrics.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: sinks.write_batch(reduce_metric_batch(batch), table, number)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def compacted_metric_log(spark: SparkSession, table: str, runs: DataFrame) -> DataFrame:
    """One row per run, metric and step. Rows of runs that `runs` lacks wait until it has them."""
    rows = sinks.read_batches(spark, table, METRIC_SCHEMA)
    return _known(rows.groupBy("run_id", "key", "step").agg(F.max("last").alias("last")), runs, F.col("step"))


def _known(rows: DataFrame, runs: DataFrame, step: F.Column) -> DataFrame:
    return rows.join(runs.select("run_id", "experiment_name"), "run_id").select(
        "experiment_name", "run_id", "key", step, null_nan(F.col("last.value")).alias("value"),
        F.col("last.ts").alias("ts"))


def store_current(current: DataFrame, path: str) -> None:
    """Store the state that `live_run_summary` or `compacted_metric_log` gives as a new plain table."""
    current.write.mode("errorifexists").parquet(path)
