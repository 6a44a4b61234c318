"""Request intake as a stream: drop retries and redeliveries, validate the
media type, parse top-k and route accepted and rejected requests.

A streaming aggregation keeps per request_id the earliest row, ordered by
(received_at, arrival), and the latest arrival, where arrival is the
micro-batch's timestamp. A micro-batch emits a request only when its earliest
row arrived in that batch: a new request, or an original landing after its
retry. Retries and redeliveries, however late, leave the earliest row as it
was and add nothing. The state lives in the JVM state store; the
earliest-received row per request is the intake result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.text import int_or_default
from foldwise.operators.images import ACCEPTED_MEDIA
from foldwise.streaming import sinks

DEFAULT_TOP_K = 5
INTAKE_SCHEMA = ("request_id string, received_at timestamp, client_id string, accepted boolean, "
                 "status int, k int")


def intake_columns(requests: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Validation and top-k parsing, evaluated on the JVM before any state."""
    ok = F.coalesce(F.col("content_type").isin(*ACCEPTED_MEDIA), F.lit(False))
    return requests.select("request_id", "received_at", "client_id", ok.alias("accepted"),
                           F.when(ok, F.lit(200)).otherwise(F.lit(415)).alias("status"),
                           int_or_default("topk", default_k).alias("k"))


def earliest_rows(intake: DataFrame) -> DataFrame:
    """Per request_id the earliest row so far, flagged `fresh` when it
    arrived in the current micro-batch (streaming update output)."""
    arrived = intake.withColumn("_arrival", F.current_timestamp())
    row = F.struct("received_at", "_arrival", "client_id", "accepted", "status", "k")
    return (arrived.groupBy("request_id")
            .agg(F.min(row).alias("first"), F.max("_arrival").alias("_latest"))
            .select("request_id", "first.received_at", "first.client_id", "first.accepted",
                    "first.status", "first.k", (F.col("first._arrival") == F.col("_latest")).alias("fresh")))


def start_request_intake(stream: DataFrame, accepted_table: str, rejected_table: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the intake stream over a streaming requests DataFrame.

    Each micro-batch appends its accepted and rejected rows to two tables.
    """
    rows = earliest_rows(intake_columns(stream))

    def route(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter("fresh").drop("fresh").persist()
        sinks.write_batch(fresh.filter("accepted"), accepted_table, batch_id)
        sinks.write_batch(fresh.filter("NOT accepted"), rejected_table, batch_id)
        fresh.unpersist()

    writer = (rows.writeStream.outputMode("update").foreachBatch(route)
              .option("checkpointLocation", checkpoint))
    return sinks.start_stateful(stream.sparkSession, writer, available_now)


def intake_result(spark: SparkSession, accepted_table: str, rejected_table: str) -> DataFrame:
    """One row per request_id: its earliest-received emitted row."""
    both = (sinks.read_batches(spark, accepted_table, INTAKE_SCHEMA)
            .unionByName(sinks.read_batches(spark, rejected_table, INTAKE_SCHEMA)).drop("batch"))
    first = both.groupBy("request_id").agg(F.min(F.struct(*[c for c in both.columns if c != "request_id"]))
                                           .alias("r"))
    return first.select("request_id", "r.*")


def request_intake(requests: DataFrame) -> DataFrame:
    """The same result computed over a static requests table."""
    rows = intake_columns(requests)
    first = rows.groupBy("request_id").agg(
        F.min(F.struct("received_at", "client_id", "accepted", "status", "k")).alias("r"))
    return first.select("request_id", "r.*")
