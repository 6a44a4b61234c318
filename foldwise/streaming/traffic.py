"""Hourly traffic of serving uploads, kept current while they arrive, some of them days late.

An upload counts once, in the hour of its earliest row. State per request_id
holds that row. When an older one lands, the stream takes the earlier count back
and counts the older row: both go out as changes. Changes are appended by day,
and each micro-batch works out anew only the hours it has touched, so the cost of
a batch follows its rows and not the length of the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foldwise.operators.images import ACCEPTED_MEDIA
from foldwise.session import ship_package
from foldwise.streaming import sinks

# An upload: when it was received (microseconds), by whom, and how long it took to land.
UPLOAD = ["received", "client_id", "accepted", "delay"]
UPLOAD_TYPES = "received long, client_id string, accepted boolean, delay double"
CHANGES = f"request_id string, {UPLOAD_TYPES}, change int"
STORED_CHANGES = f"{CHANGES}, hour timestamp, day date"
HOURS = "hour timestamp, uploads long, accepted long, rejected long, clients long, max_delay_sec double"


def upload_rows(requests: DataFrame) -> DataFrame:
    """What is counted of each request row."""
    ok = F.coalesce(F.col("content_type").isin(*ACCEPTED_MEDIA), F.lit(False))
    received = F.unix_micros("received_at")
    return requests.select("request_id", received.alias("received"), "client_id", ok.alias("accepted"),
                           ((F.unix_micros("ingested_at") - received) / 1e6).alias("delay"))


def _hour() -> F.Column:
    return F.date_trunc("hour", F.timestamp_micros("received"))


def hourly_counts(uploads: DataFrame) -> DataFrame:
    """Uploads by hour, from one row (with `hour`) per upload."""
    return uploads.groupBy("hour").agg(
        F.count("*").alias("uploads"), F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count_distinct("client_id").alias("clients"), F.max("delay").alias("max_delay_sec"))


def upload_traffic(requests: DataFrame) -> DataFrame:
    """The same table over requests that have all arrived."""
    first = upload_rows(requests).groupBy("request_id").agg(F.min(F.struct(*UPLOAD)).alias("first"))
    return hourly_counts(first.select("first.*").withColumn("hour", _hour()))


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count an upload, or move it to an older row; later rows change nothing."""
    held = state.get if state.exists else None
    first = held
    for rows in batches:
        row = rows.iloc[rows["received"].to_numpy().argmin()]
        if first is None or row["received"] < first[0]:
            first = (int(row["received"]), row["client_id"], bool(row["accepted"]), float(row["delay"]))
    if first is not held:
        state.update(first)
        moves = [(*key, *first, 1)] + ([(*key, *held, -1)] if held else [])
        yield pd.DataFrame(moves, columns=["request_id", *UPLOAD, "change"])


def update_hours(batch: DataFrame, number: int, changes: str, hours: str) -> None:
    """Append a micro-batch's changes, and the new state of the hours they touch.

    A batch that runs again reads the same earlier changes and rewrites its own.
    """
    spark = batch.sparkSession
    moved = batch.withColumn("hour", _hour()).withColumn("day", F.to_date("hour")).persist()
    # In order of time, so that a task writes a few days and not a small file for every day.
    sinks.write_batch(moved.repartitionByRange("hour", "request_id"), changes, number, "day")
    moved.unpersist()
    log = sinks.read_batches(spark, changes, STORED_CHANGES, upto=number)
    touched = log.where(F.col("batch") == number).select("day", "hour").distinct()
    days = [r["day"] for r in touched.select("day").distinct().collect()]  # so that only their folders are read
    uploads = (log.where(F.col("day").isin(days)).join(touched.select("hour"), "hour", "left_semi")
               .groupBy("hour", "request_id", *UPLOAD).agg(F.sum("change").alias("counts")).where("counts > 0"))
    now = touched.select("hour").join(hourly_counts(uploads), "hour", "left").fillna(0, ["uploads"])
    sinks.write_batch(now, hours, number)


def start_upload_traffic(stream: DataFrame, changes: str, hours: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the hourly table at `hours` current while requests stream in.

    The state holds one small row per request_id without expiry, so that an
    older row is recognised however late it lands; long streams should keep it
    in the RocksDB state store.
    """
    ship_package(stream.sparkSession)
    moves = upload_rows(stream).groupBy("request_id").applyInPandasWithState(
        _changes, CHANGES, UPLOAD_TYPES, "update", GroupStateTimeout.NoTimeout)
    writer = (moves.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: update_hours(batch, number, changes, hours)))
    return sinks.start_stateful(stream.sparkSession, writer, available_now)


def current_traffic(spark: SparkSession, hours: str) -> DataFrame:
    """The hourly table as it stands: the newest row of each hour, if uploads are left in it."""
    rows = sinks.read_batches(spark, hours, HOURS)
    newest = rows.groupBy("hour").agg(F.max_by(F.struct(*rows.columns[1:-1]), "batch").alias("now"))
    return newest.select("hour", "now.*").where("uploads > 0")


UPLOAD_TRAFFIC_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS turn FROM requests)
  WHERE turn = 1)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS uploads,
  count(*) FILTER (content_type IN ('image/jpeg', 'image/png')) AS accepted,
  count(*) - count(*) FILTER (content_type IN ('image/jpeg', 'image/png')) AS rejected,
  count(DISTINCT client_id) AS clients,
  max((epoch_us(ingested_at) - epoch_us(received_at)) / 1e6) AS max_delay_sec
FROM first GROUP BY hour
"""
