"""Streams over late, repeated and waiting rows, restarted on the way."""

from __future__ import annotations

import datetime as dt

from foldwise.streaming import metrics, sinks, traffic
from tests.conftest import state_partitions


def test_late_repeated_and_waiting_metric_rows(spark, tmp_out):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    table = f"{tmp_out}/table"
    names = "run_id string, experiment_name string"
    runs = spark.createDataFrame([("r1", "e")], names)
    batches = [[("r1", "loss", 0.5, 0, t1), ("r1", "acc", 0.1, 0, t0), ("r2", "loss", 0.9, 0, t0)],
               [("r1", "loss", 0.4, 0, t0),              # older ts: ignored
                ("r1", "acc", 0.3, 0, t0),               # same ts, larger: wins
                ("r1", "acc", float("nan"), 1, t0)]]
    assert metrics.compacted_metric_log(spark, table, runs).count() == 0
    for number, rows in enumerate(batches):
        for _ in range(2):  # stopped after writing, and run again
            batch = spark.createDataFrame(rows, "run_id string, key string, value double, step long, ts timestamp")
            sinks.write_batch(metrics.reduce_metric_batch(batch), table, number)
    known = {("r1", "loss", 0): 0.5, ("r1", "acc", 0): 0.3, ("r1", "acc", 1): None}
    read = lambda runs: {(r.run_id, r.key, r.step): r.value
                         for r in metrics.compacted_metric_log(spark, table, runs).collect()}
    assert read(runs) == known
    later = runs.union(spark.createDataFrame([("r2", "e")], names))
    assert read(later) == known | {("r2", "loss", 0): 0.9}


def test_traffic_moves_uploads_to_their_earliest_row(spark, tmp_out):
    # Requests made up for the test; the stream is restarted for each arrival.
    hour = lambda h, m=0: dt.datetime(2025, 1, 1, h, m)
    cols = ("request_id string, received_at timestamp, ingested_at timestamp, client_id string, "
            "content_type string")
    arrivals = [
        [("a", hour(5), hour(5, 1), "x", "image/png"), ("b", hour(5, 30), hour(6), "x", "image/gif")],
        [("a", hour(5), hour(5, 1), "x", "image/png"),       # delivered again
         ("b", hour(6), hour(7), "x", "image/gif"),          # retry
         ("a", hour(3), hour(8), "x", "image/png")],         # an older row, late: moves to another hour
        [("b", hour(5, 10), hour(9), "y", None), ("b", hour(2), hour(9), "y", "image/jpeg"),
         ("c", hour(3, 59), hour(23), "z", "IMAGE/PNG")],    # hour 5 is left empty
    ]
    src, changes, hours = f"{tmp_out}/src", f"{tmp_out}/changes", f"{tmp_out}/hours"
    seen, schema = [], spark.createDataFrame([], cols).schema
    for i, rows in enumerate(arrivals):
        seen += rows
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{src}/part-{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        traffic.start_upload_traffic(stream, changes, hours, f"{tmp_out}/ckpt").awaitTermination()
        want = traffic.upload_traffic(spark.createDataFrame(seen, cols)).collect()
        got = traffic.current_traffic(spark, hours)
        assert sorted(got.select("hour", "uploads", "accepted", "rejected", "clients", "max_delay_sec").collect()
                      ) == sorted(want)
    assert {r.hour.hour: r.uploads for r in want} == {2: 1, 3: 2}


def test_intake_stream_handles_late_originals(spark, tmp_out):
    # Requests made up for the test, landing in three arrival files.
    from foldwise.streaming import intake
    t = dt.datetime(2025, 1, 1)
    cols = ("request_id string, received_at timestamp, ingested_at timestamp, client_id string, "
            "content_type string, filename string, topk string, content binary")
    arrivals = [
        [("a", t + dt.timedelta(minutes=5), t, "c", "image/png", None, " 3 ", None),       # retry lands first
         ("b", t, t, "c", "image/gif", None, None, None)],
        [("a", t, t, "c", "image/png", None, "abc", None),                                   # original, late
         ("b", t, t, "c", "image/gif", None, None, None)],                                   # redelivery
        [("b", t + dt.timedelta(hours=1), t, "c", "image/jpeg", None, "7", None),            # retry, late
         ("c", t, t, "c", "image/jpeg", None, "-2", None)],
    ]
    src = f"{tmp_out}/src"
    accepted, rejected, ckpt = f"{tmp_out}/acc", f"{tmp_out}/rej", f"{tmp_out}/ckpt"
    schema = spark.createDataFrame([], cols).schema
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, cols).write.parquet(f"{src}/part-{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        intake.start_request_intake(stream, accepted, rejected, ckpt).awaitTermination()
    emitted = sinks.read_batches(spark, accepted, intake.INTAKE_SCHEMA).unionByName(
        sinks.read_batches(spark, rejected, intake.INTAKE_SCHEMA)).collect()
    per_id = {}
    for r in emitted:
        per_id.setdefault(r.request_id, []).append(r)
    assert len(per_id["b"]) == 1 and len(per_id["c"]) == 1     # redelivery and late retry add nothing
    assert len(per_id["a"]) == 2                                 # the late original corrects the retry
    final = {r.request_id: r for r in intake.intake_result(spark, accepted, rejected).collect()}
    assert final["a"].received_at == t and final["a"].k == 5
    assert final["b"].status == 415 and final["c"].k == -2 and final["c"].accepted


def test_intake_state_has_one_partition_per_core(spark, sf0001, tmp_out, spare_partitions):
    from foldwise.streaming import intake
    requests = spark.read.parquet(f"{sf0001}/requests.parquet")
    requests.write.parquet(f"{tmp_out}/src")
    stream = spark.readStream.schema(requests.schema).parquet(f"{tmp_out}/src")
    accepted, rejected, ckpt = f"{tmp_out}/acc", f"{tmp_out}/rej", f"{tmp_out}/ckpt"
    intake.start_request_intake(stream, accepted, rejected, ckpt).awaitTermination()
    assert state_partitions(ckpt) == spark.sparkContext.defaultParallelism < spare_partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(spare_partitions)
    assert sorted(intake.intake_result(spark, accepted, rejected).collect()) == sorted(
        intake.request_intake(requests).collect())


def test_summary_state_has_one_partition_per_core(spark, sf0001, tmp_out, spare_partitions):
    log = spark.read.parquet(f"{sf0001}/metric_log.parquet")
    log.write.parquet(f"{tmp_out}/src")
    stream = spark.readStream.schema(log.schema).parquet(f"{tmp_out}/src")
    metrics.start_live_run_summary(stream, f"{tmp_out}/summary", f"{tmp_out}/ckpt").awaitTermination()
    assert state_partitions(f"{tmp_out}/ckpt") == spark.sparkContext.defaultParallelism < spare_partitions
    runs = log.select("run_id", "run_id").distinct().toDF("run_id", "experiment_name")
    assert metrics.live_run_summary(spark, f"{tmp_out}/summary", runs).count() == log.select("run_id", "key").distinct().count()


def test_traffic_writes_few_files_for_many_days(spark, tmp_out, spare_partitions):
    # Requests made up for the test: eight on each of thirty days.
    import glob
    at = lambda i: dt.datetime(2025, 1, 1 + i % 30, i % 24)
    rows = [(f"r{i}", at(i), at(i), "x", "image/png") for i in range(240)]
    requests = spark.createDataFrame(rows, "request_id string, received_at timestamp, ingested_at timestamp, "
                                           "client_id string, content_type string")
    requests.write.parquet(f"{tmp_out}/src")
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 100).parquet(f"{tmp_out}/src")
    changes, hours, ckpt = f"{tmp_out}/changes", f"{tmp_out}/hours", f"{tmp_out}/ckpt"
    traffic.start_upload_traffic(stream, changes, hours, ckpt).awaitTermination()
    cores = spark.sparkContext.defaultParallelism
    assert state_partitions(ckpt) == cores < spare_partitions
    assert len(glob.glob(f"{changes}/batch=*/day=*/*.parquet")) <= 30 + cores
    assert sum(r.uploads for r in traffic.current_traffic(spark, hours).collect()) == 240
