"""Positions and batches over inputs that span many ranges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from foldwise.operators import evaluation, ranking
from foldwise.plans import datasets


def test_batches_are_exact_on_large_inputs(spark):
    n = 2_000_000
    key = F.lpad(F.xxhash64("id").bitwiseAND((1 << 40) - 1).cast("string"), 13, "0")
    rows = spark.range(n, numPartitions=16).select(
        (F.col("id") % 3).cast("string").alias("run_id"), F.concat(key, F.lit("/"), F.col("id")).alias("image_path"),
        F.lit(0.5).alias("loss"), (F.col("id") % 2 == 0).alias("correct"))
    for _ in range(2):
        got = {r.run_id: r for r in evaluation.epoch_metrics(rows).collect()}
        for run in ("0", "1", "2"):
            held = n // 3 + (int(run) < n % 3)
            assert (got[run].rows, got[run].batches) == (held, -(-held // 32))
            assert abs(got[run].loss - 0.5) < 1e-12


def test_range_buckets_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("s"))
    got = ranking.range_bucket(rows, ["s", "k"], rows_per_bucket=50).orderBy("k").collect()
    buckets = [r["_bucket"] for r in got]
    assert buckets == sorted(buckets) and len(set(buckets)) > 60


def test_kfold_set_is_stored_as_folders(spark, tmp_out):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = datasets.build_kfold_of_large_classes(spark, sf, out_dir=tmp_out).collect()
    assert rows and {r.split for r in rows} == {"train", "val", "test"}
    found = {os.path.relpath(d, tmp_out).split("/", 2)[2] for d, _, names in os.walk(tmp_out)
             if any(x.endswith(".parquet") for x in names)}
    assert found == {"/".join(["test"] if r.split == "test" else [f"fold{r.fold}", r.split]) + f"/{r.class_name}"
                     for r in rows}
