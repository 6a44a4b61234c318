"""Whether training repeats: runs with equal settings and seed, compared epoch by epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from foldwise.operators import tracking
from foldwise.operators.selection import DATASET_SUFFIX

SETTINGS = ["dataset", "run_name", "random_seed", "epochs"]


def reproducibility_report(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Per data set, run name, seed and epochs: the finished runs and the first epoch at which they differ.

    Runs of several experiments on one data set that share these settings should
    log the same curves. A metric that one run did not log differs from a logged
    one. `repeats` is null for a single run.
    """
    trained = runs.where((F.col("status") == "FINISHED") & ~F.col("run_name").isin(*tracking.SPECIAL_RUN_NAMES))
    ids = trained.select("run_id")
    log = metric_log.join(ids, "run_id", "left_semi")
    settings = trained.join(tracking.experiment_seeds(runs), "experiment_name", "left").select(
        "run_id", F.regexp_replace("experiment_name", DATASET_SUFFIX, "").alias("dataset"), "run_name",
        "random_seed", F.col("params")["epochs"].alias("epochs"))
    # One row per run without an epoch, which counts it, and one per run and epoch.
    counted = settings.join(tracking.last_metric_values(log, ["val_acc"]), "run_id", "left").withColumn(
        "is_run", F.lit(True))
    curves = settings.join(tracking.learning_curves(ids, log), "run_id").withColumn("is_run", F.lit(False))
    metrics = tracking.GRID_METRICS
    steps = counted.unionByName(curves, allowMissingColumns=True).groupBy(*SETTINGS, "is_run", "step").agg(
        F.count("*").alias("rows"), *[f(m).alias(f"{n}_{m}") for m in metrics
                                      for n, f in (("count", F.count), ("min", F.min), ("max", F.max))])
    # The window holds one row per epoch of a setting, however many runs share it.
    together = steps.withColumn("runs", F.max(F.when(F.col("is_run"), F.col("rows"))).over(
        Window.partitionBy(*SETTINGS)))
    differs = F.lit(False)
    for m in metrics:
        count = F.col(f"count_{m}")
        differs |= (count > 0) & ((count < F.col("runs")) | (F.col(f"min_{m}") != F.col(f"max_{m}")))
    of_runs = lambda c: F.max(F.when(F.col("is_run"), F.col(c)))
    report = together.groupBy(*SETTINGS).agg(
        F.max("runs").alias("runs"), of_runs("min_val_acc").alias("min_val_acc"),
        of_runs("max_val_acc").alias("max_val_acc"),
        F.min(F.when(~F.col("is_run") & differs, F.col("step"))).alias("first_difference"))
    return report.withColumn("repeats", F.when(F.col("runs") > 1, F.col("first_difference").isNull()))


# DuckDB statement stating the same result over the raw tables, used by tests.
REPRODUCIBILITY_REPORT_SQL = f"""
WITH seeds AS (
  SELECT * FROM (SELECT experiment_name, tags['random_seed'] AS random_seed, row_number() OVER (
      PARTITION BY experiment_name ORDER BY start_time DESC, run_id) AS turn
    FROM runs WHERE run_name = 'experiment_metadata') WHERE turn = 1),
s AS (
  SELECT run_id, val_acc, dense_rank() OVER (ORDER BY dataset, run_name, random_seed, epochs) AS g,
    dataset, run_name, random_seed, epochs
  FROM (SELECT r.run_id, r.run_name, f.val_acc, random_seed, r.params['epochs'] AS epochs,
          regexp_replace(r.experiment_name, '{DATASET_SUFFIX}', '') AS dataset
        FROM runs r JOIN ({tracking.FINISHED_RUNS_SQL}) f USING (run_id)
        LEFT JOIN seeds ON seeds.experiment_name = r.experiment_name
        WHERE r.run_name NOT IN ('experiment_metadata', 'experiment_roc_analysis'))),
c AS ({tracking.LEARNING_CURVES_SQL}),
e AS (SELECT DISTINCT g, step FROM s JOIN c USING (run_id)),
d AS (
  SELECT g, step FROM (
    SELECT DISTINCT e.g, e.step, train_loss, train_acc, val_loss, val_acc
    FROM e JOIN (SELECT g, run_id FROM s) s ON s.g = e.g LEFT JOIN c ON c.run_id = s.run_id AND c.step = e.step)
  GROUP BY g, step HAVING count(*) > 1)
SELECT dataset, run_name, random_seed, epochs, count(*) AS runs, min(val_acc) AS min_val_acc,
  max(val_acc) AS max_val_acc, (SELECT min(step) FROM d WHERE d.g = s.g) AS first_difference,
  CASE WHEN count(*) > 1 THEN (SELECT min(step) FROM d WHERE d.g = s.g) IS NULL END AS repeats
FROM s GROUP BY g, dataset, run_name, random_seed, epochs
"""
