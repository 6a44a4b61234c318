"""Cross-validation model selection over the run table.

The chain is: finished runs -> drop over-fitted runs -> average folds per
(architecture, config) -> min-max score within the experiment -> best config
per architecture -> that config's best run. Everything after the first
aggregation works on one row per configuration, so windows partitioned by
experiment hold a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foldwise.operators import tracking

DATASET_SUFFIX = r"_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}$"


def drop_overfit_runs(finished: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Runs whose |train_loss - val_loss| is at most `threshold` (inclusive).

    Runs without either loss are dropped. The test is per run, so a
    configuration may keep only some of its folds.
    """
    diff = F.abs(F.col("train_loss") - F.col("val_loss"))
    return (finished.withColumn("loss_diff", diff)
            .filter(F.col("loss_diff") <= F.lit(threshold))
            .select("experiment_name", "run_id", "architecture", "config", "fold",
                    "train_loss", "val_loss", "val_acc", "loss_diff"))


def average_folds(kept: DataFrame, metric: str = "val_acc",
                  by: tuple[str, ...] = ("experiment_name",)) -> DataFrame:
    """Per (by..., architecture, config): folds, avg_val_loss and avg_<metric>.

    Rows without architecture or config are dropped; means skip NULLs.
    """
    keys = [*by, "architecture", "config"]
    return (kept.filter(F.col("architecture").isNotNull() & F.col("config").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("folds"),
                 F.avg("val_loss").alias("avg_val_loss"),
                 F.avg(metric).alias(f"avg_{metric}")))


def _scaled(x: Column, lo: Column, hi: Column, invert: bool) -> Column:
    """Min-max scaling; a zero range scores 1.0 and NULL stays NULL."""
    share = (x - lo) / (hi - lo)
    scaled = (F.lit(1.0) - share) if invert else share
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(1.0)).otherwise(scaled)


def score_configs(averaged: DataFrame, metric: str = "val_acc",
                  metric_weight: float = 0.7, loss_weight: float = 0.3,
                  by: tuple[str, ...] = ("experiment_name",)) -> DataFrame:
    """metric_score = minmax(avg_<metric>), loss_score = 1 - minmax(avg_val_loss),
    score = their weighted sum; min and max span all architectures of `by`."""
    w = Window.partitionBy(*by)
    avg_metric = F.col(f"avg_{metric}")
    loss = F.col("avg_val_loss")
    scored = averaged.select(
        "*",
        _scaled(loss, F.min(loss).over(w), F.max(loss).over(w), True).alias("loss_score"),
        _scaled(avg_metric, F.min(avg_metric).over(w), F.max(avg_metric).over(w),
                False).alias("metric_score"))
    return scored.withColumn(
        "score", F.lit(metric_weight) * F.col("metric_score") + F.lit(loss_weight) * F.col("loss_score"))


def best_config_per_architecture(scored: DataFrame,
                                 by: tuple[str, ...] = ("experiment_name",)) -> DataFrame:
    """The whole top-scoring row per (by..., architecture); NULL scores rank
    last and ties go to the smallest config."""
    w = Window.partitionBy(*by, "architecture").orderBy(
        F.col("score").desc_nulls_last(), F.col("config").asc())
    return scored.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def parse_config(config: Column) -> tuple[Column, Column]:
    """(hu int, lr double) from a 'hu=<h>,lr=<lr>' config string."""
    hu = F.regexp_extract(config, r"hu=([^,]*)", 1).try_cast("int")
    lr = F.regexp_extract(config, r"lr=([^,]*)", 1).try_cast("double")
    return hu, lr


def best_run_per_config(best: DataFrame, candidates: DataFrame,
                        by: tuple[str, ...] = ("experiment_name",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Per winning config, its run with the highest val_acc.

    Candidates are all runs of the same experiment, any status, whose
    architecture and config tags match; NULL val_acc ranks last and ties go
    to the smallest run_id. A winner without any candidate fails the job.
    Columns named in `keep` are carried over from `best`.
    """
    keys = [*by, "architecture", "config"]
    cand = candidates.select(*keys, "run_id", "val_acc")
    joined = best.select(*keys, *keep).join(cand, keys, "left")
    w = Window.partitionBy(*by, "architecture").orderBy(
        F.col("val_acc").desc_nulls_last(), F.col("run_id").asc_nulls_last())
    chosen = joined.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    hu, lr = parse_config(F.col("config"))
    run_id = F.when(F.col("run_id").isNull(),
                    F.raise_error(F.concat(F.lit("no run found for config "), F.col("config"))
                                  ).cast("string")).otherwise(F.col("run_id"))
    return chosen.select(*keys, *keep, hu.alias("hu"), lr.alias("lr"), run_id.alias("run_id"), "val_acc")


def select_finalists(runs: DataFrame, metric_log: DataFrame, threshold: float = 0.25,
                     metric_weight: float = 0.7, loss_weight: float = 0.3,
                     experiment_name: str | None = None) -> DataFrame:
    """Per experiment and architecture: the best config across folds and that
    config's best run.

    The last-value reduction of the metric log is shared by the finished-run
    chain and the candidate lookup (same plan, one exchange reused).
    """
    if experiment_name is not None:
        runs = tracking.require_experiment(runs, experiment_name)
    all_runs = tracking.run_metrics(runs, metric_log)
    finished = all_runs.filter(F.col("status") == "FINISHED")
    kept = drop_overfit_runs(finished, threshold)
    scored = score_configs(average_folds(kept), "val_acc", metric_weight, loss_weight)
    best = best_config_per_architecture(scored)
    chosen = best_run_per_config(best, all_runs, keep=("folds", "avg_val_loss", "avg_val_acc", "score"))
    return chosen.select("experiment_name", "architecture", "config", "folds", "avg_val_loss",
                         "avg_val_acc", "score", "run_id", "val_acc")


def config_leaderboard(averaged: DataFrame) -> DataFrame:
    """Architecture/config pairs ranked within each data set (the experiment
    name without its timestamp) by mean fold-averaged val_acc."""
    dataset = F.regexp_replace("experiment_name", DATASET_SUFFIX, "")
    agg = (averaged.withColumn("dataset", dataset)
           .groupBy("dataset", "architecture", "config")
           .agg(F.count(F.lit(1)).alias("experiments"), F.sum("folds").alias("folds"),
                F.avg("avg_val_acc").alias("mean_val_acc"),
                F.avg("avg_val_loss").alias("mean_val_loss")))
    w = Window.partitionBy("dataset").orderBy(
        F.col("mean_val_acc").desc_nulls_last(), "architecture", "config")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


# DuckDB statements stating the same results over the raw tables, used by tests.
DROP_OVERFIT_RUNS_SQL = f"""
SELECT experiment_name, run_id, architecture, config, fold, train_loss, val_loss, val_acc,
  abs(train_loss - val_loss) AS loss_diff
FROM ({tracking.FINISHED_RUNS_SQL})
WHERE abs(train_loss - val_loss) <= 0.25
"""

AVERAGE_FOLDS_SQL = f"""
SELECT experiment_name, architecture, config, count(*) AS folds,
  avg(val_loss) AS avg_val_loss, avg(val_acc) AS avg_val_acc
FROM ({DROP_OVERFIT_RUNS_SQL})
WHERE architecture IS NOT NULL AND config IS NOT NULL
GROUP BY experiment_name, architecture, config
"""

SCORE_CONFIGS_SQL = f"""
WITH a AS ({AVERAGE_FOLDS_SQL}),
m AS (
  SELECT *, min(avg_val_loss) OVER e AS lo_l, max(avg_val_loss) OVER e AS hi_l,
    min(avg_val_acc) OVER e AS lo_a, max(avg_val_acc) OVER e AS hi_a
  FROM a WINDOW e AS (PARTITION BY experiment_name)
),
s AS (
  SELECT experiment_name, architecture, config, folds, avg_val_loss, avg_val_acc,
    CASE WHEN avg_val_loss IS NULL THEN NULL WHEN hi_l = lo_l THEN 1.0
      ELSE 1.0 - (avg_val_loss - lo_l) / (hi_l - lo_l) END AS loss_score,
    CASE WHEN avg_val_acc IS NULL THEN NULL WHEN hi_a = lo_a THEN 1.0
      ELSE (avg_val_acc - lo_a) / (hi_a - lo_a) END AS metric_score
  FROM m
)
SELECT *, 0.7 * metric_score + 0.3 * loss_score AS score FROM s
"""

BEST_CONFIG_PER_ARCHITECTURE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name, architecture
    ORDER BY score DESC NULLS LAST, config) AS rn
  FROM ({SCORE_CONFIGS_SQL})
) WHERE rn = 1
"""

BEST_RUN_PER_CONFIG_SQL = f"""
SELECT experiment_name, architecture, config,
  CAST(regexp_extract(config, 'hu=([^,]*)', 1) AS INTEGER) AS hu,
  CAST(regexp_extract(config, 'lr=([^,]*)', 1) AS DOUBLE) AS lr,
  run_id, val_acc
FROM (
  SELECT b.experiment_name, b.architecture, b.config, c.run_id, c.val_acc,
    row_number() OVER (PARTITION BY b.experiment_name, b.architecture
      ORDER BY c.val_acc DESC NULLS LAST, c.run_id) AS rn
  FROM ({BEST_CONFIG_PER_ARCHITECTURE_SQL}) b
  JOIN ({tracking.RUN_METRICS_SQL}) c
    ON b.experiment_name = c.experiment_name AND b.architecture = c.architecture
    AND b.config = c.config
) WHERE rn = 1
"""

SELECT_FINALISTS_SQL = f"""
SELECT b.experiment_name, b.architecture, b.config, b.folds, b.avg_val_loss, b.avg_val_acc,
  b.score, r.run_id, r.val_acc
FROM ({BEST_CONFIG_PER_ARCHITECTURE_SQL}) b
JOIN ({BEST_RUN_PER_CONFIG_SQL}) r USING (experiment_name, architecture, config)
"""

CONFIG_LEADERBOARD_SQL = f"""
WITH a AS (
  SELECT regexp_replace(experiment_name, '{DATASET_SUFFIX}', '') AS dataset, *
  FROM ({AVERAGE_FOLDS_SQL})
), g AS (
  SELECT dataset, architecture, config, count(*) AS experiments, sum(folds) AS folds,
    avg(avg_val_acc) AS mean_val_acc, avg(avg_val_loss) AS mean_val_loss
  FROM a GROUP BY dataset, architecture, config
)
SELECT *, CAST(row_number() OVER (PARTITION BY dataset
  ORDER BY mean_val_acc DESC NULLS LAST, architecture, config) AS INTEGER) AS rank
FROM g
"""
