"""Operators over the experiment tracker: runs and their metric log.

A metric's "last" value for a run is the row with the highest step, then the
latest ts, then the largest value; NaN is read as NULL only after that choice.
Every operator reduces the metric log by run (partial aggregation before the
shuffle) and joins the small per-run result to the runs table afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from foldwise.session import path_exists
from foldwise.sources.tables import read_table

GRID_METRICS = ("train_loss", "train_acc", "val_loss", "val_acc")
RUN_METRICS = GRID_METRICS + ("train_time_sec",)
# Bookkeeping runs every experiment has beside its grid runs.
SPECIAL_RUN_NAMES = ("experiment_metadata", "experiment_roc_analysis")
STATUSES = ("FINISHED", "FAILED", "KILLED", "RUNNING")


def null_nan(c: Column) -> Column:
    """NaN read as NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def _latest(key: str, *order: str) -> Column:
    """The value of the greatest (order..., value) tuple among rows of `key`."""
    ordered = F.struct(*[F.col(c) for c in order], F.col("value"))
    return F.max(F.when(F.col("key") == key, ordered))["value"]


def run_tags(runs: DataFrame) -> DataFrame:
    """Runs with their grid tags as columns (NULL when a tag is absent)."""
    return runs.select(
        "experiment_name", "run_id", "run_name", "status", "start_time",
        F.col("tags").getItem("architecture").alias("architecture"),
        F.col("tags").getItem("config").alias("config"),
        F.col("tags").getItem("fold").alias("fold"))


def experiment_seeds(runs: DataFrame) -> DataFrame:
    """experiment_name and random_seed, as the experiment's latest metadata run tells it."""
    seed = F.struct(F.col("tags")["random_seed"].alias("random_seed"))
    return (runs.where(F.col("run_name") == "experiment_metadata").groupBy("experiment_name")
            .agg(F.min_by(seed, F.struct(-F.unix_micros("start_time"), "run_id")).alias("about"))
            .select("experiment_name", "about.random_seed"))


def last_metric_values(metric_log: DataFrame, keys=RUN_METRICS) -> DataFrame:
    """One row per run_id with the last logged value of each key."""
    return (metric_log.filter(F.col("key").isin(*keys))
            .groupBy("run_id")
            .agg(*[null_nan(_latest(k, "step", "ts")).alias(k) for k in keys]))


def run_metrics(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Every run, any status, with its tags and last metric values."""
    metrics = last_metric_values(metric_log.join(runs.select("run_id"), "run_id", "left_semi"))
    return run_tags(runs).join(metrics, "run_id", "left")


def require_experiment(runs: DataFrame, experiment_name: str) -> DataFrame:
    """Runs of one experiment; an unknown experiment name raises ValueError."""
    selected = runs.filter(F.col("experiment_name") == experiment_name)
    if selected.select("run_id").isEmpty():
        raise ValueError(f"unknown experiment: {experiment_name!r}")
    return selected


def finished_runs(runs: DataFrame, metric_log: DataFrame,
                  experiment_name: str | None = None) -> DataFrame:
    """One wide row per FINISHED run: tags and the last value of each metric."""
    if experiment_name is not None:
        runs = require_experiment(runs, experiment_name)
    finished = runs.filter(F.col("status") == "FINISHED")
    return run_metrics(finished, metric_log).select(
        "experiment_name", "run_id", "run_name", "architecture", "config", "fold",
        *RUN_METRICS)


def learning_curves(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Per run and epoch the four training curves (NULL where not logged).

    Per (run, step, key) the latest ts wins, then the largest value.
    """
    rows = (metric_log.filter(F.col("key").isin(*GRID_METRICS))
            .join(runs.select("run_id"), "run_id", "left_semi"))
    return (rows.groupBy("run_id", "step")
            .agg(*[null_nan(_latest(k, "ts")).alias(k) for k in GRID_METRICS]))


def compare_curves(runs: DataFrame, metric_log: DataFrame,
                   architecture_a: str = "ConvNetA",
                   architecture_b: str = "ConvNetB") -> DataFrame:
    """Two architectures' curves side by side, per experiment, config, fold and step.

    Runs are paired by equal (experiment, config, fold) tags, any status; one
    equi-join on those keys plus the step aligns the curves.
    """
    curves = learning_curves(runs, metric_log)
    tagged = (run_tags(runs)
              .filter(F.col("config").isNotNull() & F.col("fold").isNotNull())
              .filter(F.col("architecture").isin(architecture_a, architecture_b))
              .select("run_id", "experiment_name", "architecture", "config", "fold")
              .join(curves, "run_id"))
    keys = ["experiment_name", "config", "fold", "step"]

    def side(arch: str, prefix: str) -> DataFrame:
        return tagged.filter(F.col("architecture") == arch).select(
            *keys, F.col("run_id").alias(f"run_{prefix}"),
            *[F.col(m).alias(f"{prefix}_{m}") for m in GRID_METRICS])

    paired = side(architecture_a, "a").join(side(architecture_b, "b"), keys)
    return paired.select(*keys, "run_a", "run_b",
                         *[c for m in GRID_METRICS for c in (f"a_{m}", f"b_{m}")])


def run_status_report(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Per experiment: runs by status, grid runs, untagged and loss-less runs."""
    finished = finished_runs(runs, metric_log).select("run_id", "train_loss", "val_loss")
    is_grid = ~F.col("run_name").isin(*SPECIAL_RUN_NAMES)
    untagged = F.col("architecture").isNull() | F.col("config").isNull()
    no_loss = F.col("train_loss").isNull() | F.col("val_loss").isNull()
    is_finished = F.col("status") == "FINISHED"

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, True))

    return (run_tags(runs).join(finished, "run_id", "left")
            .groupBy("experiment_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 *[count_if(F.col("status") == s).alias(s.lower()) for s in STATUSES],
                 count_if(is_grid).alias("grid_runs"),
                 count_if(is_grid & untagged).alias("untagged"),
                 count_if(is_grid & is_finished & no_loss).alias("missing_loss")))


def training_cost_by_config(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Per experiment, architecture and config: runs, finished runs and their
    training time (count, mean and total of the last logged train_time_sec)."""
    grid = run_tags(runs).filter(F.col("architecture").isNotNull() & F.col("config").isNotNull())
    time = last_metric_values(metric_log.join(grid.select("run_id"), "run_id", "left_semi"),
                              keys=("train_time_sec",))
    finished = F.col("status") == "FINISHED"
    timed = F.when(finished, F.col("train_time_sec"))
    return (grid.join(time, "run_id", "left")
            .groupBy("experiment_name", "architecture", "config")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(finished, True)).alias("finished"),
                 F.count(timed).alias("timed"),
                 F.avg(timed).alias("mean_train_time_sec"),
                 F.sum(timed).alias("total_train_time_sec")))


def approx_metric_quantiles(runs: DataFrame, metric_log: DataFrame,
                            metric: str = "val_acc", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of a final metric per architecture and config.

    percentile_approx is a mergeable sketch: partial sketches are built before
    the shuffle and each returned value is an input value whose rank is within
    n / accuracy of the exact one.
    """
    rows = (finished_runs(runs, metric_log)
            .filter(F.col(metric).isNotNull() & F.col("architecture").isNotNull()
                    & F.col("config").isNotNull()))
    q = F.percentile_approx(metric, [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("architecture", "config")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("architecture", "config", "n",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


RUNS_SCHEMA = ("run_id string, experiment_id long, experiment_name string, run_name string, status string, "
               "start_time timestamp, end_time timestamp, tags map<string,string>, params map<string,string>")
METRIC_LOG_SCHEMA = "run_id string, key string, value double, step long, ts timestamp"


def log_runs(runs: DataFrame, metrics: DataFrame, root: str) -> None:
    """Append runs and their metric rows to the tracker tables under `root`
    (runs partitioned by experiment)."""
    runs.write.mode("append").partitionBy("experiment_name").parquet(f"{root.rstrip('/')}/runs")
    metrics.write.mode("append").parquet(f"{root.rstrip('/')}/metric_log")


def tracker_runs(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The runs table of `data_dir` with what `log_runs` has appended under `root`."""
    runs, added = read_table(spark, data_dir, "runs"), f"{root.rstrip('/')}/runs"
    if not path_exists(spark, added):
        return runs
    return runs.unionByName(spark.read.schema(runs.schema).parquet(added))


def ingest_run_log(runs: DataFrame, metric_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of the metric log.

    clean: one row per known (run_id, key, step) holding the last logged row
    (latest ts, then largest value; NaN read as NULL), with the run's
    experiment_name. quarantine: rows of unknown runs with reason 'unknown_run'.
    """
    last = (metric_log.groupBy("run_id", "key", "step")
            .agg(F.max(F.struct("ts", "value")).alias("last")))
    clean = (last.join(runs.select("run_id", "experiment_name"), "run_id")
             .select("experiment_name", "run_id", "key", "step",
                     null_nan(F.col("last.value")).alias("value"),
                     F.col("last.ts").alias("ts")))
    quarantine = (metric_log.join(runs.select("run_id"), "run_id", "left_anti")
                  .withColumn("reason", F.lit("unknown_run")))
    return clean, quarantine


# DuckDB statements stating the same results over the raw tables, used by tests.
LAST_METRICS_SQL = """
SELECT run_id,
  max(CASE WHEN key = 'train_loss' THEN v END) AS train_loss,
  max(CASE WHEN key = 'train_acc' THEN v END) AS train_acc,
  max(CASE WHEN key = 'val_loss' THEN v END) AS val_loss,
  max(CASE WHEN key = 'val_acc' THEN v END) AS val_acc,
  max(CASE WHEN key = 'train_time_sec' THEN v END) AS train_time_sec
FROM (
  SELECT run_id, key, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
    row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, ts DESC, value DESC) AS rn
  FROM metric_log
  WHERE key IN ('train_loss', 'train_acc', 'val_loss', 'val_acc', 'train_time_sec')
) WHERE rn = 1
GROUP BY run_id
"""

RUN_METRICS_SQL = f"""
SELECT r.experiment_name, r.run_id, r.run_name, r.status, r.start_time,
  r.tags['architecture'] AS architecture, r.tags['config'] AS config, r.tags['fold'] AS fold,
  m.train_loss, m.train_acc, m.val_loss, m.val_acc, m.train_time_sec
FROM runs r LEFT JOIN ({LAST_METRICS_SQL}) m USING (run_id)
"""

FINISHED_RUNS_SQL = f"""
SELECT experiment_name, run_id, run_name, architecture, config, fold,
  train_loss, train_acc, val_loss, val_acc, train_time_sec
FROM ({RUN_METRICS_SQL}) WHERE status = 'FINISHED'
"""

LEARNING_CURVES_SQL = """
SELECT run_id, step,
  max(CASE WHEN key = 'train_loss' THEN v END) AS train_loss,
  max(CASE WHEN key = 'train_acc' THEN v END) AS train_acc,
  max(CASE WHEN key = 'val_loss' THEN v END) AS val_loss,
  max(CASE WHEN key = 'val_acc' THEN v END) AS val_acc
FROM (
  SELECT run_id, step, key, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
    row_number() OVER (PARTITION BY run_id, step, key ORDER BY ts DESC, value DESC) AS rn
  FROM metric_log
  WHERE key IN ('train_loss', 'train_acc', 'val_loss', 'val_acc')
    AND run_id IN (SELECT run_id FROM runs)
) WHERE rn = 1
GROUP BY run_id, step
"""

COMPARE_CURVES_SQL = f"""
WITH c AS ({LEARNING_CURVES_SQL}),
t AS (
  SELECT c.*, r.experiment_name, r.tags['architecture'] AS architecture,
    r.tags['config'] AS config, r.tags['fold'] AS fold
  FROM c JOIN runs r USING (run_id)
  WHERE r.tags['config'] IS NOT NULL AND r.tags['fold'] IS NOT NULL
)
SELECT a.experiment_name, a.config, a.fold, a.step, a.run_id AS run_a, b.run_id AS run_b,
  a.train_loss AS a_train_loss, b.train_loss AS b_train_loss,
  a.train_acc AS a_train_acc, b.train_acc AS b_train_acc,
  a.val_loss AS a_val_loss, b.val_loss AS b_val_loss,
  a.val_acc AS a_val_acc, b.val_acc AS b_val_acc
FROM t a JOIN t b
  ON a.experiment_name = b.experiment_name AND a.config = b.config
  AND a.fold = b.fold AND a.step = b.step
WHERE a.architecture = 'ConvNetA' AND b.architecture = 'ConvNetB'
"""

RUN_STATUS_REPORT_SQL = f"""
SELECT r.experiment_name,
  count(*) AS runs,
  count(*) FILTER (WHERE r.status = 'FINISHED') AS finished,
  count(*) FILTER (WHERE r.status = 'FAILED') AS failed,
  count(*) FILTER (WHERE r.status = 'KILLED') AS killed,
  count(*) FILTER (WHERE r.status = 'RUNNING') AS running,
  count(*) FILTER (WHERE r.run_name NOT IN ('experiment_metadata', 'experiment_roc_analysis')) AS grid_runs,
  count(*) FILTER (WHERE r.run_name NOT IN ('experiment_metadata', 'experiment_roc_analysis')
    AND (r.tags['architecture'] IS NULL OR r.tags['config'] IS NULL)) AS untagged,
  count(*) FILTER (WHERE r.run_name NOT IN ('experiment_metadata', 'experiment_roc_analysis')
    AND r.status = 'FINISHED' AND (f.train_loss IS NULL OR f.val_loss IS NULL)) AS missing_loss
FROM runs r LEFT JOIN ({FINISHED_RUNS_SQL}) f USING (run_id)
GROUP BY r.experiment_name
"""

TRAINING_COST_BY_CONFIG_SQL = f"""
SELECT experiment_name, architecture, config,
  count(*) AS runs,
  count(*) FILTER (WHERE status = 'FINISHED') AS finished,
  count(train_time_sec) FILTER (WHERE status = 'FINISHED') AS timed,
  avg(train_time_sec) FILTER (WHERE status = 'FINISHED') AS mean_train_time_sec,
  sum(train_time_sec) FILTER (WHERE status = 'FINISHED') AS total_train_time_sec
FROM ({RUN_METRICS_SQL})
WHERE architecture IS NOT NULL AND config IS NOT NULL
GROUP BY experiment_name, architecture, config
"""

INGEST_RUN_LOG_SQL = """
SELECT r.experiment_name, m.run_id, m.key, m.step,
  CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value, m.ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key, step ORDER BY ts DESC, value DESC) AS rn
  FROM metric_log
) m JOIN runs r USING (run_id)
WHERE m.rn = 1
"""
