"""Jobs over the model registry: aliases, serving resolution and registration.

Jobs that register versions or change aliases compute the new rows from the
current tables and, given `out_dir`, append them there as the registry's
tables (model_versions, alias_events and class_lists for labels.json files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foldwise.operators import evaluation, lifecycle, selection, tracking
from foldwise.plans.evaluation import DEFAULT_SET_ROOT
from foldwise.session import scratch_path
from foldwise.sources.class_lists import text_class_list, text_class_rows
from foldwise.sources.tables import continued_table, read_table

DEFAULT_MODEL_NAME = "best_model"


def append_registry(out_dir: str, versions: DataFrame | None = None,
                    events: DataFrame | None = None, labels: DataFrame | None = None) -> None:
    """Append new registry rows under `out_dir` (one Parquet table each)."""
    out = out_dir.rstrip("/")
    for name, df in (("model_versions", versions), ("alias_events", events), ("class_lists", labels)):
        if df is not None:
            df.write.mode("append").parquet(f"{out}/{name}")


def current_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live version of every alias of every registered model."""
    return lifecycle.current_aliases(read_table(spark, data_dir, "alias_events"))


def assign_aliases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aliases for versions newer than any aliased one (bootstrap, then challenger)."""
    events = continued_table(spark, data_dir, "alias_events", out_dir)
    result, new_events = lifecycle.assign_aliases(
        continued_table(spark, data_dir, "model_versions", out_dir), events)
    if out_dir is not None:
        append_registry(out_dir, events=new_events)
    return result


def promote_challengers(spark: SparkSession, data_dir: str, keep_prev: bool = True,
                        clear_challenger: bool = True, out_dir: str | None = None) -> DataFrame:
    """Promote every live challenger to champion."""
    promoted, new_events = lifecycle.promote_challengers(
        continued_table(spark, data_dir, "alias_events", out_dir), keep_prev, clear_challenger)
    if out_dir is not None:
        append_registry(out_dir, events=new_events)
    return promoted


def resolve_serving_version(spark: SparkSession, data_dir: str, preferred: str = "champion",
                            fallback: str = "challenger", out_dir: str | None = None) -> DataFrame:
    """The version serving loads for each registered model, including what
    earlier jobs appended under `out_dir`."""
    return lifecycle.resolve_serving_version(continued_table(spark, data_dir, "model_versions", out_dir),
                                             continued_table(spark, data_dir, "alias_events", out_dir),
                                             preferred, fallback)


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion tenures replayed from the alias log."""
    return lifecycle.champion_history(read_table(spark, data_dir, "alias_events"))


def registry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per registered model."""
    return lifecycle.registry_snapshot(read_table(spark, data_dir, "model_versions"),
                                       read_table(spark, data_dir, "alias_events"))


def _set_classes(spark: SparkSession, data_dir: str, set_root: str) -> DataFrame:
    return text_class_list(read_table(spark, data_dir, "class_lists"), f"{set_root}/classes.txt")


def register_versions(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL_NAME,
                      set_root: str = DEFAULT_SET_ROOT, out_dir: str | None = None) -> DataFrame:
    """Each experiment's AUC winner as the next version of `model_name`."""
    runs = read_table(spark, data_dir, "runs")
    macro = evaluation.macro_auc(evaluation.class_auc(read_table(spark, data_dir, "test_logits")))
    winners = evaluation.best_model_by_auc(macro, runs).select("experiment_name", "run_id")
    planned = lifecycle.plan_registrations(
        winners, runs, continued_table(spark, data_dir, "model_versions", out_dir), model_name)
    rows = lifecycle.version_rows(planned, _set_classes(spark, data_dir, set_root))
    if out_dir is not None:
        append_registry(out_dir, versions=rows, labels=lifecycle.labels_files(rows))
    return rows.select("model_name", "version", "run_id", "source", "classes")


def register_best_model(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL_NAME,
                        set_root: str = DEFAULT_SET_ROOT, out_dir: str | None = None) -> DataFrame:
    """Register each experiment's evaluated winner and set its alias
    (champion when the model has none, else challenger)."""
    runs = read_table(spark, data_dir, "runs")
    events = continued_table(spark, data_dir, "alias_events", out_dir)
    names = text_class_rows(read_table(spark, data_dir, "class_lists"), f"{set_root}/classes.txt")
    winners, _ = evaluation.evaluate_finalists(read_table(spark, data_dir, "test_logits"), runs, names)
    planned = lifecycle.plan_registrations(winners.select("experiment_name", "run_id"), runs,
                                           continued_table(spark, data_dir, "model_versions", out_dir),
                                           model_name)
    assigned, new_events = lifecycle.register_with_aliases(planned, events, model_name)
    if out_dir is not None:
        rows = lifecycle.version_rows(planned, _set_classes(spark, data_dir, set_root))
        append_registry(out_dir, versions=rows, events=new_events, labels=lifecycle.labels_files(rows))
    return assigned.select("model_name", "version", "run_id", "alias")


def latest_experiment(runs: DataFrame) -> str | None:
    """Name of the experiment with the latest run start (ties: greatest name)."""
    row = (runs.groupBy("experiment_name").agg(F.max("start_time").alias("t"))
           .orderBy(F.col("t").desc(), F.col("experiment_name").desc()).select("experiment_name").first())
    return None if row is None else row[0]


def pick_best_manual(spark: SparkSession, data_dir: str, experiment_name: str | None = None,
                     model_name: str = DEFAULT_MODEL_NAME, set_root: str = DEFAULT_SET_ROOT,
                     out_dir: str | None = None) -> DataFrame:
    """Re-run selection and test-set comparison for one past experiment (by
    default the most recent) and register its winner as challenger."""
    runs = read_table(spark, data_dir, "runs")
    if experiment_name is None:
        experiment_name = latest_experiment(runs)
    exp_runs = tracking.require_experiment(runs, experiment_name)
    finalists = selection.select_finalists(exp_runs, read_table(spark, data_dir, "metric_log"))
    names = text_class_rows(read_table(spark, data_dir, "class_lists"), f"{set_root}/classes.txt")
    logits = read_table(spark, data_dir, "test_logits").join(exp_runs.select("run_id"), "run_id", "left_semi")
    winners, _ = evaluation.evaluate_finalists(logits, exp_runs, names)
    versions = continued_table(spark, data_dir, "model_versions", out_dir)
    base = versions.filter(F.col("model_name") == model_name).select(
        F.coalesce(F.max("version"), F.lit(0))).scalar()
    planned = winners.select("experiment_name", "run_id", "macro_auc",
                             (base + F.lit(1)).cast("int").alias("version"),
                             F.lit(model_name).alias("model_name"))
    events = continued_table(spark, data_dir, "alias_events", out_dir)
    assigned, new_events = lifecycle.register_with_aliases(planned, events, model_name,
                                                           force_alias="challenger")
    if out_dir is not None:
        finalists.write.mode("append").parquet(f"{out_dir.rstrip('/')}/finalists")
        rows = lifecycle.version_rows(planned, _set_classes(spark, data_dir, set_root))
        append_registry(out_dir, versions=rows, events=new_events, labels=lifecycle.labels_files(rows))
    return assigned.select("experiment_name", "model_name", "version", "run_id", "alias", "macro_auc")


def replay_releases(spark: SparkSession, data_dir: str, model_name: str = "replayed_model",
                    experiments: list[str] | None = None, set_root: str = DEFAULT_SET_ROOT,
                    out_dir: str | None = None) -> DataFrame:
    """Release every experiment's winner in time order under a new model name, promoting the better ones.

    One row per version with the aliases after its release. Versions and alias
    events are appended under `out_dir` (by default a fresh folder under the
    checkpoint root); a later job goes on from them and adds only what is new.
    `experiments` limits what is released now, as a job after each experiment would.
    """
    out = out_dir or scratch_path(spark, "replayed-releases")
    runs = read_table(spark, data_dir, "runs")
    versions = continued_table(spark, data_dir, "model_versions", out)
    events = continued_table(spark, data_dir, "alias_events", out)
    macro = evaluation.macro_auc(evaluation.class_auc(read_table(spark, data_dir, "test_logits")))
    winners = evaluation.best_model_by_auc(macro, runs)
    if experiments is not None:
        winners = winners.where(F.col("experiment_name").isin(experiments))
    stored = versions.where(F.col("model_name") == model_name).select("version", "run_id").join(
        runs.select("run_id", "experiment_name"), "run_id")
    fresh = winners.join(stored.select("experiment_name"), "experiment_name", "left_anti")
    planned = lifecycle.plan_registrations(fresh.select("experiment_name", "run_id"), runs, versions, model_name)
    every = stored.withColumn("fresh", F.lit(False)).unionByName(
        planned.select("version", "run_id", "experiment_name", F.lit(True).alias("fresh")))
    releases = lifecycle.replay_releases(every.join(macro.select("run_id", "macro_auc"), "run_id", "left"))
    # One small row per experiment; kept, since what is appended below would change the plan's input.
    rows = spark.createDataFrame(releases.collect(), releases.schema)
    added = rows.where("fresh")
    if not added.isEmpty():
        new = lifecycle.version_rows(added.withColumn("model_name", F.lit(model_name)),
                                     _set_classes(spark, data_dir, set_root))
        append_registry(out, events=lifecycle.release_events(added, events, model_name))
        append_registry(out, versions=new, labels=lifecycle.labels_files(new))
    return rows.select("experiment_name", "version", "run_id", "macro_auc", "promoted", "champion",
                       "challenger", "prev_champion")


def roll_back_champions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make previous champions champion again where they beat the current ones on the test images.

    One row per model with a champion. The alias events are appended under
    `out_dir` (by default a fresh folder under the checkpoint root), and a later
    job goes on from them.
    """
    out = out_dir or scratch_path(spark, "roll-backs")
    versions = continued_table(spark, data_dir, "model_versions", out)
    events = continued_table(spark, data_dir, "alias_events", out)
    known = versions.select("run_id").distinct()
    macro = evaluation.macro_auc(evaluation.class_auc(
        read_table(spark, data_dir, "test_logits").join(known, "run_id", "left_semi")))
    result, new_events = lifecycle.roll_back_champions(versions, events, macro)
    append_registry(out, events=new_events)
    return result


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version traced to its experiment, settings, seed, results and aliases."""
    versions = read_table(spark, data_dir, "model_versions")
    registered = versions.select("run_id").distinct()
    of_versions = lambda table: read_table(spark, data_dir, table).join(registered, "run_id", "left_semi")
    macro = evaluation.macro_auc(evaluation.class_auc(of_versions("test_logits")))
    return lifecycle.model_lineage(versions, read_table(spark, data_dir, "runs"),
                                   tracking.last_metric_values(of_versions("metric_log"), ["val_acc"]),
                                   macro.groupBy("run_id").agg(F.max("macro_auc").alias("macro_auc")),
                                   read_table(spark, data_dir, "alias_events"))


def shadow_test_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version against its model's serving version on the held-out test images."""
    versions = read_table(spark, data_dir, "model_versions")
    serving = lifecycle.resolve_serving_version(versions, read_table(spark, data_dir, "alias_events"))
    return evaluation.shadow_test_versions(versions, serving, read_table(spark, data_dir, "test_logits"))


# DuckDB statements stating the same results over the raw tables, used by tests.
_SET_CLASSES_SQL = rf"""
SELECT list_filter(list_transform(string_split(content, chr(10)),
    lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') AS classes
FROM class_lists WHERE path = '{DEFAULT_SET_ROOT}/classes.txt'
"""


def _planned_sql(winners_sql: str, model_name: str) -> str:
    return f"""
WITH w AS ({winners_sql}),
ex AS (SELECT * FROM model_versions WHERE model_name = '{model_name}'),
s AS (SELECT experiment_name, min(start_time) AS st FROM runs GROUP BY experiment_name),
t AS (SELECT w.*, s.st FROM w LEFT JOIN s USING (experiment_name)
      WHERE w.run_id NOT IN (SELECT run_id FROM ex WHERE run_id IS NOT NULL))
SELECT '{model_name}' AS model_name, t.*,
  CAST((SELECT coalesce(max(version), 0) FROM ex)
       + row_number() OVER (ORDER BY st NULLS LAST, experiment_name, run_id) AS INTEGER) AS version
FROM t
"""


REGISTER_VERSIONS_SQL = f"""
SELECT model_name, version, run_id, 'runs:/' || run_id || '/onnx_model' AS source,
  (SELECT classes FROM ({_SET_CLASSES_SQL})) AS classes
FROM ({_planned_sql(evaluation.BEST_MODEL_BY_AUC_SQL, DEFAULT_MODEL_NAME)})
"""

_LIVE_CHAMPION_SQL = f"""
SELECT max(version) FROM ({lifecycle.CURRENT_ALIASES_SQL})
WHERE model_name = '{DEFAULT_MODEL_NAME}' AND alias = 'champion'
"""

REGISTER_BEST_MODEL_SQL = f"""
SELECT model_name, version, run_id,
  CASE WHEN ({_LIVE_CHAMPION_SQL}) IS NULL AND row_number() OVER (ORDER BY version) = 1
    THEN 'champion' ELSE 'challenger' END AS alias
FROM ({_planned_sql(evaluation.EVALUATE_FINALISTS_SQL, DEFAULT_MODEL_NAME)})
"""

PICK_BEST_MANUAL_SQL = f"""
WITH e AS (SELECT experiment_name FROM runs GROUP BY experiment_name
           ORDER BY max(start_time) DESC, experiment_name DESC LIMIT 1),
w AS (SELECT * FROM ({evaluation.EVALUATE_FINALISTS_SQL}) WHERE experiment_name IN (SELECT * FROM e))
SELECT experiment_name, '{DEFAULT_MODEL_NAME}' AS model_name,
  CAST((SELECT coalesce(max(version), 0) FROM model_versions
        WHERE model_name = '{DEFAULT_MODEL_NAME}') + 1 AS INTEGER) AS version,
  run_id, 'challenger' AS alias, macro_auc
FROM w
"""

# Steps through the winners one by one.
REPLAY_RELEASES_SQL = f"""
WITH RECURSIVE w AS (
  SELECT f.*, round(coalesce(macro_auc, -1), 9) AS auc, row_number() OVER (ORDER BY s.t, experiment_name) AS version
  FROM ({evaluation.EVALUATE_FINALISTS_SQL}) f
  JOIN (SELECT experiment_name, min(start_time) AS t FROM runs GROUP BY experiment_name) s USING (experiment_name)),
r AS (
  SELECT experiment_name, version, run_id, macro_auc, auc AS best, false AS promoted, version AS champion,
    NULL::BIGINT AS challenger, NULL::BIGINT AS prev_champion
  FROM w WHERE version = 1
  UNION ALL
  SELECT w.experiment_name, w.version, w.run_id, w.macro_auc, greatest(best, auc), auc > best,
    CASE WHEN auc > best THEN w.version ELSE champion END, CASE WHEN auc <= best THEN w.version END,
    CASE WHEN auc > best THEN champion ELSE prev_champion END
  FROM r JOIN w ON w.version = r.version + 1)
SELECT * EXCLUDE (best) FROM r
"""

MODEL_LINEAGE_SQL = f"""
WITH seeds AS (
  SELECT * FROM (SELECT experiment_name, tags['random_seed'] AS random_seed, row_number() OVER (
      PARTITION BY experiment_name ORDER BY start_time DESC, run_id) AS turn
    FROM runs WHERE run_name = 'experiment_metadata') WHERE turn = 1),
acc AS (
  SELECT run_id, CASE WHEN NOT isnan(value) THEN value END AS val_acc FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step DESC, ts DESC, value DESC) AS turn
    FROM metric_log WHERE key = 'val_acc') WHERE turn = 1),
live AS (SELECT model_name, version, list(alias ORDER BY alias) AS aliases
         FROM ({lifecycle.CURRENT_ALIASES_SQL}) GROUP BY model_name, version)
SELECT v.model_name, v.version, v.run_id, r.experiment_name, r.tags['architecture'] AS architecture,
  r.tags['config'] AS config, random_seed, CASE WHEN r.run_id IS NOT NULL THEN val_acc END AS val_acc,
  CASE WHEN r.run_id IS NOT NULL THEN macro_auc END AS macro_auc, coalesce(aliases, []) AS aliases
FROM (SELECT DISTINCT model_name, version, run_id FROM model_versions) v LEFT JOIN runs r USING (run_id)
LEFT JOIN seeds ON seeds.experiment_name = r.experiment_name LEFT JOIN acc ON acc.run_id = v.run_id
LEFT JOIN ({evaluation.MACRO_AUC_SQL}) m ON m.run_id = v.run_id
LEFT JOIN live ON live.model_name = v.model_name AND live.version = v.version
"""

ROLL_BACK_CHAMPIONS_SQL = f"""
WITH v AS (
  SELECT v.model_name, v.version, round(max(macro_auc), 9) AS auc FROM model_versions v
  LEFT JOIN ({evaluation.MACRO_AUC_SQL}) m USING (run_id) GROUP BY v.model_name, v.version),
a AS ({lifecycle.CURRENT_ALIASES_SQL})
SELECT c.model_name, c.version AS champion, p.version AS prev_champion, cv.auc AS champion_auc,
  pv.auc AS prev_auc, coalesce(pv.auc > cv.auc, false) AS rolled_back
FROM a c LEFT JOIN a p ON p.model_name = c.model_name AND p.alias = 'prev_champion'
LEFT JOIN v cv ON cv.model_name = c.model_name AND cv.version = c.version
LEFT JOIN v pv ON pv.model_name = p.model_name AND pv.version = p.version
WHERE c.alias = 'champion'
"""

SHADOW_TEST_VERSIONS_SQL = f"""
WITH s AS ({lifecycle.RESOLVE_SERVING_VERSION_SQL}),
l AS (SELECT run_id, image_path, correct, top FROM ({evaluation.ROW_LOSSES_SQL})
      JOIN (SELECT run_id, image_path, list_position(logits, list_max(logits)) AS top
            FROM ({evaluation.SCORED_ROWS_SQL})) USING (run_id, image_path) WHERE correct IS NOT NULL),
o AS (SELECT v.*, s.version AS serving_version, s.run_id AS serving_run
      FROM (SELECT DISTINCT model_name, version, run_id FROM model_versions) v JOIN s USING (model_name)
      WHERE v.version <> s.version)
SELECT o.model_name, o.version, serving_version, count(b.top) AS images,
  count(*) FILTER (a.correct AND b.correct) AS both_right,
  count(*) FILTER (a.correct AND NOT b.correct) AS only_version_right,
  count(*) FILTER (NOT a.correct AND b.correct) AS only_serving_right,
  count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong, count(*) FILTER (a.top = b.top) AS same_class
FROM o LEFT JOIN l a ON a.run_id = o.run_id
LEFT JOIN l b ON b.run_id = o.serving_run AND b.image_path = a.image_path
GROUP BY o.model_name, o.version, serving_version
"""
