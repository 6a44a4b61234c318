"""Model registry lifecycle as set-based operators over two log tables.

`model_versions` holds registered versions and `alias_events` is an
append-only log of alias changes (a NULL version deletes the alias; seq gives
the order, ts is informational). The rules: the first version of a model
becomes champion, later ones challenger (replacing any earlier challenger),
and a promotion moves the challenger to champion, keeping the old champion as
prev_champion. Every operator works per model_name, so one job handles any
number of registered models; the only global step is numbering new events
above the log's highest seq.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foldwise.operators import tracking

LIFECYCLE_ALIASES = ("champion", "challenger", "prev_champion")


def current_aliases(alias_events: DataFrame) -> DataFrame:
    """Per (model_name, alias) the version set by the highest-seq event;
    deleted aliases give no row. Alias names compare exactly."""
    last = (alias_events.groupBy("model_name", "alias")
            .agg(F.max(F.struct("seq", "version")).alias("last")))
    return (last.filter(F.col("last.version").isNotNull())
            .select("model_name", "alias", F.col("last.version").alias("version"),
                    F.col("last.seq").alias("seq")))


def alias_table(alias_events: DataFrame) -> DataFrame:
    """One row per model with its live lifecycle aliases as columns and the
    count of other live aliases."""
    live = current_aliases(alias_events)
    return (live.groupBy("model_name")
            .agg(*[F.max(F.when(F.col("alias") == a, F.col("version"))).alias(a)
                   for a in LIFECYCLE_ALIASES],
                 F.count(F.when(~F.col("alias").isin(*LIFECYCLE_ALIASES), True)).alias("other_aliases")))


def next_seq_base(alias_events: DataFrame) -> Column:
    """The highest seq of the log (0 for an empty log), as a scalar subquery."""
    return alias_events.select(F.coalesce(F.max("seq"), F.lit(0)).cast("long")).scalar()


def number_events(events: DataFrame, alias_events: DataFrame, order: list[Column]) -> DataFrame:
    """Give new events seq = highest seq of the log + their 1-based rank in `order`.

    New events are few (a handful per model), so ranking them in one window
    is cheap; the log itself is only reduced to its maximum.
    """
    w = Window.orderBy(*order)
    return (events.withColumn("_rank", F.row_number().over(w))
            .withColumn("seq", next_seq_base(alias_events) + F.col("_rank")).drop("_rank"))


def assign_aliases(model_versions: DataFrame, alias_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assignments, new events) for versions newer than any aliased version.

    Applied in ascending version: with no live champion the first new version
    becomes champion, every other one challenger. The result row carries the
    model's final champion and challenger.
    """
    versions = model_versions.select("model_name", "version").distinct()
    aliased = (alias_events.groupBy("model_name")
               .agg(F.max("version").alias("_max_aliased")))
    aliases = alias_table(alias_events).select("model_name", "champion", "challenger")
    new = (versions.join(aliased, "model_name", "left")
           .filter(F.col("_max_aliased").isNull() | (F.col("version") > F.col("_max_aliased")))
           .join(aliases, "model_name", "left"))
    w = Window.partitionBy("model_name").orderBy("version")
    ranked = (new.withColumn("_i", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("model_name")))
              .withColumn("_last", F.max("version").over(Window.partitionBy("model_name"))))
    becomes_champion = F.col("champion").isNull() & (F.col("_i") == 1)
    alias = F.when(becomes_champion, F.lit("champion")).otherwise(F.lit("challenger"))
    final_champion = F.coalesce(F.col("champion"), F.first("version").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    any_challenger = F.col("champion").isNotNull() | (F.col("_n") > 1)
    final_challenger = F.when(any_challenger, F.col("_last")).otherwise(F.col("challenger"))
    result = ranked.select("model_name", "version", alias.alias("alias"),
                           final_champion.cast("int").alias("final_champion"),
                           final_challenger.cast("int").alias("final_challenger"))
    events = number_events(
        result.filter(F.col("alias").isNotNull()).select("model_name", "alias", "version"),
        alias_events, [F.col("model_name"), F.col("version")])
    return result, events.withColumn("ts", F.current_timestamp()).select(
        "model_name", "alias", "version", "seq", "ts")


def promote_challengers(alias_events: DataFrame, keep_prev: bool = True,
                        clear_challenger: bool = True) -> tuple[DataFrame, DataFrame]:
    """(promotions, new events): each model's live challenger becomes champion,
    a different old champion becomes prev_champion, the challenger is deleted."""
    table = alias_table(alias_events).filter(F.col("challenger").isNotNull())
    prev = F.when(F.lit(keep_prev) & F.col("champion").isNotNull()
                  & (F.col("champion") != F.col("challenger")), F.col("champion"))
    promoted = table.select("model_name", F.col("champion").alias("old_champion"),
                            F.col("challenger").alias("new_champion"),
                            prev.cast("int").alias("prev_champion"))
    changes = [F.struct(F.lit(1).alias("step"), F.lit("champion").alias("alias"),
                        F.col("new_champion").alias("version"), F.lit(True).alias("apply"))]
    changes.append(F.struct(F.lit(2).alias("step"), F.lit("prev_champion").alias("alias"),
                            F.col("prev_champion").alias("version"),
                            F.col("prev_champion").isNotNull().alias("apply")))
    if clear_challenger:
        changes.append(F.struct(F.lit(3).alias("step"), F.lit("challenger").alias("alias"),
                                F.lit(None).cast("int").alias("version"), F.lit(True).alias("apply")))
    events = (promoted.select("model_name", F.explode(F.array(*changes)).alias("e"))
              .filter("e.apply")
              .select("model_name", F.col("e.step").alias("step"), F.col("e.alias").alias("alias"),
                      F.col("e.version").alias("version")))
    numbered = number_events(events, alias_events, [F.col("model_name"), F.col("step")])
    return promoted, numbered.withColumn("ts", F.current_timestamp()).select(
        "model_name", "alias", "version", "seq", "ts")


def roll_back_champions(model_versions: DataFrame, alias_events: DataFrame,
                        macro: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(state of each champion, new events): a previous champion with a higher macro AUC is champion again.

    `macro` has run_id and macro_auc. AUCs are compared to 9 decimals. A version
    that is unknown, has no run or was never scored has none, and then all stays.
    A roll-back also deletes the prev_champion alias, so it can't be undone by the next job.
    """
    aucs = (model_versions.select("model_name", "version", "run_id").distinct().join(
                macro.select("run_id", "macro_auc"), "run_id")
            .groupBy("model_name", "version").agg(F.round(F.max("macro_auc"), 9).alias("auc")))
    side = lambda alias, auc: aucs.select("model_name", F.col("version").alias(alias), F.col("auc").alias(auc))
    table = alias_table(alias_events).where(F.col("champion").isNotNull())
    result = (table.join(side("champion", "champion_auc"), ["model_name", "champion"], "left")
              .join(side("prev_champion", "prev_auc"), ["model_name", "prev_champion"], "left")
              .select("model_name", "champion", "prev_champion", "champion_auc", "prev_auc",
                      F.coalesce(F.col("prev_auc") > F.col("champion_auc"), F.lit(False)).alias("rolled_back")))
    change = lambda step, alias, version: F.struct(F.lit(step).alias("step"), F.lit(alias).alias("alias"),
                                                   version.cast("int").alias("version"))
    changes = F.array(change(1, "champion", F.col("prev_champion")), change(2, "prev_champion", F.lit(None)))
    events = result.where("rolled_back").select("model_name", F.inline(changes))
    numbered = number_events(events, alias_events, [F.col("model_name"), F.col("step")])
    return result, numbered.withColumn("ts", F.current_timestamp()).select(
        "model_name", "alias", "version", "seq", "ts")


def resolve_serving_version(model_versions: DataFrame, alias_events: DataFrame,
                            preferred: str = "champion", fallback: str = "challenger") -> DataFrame:
    """Per registered model: the preferred alias's version, else the fallback's,
    else the most recently updated version labelled 'latest'. An alias whose
    version is not registered counts as absent."""
    versions = model_versions.dropDuplicates(["model_name", "version"])
    live = (current_aliases(alias_events).filter(F.col("alias").isin(preferred, fallback))
            .join(versions.select("model_name", "version"), ["model_name", "version"], "left_semi"))
    rank = F.when(F.col("alias") == preferred, F.lit(0)).otherwise(F.lit(1))
    by_alias = (live.groupBy("model_name")
                .agg(F.min(F.struct(rank.alias("r"), F.col("version"), F.col("alias"))).alias("a")))
    latest = (versions.groupBy("model_name")
              .agg(F.max(F.struct("updated_at", "version")).alias("l")))
    chosen = latest.join(by_alias, "model_name", "left").select(
        "model_name",
        F.coalesce(F.col("a.version"), F.col("l.version")).alias("version"),
        F.coalesce(F.col("a.alias"), F.lit("latest")).alias("served_alias"))
    return chosen.join(versions.select("model_name", "version", "run_id", "classes"),
                       ["model_name", "version"]).select(
        "model_name", "version", "served_alias", "run_id", "classes")


def champion_history(alias_events: DataFrame) -> DataFrame:
    """Champion tenures per model from the alias log, in seq order.

    A tenure starts at an event setting a version other than the current
    champion and ends at the next event setting another version or deleting
    the alias.
    """
    events = (alias_events.filter(F.col("alias") == "champion")
              .dropDuplicates(["model_name", "seq"]))
    w = Window.partitionBy("model_name").orderBy("seq")
    marked = events.withColumn("_prev", F.lag("version").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    starts = F.col("version").isNotNull() & (
        F.col("_first") | F.col("_prev").isNull() | (F.col("_prev") != F.col("version")))
    boundaries = marked.filter(starts | F.col("version").isNull()).withColumn("_start", starts)
    ends = boundaries.withColumn("to_seq", F.lead("seq").over(w))
    tenures = ends.filter("_start")
    return tenures.select(
        "model_name", "version", F.col("seq").alias("from_seq"), "to_seq",
        F.col("ts").alias("from_ts"),
        F.row_number().over(w).cast("int").alias("tenure_number"))


def registry_snapshot(model_versions: DataFrame, alias_events: DataFrame) -> DataFrame:
    """Per registered model: version count, latest version, live lifecycle
    aliases, count of other live aliases and the version serving would load."""
    versions = (model_versions.groupBy("model_name")
                .agg(F.countDistinct("version").alias("versions"),
                     F.max("version").alias("latest_version")))
    serving = resolve_serving_version(model_versions, alias_events).select(
        "model_name", F.col("version").alias("serving_version"), "served_alias")
    aliases = alias_table(alias_events)
    return (versions.join(aliases, "model_name", "left").join(serving, "model_name", "left")
            .select("model_name", "versions", "latest_version",
                    *[F.col(a).cast("int").alias(a) for a in LIFECYCLE_ALIASES],
                    F.coalesce(F.col("other_aliases"), F.lit(0)).alias("other_aliases"),
                    "serving_version", "served_alias"))


def plan_registrations(winners: DataFrame, runs: DataFrame, model_versions: DataFrame,
                       model_name: str) -> DataFrame:
    """Winners to register as new versions of `model_name`, numbered.

    Winners whose run already has a version of the model are skipped; the rest
    are ordered by their experiment's earliest run start, then experiment name,
    and take versions after the highest existing one.
    """
    existing = model_versions.filter(F.col("model_name") == model_name)
    known_runs = existing.filter(F.col("run_id").isNotNull()).select("run_id").distinct()
    starts = runs.groupBy("experiment_name").agg(F.min("start_time").alias("_exp_start"))
    base = existing.select(F.coalesce(F.max("version"), F.lit(0))).scalar()
    todo = (winners.join(known_runs, "run_id", "left_anti").join(starts, "experiment_name", "left"))
    w = Window.orderBy(F.col("_exp_start").asc_nulls_last(), "experiment_name", "run_id")
    return (todo.withColumn("_i", F.row_number().over(w))
            .withColumn("version", (base + F.col("_i")).cast("int"))
            .withColumn("model_name", F.lit(model_name))
            .drop("_i", "_exp_start"))


def version_rows(planned: DataFrame, class_list: DataFrame) -> DataFrame:
    """model_versions rows for planned registrations: source runs:/<run>/onnx_model
    and the class list (a one-row (path, classes) table), stamped now."""
    classes = class_list.select("classes").scalar()
    now = F.current_timestamp()
    return (planned.withColumn("classes", classes)
            .select("model_name", "version", "run_id",
                    F.concat(F.lit("runs:/"), F.col("run_id"), F.lit("/onnx_model")).alias("source"),
                    "classes", now.alias("created_at"), now.alias("updated_at")))


def labels_files(versions: DataFrame, registry_root: str = "/registry") -> DataFrame:
    """class_lists rows storing each new version's labels.json ({"classes": [...]})."""
    path = F.concat_ws("/", F.lit(registry_root), F.col("model_name"), F.col("version").cast("string"),
                       F.lit("artifacts"), F.lit("labels.json"))
    content = F.to_json(F.struct(F.coalesce(F.col("classes"), F.array().cast("array<string>"))
                                 .alias("classes")))
    return versions.select(path.alias("path"), content.alias("content"))


def register_with_aliases(planned: DataFrame, alias_events: DataFrame, model_name: str,
                          force_alias: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(assignments, new events) for planned versions applied in order.

    Without `force_alias`: with no live champion the first planned version
    becomes champion and later ones challenger. With it (a manual
    registration), every version gets that alias.
    """
    live = alias_table(alias_events.filter(F.col("model_name") == model_name))
    champion = live.select(F.max("champion")).scalar()
    w = Window.orderBy("version")
    if force_alias is None:
        first = F.row_number().over(w) == 1
        alias = F.when(champion.isNull() & first, F.lit("champion")).otherwise(F.lit("challenger"))
        assigned = planned.withColumn("alias", alias)
    else:
        assigned = planned.withColumn("alias", F.lit(force_alias))
    events = number_events(assigned.select("model_name", "alias", "version"), alias_events,
                           [F.col("version")])
    return assigned, events.withColumn("ts", F.current_timestamp()).select(
        "model_name", "alias", "version", "seq", "ts")


def replay_releases(candidates: DataFrame) -> DataFrame:
    """Aliases after each of `candidates` (version, macro_auc and others) was released in order.

    The first version becomes champion. Each later one challenges, and takes over
    if its macro AUC, to 9 decimals, beats the champion's; a missing value is the
    lowest. The champion is thus the version that last raised the highest value so
    far, which running maxima over one row per version tell for all steps at once.
    """
    upto = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    value = F.coalesce(F.round("macro_auc", 9), F.lit(-1.0))
    beaten = F.max(value).over(before)
    marked = candidates.withColumn("promoted", F.coalesce(value > beaten, F.lit(False))).withColumn(
        "_leads", F.when(F.col("promoted") | beaten.isNull(), F.col("version")))
    last = lambda c, window: F.last(c, ignorenulls=True).over(window)
    return (marked.withColumn("champion", last("_leads", upto))
            .withColumn("_old", F.when(F.col("promoted"), last("_leads", before)))
            .withColumn("prev_champion", last("_old", upto))
            .withColumn("challenger", F.when(F.col("_leads").isNull(), F.col("version")))
            .drop("_leads", "_old"))


def release_events(releases: DataFrame, alias_events: DataFrame, model_name: str) -> DataFrame:
    """The alias events behind rows of `replay_releases`, in order, after those of the log."""
    step = lambda n, alias, version, when: F.when(when, F.struct(
        F.lit(n).alias("step"), F.lit(alias).alias("alias"), version.cast("int").alias("to")))
    version, promoted = F.col("version"), F.col("promoted")
    leads = F.col("champion") == version
    steps = F.array(step(0, "challenger", version, ~leads | promoted), step(1, "champion", version, leads),
                    step(2, "prev_champion", F.col("prev_champion"), promoted),
                    step(3, "challenger", F.lit(None), promoted))
    events = (releases.select("version", F.explode(F.array_compact(steps)).alias("e"))
              .select(F.lit(model_name).alias("model_name"), "version", "e.*"))
    numbered = number_events(events, alias_events, [F.col("version"), F.col("step")])
    return numbered.select("model_name", "alias", F.col("to").alias("version"), "seq",
                           F.current_timestamp().alias("ts"))


def model_lineage(model_versions: DataFrame, runs: DataFrame, val_acc: DataFrame, macro: DataFrame,
                  alias_events: DataFrame) -> DataFrame:
    """Each registered version with its run's experiment, settings, seed and results, and its live aliases.

    `val_acc` and `macro` have one row per run_id. A version whose run is unknown
    keeps its row, with nulls for what a run would tell.
    """
    versions = model_versions.select("model_name", "version", "run_id").distinct()
    trained = runs.select("run_id", "experiment_name", F.col("tags")["architecture"].alias("architecture"),
                          F.col("tags")["config"].alias("config")).join(
                              tracking.experiment_seeds(runs), "experiment_name", "left")
    aliases = current_aliases(alias_events).groupBy("model_name", "version").agg(
        F.array_sort(F.collect_list("alias")).alias("aliases"))
    found = versions.join(trained, "run_id", "left").join(val_acc, "run_id", "left").join(macro, "run_id", "left")
    # Results of a run that the tracker does not know stay out.
    known = lambda c: F.when(F.col("experiment_name").isNotNull(), F.col(c)).alias(c)
    return found.join(aliases, ["model_name", "version"], "left").select(
        "model_name", "version", "run_id", "experiment_name", "architecture", "config",
        "random_seed", known("val_acc"), known("macro_auc"),
        F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"))


# DuckDB statements stating the same results over the raw tables, used by tests.
CURRENT_ALIASES_SQL = """
SELECT model_name, alias, version, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY seq DESC) AS rn FROM alias_events
) WHERE rn = 1 AND version IS NOT NULL
"""

_ALIAS_TABLE_SQL = f"""
SELECT model_name,
  max(version) FILTER (WHERE alias = 'champion') AS champion,
  max(version) FILTER (WHERE alias = 'challenger') AS challenger,
  max(version) FILTER (WHERE alias = 'prev_champion') AS prev_champion,
  count(*) FILTER (WHERE alias NOT IN ('champion', 'challenger', 'prev_champion')) AS other_aliases
FROM ({CURRENT_ALIASES_SQL}) GROUP BY model_name
"""

ASSIGN_ALIASES_SQL = f"""
WITH v AS (SELECT DISTINCT model_name, version FROM model_versions),
a AS (SELECT model_name, max(version) AS mx FROM alias_events GROUP BY model_name),
c AS ({_ALIAS_TABLE_SQL}),
n AS (
  SELECT v.model_name, v.version, c.champion, c.challenger,
    row_number() OVER (PARTITION BY v.model_name ORDER BY v.version) AS i,
    count(*) OVER (PARTITION BY v.model_name) AS cnt,
    max(v.version) OVER (PARTITION BY v.model_name) AS last_v,
    min(v.version) OVER (PARTITION BY v.model_name) AS first_v
  FROM v LEFT JOIN a USING (model_name) LEFT JOIN c USING (model_name)
  WHERE a.mx IS NULL OR v.version > a.mx
)
SELECT model_name, version,
  CASE WHEN champion IS NULL AND i = 1 THEN 'champion' ELSE 'challenger' END AS alias,
  CAST(coalesce(champion, first_v) AS INTEGER) AS final_champion,
  CAST(CASE WHEN champion IS NOT NULL OR cnt > 1 THEN last_v ELSE challenger END AS INTEGER) AS final_challenger
FROM n
"""

PROMOTE_CHALLENGERS_SQL = f"""
SELECT model_name, champion AS old_champion, challenger AS new_champion,
  CAST(CASE WHEN champion IS NOT NULL AND champion <> challenger THEN champion END AS INTEGER) AS prev_champion
FROM ({_ALIAS_TABLE_SQL}) WHERE challenger IS NOT NULL
"""

RESOLVE_SERVING_VERSION_SQL = f"""
WITH v AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, version) AS rn FROM model_versions) WHERE rn = 1),
cur AS (SELECT * FROM ({CURRENT_ALIASES_SQL}) c
        WHERE alias IN ('champion', 'challenger')
          AND EXISTS (SELECT 1 FROM v WHERE v.model_name = c.model_name AND v.version = c.version)),
p AS (SELECT model_name,
        arg_min(version, CASE WHEN alias = 'champion' THEN 0 ELSE 1 END) AS ver,
        arg_min(alias, CASE WHEN alias = 'champion' THEN 0 ELSE 1 END) AS al
      FROM cur GROUP BY model_name),
l AS (SELECT model_name, version FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY updated_at DESC, version DESC) AS rn
        FROM v) WHERE rn = 1),
ch AS (SELECT l.model_name, coalesce(p.ver, l.version) AS version, coalesce(p.al, 'latest') AS served_alias
       FROM l LEFT JOIN p USING (model_name))
SELECT ch.model_name, ch.version, ch.served_alias, v.run_id, v.classes
FROM ch JOIN v USING (model_name, version)
"""

CHAMPION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT model_name, version, seq, ts FROM alias_events WHERE alias = 'champion'),
m AS (SELECT *, lag(version) OVER w AS prev, row_number() OVER w AS rn
      FROM e WINDOW w AS (PARTITION BY model_name ORDER BY seq)),
b AS (SELECT *, (version IS NOT NULL AND (rn = 1 OR prev IS NULL OR prev <> version)) AS st FROM m),
bb AS (SELECT *, lead(seq) OVER (PARTITION BY model_name ORDER BY seq) AS to_seq
       FROM b WHERE st OR version IS NULL)
SELECT model_name, version, seq AS from_seq, to_seq, ts AS from_ts,
  CAST(row_number() OVER (PARTITION BY model_name ORDER BY seq) AS INTEGER) AS tenure_number
FROM bb WHERE st
"""

REGISTRY_SNAPSHOT_SQL = f"""
WITH v AS (SELECT model_name, count(DISTINCT version) AS versions, max(version) AS latest_version
           FROM model_versions GROUP BY model_name)
SELECT v.model_name, v.versions, v.latest_version,
  CAST(a.champion AS INTEGER) AS champion, CAST(a.challenger AS INTEGER) AS challenger,
  CAST(a.prev_champion AS INTEGER) AS prev_champion, coalesce(a.other_aliases, 0) AS other_aliases,
  s.version AS serving_version, s.served_alias
FROM v LEFT JOIN ({_ALIAS_TABLE_SQL}) a USING (model_name)
LEFT JOIN ({RESOLVE_SERVING_VERSION_SQL}) s USING (model_name)
"""
