"""Held-out evaluation: probabilities, losses, one-vs-rest ROC and AUC, winners.

Input rows are model outputs (logits) per (run_id, image_path); repeated rows
are copies and count once. Scores are turned into per-class rows once per
model run, then reduced to one row per distinct score before any ordering, so
ties and repeated scores cost nothing downstream. Curves are ordered by windows
over one run and class. Each image gives a run one score per class, so a run's
rows are spread evenly over its classes, and a window that outgrows memory spills.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from foldwise.functions import arrays
from foldwise.operators import ranking

ROC_DECIMALS = 12
CURVE_KEYS = ["run_id", "model_name", "class_id"]


def scored_rows(test_logits: DataFrame) -> DataFrame:
    """One row per (run_id, image_path)."""
    return test_logits.dropDuplicates(["run_id", "image_path"])


def softmax(test_logits: DataFrame) -> DataFrame:
    """run_id, image_path, probs = softmax(logits); NULL logits give NULL."""
    return scored_rows(test_logits).select("run_id", "image_path",
                                           arrays.softmax("logits").alias("probs"))


def probabilities(test_logits: DataFrame) -> DataFrame:
    """Scored rows with non-NULL logits and their probabilities."""
    return (scored_rows(test_logits).filter(F.col("logits").isNotNull())
            .select("run_id", "model_name", "image_path", "label",
                    arrays.softmax("logits").alias("probs")))


def one_vs_rest(test_logits: DataFrame) -> DataFrame:
    """One (score, is_positive) row per scored row and class position."""
    probs = probabilities(test_logits)
    return (probs.select("run_id", "model_name", "image_path", "label",
                         F.posexplode("probs").alias("class_id", "score"))
            .select("run_id", "model_name", "image_path", F.col("class_id").cast("int"),
                    "score", (F.col("label") == F.col("class_id")).alias("is_positive")))


def score_groups(ovr: DataFrame, decimals: int = ROC_DECIMALS) -> DataFrame:
    """Per (run, model, class, rounded score): positives and negatives."""
    return (ovr.groupBy(*CURVE_KEYS, F.round("score", decimals).alias("score"))
            .agg(F.count(F.when(F.col("is_positive"), True)).alias("pos"),
                 F.count(F.when(~F.col("is_positive"), True)).alias("neg")))


def cumulative_counts(groups: DataFrame) -> DataFrame:
    """Score groups in descending score with inclusive tp and fp, 0-based k,
    and the curve's totals P (tp_total) and N (fp_total)."""
    curve = Window.partitionBy(*CURVE_KEYS)
    down = curve.orderBy(F.col("score").desc_nulls_first())
    upto = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return groups.select(
        "*", F.sum("pos").over(upto).alias("tp"), F.sum("neg").over(upto).alias("fp"),
        (F.row_number().over(down) - 1).alias("k"), F.sum("pos").over(curve).alias("tp_total"),
        F.sum("neg").over(curve).alias("fp_total")).where("score is not null")


def roc_curve(test_logits: DataFrame) -> DataFrame:
    """ROC points per (run, class): the +inf start, then each kept threshold.

    A threshold is kept when it is first or last or when the second
    difference of tp or fp there is non-zero. All windows share one sort.
    """
    down = Window.partitionBy(*CURVE_KEYS).orderBy(F.col("score").desc_nulls_first())
    bend = lambda c: F.lag(c).over(down) - 2 * F.col(c) + F.lead(c).over(down)
    # The difference is null at the first and the last threshold.
    points = cumulative_counts(score_groups(one_vs_rest(test_logits))).select(
        "*", bend("tp").alias("_tp_bend"), bend("fp").alias("_fp_bend")).where(
        "_tp_bend is null or _tp_bend != 0 or _fp_bend != 0").withColumn("point", F.row_number().over(down))
    zero = F.lit(0).cast("long")
    own = F.struct("point", "score", "tp", "fp")
    start = F.struct(F.lit(0).alias("point"), F.lit(float("inf")).alias("score"), zero.alias("tp"), zero.alias("fp"))
    rows = points.select("run_id", "class_id", "tp_total", "fp_total", F.explode(
        F.when(F.col("point") == 1, F.array(start, own)).otherwise(F.array(own))).alias("p"))

    def rate(x: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(x) / F.col(total))

    return rows.select("run_id", "class_id", "p.point", F.col("p.score").alias("threshold"),
                       rate("p.fp", "fp_total").alias("fpr"), rate("p.tp", "tp_total").alias("tpr"))


def auc_from_groups(groups: DataFrame) -> DataFrame:
    """Exact AUC per (run, model, class): the share of (positive, negative)
    pairs ranked correctly, ties counting one half, i.e. the trapezoid area.

    Sum over descending score groups of neg * (2 * tp_inclusive - pos), over
    2 * P * N, in exact decimal arithmetic.
    """
    cum = cumulative_counts(groups).drop("tp_total", "fp_total", "k")
    term = F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos")).cast("decimal(38,0)")
    return (cum.groupBy(*CURVE_KEYS)
            .agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                 F.sum(term).alias("_twice_area"))
            .select(*CURVE_KEYS, "positives", "negatives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("_twice_area").cast("double")
                           / (F.lit(2.0) * F.col("positives") * F.col("negatives"))).alias("auc")))


def class_auc(test_logits: DataFrame, class_names: DataFrame | None = None) -> DataFrame:
    """AUC per run and class, tagged with the class name (label, class_name)."""
    auc = auc_from_groups(score_groups(one_vs_rest(test_logits)))
    if class_names is None:
        named = auc.withColumn("class_name", F.lit(None).cast("string"))
    else:
        names = class_names.select(F.col("label").alias("class_id"), "class_name")
        named = auc.join(names, "class_id", "left")
    return named.select("run_id", "model_name", "class_id", "class_name", "positives",
                        "negatives", "auc")


def approx_class_auc(test_logits: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """AUC per run and class within `tolerance`, without ranking the rows.

    A class's AUC is the mean share of negatives that score below each of its
    positives. A mergeable quantile sketch of the negatives gives that share:
    half of `tolerance` allows for the steps between two quantiles, a fifth for
    the sketch's own error. Positives, one per scored row, only look it up.
    """
    steps = math.ceil(1 / tolerance)
    score = lambda c: F.round(c, ROC_DECIMALS)
    probs = probabilities(test_logits)
    every = probs.select("run_id", "model_name", "label", F.posexplode("probs").alias("class_id", "score"))
    negative = F.col("label") != F.col("class_id")
    classes = every.groupBy(*CURVE_KEYS).agg(
        F.count(F.when(F.col("label") == F.col("class_id"), 1)).alias("positives"),
        F.count(F.when(negative, 1)).alias("negatives"),
        F.percentile_approx(F.when(negative, score(F.col("score"))), [i / steps for i in range(steps + 1)],
                            math.ceil(5 / tolerance)).alias("quantiles"))
    own = F.get("probs", F.col("label"))
    scored = probs.where(own.isNotNull()).select("run_id", "model_name", F.col("label").alias("class_id"),
                                                 score(own).alias("own"))

    def share(passed: Column) -> Column:
        """Share of negatives that lies below a point which has passed so many of the quantiles."""
        return F.when(passed == 0, 0.0).when(passed > steps, 1.0).otherwise((passed - 0.5) / steps)

    below = share(F.size(F.filter("quantiles", lambda q: q < F.col("own"))))
    upto = share(F.size(F.filter("quantiles", lambda q: q <= F.col("own"))))
    aucs = scored.join(classes.where("negatives > 0").select(*CURVE_KEYS, "quantiles"), CURVE_KEYS).groupBy(
        *CURVE_KEYS).agg(F.avg((below + upto) / 2).alias("auc"))
    return classes.drop("quantiles").join(aucs, CURVE_KEYS, "left").select(
        "run_id", "model_name", F.col("class_id").cast("int"), "positives", "negatives", "auc")


def confusion_matrix(test_logits: DataFrame) -> DataFrame:
    """Per model run: how often each true label gets each top-1 prediction
    (arg-max of the logits, lowest index on ties), with the row share of the
    true label."""
    rows = scored_rows(test_logits).filter(F.col("logits").isNotNull() & (F.size("logits") > 0))
    counts = (rows.groupBy("run_id", "model_name", "label", arrays.argmax("logits").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("run_id", "label")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def calibration_bins(test_logits: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability data per model run: top-1 confidence cut into equal-width
    bins, with rows, mean confidence and accuracy per bin."""
    probs = probabilities(test_logits).filter(F.size("probs") > 0)
    top = probs.select("run_id", "model_name", "label", F.array_max("probs").alias("confidence"),
                       arrays.argmax("probs").alias("predicted"))
    b = F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int")
    return (top.groupBy("run_id", "model_name", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("confidence").alias("mean_confidence"),
                 F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")))


def macro_auc(class_aucs: DataFrame) -> DataFrame:
    """Mean of the defined class AUCs per model run, and how many there are."""
    return (class_aucs.groupBy("run_id", "model_name")
            .agg(F.avg("auc").alias("macro_auc"), F.count("auc").alias("n_classes")))


def best_model_by_auc(macro: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment the model run with the highest macro AUC (NULL last,
    ties by model_name then run_id); runs unknown to the tracker are dropped."""
    ranked = macro.join(runs.select("run_id", "experiment_name"), "run_id")
    w = Window.partitionBy("experiment_name").orderBy(
        F.col("macro_auc").desc_nulls_last(), "model_name", "run_id")
    return (ranked.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("experiment_name", "model_name", "run_id", "macro_auc", "n_classes"))


def evaluate_finalists(test_logits: DataFrame, runs: DataFrame,
                       class_names: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(winners, class AUCs): per experiment the winning model by macro AUC
    with n_classes and n_models, and the per-class AUCs behind it."""
    aucs = class_auc(test_logits, class_names)
    macro = macro_auc(aucs).join(runs.select("run_id", "experiment_name"), "run_id")
    counts = macro.groupBy("experiment_name").agg(F.count(F.lit(1)).alias("n_models"))
    w = Window.partitionBy("experiment_name").orderBy(
        F.col("macro_auc").desc_nulls_last(), "model_name", "run_id")
    winners = (macro.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
               .join(counts, "experiment_name")
               .select("experiment_name", "model_name", "run_id", "macro_auc", "n_classes", "n_models"))
    return winners, aucs


def roc_auc_by_experiment(test_logits: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment all its scored models with their macro AUC, by model name and run."""
    macro = macro_auc(class_auc(test_logits)).join(runs.select("run_id", "experiment_name"), "run_id")
    finalist = F.struct("model_name", "run_id", "macro_auc", "n_classes")
    return macro.groupBy("experiment_name").agg(F.array_sort(F.collect_list(finalist)).alias("finalists"))


def winner_lead_by_class(test_logits: DataFrame, runs: DataFrame) -> DataFrame:
    """Per class, how far each experiment's winner leads every other scored run, and how sure that is.

    Both AUCs are taken over the images that both runs scored. z is their
    difference over its standard error, which follows from how much the placements
    of single images vary (DeLong's test for paired curves). A positive's placement
    is the share of negatives that score lower, a negative's the share of positives
    that score higher. z is null where the error is zero. Classes need two
    positives and two negatives.
    """
    winners = best_model_by_auc(macro_auc(class_auc(test_logits)), runs).select(
        "experiment_name", F.col("run_id").alias("winner_run_id"))
    pairs = runs.select("run_id", "experiment_name").join(winners, "experiment_name").where(
        F.col("run_id") != F.col("winner_run_id"))
    scored = probabilities(test_logits)
    best = scored.select(F.col("run_id").alias("winner_run_id"), "image_path", F.col("label").alias("winner_label"),
                         F.col("probs").alias("winner_probs"))
    both = scored.join(pairs, "run_id").join(best, ["winner_run_id", "image_path"])
    score = lambda probs: F.round(F.get(probs, F.col("class_id")), ROC_DECIMALS)
    keys = ["run_id", "class_id"]
    rows = both.select(
        "run_id", "label", "winner_label", "probs", "winner_probs",
        F.explode(F.sequence(F.lit(0), F.least(F.size("probs"), F.size("winner_probs")))).alias("class_id")).select(
        *keys, (F.col("label") == F.col("class_id")).alias("is_positive"),
        (F.col("winner_label") == F.col("class_id")).alias("winner_positive"),
        score("winner_probs").alias("winner"), score("probs").alias("other"))
    rows = rows.where("is_positive = winner_positive and winner is not null and other is not null")
    # Rows are shuffled once, by run and class; both orders are windows over that.
    group = Window.partitionBy(*keys)
    positive_count, negative_count = F.count_if("is_positive"), F.count_if(~F.col("is_positive"))

    def placement(side: str) -> Column:
        order = group.orderBy(side)
        upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ties = order.rangeBetween(Window.currentRow, Window.currentRow)
        of_positive = (negative_count.over(upto) - negative_count.over(ties) / 2) / F.col("negatives")
        of_negative = (F.col("positives") - positive_count.over(upto) + positive_count.over(ties) / 2) / F.col("positives")
        return F.when(F.col("is_positive"), of_positive).otherwise(of_negative)

    at = rows.select("*", positive_count.over(group).alias("positives"), negative_count.over(group).alias(
        "negatives")).where("positives > 1 and negatives > 1").withColumn("winner_place", placement("winner")).withColumn(
        "other_place", placement("other"))
    place = lambda side: F.col(f"{side}_place")
    lead = place("winner") - place("other")
    positive = lambda c: F.when(F.col("is_positive"), c)
    out = at.groupBy(*keys, "positives", "negatives").agg(
        F.avg(positive(place("winner"))).alias("winner_auc"), F.avg(positive(place("other"))).alias("auc"),
        F.var_samp(positive(lead)).alias("_of_positives"),
        F.var_samp(F.when(~F.col("is_positive"), lead)).alias("_of_negatives"))
    error = F.sqrt(F.col("_of_positives") / F.col("positives") + F.col("_of_negatives") / F.col("negatives"))
    z = F.when(error >= 1e-9, F.round((F.col("winner_auc") - F.col("auc")) / error, 6))
    return out.withColumn("z", z).join(pairs.distinct(), "run_id").select(
        "experiment_name", "winner_run_id", *keys, "positives", "negatives", "winner_auc", "auc", "z")


OUTCOMES = ("images", "both_right", "only_version_right", "only_serving_right", "both_wrong", "same_class")


def shadow_test_versions(model_versions: DataFrame, serving: DataFrame, test_logits: DataFrame) -> DataFrame:
    """Each registered version against the one its model serves, on the images that both have scored.

    `serving` has model_name, version and run_id. Every version meets only its
    own model's baseline, so the work grows with the versions' results, not with pairs of models.
    """
    baseline = serving.select("model_name", F.col("version").alias("serving_version"),
                              F.col("run_id").alias("serving_run"))
    others = (model_versions.select("model_name", "version", "run_id").distinct().join(baseline, "model_name")
              .where(F.col("version") != F.col("serving_version")))
    in_range = F.get("logits", F.col("label")).isNotNull()
    top = arrays.argmax("logits")
    results = scored_rows(test_logits).where(in_range).select(
        "run_id", "image_path", top.alias("top"), (top == F.col("label")).alias("right"))
    compared = others.join(results, "run_id").join(
        results.toDF("serving_run", "image_path", "serving_top", "serving_right"), ["serving_run", "image_path"])
    right, served = F.col("right"), F.col("serving_right")
    found = (F.lit(True), right & served, right & ~served, ~right & served, ~right & ~served,
             F.col("top") == F.col("serving_top"))
    counts = compared.groupBy("model_name", "version").agg(
        *[F.count(F.when(c, 1)).alias(n) for n, c in zip(OUTCOMES, found, strict=True)])
    return others.join(counts, ["model_name", "version"], "left").select(
        "model_name", "version", "serving_version", *[F.coalesce(n, F.lit(0)).alias(n) for n in OUTCOMES])


def roc_analysis_log(aucs: DataFrame, winners: DataFrame, runs: DataFrame,
                     logged_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Tracker rows recording an evaluation in each experiment's
    'experiment_roc_analysis' run: metric rows AUC_<class>_<model> and tag rows
    analysis_type, total_classes and total_models."""
    ts = logged_at if logged_at is not None else F.current_timestamp()
    analysis = runs.filter(F.col("run_name") == "experiment_roc_analysis").select(
        "experiment_name", F.col("run_id").alias("analysis_run_id"))
    scored = aucs.join(runs.select("run_id", "experiment_name"), "run_id").join(analysis, "experiment_name")
    class_label = F.coalesce(F.col("class_name"), F.col("class_id").cast("string"))
    metrics = scored.filter(F.col("auc").isNotNull()).select(
        F.col("analysis_run_id").alias("run_id"),
        F.concat(F.lit("AUC_"), class_label, F.lit("_"), F.col("model_name")).alias("key"),
        F.col("auc").alias("value"), F.lit(0).cast("long").alias("step"), ts.alias("ts"))
    per_exp = scored.groupBy("experiment_name", "analysis_run_id").agg(
        F.countDistinct("class_id").alias("total_classes"),
        F.countDistinct("run_id").alias("total_models"))
    tags = per_exp.select(F.col("analysis_run_id").alias("run_id"), F.create_map(
        F.lit("analysis_type"), F.lit("roc_evaluation"),
        F.lit("total_classes"), F.col("total_classes").cast("string"),
        F.lit("total_models"), F.col("total_models").cast("string")).alias("tags"))
    return metrics, tags


def row_losses(test_logits: DataFrame) -> DataFrame:
    """Per scored row: cross-entropy from logits and whether arg-max hits the label."""
    rows = scored_rows(test_logits)
    in_range = F.get(F.col("logits"), F.col("label")).isNotNull()
    return rows.select(
        "run_id", "image_path", "label",
        F.when(in_range, arrays.cross_entropy("logits", "label")).alias("loss"),
        F.when(in_range, arrays.argmax("logits") == F.col("label")).alias("correct"))


def test_accuracy_by_class(test_logits: DataFrame) -> DataFrame:
    """Per model run and true class: support, correct top-1 predictions, accuracy."""
    rows = scored_rows(test_logits)
    in_range = F.get(F.col("logits"), F.col("label")).isNotNull()
    correct = F.when(in_range, arrays.argmax("logits") == F.col("label"))
    return (rows.select("run_id", "model_name", "label", correct.alias("correct"))
            .filter(F.col("correct").isNotNull())
            .groupBy("run_id", "model_name", "label")
            .agg(F.count(F.lit(1)).alias("support"),
                 F.count(F.when(F.col("correct"), True)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("support")))


def epoch_metrics(losses: DataFrame, batch_size: int = 32) -> DataFrame:
    """Loss and accuracy per run as the mean of batch means (batches of
    consecutive rows in image_path order) beside the plain row means."""
    rows = losses.filter(F.col("loss").isNotNull()).withColumn(
        "hit", F.col("correct").cast("int"))
    spread = ranking.range_bucket(rows, ["run_id", "image_path"])
    placed = ranking.positions(spread, ["run_id"], [F.col("image_path")], "_bucket")
    batches = (placed.groupBy("run_id", F.floor(F.col("position") / batch_size).alias("batch"))
               .agg(F.avg("loss").alias("b_loss"), F.avg("hit").alias("b_acc"),
                    F.count(F.lit(1)).alias("b_rows"), F.sum("loss").alias("b_loss_sum"),
                    F.sum("hit").alias("b_hits")))
    return (batches.groupBy("run_id")
            .agg(F.sum("b_rows").alias("rows"), F.count(F.lit(1)).alias("batches"),
                 F.avg("b_loss").alias("loss"), F.avg("b_acc").alias("acc"),
                 (F.sum("b_loss_sum") / F.sum("b_rows")).alias("loss_by_row"),
                 (F.sum("b_hits") / F.sum("b_rows")).alias("acc_by_row")))


def top_k(test_logits: DataFrame, k: int = 5) -> DataFrame:
    """run_id, image_path, indices of the k most probable classes."""
    return (softmax(test_logits).filter(F.col("probs").isNotNull())
            .select("run_id", "image_path", arrays.top_k("probs", k).alias("indices")))


def predict_top1(test_logits: DataFrame) -> DataFrame:
    """The most likely class (lowest index on ties) and its probability."""
    probs = (scored_rows(test_logits)
             .select("run_id", "image_path", "label", arrays.softmax("logits").alias("probs"))
             .filter(F.size("probs") > 0))
    return probs.select("run_id", "image_path", "label",
                        arrays.argmax("probs").alias("predicted"),
                        F.array_max("probs").alias("prob"))


def label_predictions(test_logits: DataFrame, model_versions: DataFrame, k: int = 5) -> DataFrame:
    """Top-k {id, class, prob} per scored row, named from the class list stored
    with the run's registered version (the highest version if several)."""
    probs = softmax(test_logits).filter(F.col("probs").isNotNull())
    w = Window.partitionBy("run_id").orderBy(F.col("version").desc())
    lists = (model_versions.filter(F.col("run_id").isNotNull())
             .select("run_id", "version", "classes")
             .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
             .select("run_id", "classes"))
    joined = probs.join(lists, "run_id", "left")
    return joined.select("run_id", "image_path", arrays.label_indices(
        arrays.top_k("probs", k), "probs", "classes").alias("predictions"))


def labelled_topk(test_logits: DataFrame, class_list: DataFrame, k: int = 5) -> DataFrame:
    """Serving-style predictions for every scored row: softmax, top-k and names
    from one class list (a one-row (path, classes) table), plus whether the
    true label is among the returned ids."""
    joined = probabilities(test_logits).withColumn("classes", class_list.select("classes").scalar())
    preds = arrays.label_indices(arrays.top_k("probs", k), "probs", "classes")
    return joined.select("run_id", "model_name", "image_path", "label", preds.alias("predictions"),
                         F.exists(preds, lambda p: p["id"] == F.col("label")).alias("hit"))


# DuckDB statements stating the same results over the raw tables, used by tests.
SCORED_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, image_path) AS rn FROM test_logits
) WHERE rn = 1
"""

SOFTMAX_SQL = f"""
WITH z AS (SELECT run_id, model_name, image_path, label, CAST(logits AS DOUBLE[]) AS z
           FROM ({SCORED_ROWS_SQL})),
m AS (SELECT *, list_max(z) AS m FROM z),
s AS (SELECT *, list_sum(list_transform(z, lambda x: exp(x - m))) AS s FROM m)
SELECT run_id, model_name, image_path, label,
  list_transform(z, lambda x: exp(x - m) / (s + 1e-12)) AS probs
FROM s
"""

ONE_VS_REST_SQL = f"""
WITH p AS (SELECT * FROM ({SOFTMAX_SQL}) WHERE probs IS NOT NULL),
e AS (SELECT *, unnest(range(len(probs))) AS j FROM p)
SELECT run_id, model_name, image_path, CAST(j AS INTEGER) AS class_id, probs[j + 1] AS score,
  (label = j) AS is_positive
FROM e
"""

_ROC_GROUPS_SQL = f"""
SELECT run_id, model_name, class_id, round(score, 12) AS score,
  count(*) FILTER (WHERE is_positive) AS pos, count(*) FILTER (WHERE NOT is_positive) AS neg
FROM ({ONE_VS_REST_SQL}) GROUP BY run_id, model_name, class_id, round(score, 12)
"""

ROC_CURVE_SQL = f"""
WITH c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY run_id, class_id) AS P, sum(neg) OVER (PARTITION BY run_id, class_id) AS N
  FROM ({_ROC_GROUPS_SQL})
  WINDOW w AS (PARTITION BY run_id, class_id ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
n AS (
  SELECT *, lag(tp) OVER v AS tpp, lead(tp) OVER v AS tpn, lag(fp) OVER v AS fpp, lead(fp) OVER v AS fpn
  FROM c WINDOW v AS (PARTITION BY run_id, class_id ORDER BY score DESC)
),
k AS (
  SELECT * FROM n
  WHERE tpp IS NULL OR tpn IS NULL OR tpp - 2 * tp + tpn <> 0 OR fpp - 2 * fp + fpn <> 0
),
pts AS (
  SELECT run_id, class_id, row_number() OVER (PARTITION BY run_id, class_id ORDER BY score DESC) AS point,
    score AS threshold, fp, tp, P, N FROM k
  UNION ALL
  SELECT DISTINCT run_id, class_id, 0, 'Infinity'::DOUBLE, 0, 0, P, N FROM c
)
SELECT run_id, class_id, CAST(point AS INTEGER) AS point, threshold,
  CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM pts
"""


def class_names_sql(classes_txt: str) -> str:
    """DuckDB rows (label, class_name) of the non-blank stripped lines of one classes.txt."""
    return rf"""
SELECT CAST(i AS INTEGER) AS label, l[i + 1] AS class_name
FROM (SELECT list_filter(list_transform(string_split(content, chr(10)),
        lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') AS l
      FROM class_lists WHERE path = '{classes_txt}') x, range(len(l)) r(i)
"""


DEFAULT_SET_CLASSES = "/data/sets/platepics_4%_k5/classes.txt"

CLASS_AUC_SQL = f"""
WITH g AS ({_ROC_GROUPS_SQL}),
a AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, class_id ORDER BY score
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM g
),
t AS (
  SELECT run_id, model_name, class_id, sum(pos) AS positives, sum(neg) AS negatives,
    sum(pos * (neg_below + neg / 2.0)) AS wins
  FROM a GROUP BY run_id, model_name, class_id
)
SELECT t.run_id, t.model_name, t.class_id, n.class_name, t.positives, t.negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM t LEFT JOIN ({class_names_sql(DEFAULT_SET_CLASSES)}) n ON n.label = t.class_id
"""

MACRO_AUC_SQL = f"""
SELECT run_id, model_name, avg(auc) AS macro_auc, count(auc) AS n_classes
FROM ({CLASS_AUC_SQL}) GROUP BY run_id, model_name
"""

BEST_MODEL_BY_AUC_SQL = f"""
SELECT experiment_name, model_name, run_id, macro_auc FROM (
  SELECT r.experiment_name, m.*, row_number() OVER (PARTITION BY r.experiment_name
    ORDER BY m.macro_auc DESC NULLS LAST, m.model_name, m.run_id) AS rn
  FROM ({MACRO_AUC_SQL}) m JOIN runs r USING (run_id)
) WHERE rn = 1
"""

# Compares every positive with every negative.
WINNER_LEAD_BY_CLASS_SQL = f"""
WITH o AS (SELECT run_id, image_path, class_id, is_positive, round(score, 12) AS score FROM ({ONE_VS_REST_SQL})),
p AS (
  SELECT w.experiment_name, w.run_id AS winner_run_id, b.run_id, class_id, image_path, is_positive,
    a.score AS winner, b.score AS other
  FROM ({BEST_MODEL_BY_AUC_SQL}) w JOIN runs r ON r.experiment_name = w.experiment_name AND r.run_id <> w.run_id
  JOIN o a ON a.run_id = w.run_id JOIN o b USING (image_path, class_id, is_positive)
  WHERE b.run_id = r.run_id),
c AS (
  SELECT x.experiment_name, x.winner_run_id, x.run_id, x.class_id, x.image_path AS pos, y.image_path AS neg,
    (sign(x.winner - y.winner) + 1) / 2 AS winner, (sign(x.other - y.other) + 1) / 2 AS other
  FROM p x JOIN p y ON x.run_id = y.run_id AND x.class_id = y.class_id AND x.is_positive AND NOT y.is_positive),
i AS (SELECT run_id, class_id, avg(winner) - avg(other) AS d, true AS is_positive FROM c GROUP BY run_id, class_id, pos
      UNION ALL SELECT run_id, class_id, avg(winner) - avg(other), false FROM c GROUP BY run_id, class_id, neg),
s AS (SELECT run_id, class_id, sqrt(
        var_samp(d) FILTER (is_positive) / count(*) FILTER (is_positive)
        + var_samp(d) FILTER (NOT is_positive) / count(*) FILTER (NOT is_positive)) AS s
      FROM i GROUP BY run_id, class_id)
SELECT experiment_name, winner_run_id, run_id, class_id, count(DISTINCT pos) AS positives,
  count(DISTINCT neg) AS negatives, avg(winner) AS winner_auc, avg(other) AS auc,
  CASE WHEN any_value(s) >= 1e-9 THEN round((avg(winner) - avg(other)) / any_value(s), 6) END AS z
FROM c JOIN s USING (run_id, class_id) GROUP BY experiment_name, winner_run_id, run_id, class_id
HAVING positives > 1 AND negatives > 1
"""

EVALUATE_FINALISTS_SQL = f"""
SELECT experiment_name, model_name, run_id, macro_auc, n_classes, n_models FROM (
  SELECT r.experiment_name, m.*, count(*) OVER (PARTITION BY r.experiment_name) AS n_models,
    row_number() OVER (PARTITION BY r.experiment_name
      ORDER BY m.macro_auc DESC NULLS LAST, m.model_name, m.run_id) AS rn
  FROM ({MACRO_AUC_SQL}) m JOIN runs r USING (run_id)
) WHERE rn = 1
"""

ROC_AUC_BY_EXPERIMENT_SQL = f"""
SELECT r.experiment_name, list({{'model_name': m.model_name, 'run_id': m.run_id, 'macro_auc': m.macro_auc,
  'n_classes': m.n_classes}} ORDER BY m.model_name, m.run_id) AS finalists
FROM ({MACRO_AUC_SQL}) m JOIN runs r USING (run_id) GROUP BY r.experiment_name
"""

ROW_LOSSES_SQL = f"""
WITH z AS (SELECT run_id, model_name, image_path, label, CAST(logits AS DOUBLE[]) AS z
           FROM ({SCORED_ROWS_SQL})),
m AS (SELECT *, list_max(z) AS m, (label >= 0 AND label < len(z)) AS ok FROM z)
SELECT run_id, model_name, image_path, label,
  CASE WHEN ok THEN m + ln(list_sum(list_transform(z, lambda x: exp(x - m)))) - z[label + 1] END AS loss,
  CASE WHEN ok THEN list_position(z, m) - 1 = label END AS correct
FROM m
"""

TEST_ACCURACY_BY_CLASS_SQL = f"""
SELECT run_id, model_name, label, count(*) AS support, count(*) FILTER (WHERE correct) AS correct,
  count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM ({ROW_LOSSES_SQL}) WHERE correct IS NOT NULL
GROUP BY run_id, model_name, label
"""

EPOCH_METRICS_SQL = f"""
WITH b AS (
  SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY image_path) - 1) // 32 AS batch,
    loss, CAST(correct AS INTEGER) AS hit
  FROM ({ROW_LOSSES_SQL}) WHERE loss IS NOT NULL
),
bb AS (SELECT run_id, batch, avg(loss) AS bl, avg(hit) AS ba, count(*) AS n, sum(loss) AS sl,
         sum(hit) AS sh FROM b GROUP BY run_id, batch)
SELECT run_id, sum(n) AS rows, count(*) AS batches, avg(bl) AS loss, avg(ba) AS acc,
  sum(sl) / sum(n) AS loss_by_row, sum(sh) / sum(n) AS acc_by_row
FROM bb GROUP BY run_id
"""


def _top_k_indices_sql(k: int) -> str:
    return (f"list_transform(list_sort(list_transform(probs, lambda p, i: {{'n': -p, 'i': i - 1}}))"
            f"[1:greatest(1, least({k}, len(probs)))], lambda s: CAST(s.i AS INTEGER))")


CONFUSION_MATRIX_SQL = f"""
WITH r AS (SELECT run_id, model_name, label,
             list_position(logits, list_max(logits)) - 1 AS predicted
           FROM ({SCORED_ROWS_SQL}) WHERE logits IS NOT NULL AND len(logits) > 0),
c AS (SELECT run_id, model_name, label, CAST(predicted AS INTEGER) AS predicted, count(*) AS count
      FROM r GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY run_id, label) AS share FROM c
"""

CALIBRATION_BINS_SQL = f"""
WITH p AS (SELECT run_id, model_name, label, list_max(probs) AS confidence,
             list_position(probs, list_max(probs)) - 1 AS predicted
           FROM ({SOFTMAX_SQL}) WHERE probs IS NOT NULL AND len(probs) > 0)
SELECT run_id, model_name, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
  avg(confidence) AS mean_confidence, avg(CAST(predicted = label AS DOUBLE)) AS accuracy
FROM p GROUP BY ALL
"""

TOP_K_SQL = f"""
SELECT run_id, image_path, {_top_k_indices_sql(5)} AS indices
FROM ({SOFTMAX_SQL}) WHERE probs IS NOT NULL
"""

PREDICT_TOP1_SQL = f"""
SELECT run_id, image_path, label, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS predicted,
  list_max(probs) AS prob
FROM ({SOFTMAX_SQL}) WHERE len(probs) > 0
"""

_LABELLED_SQL = """
list_transform(indices, lambda i: {'id': i,
  'class': CASE WHEN len(classes) > i THEN classes[i + 1] ELSE CAST(i AS VARCHAR) END,
  'prob': probs[i + 1]})
"""

LABEL_PREDICTIONS_SQL = f"""
WITH t AS (SELECT *, {_top_k_indices_sql(5)} AS indices FROM ({SOFTMAX_SQL}) WHERE probs IS NOT NULL),
v AS (SELECT run_id, classes FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY version DESC) AS rn
  FROM model_versions WHERE run_id IS NOT NULL) WHERE rn = 1)
SELECT t.run_id, t.image_path, {_LABELLED_SQL} AS predictions
FROM t LEFT JOIN v USING (run_id)
"""

LABELLED_TOPK_FROM_LOGITS_SQL = rf"""
WITH t AS (SELECT *, {_top_k_indices_sql(5)} AS indices FROM ({SOFTMAX_SQL}) WHERE probs IS NOT NULL),
c AS (SELECT list_filter(list_transform(string_split(content, chr(10)),
        lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') AS classes
      FROM class_lists WHERE path = '{DEFAULT_SET_CLASSES}'),
l AS (SELECT t.*, {_LABELLED_SQL} AS predictions FROM t LEFT JOIN c ON TRUE)
SELECT run_id, model_name, image_path, label, predictions,
  list_contains(list_transform(predictions, lambda p: p.id), label) AS hit
FROM l
"""
