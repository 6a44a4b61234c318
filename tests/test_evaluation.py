"""Evaluation jobs against DuckDB statements, plus worked examples."""

from __future__ import annotations

import os

import pytest

from foldwise.functions import arrays
from foldwise.operators import evaluation as ev
from foldwise.plans import evaluation as jobs
from foldwise.sources import class_lists
from tests.oracle import assert_same

CASES = [
    (jobs.softmax, ev.SOFTMAX_SQL),
    (jobs.one_vs_rest, ev.ONE_VS_REST_SQL),
    (jobs.roc_curve, ev.ROC_CURVE_SQL),
    (jobs.class_auc, ev.CLASS_AUC_SQL),
    (jobs.roc_auc_by_experiment, ev.ROC_AUC_BY_EXPERIMENT_SQL),
    (jobs.macro_auc, ev.MACRO_AUC_SQL),
    (jobs.winner_lead_by_class, ev.WINNER_LEAD_BY_CLASS_SQL),
    (jobs.best_model_by_auc, ev.BEST_MODEL_BY_AUC_SQL),
    (jobs.evaluate_finalists, ev.EVALUATE_FINALISTS_SQL),
    (jobs.test_accuracy_by_class, ev.TEST_ACCURACY_BY_CLASS_SQL),
    (jobs.row_losses, ev.ROW_LOSSES_SQL),
    (jobs.epoch_metrics, ev.EPOCH_METRICS_SQL),
    (jobs.top_k, ev.TOP_K_SQL),
    (jobs.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (jobs.calibration_bins, ev.CALIBRATION_BINS_SQL),
    (jobs.predict_top1, ev.PREDICT_TOP1_SQL),
    (jobs.label_predictions, ev.LABEL_PREDICTIONS_SQL),
    (jobs.labelled_topk_from_logits, ev.LABELLED_TOPK_FROM_LOGITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_matches_duckdb(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_load_class_lists_matches_duckdb(spark, sf001):
    from tests.oracle import assert_same as same
    same(class_lists.load_class_lists(spark.read.parquet(f"{sf001}/class_lists.parquet")),
         class_lists.LOAD_CLASS_LISTS_SQL, sf001)


def _logits(spark, rows):
    return spark.createDataFrame(
        [(f"run{r}", "m", f"img{i}", lab, z) for i, (r, lab, z) in enumerate(rows)],
        "run_id string, model_name string, image_path string, label int, logits array<float>")


def test_softmax_examples(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1000.0, 1001.0, 1002.0],), ([0.0, 0.0, 0.0],),
                                ([],), (None,)], "z array<double>")
    out = [r.p for r in df.select(arrays.softmax("z").alias("p")).collect()]
    for p in out[:2]:
        assert p == pytest.approx([0.090031, 0.244728, 0.665241], abs=1e-6)
    assert out[2] == pytest.approx([1 / 3] * 3)
    assert out[3] == [] and out[4] is None


def test_top_k_examples(spark):
    df = spark.createDataFrame([([0.1, 0.5, 0.2, 0.15, 0.05], 3), ([0.3, 0.5, 0.2], 10),
                                ([0.3, 0.5, 0.2], 0), ([0.3, 0.5, 0.2], -5),
                                ([0.1, 0.5, 0.2, 0.3, 0.05], 3), ([0.2, 0.4, 0.4], 2)],
                               "p array<double>, k int")
    got = [r.i for r in df.select(arrays.top_k("p", df.k).alias("i")).collect()]
    assert got == [[1, 2, 3], [1, 0, 2], [1], [1], [1, 3, 2], [1, 2]]


def test_label_examples(spark):
    df = spark.createDataFrame([([1, 2, 0], ["apple", "banana", "cherry", "date", "elderberry"]),
                                ([0, 3, 4], ["apple", "banana"]), ([], None), ([0, 1], None)],
                               "i array<int>, c array<string>")
    probs = [0.1, 0.2, 0.3, 0.2, 0.2]
    out = df.select(arrays.label_indices("i", F_lit(probs), "c").alias("x")).collect()
    names = [[e["class"] for e in r.x] for r in out]
    assert names == [["banana", "cherry", "apple"], ["apple", "3", "4"], [], ["0", "1"]]


def F_lit(values):
    from pyspark.sql import functions as F
    return F.array(*[F.lit(v) for v in values])


def test_auc_examples(spark):
    # Labels 0, 0, 1, 1 with class-1 scores .1, .4, .35, .8 give 0.75.
    import math
    rows = []
    for lab, s in [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]:
        rows.append(("r", lab, [0.0, math.log(s / (1 - s))]))
    df = _logits(spark, rows).withColumn("run_id", __import__("pyspark.sql.functions").sql.functions.lit("r"))
    auc = {r.class_id: r.auc for r in ev.class_auc(df).collect()}
    assert auc[1] == pytest.approx(0.75)
    flat = _logits(spark, [("r", 0, [1.0, 1.0]), ("r", 1, [1.0, 1.0]), ("r", 1, [1.0, 1.0])])
    flat = flat.withColumn("run_id", __import__("pyspark.sql.functions").sql.functions.lit("r"))
    assert {r.auc for r in ev.class_auc(flat).collect()} == {0.5}
    none = _logits(spark, [("r", 0, [1.0, 2.0]), ("r", 0, [2.0, 1.0])])
    none = none.withColumn("run_id", __import__("pyspark.sql.functions").sql.functions.lit("r"))
    got = {r.class_id: r.auc for r in ev.class_auc(none).collect()}
    assert got[1] is None and got[0] is None


def test_approx_auc_close_to_exact(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {(r.run_id, r.class_id): r for r in jobs.class_auc(spark, data_dir).collect()}
    approx = jobs.approx_class_auc(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.run_id, r.class_id)]
        assert (r.positives, r.negatives) == (e.positives, e.negatives)
        assert (r.auc is None) == (e.auc is None)
        if r.auc is not None:
            assert abs(r.auc - e.auc) <= 0.005


def test_auc_equals_pairwise_definition(spark):
    import random
    rnd = random.Random(7)
    rows = [("r", rnd.randrange(3), [rnd.choice([0.0, 0.5, 1.0, 2.0]) for _ in range(3)]) for _ in range(60)]
    df = _logits(spark, rows)
    from pyspark.sql import functions as F
    df = df.withColumn("run_id", F.lit("r"))
    got = {r.class_id: r.auc for r in ev.class_auc(df).collect()}
    probs = {r.image_path: (r.label, r.probs) for r in ev.probabilities(df).collect()}
    for c in range(3):
        pos = [round(p[c], 12) for lab, p in probs.values() if lab == c]
        neg = [round(p[c], 12) for lab, p in probs.values() if lab != c]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[c] == pytest.approx(wins / (len(pos) * len(neg)))


def test_results_do_not_depend_on_partitioning(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    logits = spark.read.parquet(f"{data_dir}/test_logits.parquet")
    a = sorted(tuple(r) for r in ev.roc_curve(logits).collect())
    b = sorted(tuple(r) for r in ev.roc_curve(logits.repartition(11, "image_path")).collect())
    assert a == b
    c = sorted(tuple(r) for r in ev.auc_from_groups(ev.score_groups(ev.one_vs_rest(logits.repartition(3)))).collect())
    d = sorted(tuple(r) for r in ev.auc_from_groups(ev.score_groups(ev.one_vs_rest(logits))).collect())
    assert c == d


def test_evaluate_finalists_logs_roc_analysis(spark, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    winners = jobs.evaluate_finalists(spark, data_dir, out_dir=tmp_out).collect()
    metrics = spark.read.parquet(f"{tmp_out}/metric_log").collect()
    tags = spark.read.parquet(f"{tmp_out}/run_tags").collect()
    runs = {r.run_id: r for r in spark.read.parquet(f"{data_dir}/runs.parquet").collect()}
    assert metrics and all(m.key.startswith("AUC_") and runs[m.run_id].run_name == "experiment_roc_analysis"
                           for m in metrics)
    assert all(t.tags["analysis_type"] == "roc_evaluation" for t in tags)
    assert {runs[t.run_id].experiment_name for t in tags} <= {w.experiment_name for w in winners}


def test_labelled_predictions_table(spark, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = jobs.labelled_topk_from_logits(spark, data_dir, out_dir=tmp_out)
    assert out.count() == spark.read.parquet(f"{tmp_out}/predictions").count()


LOGITS = "run_id string, model_name string, image_path string, label int, logits array<float>"


def _one_image(spark):
    return spark.createDataFrame([("r", "m", "a.png", 0, [0.5, 0.1])], LOGITS)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_curves_are_ordered_without_joins(spark):
    """Offsets of parts of a curve would be collected for a join: nearly one row per score."""
    assert "Join" not in _plan(ev.roc_curve(_one_image(spark)))


def test_winner_lead_makes_its_score_rows_once(spark):
    runs = spark.createDataFrame([("r", "e")], "run_id string, experiment_name string")
    assert _plan(ev.winner_lead_by_class(_one_image(spark), runs)).count("Generate explode(sequence(") == 1
