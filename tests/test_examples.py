"""Worked examples with exact expected values, built from small inputs."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from foldwise.operators import evaluation as ev
from foldwise.operators import splits, tracking


def _samples(spark, sizes: dict[str, int]):
    rows = [(f"/raw/{c}/{i}.jpg", c) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "path string, class_name string")


def test_split_counts_for_90_and_100(spark):
    out = splits.train_val_test_split(_samples(spark, {"a": 100, "b": 90})).collect()
    got = collections.Counter((r.class_name, r.split) for r in out)
    assert [got[("a", s)] for s in ("train", "val", "test")] == [70, 15, 15]
    assert [got[("b", s)] for s in ("train", "val", "test")] == [62, 13, 15]


def test_holdout_then_folds_of_100(spark):
    rows = splits.kfold_rows(_samples(spark, {"a": 1000}), 0.1, 0.15, 5, 42).collect()
    assert sum(r.split == "test" for r in rows) == 15
    val = collections.Counter(r.fold for r in rows if r.split == "val")
    assert sorted(val.values()) == [17] * 5
    held = splits.holdout_split(_samples(spark, {"a": 100})).collect()
    assert sum(r.is_test for r in held) == 15


def test_batch_means_differ_from_row_means(spark):
    # Correct flags in batches [1, 1, 1, 1] and [0]: 0.5 by batch, 0.8 by row.
    rows = [("r", f"img{i}", 0, 0.1, flag) for i, flag in enumerate([True, True, True, True, False])]
    losses = spark.createDataFrame(rows, "run_id string, image_path string, label int, loss double, correct boolean")
    r = ev.epoch_metrics(losses, batch_size=4).collect()[0]
    assert (r.rows, r.batches) == (5, 2)
    assert r.acc == pytest.approx(0.5) and r.acc_by_row == pytest.approx(0.8)


def test_macro_auc_winner(spark):
    aucs = spark.createDataFrame(
        [("run1", "model1", 0, 0.9), ("run1", "model1", 1, 0.85), ("run2", "model2", 0, 0.8),
         ("run2", "model2", 1, 0.75), ("run2", "model2", 2, None)],
        "run_id string, model_name string, class_id int, auc double")
    macro = {r.run_id: r for r in ev.macro_auc(aucs).collect()}
    assert macro["run1"].macro_auc == pytest.approx(0.875) and macro["run2"].macro_auc == pytest.approx(0.775)
    assert macro["run2"].n_classes == 2
    runs = spark.createDataFrame([("run1", "e"), ("run2", "e")], "run_id string, experiment_name string")
    best = ev.best_model_by_auc(ev.macro_auc(aucs), runs).collect()
    assert [(b.model_name, b.run_id) for b in best] == [("model1", "run1")]


def test_learning_curve_rows(spark):
    t = dt.datetime(2025, 1, 1)
    values = {"train_loss": [.8, .6, .4, .3, .2], "train_acc": [.2, .4, .6, .7, .8],
              "val_loss": [.9, .7, .5, .4, .35], "val_acc": [.15, .35, .55, .65, .75]}
    log = spark.createDataFrame([("r", k, v, i, t) for k, vs in values.items() for i, v in enumerate(vs)],
                                "run_id string, key string, value double, step long, ts timestamp")
    runs = spark.createDataFrame([("r",)], "run_id string")
    rows = sorted(tracking.learning_curves(runs, log).collect(), key=lambda r: r.step)
    assert [r.step for r in rows] == [0, 1, 2, 3, 4]
    assert [r.val_acc for r in rows] == values["val_acc"]


def test_row_losses_edge_rows(spark):
    df = spark.createDataFrame(
        [("r", "a", 0, [0.0, 0.0]), ("r", "b", 5, [1.0, 2.0]), ("r", "c", 1, None), ("r", "d", 1, [3.0, 3.0]),
         ("r", "d", 1, [3.0, 3.0])],
        "run_id string, image_path string, label int, logits array<float>").withColumn("model_name", ev.F.lit("m"))
    got = {r.image_path: r for r in ev.row_losses(df).collect()}
    assert len(got) == 4
    import math
    assert got["a"].loss == pytest.approx(math.log(2)) and got["a"].correct is True
    assert got["b"].loss is None and got["b"].correct is None
    assert got["c"].loss is None and got["c"].correct is None
    assert got["d"].correct is False


def test_compare_curves_pairs_by_tags(spark):
    # Runs made up for the test: a1/b1 pair (b1 failed), a2 lacks its fold tag.
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame(
        [("a1", "e", "FINISHED", {"architecture": "ConvNetA", "config": "c", "fold": "fold0"}),
         ("b1", "e", "FAILED", {"architecture": "ConvNetB", "config": "c", "fold": "fold0"}),
         ("a2", "e", "FINISHED", {"architecture": "ConvNetA", "config": "c"}),
         ("b2", "e", "FINISHED", {"architecture": "ConvNetB", "config": "d", "fold": "fold0"})],
        "run_id string, experiment_name string, status string, tags map<string,string>"
    ).selectExpr("*", "'x' AS run_name", "CAST(NULL AS timestamp) AS start_time")
    log = spark.createDataFrame([(r, "val_acc", v, s, t) for r, v in (("a1", 0.5), ("b1", 0.6), ("a2", 0.7), ("b2", 0.8))
                                 for s in (0, 1)] + [("a1", "val_acc", 0.9, 2, t)],
                                "run_id string, key string, value double, step long, ts timestamp")
    out = tracking.compare_curves(runs, log).collect()
    assert sorted((r.run_a, r.run_b, r.step) for r in out) == [("a1", "b1", 0), ("a1", "b1", 1)]
    assert all(r.a_val_acc == 0.5 and r.b_val_acc == 0.6 for r in out)
