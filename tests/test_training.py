"""Training jobs: probability laws, accuracy above chance, repeatability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from foldwise.operators import training
from foldwise.plans import training as jobs


def test_fit_classifier_laws(spark, sf001):
    rows = jobs.fit_classifier(spark, sf001).collect()
    n_classes = jobs.class_count(spark, sf001, jobs.DEFAULT_SET_ROOT)
    assert rows
    for r in rows:
        assert len(r.probs) == n_classes and abs(sum(r.probs) - 1) < 1e-6
        assert all(0 <= p <= 1 for p in r.probs)
        assert r.predicted == int(np.argmax(r.probs))
    labelled = [r for r in rows if r.label is not None]
    acc = sum(r.predicted == r.label for r in labelled) / len(labelled)
    assert acc >= 3.0 / n_classes
    again = {r.path: r.predicted for r in jobs.fit_classifier(spark, sf001).collect()}
    assert again == {r.path: r.predicted for r in rows}


def test_mlp_parameters_reproduce_probabilities(spark):
    rng = np.random.default_rng(0)
    x = rng.random((40, 6))
    y = (x[:, 0] > 0.5).astype(int) + (x[:, 1] > 0.5).astype(int)
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(f"p{i}", int(y[i]), Vectors.dense(x[i])) for i in range(40)],
                               ["path", "label", "features"])
    model, log = training.fit_epochs(df, None, [6, 5, 4, 3], epochs=2, seed=1)
    _, slow = training.fit_epochs(df, None, [6, 5, 4, 3], epochs=2, seed=1, learning_rate=0.0001)
    assert log.train_loss[0] == slow.train_loss[0] > slow.train_loss[1] > log.train_loss[1]
    got = {r.path: r.probs for r in training.score(model, df).collect()}
    h = x
    params = training.mlp_parameters(model)
    for i, (w, b) in enumerate(params):
        z = h @ w + b
        h = 1 / (1 + np.exp(-z)) if i < len(params) - 1 else z
    probs = np.exp(h - h.max(axis=1, keepdims=True))
    probs /= probs.sum(axis=1, keepdims=True)
    for i in range(40):
        assert np.allclose(got[f"p{i}"], probs[i], atol=1e-9)


def test_grid_search_writes_tracker_tables(spark, sf001, tmp_out):
    out = jobs.run_grid_search(spark, sf001, architectures={"ConvNetB": 2}, hidden_units=(16,),
                               learning_rates=("0.001",), epochs=3, seed=7, out_dir=tmp_out).collect()
    assert {r.fold for r in out} == {f"fold{i}" for i in range(5)}
    assert all(r.train_loss >= 0 and 0 <= r.val_acc <= 1 for r in out)
    runs = spark.read.parquet(f"{tmp_out}/runs")
    about, = runs.filter(F.col("run_name") == "experiment_metadata").collect()
    assert about.tags == {"random_seed": "7"}
    log = spark.read.parquet(f"{tmp_out}/metric_log")
    assert log.filter("key = 'val_acc'").count() == 3 * len(out)


def test_expand_grid(spark):
    grid = training.expand_grid(spark, {"A": 3, "B": 2}, [8, 16], ["0.0001", "0.001"], list(range(5))).collect()
    assert len(grid) == 40
    assert {g.config for g in grid} == {"hu=8,lr=0.0001", "hu=8,lr=0.001", "hu=16,lr=0.0001", "hu=16,lr=0.001"}
    assert "A_hu8_lr0.0001_fold0" in {g.run_name for g in grid}
    assert len({g.run_name for g in grid}) == 40


def test_finalists_score_the_test_images(spark, sf001):
    chosen = jobs.latest_finalists(spark, sf001, jobs.DEFAULT_SET_ROOT)
    rows = jobs.predict_probabilities(spark, sf001, epochs=2).collect()
    assert {r.model for r in rows} == {f"{c['architecture']}_hu{c['hu']}_lr{c['lr']}" for c in chosen}
    assert len({(r.model, r.path) for r in rows}) == len(rows)
    assert all(abs(sum(r.probs) - 1) < 1e-6 and "/test/" in r.path for r in rows)


def test_resume_trains_only_what_is_missing(spark, sf001, tmp_out):
    import datetime as dt

    from foldwise.operators import tracking
    from foldwise.sources.tables import read_table
    # Runs made up for the test: one of four is finished, one combination was never started.
    t = dt.datetime(2025, 1, 1)
    run = lambda exp, name, status, params: (name + exp, 7, exp, name, status, t, None, {}, params)
    rows = [run("e1", "ConvNetB_hu8_lr0.001_fold0", "FINISHED", {"epochs": "1"}),
            run("e1", "ConvNetB_hu8_lr0.001_fold1", "FAILED", {"epochs": "2"}),
            run("e1", "ConvNetB_hu8_lr1e-4_fold0", "RUNNING", {"epochs": "x"}),
            run("e1", "experiment_metadata", "FINISHED", {}),
            run("e2", "ConvNetB_hu8_lr0.001_fold1", "finished", {"epochs": "2"})]
    runs = spark.createDataFrame(rows, tracking.RUNS_SCHEMA)
    cells = {(r.experiment_name, r.run_name, r.epochs) for r in training.open_cells(runs).collect()}
    assert cells == {("e1", "ConvNetB_hu8_lr0.001_fold1", 2), ("e1", "ConvNetB_hu8_lr1e-4_fold0", 2),
                     ("e1", "ConvNetB_hu8_lr1e-4_fold1", 2), ("e2", "ConvNetB_hu8_lr0.001_fold1", 2)}
    data = f"{tmp_out}/data"
    runs.write.parquet(f"{data}/runs.parquet")
    for table in ("image_files", "class_lists"):
        read_table(spark, sf001, table).write.parquet(f"{data}/{table}.parquet")
    out = jobs.resume_grid_search(spark, data, out_dir=f"{tmp_out}/out", at_once=2).collect()
    assert {(r.experiment_name, r.run_name) for r in out} == {c[:2] for c in cells}
    assert all(r.train_loss >= 0 and 0 <= r.val_acc <= 1 and r.status == "FINISHED" for r in out)
    same = {(r.train_loss, r.val_acc) for r in out if r.run_name == "ConvNetB_hu8_lr0.001_fold1"}
    assert len(same) == 1
    logged = spark.read.parquet(f"{tmp_out}/out/runs")
    assert {r.experiment_id for r in logged.collect()} == {7} and logged.count() == 4
    log = spark.read.parquet(f"{tmp_out}/out/metric_log")
    assert log.where("key = 'val_loss'").count() == 8
    assert jobs.resume_grid_search(spark, data, out_dir=f"{tmp_out}/out").count() == 0


def test_cells_that_differ_in_epochs_share_a_fit(spark, sf001, monkeypatch):
    fits, fit = [], training.epoch_models
    monkeypatch.setattr(training, "epoch_models", lambda *a, **k: fits.append(a) or fit(*a, **k))
    cell = {"architecture": "ConvNetB", "depth": 2, "hu": 8, "lr": "0.0001", "fold": 0}
    short, long = jobs.fit_cells(spark, sf001, jobs.DEFAULT_SET_ROOT, [cell | {"epochs": e} for e in (1, 3)], 7)
    alone, = jobs.fit_cells(spark, sf001, jobs.DEFAULT_SET_ROOT, [cell | {"epochs": 1}], 7)
    assert len(fits) == 2
    assert len(short["log"].val_loss) == 1 and len(long["log"].val_loss) == 3
    assert np.allclose(short["model"].weights.toArray(), alone["model"].weights.toArray())


def test_small_features_take_one_task(spark):
    rows = spark.range(0, 100, 1, 8)
    packed = training.cache_features(rows, 100)
    assert packed.rdd.getNumPartitions() == 1 and packed.count() == 100
    packed.unpersist()


def test_folds_share_a_pass_over_the_images_and_a_table_of_models(spark, sf001, tmp_out, monkeypatch):
    passes, features = [], training.image_features
    monkeypatch.setattr(training, "image_features", lambda *a, **k: passes.append(a) or features(*a, **k))
    jobs.run_grid_search(spark, sf001, architectures={"ConvNetB": 2}, hidden_units=(8,), learning_rates=("0.0001",),
                         epochs=2, out_dir=tmp_out)
    assert len(passes) == 1
    runs = [r.run_id for r in spark.read.parquet(f"{tmp_out}/runs").where("run_name like 'ConvNet%'").collect()]
    saved = spark.read.parquet(f"{tmp_out}/saved_models").collect()
    assert len(runs) == 5 and sorted(runs) == sorted(r.run_id for r in saved)
    model, classes = jobs.load_run_model(spark, f"{tmp_out}/saved_models", runs[0])
    assert len(classes) == jobs.class_count(spark, sf001, jobs.DEFAULT_SET_ROOT) == model.numClasses
    weights = {r.run_id: r.weights for r in saved}
    assert np.allclose(model.weights.toArray(), weights[runs[0]])


def test_scanned_folds_equal_each_folder(spark, sf001):
    from foldwise.plans import datasets
    sets = [(0, "train"), (1, "val")]
    both = datasets.scan_folds(spark, sf001, jobs.DEFAULT_SET_ROOT, sets)
    for fold, split in sets:
        alone = datasets.scan_image_folder(spark, sf001, jobs.DEFAULT_SET_ROOT, fold, split)
        part = both.where((F.col("fold") == fold) & (F.col("split") == split))
        assert sorted(part.select("path", "label").collect()) == sorted(alone.select("path", "label").collect())
