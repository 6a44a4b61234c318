"""Run-log and selection jobs against DuckDB statements, plus worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import Row, functions as F

from foldwise.operators import repeats, selection, tracking
from foldwise.plans import runs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.finished_runs, tracking.FINISHED_RUNS_SQL),
    (jobs.learning_curves, tracking.LEARNING_CURVES_SQL),
    (jobs.compare_curves, tracking.COMPARE_CURVES_SQL),
    (jobs.run_status_report, tracking.RUN_STATUS_REPORT_SQL),
    (jobs.training_cost_by_config, tracking.TRAINING_COST_BY_CONFIG_SQL),
    (jobs.ingest_run_log, tracking.INGEST_RUN_LOG_SQL),
    (jobs.drop_overfit_runs, selection.DROP_OVERFIT_RUNS_SQL),
    (jobs.average_folds, selection.AVERAGE_FOLDS_SQL),
    (jobs.score_configs, selection.SCORE_CONFIGS_SQL),
    (jobs.best_config_per_architecture, selection.BEST_CONFIG_PER_ARCHITECTURE_SQL),
    (jobs.best_run_per_config, selection.BEST_RUN_PER_CONFIG_SQL),
    (jobs.select_finalists, selection.SELECT_FINALISTS_SQL),
    (jobs.config_leaderboard, selection.CONFIG_LEADERBOARD_SQL),
    (jobs.reproducibility_report, repeats.REPRODUCIBILITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, which):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_drop_overfit_example(spark):
    df = spark.createDataFrame(
        [("e", "r0", "A", "c", "fold0", 0.5, 0.4, 0.8), ("e", "r1", "A", "c", "fold1", 0.6, 1.0, 0.8),
         ("e", "r2", "A", "c", "fold2", 0.7, 0.5, 0.8)],
        "experiment_name string, run_id string, architecture string, config string, fold string,"
        " train_loss double, val_loss double, val_acc double")
    out = {r.run_id: r.loss_diff for r in selection.drop_overfit_runs(df, 0.25).collect()}
    assert set(out) == {"r0", "r2"}
    assert out["r0"] == pytest.approx(0.1) and out["r2"] == pytest.approx(0.2)


def test_average_and_score_examples(spark):
    df = spark.createDataFrame(
        [("e", "A", "hu=8,lr=0.001", 0.5, 0.8), ("e", "A", "hu=8,lr=0.001", 0.6, 0.75),
         ("e", "B", "hu=16,lr=0.0001", 0.7, 0.7), ("e", "B", "hu=16,lr=0.0001", 0.8, 0.65)],
        "experiment_name string, architecture string, config string, val_loss double, val_acc double")
    avg = {r.architecture: r for r in selection.average_folds(df).collect()}
    assert avg["A"].folds == 2 and avg["A"].avg_val_loss == pytest.approx(0.55)
    assert avg["A"].avg_val_acc == pytest.approx(0.775)
    assert avg["B"].avg_val_loss == pytest.approx(0.75) and avg["B"].avg_val_acc == pytest.approx(0.675)

    two = spark.createDataFrame([("e", "A", "c1", 1, 0.5, 0.8), ("e", "B", "c2", 1, 0.7, 0.6)],
                                "experiment_name string, architecture string, config string,"
                                " folds long, avg_val_loss double, avg_val_acc double")
    scores = {r.architecture: r.score for r in selection.score_configs(two).collect()}
    assert scores == {"A": pytest.approx(1.0), "B": pytest.approx(0.0)}
    lone = selection.score_configs(two.filter("architecture = 'A'")).collect()
    assert lone[0].score == pytest.approx(1.0)


def test_best_config_example(spark):
    df = spark.createDataFrame([("e", "A", "c1", 0.9), ("e", "A", "c2", 0.7), ("e", "B", "c3", 0.8),
                                ("e", "B", "c4", 0.6), ("e", "B", "c0", None)],
                               "experiment_name string, architecture string, config string, score double")
    got = sorted((r.architecture, r.score) for r in selection.best_config_per_architecture(df).collect())
    assert got == [("A", 0.9), ("B", 0.8)]


def test_best_run_requires_candidate(spark):
    best = spark.createDataFrame([("e", "A", "hu=8,lr=0.001")],
                                 "experiment_name string, architecture string, config string")
    cand = spark.createDataFrame([("e", "A", "hu=16,lr=0.001", "r1", 0.5)],
                                 "experiment_name string, architecture string, config string,"
                                 " run_id string, val_acc double")
    with pytest.raises(Exception):
        selection.best_run_per_config(best, cand).collect()


def test_unknown_experiment_fails(spark, sf001):
    with pytest.raises(ValueError):
        jobs.finished_runs(spark, sf001, experiment_name="no-such-experiment")


def test_finished_runs_last_value_rules(spark):
    runs = spark.createDataFrame(
        [Row(run_id="r", experiment_id=1, experiment_name="e", run_name="x", status="FINISHED",
             start_time=None, tags={"architecture": "A"}, params={})],
        "run_id string, experiment_id long, experiment_name string, run_name string,"
        " status string, start_time timestamp, tags map<string,string>, params map<string,string>")
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    t1 = dt.datetime(2025, 1, 2)
    log = spark.createDataFrame(
        [("r", "val_loss", 0.3, 1, t0), ("r", "val_loss", 0.9, 0, t1),   # higher step wins
         ("r", "val_acc", 0.2, 2, t0), ("r", "val_acc", 0.4, 2, t1),     # later ts wins
         ("r", "train_loss", 0.1, 3, t0), ("r", "train_loss", float("nan"), 3, t0),  # NaN last
         ("zz", "val_acc", 1.0, 9, t1)],                                  # unknown run ignored
        "run_id string, key string, value double, step long, ts timestamp")
    row = tracking.finished_runs(runs, log).collect()[0]
    assert row.val_loss == 0.3 and row.val_acc == 0.4 and row.train_loss is None
    assert row.architecture == "A" and row.config is None


def test_ingest_run_log_rerun_adds_identical_version(spark, sf001, tmp_out):
    from foldwise.plans import outputs
    first = jobs.ingest_run_log(spark, sf001, out_dir=tmp_out)
    rows = sorted(tuple(r) for r in first.collect())
    jobs.ingest_run_log(spark, sf001, out_dir=tmp_out)
    again = outputs.latest_parquet(spark, f"{tmp_out}/metric_log_clean").select(first.columns)
    assert sorted(tuple(r) for r in again.collect()) == rows
    quarantine = outputs.latest_parquet(spark, f"{tmp_out}/metric_log_quarantine").collect()
    assert all(r.reason == "unknown_run" for r in quarantine)


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_approx_quantiles_rank_bound(spark, which):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    groups = {}
    for r in jobs.finished_runs(spark, data_dir).collect():
        if r.val_acc is not None and r.architecture is not None and r.config is not None:
            groups.setdefault((r.architecture, r.config), []).append(r.val_acc)
    got = jobs.approx_metric_quantiles(spark, data_dir).collect()
    assert {(g.architecture, g.config) for g in got} == set(groups)
    for g in got:
        values = sorted(groups[(g.architecture, g.config)])
        n = len(values)
        assert g.n == n
        for q, v in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_first_difference_between_repeated_runs(spark):
    # Runs made up for the test: "same" repeats, "late" differs at epoch 1, "short" lacks epoch 1 once, "one" is alone.
    runs, log = [], []
    for e, start in enumerate(("2025-03-01_00-00-00", "2025-03-02_00-00-00")):
        for name in ("same", "late", "short", "one")[:4 - e]:
            run = f"{name}{e}"
            runs.append((run, f"set_{start}", name, "FINISHED", {}, {}))
            log += [(run, "val_acc", 0.5 + (e * s if name == "late" else 0), s, t) for s in range(2) for t in (0, 0)
                    if not (name == "short" and e and s)]
    runs = spark.createDataFrame(runs, "run_id string, experiment_name string, run_name string, status string, "
                                       "tags map<string,string>, params map<string,string>").withColumn(
        "start_time", F.current_timestamp())
    log = spark.createDataFrame(log, "run_id string, key string, value double, step long, ts long")
    rows = {r.run_name: r for r in repeats.reproducibility_report(runs, log).collect()}
    assert {n: (r.dataset, r.random_seed, r.runs, r.first_difference, r.repeats) for n, r in rows.items()} == {
        "same": ("set", None, 2, None, True), "late": ("set", None, 2, 1, False),
        "short": ("set", None, 2, 1, False), "one": ("set", None, 1, None, None)}
