"""Registry jobs against DuckDB statements, plus replayed lifecycle examples."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from foldwise.operators import lifecycle
from foldwise.plans import registry as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.current_aliases, lifecycle.CURRENT_ALIASES_SQL),
    (jobs.assign_aliases, lifecycle.ASSIGN_ALIASES_SQL),
    (jobs.promote_challengers, lifecycle.PROMOTE_CHALLENGERS_SQL),
    (jobs.resolve_serving_version, lifecycle.RESOLVE_SERVING_VERSION_SQL),
    (jobs.champion_history, lifecycle.CHAMPION_HISTORY_SQL),
    (jobs.registry_snapshot, lifecycle.REGISTRY_SNAPSHOT_SQL),
    (jobs.register_versions, jobs.REGISTER_VERSIONS_SQL),
    (jobs.register_best_model, jobs.REGISTER_BEST_MODEL_SQL),
    (jobs.pick_best_manual, jobs.PICK_BEST_MANUAL_SQL),
    (jobs.replay_releases, jobs.REPLAY_RELEASES_SQL),
    (jobs.roll_back_champions, jobs.ROLL_BACK_CHAMPIONS_SQL),
    (jobs.model_lineage, jobs.MODEL_LINEAGE_SQL),
    (jobs.shadow_test_versions, jobs.SHADOW_TEST_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_matches_duckdb(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, data_dir), sql, data_dir)


VERSIONS = "model_name string, version int, run_id string, source string, classes array<string>, " \
           "created_at timestamp, updated_at timestamp"
EVENTS = "model_name string, alias string, version int, seq long, ts timestamp"


def _versions(spark, rows):
    return spark.createDataFrame(rows, VERSIONS)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def test_register_three_then_promote(spark):
    t = dt.datetime(2025, 1, 1)
    versions = _versions(spark, [("m", v, f"r{v}", "s", None, t, t) for v in (1, 2, 3)])
    empty = _events(spark, [])
    result, events = lifecycle.assign_aliases(versions, empty)
    rows = sorted((r.version, r.alias, r.final_champion, r.final_challenger) for r in result.collect())
    assert rows == [(1, "champion", 1, 3), (2, "challenger", 1, 3), (3, "challenger", 1, 3)]
    assert [r.seq for r in events.orderBy("seq").collect()] == [1, 2, 3]
    promoted, new = lifecycle.promote_challengers(events)
    p = promoted.collect()[0]
    assert (p.old_champion, p.new_champion, p.prev_champion) == (1, 3, 1)
    live = {r.alias: r.version for r in lifecycle.current_aliases(events.unionByName(new)).collect()}
    assert live == {"champion": 3, "prev_champion": 1}
    assert [r.seq for r in new.orderBy("seq").collect()] == [4, 5, 6]


def test_resolve_falls_back_to_latest_update(spark):
    versions = _versions(spark, [("m", 1, "r1", "s", ["a"], dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)),
                                 ("m", 2, "r2", "s", ["a"], dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1))])
    r = lifecycle.resolve_serving_version(versions, _events(spark, [])).collect()[0]
    assert (r.version, r.served_alias) == (1, "latest")
    events = _events(spark, [("m", "champion", 9, 1, dt.datetime(2025, 1, 1)),     # unregistered
                             ("m", "challenger", 2, 2, dt.datetime(2025, 1, 1))])
    r = lifecycle.resolve_serving_version(versions, events).collect()[0]
    assert (r.version, r.served_alias) == (2, "challenger")


def test_champion_tenures(spark):
    t = dt.datetime(2025, 1, 1)
    events = _events(spark, [("m", "champion", 1, 1, t), ("m", "champion", 1, 2, t),
                             ("m", "champion", 1, 2, t), ("m", "champion", None, 3, t),
                             ("m", "champion", 1, 4, t), ("m", "champion", 2, 6, t),
                             ("m", "Champion", 5, 7, t)])
    got = sorted((r.version, r.from_seq, r.to_seq, r.tenure_number)
                 for r in lifecycle.champion_history(events).collect())
    assert got == [(1, 1, 3, 1), (1, 4, 6, 2), (2, 6, None, 3)]


def test_register_writes_registry(spark, sf001, tmp_out):
    out = jobs.register_best_model(spark, sf001, out_dir=tmp_out).collect()
    stored = spark.read.parquet(f"{tmp_out}/model_versions").collect()
    assert len(stored) == len(out)
    assert all(r.source == f"runs:/{r.run_id}/onnx_model" for r in stored)
    labels = spark.read.parquet(f"{tmp_out}/class_lists").collect()
    assert all(r.path.endswith("/artifacts/labels.json") and '"classes"' in r.content for r in labels)
    events = spark.read.parquet(f"{tmp_out}/alias_events").collect()
    base = spark.read.parquet(f"{sf001}/alias_events.parquet").agg({"seq": "max"}).collect()[0][0]
    assert sorted(e.seq for e in events) == list(range(base + 1, base + 1 + len(events)))


def test_alias_jobs_append_events(spark, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    base = spark.read.parquet(f"{data_dir}/alias_events.parquet").agg({"seq": "max"}).collect()[0][0]
    promoted = jobs.promote_challengers(spark, data_dir, out_dir=f"{tmp_out}/p").collect()
    events = spark.read.parquet(f"{tmp_out}/p/alias_events").collect() if promoted else []
    per_model = {p.model_name: p for p in promoted}
    for e in events:
        p = per_model[e.model_name]
        assert e.seq > base
        assert (e.alias, e.version) in {("champion", p.new_champion), ("prev_champion", p.prev_champion),
                                        ("challenger", None)}
    assigned = jobs.assign_aliases(spark, data_dir, out_dir=f"{tmp_out}/a").collect()
    if assigned:
        new = spark.read.parquet(f"{tmp_out}/a/alias_events").collect()
        assert sorted(e.seq for e in new) == list(range(base + 1, base + 1 + len(new)))
        assert {(e.model_name, e.version) for e in new} == {(a.model_name, a.version) for a in assigned}


def test_jobs_go_on_from_their_own_output(spark, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    first = jobs.register_best_model(spark, data_dir, model_name="fresh", out_dir=tmp_out).collect()
    again = jobs.register_best_model(spark, data_dir, model_name="fresh", out_dir=tmp_out).collect()
    assert first and not again
    assert spark.read.parquet(f"{tmp_out}/model_versions").count() == len(first)
    served = lambda: {r.model_name: (r.version, r.served_alias) for r in jobs.resolve_serving_version(
        spark, data_dir, out_dir=tmp_out).collect()}
    assert served()["fresh"] == (1, "champion")
    jobs.promote_challengers(spark, data_dir, out_dir=tmp_out)
    assert served()["fresh"] == (len(first), "champion")
    seqs = [r.seq for r in spark.read.parquet(f"{tmp_out}/alias_events").collect()]
    assert len(seqs) == len(set(seqs))


def test_replay_of_ups_downs_and_gaps(spark):
    # Values made up for the test: equal ones, ones that differ beyond 9 decimals, and missing ones.
    aucs = [None, 0.5, 0.4, 0.5 + 1e-12, None, 0.7, 0.6]
    rows = spark.createDataFrame([(i + 1, a) for i, a in enumerate(aucs)], "version int, macro_auc double")
    out = lifecycle.replay_releases(rows).orderBy("version").collect()
    assert [(r.promoted, r.champion, r.challenger, r.prev_champion) for r in out] == [
        (False, 1, None, None), (True, 2, None, 1), (False, 2, 3, 1), (False, 2, 4, 1), (False, 2, 5, 1),
        (True, 6, None, 2), (False, 6, 7, 2)]
    events = lifecycle.release_events(lifecycle.replay_releases(rows), _events(spark, []), "m")
    live = {r.alias: r.version for r in lifecycle.current_aliases(events).collect()}
    assert live == {"champion": 6, "challenger": 7, "prev_champion": 2}


def test_replay_by_experiment_equals_one_job(spark, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    whole = sorted(jobs.replay_releases(spark, data_dir, out_dir=f"{tmp_out}/a").collect())
    names = [r.experiment_name for r in sorted(whole, key=lambda r: r.version)]
    for some in (names[:1], names[1:3], names[3:], names):  # the last job finds nothing new
        parts = jobs.replay_releases(spark, data_dir, experiments=some, out_dir=f"{tmp_out}/b").collect()
    assert sorted(parts) == whole
    read = lambda job, table: spark.read.parquet(f"{tmp_out}/{job}/{table}").drop("ts", "created_at", "updated_at")
    for table in ("model_versions", "alias_events"):
        a, b = read("a", table).collect(), read("b", table).collect()
        assert sorted(a, key=repr) == sorted(b, key=repr) and len(a) == len(set(map(repr, a)))
    live = {r.alias: r.version for r in lifecycle.current_aliases(spark.read.parquet(f"{tmp_out}/b/alias_events")).collect()}
    last = max(whole, key=lambda r: r.version)
    assert live == {a: last[a] for a in ("champion", "challenger", "prev_champion") if last[a] is not None}


def test_roll_back_only_better_champions(spark):
    t = dt.datetime(2025, 1, 1)
    # Models made up for the test: better, equal and worse predecessors, none, and one without a score.
    aucs = {"better": (0.9, 0.8), "equal": (0.8, 0.8), "worse": (0.7, 0.8), "unscored": (None, 0.8)}
    versions = _versions(spark, [(m, v, f"{m}{v}", "s", None, t, t) for m in [*aucs, "only"] for v in (1, 2)])
    events = _events(spark, [(m, a, v, 10 * i + v, t) for i, m in enumerate(aucs)
                             for a, v in (("prev_champion", 1), ("champion", 2), ("staging", 1))]
                     + [("only", "champion", 2, 90, t)])
    macro = spark.createDataFrame([(f"{m}{v}", a) for m, pair in aucs.items() for v, a in zip((1, 2), pair)
                                   if a is not None], "run_id string, macro_auc double")
    result, new = lifecycle.roll_back_champions(versions, events, macro)
    assert {r.model_name: r.rolled_back for r in result.collect()} == {
        "better": True, "equal": False, "worse": False, "unscored": False, "only": False}
    assert [(r.model_name, r.alias, r.version, r.seq) for r in new.orderBy("seq").collect()] == [
        ("better", "champion", 1, 91), ("better", "prev_champion", None, 92)]
    after = events.unionByName(new)
    live = {r.alias: r.version for r in lifecycle.current_aliases(after).where("model_name = 'better'").collect()}
    assert live == {"champion": 1, "staging": 1}
    assert not any(r.rolled_back for r in lifecycle.roll_back_champions(versions, after, macro)[0].collect())
