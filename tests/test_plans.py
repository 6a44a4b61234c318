"""Plan checks: filters and columns reach the scan, and table operators stay
on the JVM (Python runs only in pixel and model operators)."""

from __future__ import annotations

from foldwise.plans import datasets, evaluation, registry, runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_queries_have_no_python(spark, sf001):
    for job in (runs.select_finalists, runs.learning_curves, evaluation.roc_curve, evaluation.class_auc,
                evaluation.labelled_topk_from_logits, registry.registry_snapshot, datasets.dataset_inventory,
                datasets.train_val_test_split, datasets.duplicate_images):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_scans_prune_and_push_down(spark, sf001):
    plan = _plan(datasets.scan_image_folder(spark, sf001))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,/data/sets/platepics_4%_k5/test/)" in plan
    inv = _plan(datasets.dataset_inventory(spark, sf001))
    assert "content" not in inv.split("ReadSchema:")[1].split("\n")[0]
