"""Drift and pixel statistics against brute-force versions, with ties."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.functions.png import read_png
from foldwise.operators import drift
from foldwise.plans import monitoring


@pytest.mark.parametrize("train", [0, 1, 60])
def test_largest_gap_equals_all_points(spark, train):
    rng = np.random.default_rng(4)
    groups = {g: (rng.integers(0, 12, n) / 11).round(9) for g, n in {"a": 1, "b": 40, "c": 25}.items()}
    groups["d"] = np.array([0.0, 0.0, 1.0])
    known = (rng.integers(0, 9, train) / 8).round(9)
    values = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    reference = spark.createDataFrame([(float(v),) for v in known], "v double")
    got = {r.g: r.drift for r in drift.largest_gap(values, reference, "g", "v").collect()}
    for g, vs in groups.items():
        points = np.concatenate([vs, known])
        gaps = [abs((vs <= p).mean() - (known <= p).mean()) for p in points] if train else []
        assert got[g] == (pytest.approx(max(gaps)) if train else None)


def test_reports_equal_plain_loops(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/requests.parquet").collect()
    first: dict = {}
    for r in requests:
        if r.request_id not in first or r.received_at < first[r.request_id].received_at:
            first[r.request_id] = r
    months: dict = {}
    for r in first.values():
        image = read_png(r.content) if r.content else None
        if image and r.content_type in ("image/png", "image/jpeg"):
            months.setdefault(r.received_at.strftime("%Y-%m-01"), []).append(round(image[3].mean() / 255, 9))
    files = [(r.path.split("/")[4:6], read_png(r.content)) for r in
             spark.read.parquet(f"{sf001}/image_files.parquet").where("path rlike '/fold[0-9]+/'").collect()]
    train = np.array([round(i[3].mean() / 255, 9) for (fold, _), i in files if i and fold == "fold0"])
    report = monitoring.upload_drift_report(spark, sf001).collect()
    assert {str(r.month): r.uploads for r in report} == {m: len(v) for m, v in months.items()}
    for r in report:
        own = np.array(months[str(r.month)])
        gap = max(abs((own <= p).mean() - (train <= p).mean()) for p in [*own, *train])
        assert (r.mean_brightness, r.train_mean_brightness, r.drift) == pytest.approx((own.mean(), train.mean(), gap))
    for r in monitoring.training_pixel_stats(spark, sf001).collect():
        mine = [i[3].reshape(-1, 3) / 255 for (fold, split), i in files if i and (fold, split) == (f"fold{r.fold}", "train")]
        mean = np.mean([m.mean(axis=0) for m in mine], axis=0)
        std = np.sqrt(np.mean([(m ** 2).mean(axis=0) for m in mine], axis=0) - mean ** 2)
        assert r.images == len(mine) and np.allclose(r.mean, mean, atol=2e-6) and np.allclose(r.std, std, atol=2e-6)


@pytest.mark.parametrize("count", [1, 19, 20, 21, 400])
def test_low_limit_equals_sorting(spark, count):
    values = np.random.default_rng(count).integers(0, 50, count) / 50
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    limit = max(v for v in values if (values < v).sum() <= 0.05 * count)
    assert tuple(drift.low_limit(frame, "v", 0.05).first()) == (limit, count)


def test_unknown_uploads_stay_within_their_laws(spark, sf001):
    rows = monitoring.unknown_upload_report(spark, sf001).collect()
    drifted = {r.month: r.uploads for r in monitoring.upload_drift_report(spark, sf001).collect()}
    assert {r.month: r.uploads for r in rows} == drifted
    assert all(0 <= r.unknown <= r.uploads for r in rows)
    assert len({(r.val_images, r.val_unknown) for r in rows}) == 1
    assert rows[0].val_unknown <= 0.05 * rows[0].val_images
