"""ONNX export round trip, dynamic batch axis and the batch serving chain."""

from __future__ import annotations

import numpy as np
import onnxruntime as ort
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from foldwise.functions import onnx_graph
from foldwise.operators import inference, training
from foldwise.plans import outputs, serving
from tests.conftest import state_partitions


def _fitted(spark, size=2):
    rng = np.random.default_rng(1)
    n = size * size * 3
    x = rng.random((60, n))
    y = (x[:, 0] > 0.5).astype(int) * 2 + (x[:, 1] > 0.5).astype(int)
    df = spark.createDataFrame([(f"p{i}", int(y[i]), Vectors.dense(x[i])) for i in range(60)],
                               ["path", "label", "features"])
    model, _ = training.fit_epochs(df, None, [n, 5, 4], epochs=3, seed=3)
    return model, x, {r.path: r.probs for r in training.score(model, df).collect()}


def test_onnx_export_matches_mllib(spark):
    model, x, probs = _fitted(spark)
    onnx = serving.export_onnx(model, size=2, pool=1)
    sess = ort.InferenceSession(onnx, providers=["CPUExecutionProvider"])
    # MLlib features are channels-last; the exported model takes channels-first images.
    chw = x.reshape(-1, 2, 2, 3).transpose(0, 3, 1, 2).astype(np.float32)
    for batch in (1, 7, 60):
        logits = sess.run(None, {"input": chw[:batch]})[0]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        for i in range(batch):
            assert np.allclose(p[i], probs[f"p{i}"], atol=1e-5)


def test_score_onnx_operator(spark):
    model, x, probs = _fitted(spark)
    chw = x.reshape(-1, 2, 2, 3).transpose(0, 3, 1, 2).reshape(60, -1)
    rows = [(f"p{i}", [float(v) for v in chw[i]]) for i in range(60)] + [("none", None)]
    df = spark.createDataFrame(rows, "path string, tensor array<float>").repartition(3)
    out = {r.path: r for r in inference.score_onnx(df, "tensor", serving.export_onnx(model, 2, 1), (3, 2, 2)).collect()}
    assert out["none"].probs is None
    for i in range(60):
        assert np.allclose(out[f"p{i}"].probs, probs[f"p{i}"], atol=1e-5)
        assert abs(sum(out[f"p{i}"].probs) - 1) < 1e-6 and out[f"p{i}"].latency_ms >= 0


def test_graph_writer_identity_layer():
    w = np.eye(3, dtype=np.float32)
    onnx = onnx_graph.perceptron_model([(w, np.zeros(3, dtype=np.float32))], size=1)
    sess = ort.InferenceSession(onnx, providers=["CPUExecutionProvider"])
    img = np.array([[[[1.0]], [[2.0]], [[3.0]]]], dtype=np.float32)
    assert np.allclose(sess.run(None, {"input": img})[0], [[1.0, 2.0, 3.0]])


def test_serve_batch_uses_resolved_version(spark, sf001, tmp_out):
    model, _, _ = _fitted(spark, size=8)
    versions = spark.read.parquet(f"{sf001}/model_versions.parquet")
    events = spark.read.parquet(f"{sf001}/alias_events.parquet")
    row = serving.resolve_once(spark, versions, events)
    serving.store_model(spark, tmp_out, row["run_id"], serving.export_onnx(model, 64, 8), 64,
                        ["a", "b", "c", "d"])
    requests = spark.read.parquet(f"{sf001}/requests.parquet")
    out = serving.serve_batch(spark, requests, versions, events, tmp_out, rejects=f"{tmp_out}-rejects").collect()
    accepted = requests.where(F.col("content_type").isin("image/png", "image/jpeg")).select("request_id", "received_at")
    rejected = outputs.latest_parquet(spark, f"{tmp_out}-rejects").collect()
    answered = [(r.request_id, r.received_at) for r in out]
    assert sorted(answered + [tuple(r) for r in rejected]) == sorted(map(tuple, accepted.distinct().collect()))
    assert out and all(r.model_version == row["version"] and r.served_alias == row["served_alias"] for r in out)
    topk = {r.request_id: r.topk for r in requests.collect()}
    for r in out:
        ids = [p["id"] for p in r.predictions]
        assert len(ids) == len(set(ids)) and 1 <= len(ids) <= 4
        probs = [p["prob"] for p in r.predictions]
        assert probs == sorted(probs, reverse=True)
        text = (topk.get(r.request_id) or "").strip()
        if text.lstrip("+-").isdigit():
            assert len(ids) == min(max(int(text), 1), 4)
        else:
            assert len(ids) == 4


def test_pooled_export_matches_pooled_features(spark):
    model, x, probs = _fitted(spark, size=2)
    # A 4 x 4 image whose 2 x 2 block means are the model's features.
    feats = x.reshape(-1, 2, 2, 3)
    big = np.repeat(np.repeat(feats, 2, axis=1), 2, axis=2).transpose(0, 3, 1, 2).astype(np.float32)
    sess = ort.InferenceSession(serving.export_onnx(model, size=4, pool=2), providers=["CPUExecutionProvider"])
    logits = sess.run(None, {"input": big})[0]
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    assert all(np.allclose(p[i], probs[f"p{i}"], atol=1e-5) for i in range(60))


def test_scores_are_worked_out_a_few_megabytes_at_a_time(spark, monkeypatch):
    model, x, probs = _fitted(spark)
    monkeypatch.setattr(inference, "PIECE_BYTES", 7 * 12 * 4, raising=False)  # seven images
    chw = x.reshape(-1, 2, 2, 3).transpose(0, 3, 1, 2).reshape(60, -1)
    rows = [(f"p{i}", None if i == 30 else chw[i].tolist()) for i in range(60)]
    df = spark.createDataFrame(rows, "path string, tensor array<float>").coalesce(1)
    out = inference.score_onnx(df, "tensor", serving.export_onnx(model, 2, 1), (3, 2, 2)).collect()
    assert len({r.latency_ms for r in out if r.probs}) > 1
    assert all(r.probs is None if r.path == "p30" else np.allclose(r.probs, probs[r.path], atol=1e-5) for r in out)


def test_serving_stream_state_has_one_partition_per_core(spark, sf0001, tmp_out, spare_partitions):
    model, _, _ = _fitted(spark, size=8)
    versions, events, requests = (spark.read.parquet(f"{sf0001}/{t}.parquet")
                                  for t in ("model_versions", "alias_events", "requests"))
    store, source, sink, ckpt = (f"{tmp_out}/{name}" for name in ("store", "src", "sink", "ckpt"))
    serving.store_model(spark, store, serving.resolve_once(spark, versions, events)["run_id"],
                        serving.export_onnx(model, 64, 8), 64, ["a", "b", "c", "d"])
    requests.write.parquet(source)
    stream = spark.readStream.schema(requests.schema).parquet(source)
    serving.start_serving_stream(stream, versions, events, store, sink, ckpt).awaitTermination()
    assert state_partitions(ckpt) == spark.sparkContext.defaultParallelism < spare_partitions
    keys = ["request_id", "received_at"]
    batch = serving.serve_batch(spark, requests, versions, events, store)
    assert sorted(spark.read.parquet(sink).select(*keys).collect()) == sorted(batch.select(*keys).collect())
