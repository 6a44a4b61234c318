"""Model scoring and the serving chain as DataFrame operators.

An ONNX model is applied to Arrow batches of tensor rows in pandas UDFs; the
model bytes travel once per executor as a broadcast variable and each Python
worker keeps one inference session per model. The rest of the chain
(softmax, top-k, labels) is JVM array expressions.
"""

from __future__ import annotations

import hashlib
import math
import time

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from foldwise.functions import arrays
from foldwise.functions.pieces import PIECE_BYTES
from foldwise.functions.text import int_or_default
from foldwise.session import ship_package

_SESSIONS: dict[str, object] = {}
SCORE_TYPE = T.StructType([T.StructField("output", T.ArrayType(T.DoubleType())),
                           T.StructField("latency_ms", T.DoubleType())])


def _session(model: bytes):
    key = hashlib.sha256(model).hexdigest()
    if key not in _SESSIONS:
        import onnxruntime as ort
        _SESSIONS[key] = ort.InferenceSession(model, providers=["CPUExecutionProvider"])
    return _SESSIONS[key]


def onnx_scorer(spark, model: bytes, input_shape: tuple[int, ...]):
    """A pandas UDF: tensor array column -> struct(output, latency_ms).

    Rows are stacked into [batch, *input_shape] arrays of a few megabytes;
    the first input and first output of the model are used. latency_ms is
    the batch's inference time per row.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    at_once = max(1, PIECE_BYTES // (4 * math.prod(input_shape)))

    @F.pandas_udf(SCORE_TYPE)
    def score(tensors: pd.Series) -> pd.DataFrame:
        sess = _session(shared.value)
        name = sess.get_inputs()[0].name
        found = np.flatnonzero([t is not None for t in tensors])
        outputs = [None] * len(tensors)
        latency = [None] * len(tensors)
        for at in range(0, len(found), at_once):
            slots = found[at:at + at_once]
            batch = np.stack([np.asarray(t, dtype=np.float32) for t in tensors.iloc[slots]]).reshape(-1, *input_shape)
            start = time.perf_counter()
            result = sess.run(None, {name: batch})[0].astype(np.float64)
            per_row = (time.perf_counter() - start) * 1000.0 / len(batch)
            for slot, row in zip(slots, result):
                outputs[slot] = row
                latency[slot] = per_row
        return pd.DataFrame({"output": outputs, "latency_ms": latency})

    return score.asNondeterministic()


def score_onnx(df: DataFrame, tensor_col: str, model: bytes, input_shape: tuple[int, ...],
               output_is_logits: bool = True) -> DataFrame:
    """Add `probs` (softmax of the output when it is logits) and `latency_ms`."""
    scorer = onnx_scorer(df.sparkSession, model, input_shape)
    scored = df.withColumn("_s", scorer(F.col(tensor_col)))
    out = F.col("_s.output")
    probs = arrays.softmax(out) if output_is_logits else out
    return scored.withColumn("probs", probs).withColumn("latency_ms", F.col("_s.latency_ms")).drop("_s")


def serve_predictions(tensors: DataFrame, model: bytes, input_shape: tuple[int, ...],
                      classes: list[str] | None, served_alias: str, version: int,
                      k: Column | None = None) -> DataFrame:
    """Top-k labelled predictions per request tensor row.

    The model and its resolution are fixed for the whole job (resolved once
    by the caller). `k` defaults to each request's top-k text (5 when it is
    missing or not an integer), clamped to [1, classes].
    """
    scored = score_onnx(tensors, "tensor", model, input_shape)
    k_col = k if k is not None else int_or_default("topk", 5)
    names = F.lit(None).cast("array<string>") if classes is None else F.array(*[F.lit(c) for c in classes])
    preds = arrays.label_indices(arrays.top_k("probs", k_col), "probs", names)
    return scored.select("request_id", "received_at", F.lit(served_alias).alias("served_alias"),
                         F.lit(int(version)).alias("model_version"), preds.alias("predictions"),
                         "latency_ms")
