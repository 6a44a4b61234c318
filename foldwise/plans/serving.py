"""Serving jobs: export and score ONNX models, batch and streaming top-k
predictions, and the end-to-end train-select-evaluate-register job.

Model artifacts live in a model store: a Parquet table of (run_id,
input_size, classes, onnx) rows under a folder, readable from any file
system Spark can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from foldwise.functions.onnx_graph import perceptron_model
from foldwise.operators import evaluation, images, inference, lifecycle, selection, training, tracking
from foldwise.plans import outputs
from foldwise.plans import registry as registry_jobs
from foldwise.plans.datasets import DEFAULT_SET_ROOT, scan_image_folder
from foldwise.plans.training import ARCHITECTURES, class_count, fold_features, grid_fits
from foldwise.sources.class_lists import text_class_list, text_class_rows
from foldwise.session import scratch_path
from foldwise.sources.tables import continued_table, read_table
from foldwise.streaming import sinks

MODEL_STORE_SCHEMA = "run_id string, input_size int, classes array<string>, onnx binary"


def export_onnx(model, size: int = training.INPUT_SIZE, pool: int = training.POOL) -> bytes:
    """ONNX bytes of a fitted perceptron taking [N, 3, size, size] images."""
    return perceptron_model(training.mlp_parameters(model), size, pool)


def store_model(spark: SparkSession, store: str, run_id: str, onnx: bytes, size: int,
                classes: list[str] | None) -> None:
    """Append one model to the store."""
    spark.createDataFrame([(run_id, size, classes, bytearray(onnx))], MODEL_STORE_SCHEMA).write.mode(
        "append").parquet(store)


def load_model(spark: SparkSession, store: str, run_id: str) -> tuple[bytes, int, list[str] | None]:
    """(onnx bytes, input size, classes) of a stored run; a missing model fails."""
    row = spark.read.parquet(store).filter(F.col("run_id") == run_id).first()
    if row is None:
        raise FileNotFoundError(f"no model stored for run {run_id}")
    return bytes(row["onnx"]), int(row["input_size"]), row["classes"]


def _class_list(spark: SparkSession, data_dir: str, root: str) -> list[str]:
    row = text_class_list(read_table(spark, data_dir, "class_lists"), f"{root}/classes.txt").first()
    return list(row["classes"]) if row is not None else []


def score_onnx(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT, hu: int = 16,
               epochs: int = 10, seed: int = 42) -> DataFrame:
    """Fit a classifier on fold 0, export it to ONNX and apply the exported
    model to every test image tensor: path, label, probs, latency_ms."""
    n_classes = class_count(spark, data_dir, root)
    train = fold_features(spark, data_dir, root, 0, "train")
    layers = training.mlp_layers(training.FEATURE_SIZE ** 2 * 3, 2, hu, n_classes)
    model, _ = training.fit_epochs(train, None, layers, epochs, seed)
    size = training.INPUT_SIZE
    files = scan_image_folder(spark, data_dir, root, None, "test")
    tensors = images.preprocess_uploads(files.select("path", "label", "content"), size, ("path", "label"))
    scored = inference.score_onnx(tensors.filter(F.col("tensor").isNotNull()), "tensor",
                                  export_onnx(model, size), (3, size, size))
    return scored.select("path", "label", "probs", "latency_ms")


def resolve_once(spark: SparkSession, versions: DataFrame, alias_events: DataFrame,
                 model_name: str | None = None, preferred: str = "champion",
                 fallback: str = "challenger"):
    """The serving version of one registered model (the first name when none
    is given), resolved once on the driver: a single small row."""
    resolved = lifecycle.resolve_serving_version(versions, alias_events, preferred, fallback)
    if model_name is not None:
        resolved = resolved.filter(F.col("model_name") == model_name)
    row = resolved.orderBy("model_name").first()
    if row is None:
        raise LookupError("no registered version to serve")
    return row


def _accepted_requests(requests: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("content_type").isin(*images.ACCEPTED_MEDIA), F.lit(False))
    return requests.filter(ok)


def serve_batch(spark: SparkSession, requests: DataFrame, versions: DataFrame, alias_events: DataFrame,
                store: str, model_name: str | None = None, rejects: str | None = None) -> DataFrame:
    """Top-k labelled predictions for a table of uploads from the resolved model.

    With `rejects`, accepted uploads whose bytes don't decode are written there.
    """
    row = resolve_once(spark, versions, alias_events, model_name)
    onnx, size, stored_classes = load_model(spark, store, row["run_id"])
    classes = list(row["classes"]) if row["classes"] is not None else stored_classes
    accepted = _accepted_requests(requests.dropDuplicates(["request_id", "received_at"]))
    tensors = images.preprocess_uploads(accepted.select("request_id", "received_at", "topk", "content"), size,
                                        ("request_id", "received_at", "topk"))
    if rejects is not None:
        outputs.write_parquet(tensors.filter(F.col("tensor").isNull()).select("request_id", "received_at"), rejects)
    return inference.serve_predictions(tensors.filter(F.col("tensor").isNotNull()), onnx, (3, size, size),
                                       classes, row["served_alias"], row["version"])


def start_serving_stream(stream: DataFrame, versions: DataFrame, alias_events: DataFrame, store: str,
                         sink: str, checkpoint: str, model_name: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """The serving chain over arriving uploads, appended to a Parquet sink.

    The model is resolved once when the stream starts. Redelivered copies
    (same request_id and received_at) are dropped however late they land, and
    an upload that first lands late is served like any other; so the dedupe
    state keeps one key per upload (use the RocksDB state store for long
    streams). The file sink with its checkpoint commits each batch once.
    """
    spark = stream.sparkSession
    row = resolve_once(spark, versions, alias_events, model_name)
    onnx, size, stored_classes = load_model(spark, store, row["run_id"])
    classes = list(row["classes"]) if row["classes"] is not None else stored_classes
    unique = stream.dropDuplicates(["request_id", "received_at"])
    tensors = images.preprocess_uploads(
        _accepted_requests(unique).select("request_id", "received_at", "topk", "content"), size,
        ("request_id", "received_at", "topk"))
    out = inference.serve_predictions(tensors.filter(F.col("tensor").isNotNull()), onnx, (3, size, size),
                                      classes, row["served_alias"], row["version"])
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return sinks.start_stateful(spark, writer, available_now)


def train_and_register(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       root: str = DEFAULT_SET_ROOT,
                       model_name: str = registry_jobs.DEFAULT_MODEL_NAME, epochs: int = 10,
                       seed: int = 42, hidden_units=(8, 16), learning_rates=("0.0001", "0.001")) -> DataFrame:
    """Grid training over folds, selection, test-set comparison, ONNX export,
    registration and aliasing, with every table written under `out_dir`:
    tracker (runs, metric_log), test_logits, registry (model_versions,
    alias_events, class_lists) and the model store (models); by default a
    fresh folder under the checkpoint root."""
    out = (out_dir or scratch_path(spark, "train-and-register")).rstrip("/")
    exp, results = grid_fits(spark, data_dir, root, ARCHITECTURES, hidden_units, learning_rates, epochs,
                             seed, out_dir=out)
    runs = spark.read.parquet(f"{out}/runs").filter(F.col("experiment_name") == exp)
    log = spark.read.parquet(f"{out}/metric_log").join(runs.select("run_id"), "run_id", "left_semi")
    finalists = selection.select_finalists(runs, log).select("run_id").collect()
    models = {r["run_id"]: r["model"] for r in results}
    test = fold_features(spark, data_dir, root, None, "test")
    logits = None
    for f in finalists:
        run_id = f["run_id"]
        name = runs.filter(F.col("run_id") == run_id).select(F.col("params")["model"]).first()[0]
        part = training.score(models[run_id], test).select(
            F.lit(run_id).alias("run_id"), F.lit(name).alias("model_name"), F.col("path").alias("image_path"),
            F.col("label").cast("int"),
            F.transform("probs", lambda p: F.log(F.greatest(p, F.lit(1e-30))).cast("float")).alias("logits"))
        logits = part if logits is None else logits.unionByName(part)
    logits.write.mode("append").parquet(f"{out}/test_logits")
    test_logits = spark.read.parquet(f"{out}/test_logits").join(runs.select("run_id"), "run_id", "left_semi")
    names = text_class_rows(read_table(spark, data_dir, "class_lists"), f"{root}/classes.txt")
    winners, aucs = evaluation.evaluate_finalists(test_logits, runs, names)
    # The analysis gets a run of its own, which carries the AUC values and their tags.
    analysis = runs.filter(F.col("run_name") == "experiment_metadata").withColumns({
        "run_id": F.lit(uuid.uuid4().hex), "run_name": F.lit("experiment_roc_analysis")})
    metrics, tags = evaluation.roc_analysis_log(aucs, winners, runs.unionByName(analysis))
    tracking.log_runs(analysis.drop("tags").join(tags, "run_id", "left").select(*runs.columns), metrics, out)
    versions = continued_table(spark, data_dir, "model_versions", out)
    events = continued_table(spark, data_dir, "alias_events", out)
    planned = lifecycle.plan_registrations(winners.select("experiment_name", "run_id"), runs, versions,
                                           model_name).cache()
    assigned, new_events = lifecycle.register_with_aliases(planned, events, model_name)
    class_list = text_class_list(read_table(spark, data_dir, "class_lists"), f"{root}/classes.txt")
    rows = lifecycle.version_rows(planned, class_list)
    registry_jobs.append_registry(out, versions=rows, events=new_events, labels=lifecycle.labels_files(rows))
    classes = _class_list(spark, data_dir, root)
    for w in winners.select("run_id").collect():
        store_model(spark, f"{out}/models", w["run_id"], export_onnx(models[w["run_id"]]),
                    training.INPUT_SIZE, classes)
    result = assigned.join(winners.select("run_id", "macro_auc"), "run_id").select(
        "model_name", "version", "run_id", "alias", "macro_auc")
    return spark.createDataFrame(result.collect(), result.schema)
