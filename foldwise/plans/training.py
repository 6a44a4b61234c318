"""Training jobs: one fold's classifier, the cross-validated grid, finalists."""

from __future__ import annotations

import datetime as dt
import time
import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from foldwise.operators import tracking, training
from foldwise.plans.datasets import DEFAULT_SET_ROOT, scan_folds, scan_image_folder
from foldwise.plans.runs import select_finalists
from foldwise.session import scratch_path
from foldwise.sources.class_lists import text_class_list
from foldwise.sources.tables import read_table

# Grid of the training entry point: hidden layers per architecture name.
ARCHITECTURES = {"ConvNetA": 3, "ConvNetB": 2}
HIDDEN_UNITS = (8, 16)
LEARNING_RATES = ("0.0001", "0.001")


def class_count(spark: SparkSession, data_dir: str, root: str) -> int:
    """Number of classes in <root>/classes.txt (a bounded dictionary)."""
    row = (text_class_list(read_table(spark, data_dir, "class_lists"), f"{root.rstrip('/')}/classes.txt")
           .select(F.size("classes")).first())
    if row is None:
        raise FileNotFoundError(f"no class list at {root}/classes.txt")
    return int(row[0])


def fold_features(spark: SparkSession, data_dir: str, root: str, fold: int | None, split: str) -> DataFrame:
    """Cached pooled features of one split's decodable images."""
    files = scan_image_folder(spark, data_dir, root, fold, split).select("path", "label", "content")
    return training.cache_features(training.image_features(files), files.select("path").count())


def folds_features(spark: SparkSession, data_dir: str, root: str,
                   sets: list[tuple[int, str]]) -> dict[tuple[int, str], DataFrame]:
    """Cached pooled features of each of `sets` (fold, split), from one pass over the images.

    They are stored by set under the checkpoint root first, so that no set reads or decodes another's images.
    """
    files = scan_folds(spark, data_dir, root, sets)
    counts = {(r["fold"], r["split"]): r["count"] for r in files.groupBy("fold", "split").count().collect()}
    for fold, split in sets:
        if (fold, split) not in counts:
            raise FileNotFoundError(f"no image files under {root.rstrip('/')}/fold{fold}/{split}")
    stored = scratch_path(spark, "fold-features")
    features = training.image_features(files, keep=("path", "label", "fold", "split"))
    features.write.partitionBy("fold", "split").parquet(stored)
    schema = features.select("path", "label", "features").schema
    read = lambda fold, split: spark.read.schema(schema).parquet(f"{stored}/fold={fold}/split={split}")
    found = {(r["fold"], r["split"]) for r in spark.read.schema(features.schema).parquet(stored)
             .select("fold", "split").distinct().collect()}  # sets of which any image decodes
    return {s: training.cache_features(read(*s) if s in found else spark.createDataFrame([], schema), counts[s])
            for s in sets}


def save_models(spark: SparkSession, results: list[dict], classes: DataFrame, table: str) -> None:
    """Append the fitted model of each run to a table, with the class list: one write however many runs.

    Runs that share a fit share its row on the way there.
    """
    fits = {id(r["model"]): r["model"] for r in results if r["model"] is not None}
    models = spark.createDataFrame([(key, m.getLayers(), m.weights.toArray().tolist()) for key, m in fits.items()],
                                   "fit long, layers array<int>, weights array<double>")
    runs = spark.createDataFrame([(r["run_id"], id(r["model"])) for r in results], "run_id string, fit long")
    (runs.join(models, "fit").crossJoin(classes.select("classes").limit(1)).select("run_id", "layers", "weights", "classes")
     .write.mode("append").parquet(table))


def load_run_model(spark: SparkSession, table: str, run_id: str):
    """(fitted model, class list) of a run in the table that `save_models` writes."""
    row = spark.read.parquet(table).where(F.col("run_id") == run_id).first()
    if row is None:
        raise FileNotFoundError(f"no model stored for run {run_id}")
    blank = training.blank_row(spark, row["layers"][0])
    return training.model_with_weights(blank, row["layers"], row["weights"]), row["classes"]


def save_model(model, classes: DataFrame, path: str) -> None:
    """Store the fitted model and its class list side by side."""
    model.write().save(f"{path}/model")
    classes.select(F.to_json(F.struct("classes")).alias("value")).coalesce(1).write.mode(
        "errorifexists").text(f"{path}/labels.json")


def fit_fold(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT, fold: int = 0,
             hidden_layers: int = 2, hu: int = 16, epochs: int = 10, seed: int = 42):
    """(model fitted on one fold's train images, cached features of its val images)."""
    n_classes = class_count(spark, data_dir, root)
    train = fold_features(spark, data_dir, root, fold, "train")
    val = fold_features(spark, data_dir, root, fold, "val")
    layers = training.mlp_layers(training.FEATURE_SIZE ** 2 * 3, hidden_layers, hu, n_classes)
    model, _ = training.fit_epochs(train, None, layers, epochs, seed)
    train.unpersist()
    return model, val


def fit_classifier(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT, fold: int = 0,
                   hidden_layers: int = 2, hu: int = 16, epochs: int = 10, seed: int = 42,
                   out_dir: str | None = None) -> DataFrame:
    """Fit on one fold's train images and score its val images:
    path, label, probs (one per class of classes.txt), predicted."""
    model, val = fit_fold(spark, data_dir, root, fold, hidden_layers, hu, epochs, seed)
    if out_dir is not None:
        classes = text_class_list(read_table(spark, data_dir, "class_lists"), f"{root}/classes.txt")
        save_model(model, classes, f"{out_dir.rstrip('/')}/fit_classifier/{uuid.uuid4().hex}")
    return training.score(model, val).select("path", F.col("label").cast("int"), "probs", "predicted")


def experiment_name(root: str, now: dt.datetime) -> str:
    return f"{root.rstrip('/').split('/')[-1]}_{now:%Y-%m-%d_%H-%M-%S}"


def fit_cells(spark: SparkSession, data_dir: str, root: str, cells: list[dict], seed: int,
              parallelism: int | None = None) -> list[dict]:
    """Each of `cells` (architecture, depth, hu, lr, fold, epochs) with its fitted model, epoch log and seconds.

    Cells that differ in their epochs alone share one fit, as the longest one passes through the others' models.

    Fits run concurrently from driver threads (each is itself a distributed
    job) over features cached once per fold and released at the end.
    """
    n_classes = class_count(spark, data_dir, root)
    sets = [(f, split) for f in sorted({c["fold"] for c in cells}) for split in ("train", "val")]
    found = folds_features(spark, data_dir, root, sets)

    def fit(key: tuple) -> tuple[list, training.EpochLog, list[float]]:
        depth, hu, lr, fold = key
        train, val = found[fold, "train"], found[fold, "val"]
        started = time.time()
        layers = training.mlp_layers(training.FEATURE_SIZE ** 2 * 3, depth, hu, n_classes)
        models = training.epoch_models(train, layers, longest[key], seed, learning_rate=float(lr))
        return models, training.epoch_log(models, train, val), time.time() - started

    longest: dict[tuple, int] = {}
    keys = [(c["depth"], c["hu"], c["lr"], c["fold"]) for c in cells]
    for key, cell in zip(keys, cells, strict=True):
        longest[key] = max(cell["epochs"], longest.get(key, 0))
    try:
        with ThreadPoolExecutor(max_workers=parallelism or max(1, min(
                len(longest), spark.sparkContext.defaultParallelism))) as pool:
            fits = dict(zip(longest, pool.map(fit, longest), strict=True))
        done = []
        for key, cell in zip(keys, cells, strict=True):
            models, log, seconds = fits[key]
            n = cell["epochs"]
            done.append(cell | {"model": models[n - 1] if n else None, "log": log.upto(n),
                                "seconds": seconds * n / max(longest[key], 1)})
        return done
    finally:
        for frame in found.values():
            frame.unpersist()


def grid_fits(spark: SparkSession, data_dir: str, root: str, architectures: dict[str, int],
              hidden_units, learning_rates, epochs: int, seed: int, parallelism: int | None = None,
              out_dir: str | None = None) -> tuple[str, list[dict]]:
    """(experiment name, one dict per run with its fitted model and epoch log).

    Every grid cell and fold is one fit. With `out_dir`, the experiment's runs,
    per-epoch metric log and models are written there.
    """
    folds = [r[0] for r in read_table(spark, data_dir, "image_files")
             .filter(F.col("path").startswith(root.rstrip("/") + "/fold"))
             .select(F.regexp_extract("path", r"/fold([0-9]+)/", 1).cast("int").alias("f"))
             .distinct().orderBy("f").collect()]
    started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    exp = experiment_name(root, started)
    grid = training.expand_grid(spark, architectures, hidden_units, learning_rates, folds).collect()
    results = [r | {"run_id": uuid.uuid4().hex} for r in fit_cells(
        spark, data_dir, root, [g.asDict() | {"epochs": epochs} for g in grid], seed, parallelism)]
    if out_dir is not None:
        exp_id = zlib.crc32(exp.encode())
        about = (uuid.uuid4().hex, exp_id, exp, "experiment_metadata", "FINISHED", started,
                 dt.datetime.now(dt.timezone.utc), {"random_seed": str(seed)}, {})
        log_results(spark, data_dir, root, out_dir, [r | {"experiment_id": exp_id, "experiment_name": exp}
                                                     for r in results], started, [about])
    return exp, results


def _last(log: training.EpochLog) -> tuple:
    """The last epoch's four metrics."""
    return tuple(values[-1] if values else None
                 for values in (log.train_loss, log.train_acc, log.val_loss, log.val_acc))


RESULT = ("run_name string, architecture string, config string, fold string, status string, "
          "train_loss double, train_acc double, val_loss double, val_acc double")


def _result(run: dict) -> tuple:
    return (run["run_name"], run["architecture"], run["config"], f"fold{run['fold']}", "FINISHED",
            *_last(run["log"]))


def run_grid_search(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT,
                    architectures: dict[str, int] | None = None, hidden_units=HIDDEN_UNITS,
                    learning_rates=LEARNING_RATES, epochs: int = 10, seed: int = 42,
                    parallelism: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Train every grid cell on every fold of a split set, validating after
    each epoch. Returns one row per run with its last epoch's metrics; with
    `out_dir`, writes the experiment's runs, per-epoch metric log and models."""
    _, results = grid_fits(spark, data_dir, root, architectures or ARCHITECTURES, hidden_units,
                           learning_rates, epochs, seed, parallelism, out_dir)
    return spark.createDataFrame([_result(r) for r in results], RESULT)


def log_results(spark: SparkSession, data_dir: str, root: str, out_dir: str, results: list[dict],
                started: dt.datetime, others: list[tuple] = ()) -> None:
    """Append the models of fitted runs to the table saved_models under `out_dir`, and the
    runs (with `others`) and their per-epoch metrics to the tracker tables there."""
    classes = text_class_list(read_table(spark, data_dir, "class_lists"), f"{root}/classes.txt")
    save_models(spark, results, classes, f"{out_dir.rstrip('/')}/saved_models")
    now = dt.datetime.now(dt.timezone.utc)
    runs, metrics = list(others), []
    for r in results:
        runs.append((r["run_id"], r["experiment_id"], r["experiment_name"], r["run_name"], "FINISHED", started, now,
                     {"fold": f"fold{r['fold']}", "architecture": r["architecture"], "config": r["config"],
                      "training_time_readable": f"{r['seconds']:.2f} sec"},
                     {"model": r["model_name"], "learning_rate": r["lr"], "epochs": str(r["epochs"]),
                      "optimizer": "L-BFGS", "loss_fn": "CrossEntropyLoss"}))
        for key in ("train_loss", "train_acc", "val_loss", "val_acc"):
            metrics += [(r["run_id"], key, value, step, now) for step, value in enumerate(getattr(r["log"], key))]
        metrics.append((r["run_id"], "train_time_sec", float(r["seconds"]), 0, now))
    tracking.log_runs(spark.createDataFrame(runs, tracking.RUNS_SCHEMA),
                      spark.createDataFrame(metrics, tracking.METRIC_LOG_SCHEMA), out_dir)


def resume_grid_search(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT, seed: int = 42,
                       out_dir: str | None = None, parallelism: int | None = None,
                       at_once: int = 64) -> DataFrame:
    """Train what interrupted experiments lack: one row per grid cell and fold without a finished run.

    Runs, metric series and models are appended under `out_dir` (by default a
    fresh folder under the checkpoint root) after every `at_once` fits. Runs
    found there count as well, so after a stop the job goes on where it was, and
    once all is done it trains nothing. A cell that several experiments lack is
    fitted once, as data and seed are the same, and logged with each of them.
    """
    out = (out_dir or scratch_path(spark, "resumed-grid")).rstrip("/")
    runs = tracking.tracker_runs(spark, data_dir, out)
    missing = [r.asDict() for r in training.open_cells(runs).orderBy("experiment_name", "run_name").collect()]
    fits: dict[tuple, list[dict]] = {}
    for cell in missing:
        cell["depth"] = ARCHITECTURES.get(cell["architecture"], min(ARCHITECTURES.values()))
        fits.setdefault((cell["model_name"], cell["fold"], cell["epochs"]), []).append(cell)
    # Fits that differ in their epochs alone stand together, as they share the work.
    wanted, done = [fits[key] for key in sorted(fits)], []
    for at in range(0, len(wanted), at_once):
        started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        some = wanted[at:at + at_once]
        fitted = fit_cells(spark, data_dir, root, [cells[0] for cells in some], seed, parallelism)
        results = [fit | cell | {"run_id": uuid.uuid4().hex} for fit, cells in zip(fitted, some, strict=True)
                   for cell in cells]
        log_results(spark, data_dir, root, out, results, started)
        done += [(r["experiment_name"], *_result(r)) for r in results]
    return spark.createDataFrame(done, f"experiment_name string, {RESULT}")


def latest_finalists(spark: SparkSession, data_dir: str, root: str) -> list[dict]:
    """The selected runs of a split set's newest experiment that has any, one per architecture:
    architecture, hu, lr, fold."""
    chosen = select_finalists(spark, data_dir).filter(
        F.col("experiment_name").startswith(root.rstrip("/").split("/")[-1] + "_"))
    newest = chosen.agg(F.max("experiment_name").alias("experiment_name"))
    tags = read_table(spark, data_dir, "runs").select("run_id", F.col("tags")["fold"].alias("fold")).distinct()
    rows = (chosen.join(newest, "experiment_name").join(tags, "run_id")
            .select("architecture", F.regexp_extract("config", "hu=([0-9]+)", 1).cast("int").alias("hu"),
                    F.regexp_extract("config", "lr=(.+)$", 1).alias("lr"),
                    F.regexp_extract("fold", "([0-9]+)", 1).cast("int").alias("fold"))
            .orderBy("architecture").collect())
    return [r.asDict() for r in rows]


def predict_probabilities(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT,
                          epochs: int = 10, seed: int = 42) -> DataFrame:
    """Held-out test images scored by each finalist: model, path, label, probs.

    Finalists are the runs selected from the tracker for this split set; each
    is fitted anew with its architecture, width, rate and fold.
    """
    finalists = latest_finalists(spark, data_dir, root)
    if not finalists:
        raise ValueError(f"the tracker has no finished experiment for {root}")
    n_classes = class_count(spark, data_dir, root)
    test = fold_features(spark, data_dir, root, None, "test")
    scored = None
    for run in finalists:
        train = fold_features(spark, data_dir, root, run["fold"], "train")
        layers = training.mlp_layers(training.FEATURE_SIZE ** 2 * 3, ARCHITECTURES[run["architecture"]],
                                     run["hu"], n_classes)
        model, _ = training.fit_epochs(train, None, layers, epochs, seed, learning_rate=float(run["lr"]))
        train.unpersist()
        name = f"{run['architecture']}_hu{run['hu']}_lr{run['lr']}"
        part = training.score(model, test).select(F.lit(name).alias("model"), "path",
                                                  F.col("label").cast("int"), "probs")
        scored = part if scored is None else scored.unionByName(part)
    return scored
