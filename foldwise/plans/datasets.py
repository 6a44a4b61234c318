"""Jobs over the photo collection: class dictionaries, sampling, splits,
stored split sets and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foldwise.functions.text import extension, file_name, has_image_extension, nfc, sha256_hex
from foldwise.operators import inventory, splits
from foldwise.plans import outputs
from foldwise.sources import class_lists as lists
from foldwise.sources.layout import _quote, raw_samples
from foldwise.session import scratch_path
from foldwise.sources.tables import continued_table, read_table

DEFAULT_RAW_ROOT = "/data/raw/platepics/images"
DEFAULT_SET_ROOT = "/data/sets/platepics_4%_k5"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def _samples(spark: SparkSession, data_dir: str, raw_root: str, keep=("path",)) -> DataFrame:
    return raw_samples(_files(spark, data_dir), raw_root, ".jpg", keep)


def index_classes(spark: SparkSession, data_dir: str, raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """Dense class ids by sorted class name, with sample counts."""
    return splits.index_classes(raw_samples(_files(spark, data_dir), raw_root, None))


def select_classes(spark: SparkSession, data_dir: str, classes: list[str] | None = None,
                   raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """Samples of the chosen classes; by default the classes with even ids."""
    samples = _samples(spark, data_dir, raw_root)
    if classes is None:
        index = splits.index_classes(raw_samples(_files(spark, data_dir), raw_root, None))
        chosen = index.filter(F.col("label") % 2 == 0).select("class_name")
        return splits.select_classes(samples, chosen)
    return splits.select_classes(samples, classes)


def stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42,
                      raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """Exactly floor(n * fraction) samples of every class."""
    return splits.stratified_sample(_samples(spark, data_dir, raw_root), fraction, seed)


def train_val_test_split(spark: SparkSession, data_dir: str, train: float = 0.7, val: float = 0.15,
                         seed: int = 42, raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """Every sample to train, val or test by exact per-class counts."""
    return splits.train_val_test_split(_samples(spark, data_dir, raw_root), train, val, seed)


def holdout_split(spark: SparkSession, data_dir: str, test: float = 0.15, seed: int = 42,
                  raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """Per class floor(test * n) samples flagged as the shared test set."""
    return splits.holdout_split(_samples(spark, data_dir, raw_root), test, seed)


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                     raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """Each sample's validation fold, sizes balanced per class."""
    return splits.stratified_kfold(_samples(spark, data_dir, raw_root), k, seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42,
                raw_root: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """A few random samples with their bytes, for inspection."""
    chosen = splits.sample_rows(_samples(spark, data_dir, raw_root), n, seed).select("path", "class_name")
    # The few paths are known before any bytes are read, so the scan skips other files.
    paths = [r["path"] for r in chosen.collect()]
    found = _files(spark, data_dir).filter(F.col("path").isin(paths)).select("path", "content")
    return spark.createDataFrame(chosen.collect(), chosen.schema).join(found, "path").select(
        "path", "class_name", "content")


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and byte counts per root, fold, split and class with subtotals."""
    return inventory.dataset_inventory(_files(spark, data_dir))


def audit_split_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold/test consistency and balance of every stored split set."""
    return inventory.audit_split_layout(_files(spark, data_dir))


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical files of the raw collection."""
    return inventory.duplicate_images(_files(spark, data_dir))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents present in both the test set and the folds of a split set."""
    return inventory.split_leakage_check(_files(spark, data_dir))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contents per collection or split set."""
    return inventory.approx_distinct_images(_files(spark, data_dir))


def load_class_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class dictionary of every dataset or model directory."""
    return lists.load_class_lists(read_table(spark, data_dir, "class_lists"))


def scan_image_folder(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT,
                      fold: int | None = None, split: str = "train") -> DataFrame:
    """Labelled image files of one fold's train/val set, or of the test set.

    Labels are line positions in <root>/classes.txt. A missing class list or an
    empty directory fails the job.
    """
    root = root.rstrip("/")
    class_file = f"{root}/classes.txt"
    all_lists = read_table(spark, data_dir, "class_lists")
    if all_lists.filter(F.col("path") == class_file).select("path").isEmpty():
        raise FileNotFoundError(f"no class list at {class_file}")
    folder = f"{root}/fold{fold}/{split}" if fold is not None else f"{root}/test"
    pattern = f"^{_quote(folder)}/([^/]+)/[^/]+$"
    files = (_files(spark, data_dir).filter(F.col("path").startswith(folder + "/"))
             .filter(F.col("path").rlike(pattern) & has_image_extension("path"))
             .select("path", "content", nfc(F.regexp_extract("path", pattern, 1)).alias("class_name")))
    labels = (lists.text_class_rows(all_lists, class_file)
              .groupBy("class_name").agg(F.min("label").alias("label")))
    result = files.join(labels, "class_name", "left").select("path", "class_name", "label", "content")
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no image files under {folder}")
    return result


def scan_folds(spark: SparkSession, data_dir: str, root: str, sets: list[tuple[int, str]]) -> DataFrame:
    """The files that `scan_image_folder` gives for several folds' train and val sets, read in one pass.

    `sets` are pairs of fold and split; columns path, fold, split, label, content.
    """
    root = root.rstrip("/")
    pattern = f"^{_quote(root)}/fold([0-9]+)/([^/]+)/([^/]+)/[^/]+$"
    part = lambda i: F.regexp_extract("path", pattern, i)
    files = (_files(spark, data_dir).filter(F.col("path").startswith(f"{root}/fold"))
             .filter(F.col("path").rlike(pattern) & has_image_extension("path"))
             .filter(F.concat_ws("/", part(1), part(2)).isin([f"{fold}/{split}" for fold, split in sets]))
             .select("path", "content", part(1).cast("int").alias("fold"), part(2).alias("split"),
                     nfc(part(3)).alias("class_name")))
    labels = (lists.text_class_rows(read_table(spark, data_dir, "class_lists"), f"{root}/classes.txt")
              .groupBy("class_name").agg(F.min("label").alias("label")))
    return files.join(labels, "class_name", "left").select("path", "fold", "split", "label", "content")


def assign_batches(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT, fold: int = 0,
                   split: str = "val", batch_size: int = 32, shuffle: bool = False, seed: int = 42,
                   epoch: int = 0) -> DataFrame:
    """Mini-batch assignment of one split in loader order."""
    files = scan_image_folder(spark, data_dir, root, fold, split).select("path", "class_name")
    return splits.assign_batches(files, batch_size, shuffle, seed, epoch)


def _percent(x: float) -> str:
    v = x * 100
    return str(int(round(v))) if abs(v - round(v)) < 1e-9 else f"{v:g}"


def split_set_name(raw_root: str, fraction: float, train: float, val: float) -> str:
    """<collection>_<fraction>%_tr<train>_va<val>_te<test>, e.g. platepics_10%_tr70_va15_te15."""
    collection = raw_root.rstrip("/").split("/")[-2]
    test = 1.0 - train - val
    return (f"{collection}_{_percent(fraction)}%_tr{_percent(train)}_va{_percent(val)}"
            f"_te{_percent(test)}")


def _class_labels(samples: DataFrame) -> DataFrame:
    return splits.index_classes(samples).select("class_name", "label")


def _write_class_list(labels: DataFrame, path: str) -> None:
    text = labels.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("label", "class_name"))),
                                               lambda s: s["class_name"]), "\n").alias("value"))
    text.coalesce(1).write.mode("errorifexists").text(path)


def write_split_dataset(rows: DataFrame, image_files: DataFrame, labels: DataFrame, base: str,
                        *partition_by: str) -> str:
    """Store a split set under a new version of `base`: its rows joined back to
    their bytes (ids were ranked alone), partitioned by `partition_by`, and
    classes.txt with the class names in label order. Returns the folder."""
    folder = outputs.new_version(base)
    (rows.join(image_files.select("path", "content"), "path")
     .write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{folder}/images"))
    _write_class_list(labels, f"{folder}/classes.txt")
    return folder


def build_split_dataset(spark: SparkSession, data_dir: str, classes: list[str] | None = None,
                        fraction: float = 0.1, train: float = 0.7, val: float = 0.15, seed: int = 42,
                        raw_root: str = DEFAULT_RAW_ROOT, out_dir: str | None = None) -> DataFrame:
    """Sample each class and split it into train, val and test.

    Ids are ranked alone; with `out_dir` the bytes are joined back and the set
    is written partitioned by split and class, with classes.txt beside it.
    """
    samples = _samples(spark, data_dir, raw_root)
    if classes is not None:
        samples = splits.select_classes(samples, classes)
    labels = _class_labels(samples)
    kept = splits.stratified_sample(samples, fraction, seed)
    split = splits.train_val_test_split(kept, train, val, seed)
    result = split.join(labels, "class_name").select("path", "class_name", F.col("label").cast("int"),
                                                     "split")
    if out_dir is not None:
        write_split_dataset(result, _files(spark, data_dir), labels,
                            f"{out_dir.rstrip('/')}/{split_set_name(raw_root, fraction, train, val)}",
                            "split", "class_name")
    return result


def build_kfold_dataset(spark: SparkSession, data_dir: str, classes: list[str] | None = None, fraction: float = 0.1, test: float = 0.15,
                        k: int = 5, seed: int = 42, raw_root: str = DEFAULT_RAW_ROOT,
                        out_dir: str | None = None) -> DataFrame:
    """Sample each class, hold out a shared test set and spread the rest over
    k folds. Fails, naming the classes, when a chosen class has fewer fold
    samples than k; this check runs before anything is written.

    With `out_dir` the set is stored as test/<class>/ and
    fold<i>/{train,val}/<class>/ folders of Parquet files."""
    samples = _samples(spark, data_dir, raw_root)
    if classes is not None:
        samples = splits.select_classes(samples, classes)
    small = splits.small_kfold_classes(samples, fraction, test, k).collect()
    if small:
        names = ", ".join(sorted(r.class_name for r in small))
        raise ValueError(f"classes with fewer than {k} samples for the folds: {names}")
    labels = _class_labels(samples)
    rows = splits.kfold_rows(samples, fraction, test, k, seed)
    result = rows.join(labels, "class_name").select("path", "class_name", F.col("label").cast("int"),
                                                    "split", "fold")
    if out_dir is not None:
        name = f"{raw_root.rstrip('/').split('/')[-2]}_{_percent(fraction)}%_k{k}"
        area = F.when(F.col("split") == "test", F.col("split")).otherwise(
            F.concat(F.lit("fold"), F.col("fold"), F.lit("/"), F.col("split")))
        placed = result.withColumn("place", F.concat(area, F.lit("/"), F.col("class_name")))
        folder = write_split_dataset(placed, _files(spark, data_dir), labels,
                                     f"{out_dir.rstrip('/')}/{name}", "place")
        outputs.unfold_partitions(spark, f"{folder}/images", folder)
    return result


def build_kfold_of_large_classes(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                 test: float = 0.15, k: int = 5, seed: int = 42,
                                 raw_root: str = DEFAULT_RAW_ROOT,
                                 out_dir: str | None = None) -> DataFrame:
    """The k-fold set of all classes with enough samples for every fold."""
    samples = _samples(spark, data_dir, raw_root)
    small = splits.small_kfold_classes(samples, fraction, test, k).select("class_name")
    large = samples.select("class_name").distinct().join(small, "class_name", "left_anti").collect()
    return build_kfold_dataset(spark, data_dir, [r["class_name"] for r in large], fraction, test, k,
                               seed, raw_root, out_dir)


# DuckDB statements stating the same results over the raw tables, used by tests.
_RAW_JPG_SQL = """
SELECT path, nfc_normalize(regexp_extract(path, '^/data/raw/platepics/images/([^/]+)/[^/]+$', 1)) AS class_name
FROM image_files
WHERE regexp_matches(path, '^/data/raw/platepics/images/[^/]+/[^/]+$') AND suffix(path, '.jpg')
"""

INDEX_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label, class_name, samples FROM (
  SELECT nfc_normalize(regexp_extract(path, '^/data/raw/platepics/images/([^/]+)/[^/]+$', 1)) AS class_name,
    count(*) AS samples
  FROM image_files
  WHERE regexp_matches(path, '^/data/raw/platepics/images/[^/]+/[^/]+$') AND {inventory._IMAGE_EXT_SQL}
  GROUP BY 1)
"""

SELECT_CLASSES_SQL = f"""
SELECT path, class_name FROM ({_RAW_JPG_SQL})
WHERE class_name IN (SELECT class_name FROM ({INDEX_CLASSES_SQL}) WHERE label % 2 = 0)
"""

SCAN_IMAGE_FOLDER_SQL = rf"""
WITH c AS (SELECT list_filter(list_transform(string_split(content, chr(10)),
             lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') AS l
           FROM class_lists WHERE path = '{DEFAULT_SET_ROOT}/classes.txt'),
f AS (SELECT path, content,
        nfc_normalize(regexp_extract(path, '/([^/]+)/[^/]+$', 1)) AS class_name
      FROM image_files
      WHERE regexp_matches(path, '^/data/sets/platepics_4%_k5/test/[^/]+/[^/]+$')
        AND {inventory._IMAGE_EXT_SQL})
SELECT path, class_name, CAST(list_position((SELECT l FROM c), class_name) - 1 AS INTEGER) AS label, content
FROM f
"""


def grow_kfold_dataset(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT, test: float = 0.15,
                       k: int = 5, seed: int = 42, raw_root: str = DEFAULT_RAW_ROOT,
                       out_dir: str | None = None) -> DataFrame:
    """Add the whole photo collection to a stored k-fold set; no stored image moves.

    Only contents that the set lacks are added, each once. Their files are appended
    to an image_files table under `out_dir` (by default a fresh folder under the
    checkpoint root): test/<class>/, or val of one fold and train of the others. A
    later job reads them there and adds nothing twice. Returns path, class_name and
    fold (null for the test set) of each added image.
    """
    out = (out_dir or scratch_path(spark, "grown-set")).rstrip("/")
    root = root.rstrip("/")
    place = f"^{_quote(root)}/(?:fold([0-9]+)/)?(test|train|val)/([^/]+)/([^/]+)$"
    files = continued_table(spark, data_dir, "image_files", out)
    part = lambda i: F.regexp_extract("path", place, i)
    stored = files.where(F.col("path").startswith(root + "/") & F.col("path").rlike(place)
                         & has_image_extension("path")).select(
        part(1).try_cast("int").alias("fold"), part(2).alias("split"), nfc(part(3)).alias("class_name"),
        part(4).alias("name"), sha256_hex("content").alias("digest"))
    samples = raw_samples(_files(spark, data_dir), raw_root, ".jpg", ("path", "content")).select(
        "path", "class_name", sha256_hex("content").alias("digest"))
    fresh = samples.groupBy("digest").agg(F.min(F.struct("path", "class_name")).alias("first")).join(
        stored.select("digest"), "digest", "left_anti").select("digest", "first.*")
    grown = splits.grow_kfold(fresh.select("path", "class_name"), stored.where("split != 'train'"), test, k, seed)
    # A name that is taken, here or in the set, gets the content's digest added.
    named = fresh.select("path", "digest", "class_name", file_name("path").alias("name"))
    uses = named.select("class_name", "name").unionByName(
        stored.select("class_name", "name").distinct()).groupBy("class_name", "name").agg(F.count("*").alias("uses"))
    longer = F.concat(F.regexp_replace("name", r"\.[^.]*$", ""), F.lit("_"), "digest", F.lit("."), extension("name"))
    names = named.join(uses, ["class_name", "name"]).select(
        "path", F.when(F.col("uses") > 1, longer).otherwise(F.col("name")).alias("name"))
    added = spark.read.parquet(outputs.write_parquet(grown.join(names, "path"), f"{out}/added_images"))
    folders = F.when(F.col("fold").isNull(), F.array(F.lit("test"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.concat(
            F.lit("fold"), i.cast("string"), F.when(i == F.col("fold"), "/val").otherwise("/train"))))
    copies = added.join(_files(spark, data_dir), "path").withColumn("folder", F.explode(folders)).select(
        F.concat_ws("/", F.lit(root), "folder", "class_name", "name").alias("path"),
        F.current_timestamp().alias("modification_time"), "length", "content")
    copies.write.mode("append").parquet(f"{out}/image_files")
    return added.select("path", "class_name", "fold")
