"""Class dictionaries, exact stratified sampling, splitting, folds and batches.

Random order within a class is a seeded 64-bit hash of the path (a different
`purpose` per operator), so choices repeat for a seed and do not depend on
partitioning. Exact per-class cuts need each row's position in that order;
`ranking.positions` computes it with the hash's high bits as buckets, so a
class holding a third of all rows is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foldwise.functions.text import nfc
from foldwise.operators import ranking


def random_key(seed: int, purpose: str, *cols: str) -> Column:
    """Seeded 64-bit hash used as a random order."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *[F.col(c) for c in cols])


def ranked_in_class(samples: DataFrame, seed: int, purpose: str, by: tuple[str, ...] = ("class_name",)
                    ) -> DataFrame:
    """Samples with `position` (0-based, random order within class) and class size `n`."""
    keyed = samples.withColumn("_key", random_key(seed, purpose, "path"))
    placed = ranking.positions(keyed, list(by), [F.col("_key"), F.col("path")],
                               ranking.hash_bucket(F.col("_key")))
    sizes = ranking.group_sizes(samples, list(by))
    return placed.join(sizes, list(by)).drop("_key")


def floor_share(share: float, n: Column) -> Column:
    """floor(share * n) with the product in double precision."""
    return F.floor(F.lit(float(share)) * n.cast("double")).cast("long")


def index_classes(samples: DataFrame) -> DataFrame:
    """label (rank of class_name in code-point order), class_name, samples.

    The window runs over one row per class, not over samples.
    """
    counts = samples.groupBy("class_name").agg(F.count(F.lit(1)).alias("samples"))
    w = Window.orderBy("class_name")
    return counts.select((F.row_number().over(w) - 1).cast("int").alias("label"), "class_name",
                         "samples")


def select_classes(samples: DataFrame, classes: list[str] | DataFrame) -> DataFrame:
    """Samples of the listed classes (names NFC-normalised, otherwise exact)."""
    if isinstance(classes, DataFrame):
        wanted = classes.select(nfc("class_name").alias("class_name"))
    else:
        spark = samples.sparkSession
        wanted = spark.createDataFrame([(c,) for c in classes], "class_name string").select(
            nfc("class_name").alias("class_name"))
    return samples.join(wanted.distinct(), "class_name", "left_semi").select("path", "class_name")


def stratified_sample(samples: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly floor(n * fraction) samples of each class, without replacement."""
    ranked = ranked_in_class(samples, seed, "sample")
    return ranked.filter(F.col("position") < floor_share(fraction, F.col("n"))).drop("position", "n")


def split_by_position(position: Column, n: Column, train: float, val: float) -> Column:
    """'train' for the first floor(train*n), 'val' for the next floor(val*n), else 'test'."""
    n_train = floor_share(train, n)
    n_val = floor_share(val, n)
    return (F.when(position < n_train, F.lit("train"))
            .when(position < n_train + n_val, F.lit("val")).otherwise(F.lit("test")))


def train_val_test_split(samples: DataFrame, train: float = 0.7, val: float = 0.15,
                         seed: int = 42) -> DataFrame:
    """Per class: train, val and the remainder test, by exact counts."""
    ranked = ranked_in_class(samples, seed, "split")
    return ranked.select("path", "class_name",
                         split_by_position(F.col("position"), F.col("n"), train, val).alias("split"))


def holdout_split(samples: DataFrame, test: float = 0.15, seed: int = 42) -> DataFrame:
    """Per class the first floor(test * n) samples (random order) are test."""
    ranked = ranked_in_class(samples, seed, "holdout")
    return ranked.select("path", "class_name",
                         (F.col("position") < floor_share(test, F.col("n"))).alias("is_test"))


def fold_of(position: Column, n: Column, k: int) -> Column:
    """Fold of a position when n rows fill k folds, the first n mod k folds
    holding one extra row."""
    q = F.floor(n / k)
    r = n % k
    big = (q + 1) * r
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        r + F.floor((position - big) / q)).cast("int")


def stratified_kfold(samples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Per class, each sample's validation fold; sizes differ by at most one.

    A class with fewer than k samples fails the job, naming the class; the
    check reads one count per class before any rows are produced.
    """
    small = (ranking.group_sizes(samples, ["class_name"]).filter(F.col("n") < k)
             .select("class_name").orderBy("class_name").collect())
    if small:
        names = ", ".join(r["class_name"] for r in small)
        raise ValueError(f"classes with fewer than {k} samples: {names}")
    ranked = ranked_in_class(samples, seed, "kfold")
    return ranked.select("path", "class_name", fold_of(F.col("position"), F.col("n"), k).alias("fold"))


def next_fold(position: Column, sizes: Column) -> Column:
    """The fold that the position-th new row joins, if each one joins the smallest fold by then.

    `sizes` has the rows that each fold holds already; the lowest fold wins ties.
    Folds fill up like connected vessels: before a fold of size s gets its first
    new row, all smaller ones have been filled up to s.
    """
    below = lambda level: F.aggregate(sizes, F.lit(0).cast("long"), lambda a, v: a + F.greatest(
        level - v, F.lit(0).cast("long")))
    filling = F.filter(sizes, lambda v: below(v) <= position)
    held = F.aggregate(filling, F.lit(0).cast("long"), lambda a, v: a + v)
    level = F.floor((position + held) / F.size(filling))
    turn = (position + held) % F.size(filling)
    open_folds = F.filter(F.transform(sizes, lambda v, i: F.when(v <= level, i)), lambda i: i.isNotNull())
    return F.get(open_folds, turn.cast("int"))


def grow_kfold(new: DataFrame, stored: DataFrame, test: float = 0.15, k: int = 5, seed: int = 42) -> DataFrame:
    """path, class_name and fold of new samples that join a stored k-fold set; fold is null for the test set.

    `stored` has class_name, split and fold of the set's test and val files, which
    stay where they are. Per class as many new samples go to the test set as bring
    it to its share; the others go to the fold with the fewest val samples.
    """
    count = lambda cond: F.count_if(cond).cast("long")
    held = stored.groupBy("class_name").agg(
        count(F.col("split") == "test").alias("tests"),
        F.array(*[count((F.col("split") == "val") & (F.col("fold") == i)) for i in range(k)]).alias("sizes"))
    rows = ranked_in_class(new, seed, "grow").join(held, "class_name", "left").withColumns({
        "tests": F.coalesce("tests", F.lit(0).cast("long")),
        "sizes": F.coalesce("sizes", F.array_repeat(F.lit(0).cast("long"), k))})
    whole = F.col("n") + F.col("tests") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, v: a + v)
    to_test = F.least(F.greatest(floor_share(test, whole) - F.col("tests"), F.lit(0)), F.col("n"))
    rest = rows.withColumn("turn", F.col("position") - to_test)
    return rest.select("path", "class_name",
                       F.when(F.col("turn") >= 0, next_fold(F.col("turn"), F.col("sizes"))).alias("fold"))


def sample_rows(samples: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """n random samples over the whole input (a top-n by seeded hash: each
    partition keeps its best n, then one small merge)."""
    return (samples.withColumn("_key", random_key(seed, "inspect", "path"))
            .orderBy("_key", "path").limit(n).drop("_key"))


def assign_batches(files: DataFrame, batch_size: int = 32, shuffle: bool = False, seed: int = 42,
                   epoch: int = 0) -> DataFrame:
    """Loader order and mini-batch of every file of one split.

    Unshuffled order is (class folder, file name); shuffled order is a seeded
    hash of (seed, epoch, path). batch_id = position div batch_size.
    """
    if shuffle:
        keyed = files.withColumn("_key", F.xxhash64(F.lit(seed), F.lit(epoch), F.lit("batch"),
                                                    F.col("path")))
        placed = ranking.positions(keyed, [], [F.col("_key"), F.col("path")],
                                   ranking.hash_bucket(F.col("_key")))
    else:
        keyed = files.withColumns({"_dir": F.regexp_extract("path", r"([^/]*)/[^/]*$", 1),
                                   "_fname": F.regexp_extract("path", r"([^/]*)$", 1)})
        order = ["_dir", "_fname", "path"]
        spread = ranking.range_bucket(keyed, order)
        placed = ranking.positions(spread, [], [F.col(c) for c in order], "_bucket")
    return placed.select("path", F.col("position").cast("long"),
                         F.floor(F.col("position") / batch_size).cast("long").alias("batch_id"))


def kfold_rows(samples: DataFrame, fraction: float, test: float, k: int, seed: int) -> DataFrame:
    """Rows of a k-fold set: per class keep floor(n*fraction), hold out
    floor(test*m) as test, split the rest into k folds; one row per test
    sample (fold NULL) and k rows per fold sample ('val' in its own fold)."""
    kept = stratified_sample(samples, fraction, seed)
    ranked = ranked_in_class(kept, seed, "holdout")
    t = floor_share(test, F.col("n"))
    r = F.col("n") - t
    rows = ranked.select("path", "class_name", (F.col("position") < t).alias("_test"),
                         fold_of(F.col("position") - t, r, k).alias("_fold"))
    test_rows = rows.filter("_test").select("path", "class_name", F.lit("test").alias("split"),
                                            F.lit(None).cast("int").alias("fold"))
    fold_rows = (rows.filter(~F.col("_test"))
                 .select("path", "class_name", "_fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
                         .alias("fold"))
                 .select("path", "class_name",
                         F.when(F.col("fold") == F.col("_fold"), F.lit("val")).otherwise(F.lit("train"))
                         .alias("split"), F.col("fold").cast("int")))
    return test_rows.unionByName(fold_rows)


def small_kfold_classes(samples: DataFrame, fraction: float, test: float, k: int) -> DataFrame:
    """Classes whose fold share (kept minus test) is smaller than k."""
    sizes = ranking.group_sizes(samples, ["class_name"])
    m = floor_share(fraction, F.col("n"))
    r = m - floor_share(test, m)
    return sizes.filter(r < k).select("class_name", r.alias("fold_samples"))
