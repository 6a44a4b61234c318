"""Photo-collection jobs: DuckDB statements where membership is fixed, and
counting laws where the choice of samples is free."""

from __future__ import annotations

import collections
import math
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from foldwise.operators import splits
from foldwise.plans import datasets as jobs
from tests.oracle import assert_same


def _class_counts(spark, data_dir):
    rows = jobs._samples(spark, data_dir, jobs.DEFAULT_RAW_ROOT).groupBy("class_name").count().collect()
    return {r["class_name"]: r["count"] for r in rows}


def test_stratified_sample_counts_and_repeatability(spark, sf001):
    n = _class_counts(spark, sf001)
    got = jobs.stratified_sample(spark, sf001, 0.3, 7)
    rows = got.collect()
    per = collections.Counter(r.class_name for r in rows)
    assert {c: per.get(c, 0) for c in n} == {c: math.floor(0.3 * v) for c, v in n.items()}
    assert len({r.path for r in rows}) == len(rows)
    again = splits.stratified_sample(jobs._samples(spark, sf001, jobs.DEFAULT_RAW_ROOT).repartition(13), 0.3, 7)
    assert {r.path for r in again.collect()} == {r.path for r in rows}


def test_split_counts(spark, sf001):
    n = _class_counts(spark, sf001)
    rows = jobs.train_val_test_split(spark, sf001).collect()
    per = collections.Counter((r.class_name, r.split) for r in rows)
    for c, v in n.items():
        tr, va = math.floor(0.7 * v), math.floor(0.15 * v)
        assert (per[(c, "train")], per[(c, "val")], per[(c, "test")]) == (tr, va, v - tr - va)
    hold = collections.Counter(r.class_name for r in jobs.holdout_split(spark, sf001).collect() if r.is_test)
    assert {c: hold.get(c, 0) for c in n} == {c: math.floor(0.15 * v) for c, v in n.items()}


def test_kfold_sizes_and_small_class(spark):
    rows = [(f"/x/c/{i}.jpg", "c") for i in range(13)] + [(f"/x/d/{i}.jpg", "d") for i in range(100)]
    df = spark.createDataFrame(rows, "path string, class_name string")
    folds = splits.stratified_kfold(df, 5, 42).collect()
    sizes = collections.Counter((r.class_name, r.fold) for r in folds)
    assert sorted(sizes[("c", f)] for f in range(5)) == [2, 2, 3, 3, 3]
    assert [sizes[("c", f)] for f in range(5)] == [3, 3, 3, 2, 2]
    assert all(sizes[("d", f)] == 20 for f in range(5))
    tiny = spark.createDataFrame([("/x/e/1.jpg", "e")], "path string, class_name string")
    with pytest.raises(Exception, match="fewer than 5"):
        splits.stratified_kfold(tiny, 5, 42).collect()


def test_kfold_rows_laws(spark):
    rows = [(f"/x/c/{i}.jpg", "c") for i in range(1000)]
    df = spark.createDataFrame(rows, "path string, class_name string")
    out = splits.kfold_rows(df, 0.1, 0.15, 5, 42).collect()
    test = {r.path for r in out if r.split == "test"}
    val = collections.Counter(r.path for r in out if r.split == "val")
    assert len(test) == 15 and len(val) == 85 and set(val.values()) == {1}
    assert not test & set(val)
    assert collections.Counter(r.fold for r in out if r.split == "val") == {0: 17, 1: 17, 2: 17, 3: 17, 4: 17}


def test_sample_rows(spark, sf001):
    a = jobs.sample_rows(spark, sf001).collect()
    b = jobs.sample_rows(spark, sf001).collect()
    assert len(a) == 3 and {r.path for r in a} == {r.path for r in b}


def test_assign_batches(spark, sf001):
    out = jobs.assign_batches(spark, sf001).collect()
    files = jobs.scan_image_folder(spark, sf001, fold=0, split="val").collect()
    assert sorted(r.position for r in out) == list(range(len(files)))
    order = sorted(files, key=lambda r: (r.class_name, r.path.rsplit("/", 1)[1], r.path))
    by_path = {r.path: r for r in out}
    assert [by_path[r.path].position for r in order] == list(range(len(files)))
    assert all(r.batch_id == r.position // 32 for r in out)
    shuffled = jobs.assign_batches(spark, sf001, shuffle=True)
    e1 = jobs.assign_batches(spark, sf001, shuffle=True, epoch=1)
    p0 = {r.path: r.position for r in shuffled.collect()}
    assert sorted(p0.values()) == list(range(len(files)))
    assert p0 != {r.path: r.position for r in e1.collect()}


def test_scan_fails_without_files(spark, sf001):
    with pytest.raises(FileNotFoundError):
        jobs.scan_image_folder(spark, sf001, fold=99, split="val")
    with pytest.raises(FileNotFoundError):
        jobs.scan_image_folder(spark, sf001, root="/data/sets/missing")


def test_build_split_dataset_writes(spark, sf001, tmp_out):
    rows = jobs.build_split_dataset(spark, sf001, out_dir=tmp_out).collect()
    name = jobs.split_set_name(jobs.DEFAULT_RAW_ROOT, 0.1, 0.7, 0.15)
    assert name == "platepics_10%_tr70_va15_te15"
    versions = sorted(os.listdir(f"{tmp_out}/{name}"))
    assert len(versions) == 1 and versions[0].startswith("version=")
    base = f"{tmp_out}/{name}/{versions[0]}"
    stored = spark.read.parquet(f"{base}/images")
    assert stored.count() == len(rows)
    lines = [r.value for r in spark.read.text(f"{base}/classes.txt").collect()]
    labels = {r.class_name: r.label for r in rows}
    assert all(lines[v] == c for c, v in labels.items())


def test_decomposed_folder_names_are_one_class(spark):
    import unicodedata
    composed = "crème_brûlée"
    decomposed = unicodedata.normalize("NFD", composed)
    assert composed != decomposed
    rows = [(f"/data/raw/c/images/{composed}/1.jpg", bytearray(b"x"), 1),
            (f"/data/raw/c/images/{decomposed}/2.jpg", bytearray(b"y"), 1),
            ("/data/raw/c/images/Crème_brûlée/3.png", bytearray(b"z"), 1)]
    files = spark.createDataFrame(rows, "path string, content binary, length long")
    from foldwise.sources.layout import raw_samples
    index = splits.index_classes(raw_samples(files, "/data/raw/c/images", None)).collect()
    assert sorted((r.class_name, r.samples) for r in index) == [("Crème_brûlée", 1), (composed, 2)]
    chosen = splits.select_classes(raw_samples(files, "/data/raw/c/images"), [decomposed]).collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in chosen) == ["1.jpg", "2.jpg"]


def test_new_rows_join_the_smallest_fold(spark):
    sizes = [[3, 0, 2, 2, 9], [0, 0, 0, 0, 0], [5, 4, 3, 2, 1], [1, 1, 7, 1, 1]]
    frame = spark.createDataFrame([(s,) for s in sizes], "sizes array<long>")
    rows = frame.select("sizes", F.explode(F.sequence(F.lit(0), F.lit(40))).alias("p")).select(
        "sizes", "p", splits.next_fold(F.col("p"), F.col("sizes")).alias("fold")).orderBy("p").collect()
    for s in sizes:
        held, expected = list(s), []
        for _ in range(41):
            expected.append(held.index(min(held)))
            held[expected[-1]] += 1
        assert [r.fold for r in rows if r.sizes == s] == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_grown_set_keeps_its_files_and_lacks_nothing(spark, which, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = jobs.grow_kfold_dataset(spark, data_dir, out_dir=tmp_out).collect()
    files = spark.read.parquet(f"{data_dir}/image_files.parquet").select("path", "content").collect()
    new = spark.read.parquet(f"{tmp_out}/image_files").collect()
    root = jobs.DEFAULT_SET_ROOT + "/"
    inside = [f for f in files if f.path.startswith(root) and f.path.lower().endswith((".jpg", ".png"))]
    bytes_of = {f.path: bytes(f.content) for f in files}
    held = {bytes(f.content) for f in inside}
    raw = {p: b for p, b in bytes_of.items() if p.startswith(jobs.DEFAULT_RAW_ROOT + "/") and p.endswith(".jpg")}
    first: dict = {}
    for p in sorted(raw):
        first.setdefault(raw[p], p)
    assert {r.path for r in rows} == {p for b, p in first.items() if b not in held}
    assert not {f.path for f in new} & {f.path for f in files} and len({f.path for f in new}) == len(new)
    places = collections.defaultdict(set)
    for f in new:
        places[bytes(f.content)].add(f.path[len(root):].rsplit("/", 2)[0])
    for r in rows:
        assert places[raw[r.path]] == ({"test"} if r.fold is None else {
            f"fold{i}/{'val' if i == r.fold else 'train'}" for i in range(5)})
    place = lambda f: f.path[len(root):].rsplit("/", 2)
    for name in {r.class_name for r in rows}:
        mine = [r for r in rows if r.class_name == name]
        old = [place(f)[0] for f in inside if unicodedata.normalize("NFC", place(f)[1]) == name]
        tests, vals = old.count("test"), sum(o.endswith("/val") for o in old)
        share = math.floor(0.15 * (len(mine) + tests + vals)) - tests
        assert sum(r.fold is None for r in mine) == min(max(share, 0), len(mine))
    assert jobs.grow_kfold_dataset(spark, data_dir, out_dir=tmp_out).count() == 0
    assert spark.read.parquet(f"{tmp_out}/image_files").count() == len(new)
