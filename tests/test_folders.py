"""Trees of image files: written, read back and loaded for training, with PNG, JPEG and damaged files."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from foldwise.plans import folders
from foldwise.sources.image_folder import list_image_folder, write_image_folder

RNG = np.random.default_rng(9)
ROOT = "/data/sets/platepics_4%_k5"


def picture(height: int = 6, width: int = 8) -> np.ndarray:
    return RNG.integers(0, 256, size=(height, width, 3), dtype=np.uint8)


@pytest.fixture(scope="module")
def jpeg(spark) -> bytes:
    """A JPEG file of one colour, 8 x 6 pixels."""
    jvm = spark.sparkContext._jvm
    image = jvm.java.awt.image.BufferedImage(8, 6, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    for x in range(8):
        for y in range(6):
            image.setRGB(x, y, 0xC81E0A)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", out)
    return bytes(out.toByteArray())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_holds_every_file(spark, which, tmp_out):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = folders.export_image_folders(spark, data_dir, tmp_out).collect()
    source = spark.read.parquet(f"{data_dir}/image_files.parquet").where(
        F.startswith("path", F.lit(ROOT + "/")) & F.lower("path").rlike("[.](jpe?g|png)$")).collect()
    digest = lambda b: hashlib.sha256(b).hexdigest()
    assert {r.file: (r.length, r.sha256) for r in rows} == {
        r.path[len(ROOT) + 1:]: (len(r.content), digest(r.content)) for r in source}
    # Running it again gives the same tree beside the first, and nothing else.
    again = folders.export_image_folders(spark, data_dir, tmp_out).collect()
    assert sorted(again) == sorted(rows)
    trees = os.listdir(f"{tmp_out}/{ROOT.rsplit('/', 1)[-1]}")
    assert len(trees) == 2 and all(t.startswith("version=") and "building" not in t for t in trees)


def test_names_are_kept_and_folders_not_overwritten(spark, tmp_out):
    names = ["test/crème brûlée/ a%20b+c.PNG", "test/crème brûlée/ a%20b+c.PNG", "x/y/empty.png"]
    rows = [(n, b"abc" if "empty" not in n else None) for n in names]
    files = spark.createDataFrame(rows, "file string, content binary")
    write_image_folder(files, f"{tmp_out}/tree")
    found = {r.file: bytes(r.content) for r in list_image_folder(spark, f"{tmp_out}/tree").collect()}
    assert found == {n: c or b"" for n, c in rows}
    with pytest.raises(FileExistsError):
        write_image_folder(files, f"{tmp_out}/tree")


def test_a_stopped_export_leaves_nothing(spark, tmp_out):
    # Two names that can't stand side by side, made up to stop the job.
    clash = spark.createDataFrame([("a", b"x"), ("a/b", b"y")], "file string, content binary").coalesce(1)
    with pytest.raises(Exception):
        write_image_folder(clash, f"{tmp_out}/tree")
    assert os.listdir(tmp_out) == []


def test_batches_of_many_folds_follow_their_order(spark):
    rows = [(f"fold{f}/{s}/c{i % 3}/{i:03}.png", f, s, f"c{i % 3}", f"{i:03}.png")
            for f in range(3) for s in ("train", "val") for i in range(70)]
    files = spark.createDataFrame(rows, "file string, fold int, split string, folder string, name string")
    out = folders.with_batches(files, 32, 42).toPandas()
    for (_, split), part in out.groupby(["fold", "split"]):
        assert sorted(part.position) == list(range(70)) and (part.batch_id == part.position // 32).all()
        ordered = part.sort_values("position")[["folder", "name"]].apply(tuple, axis=1).tolist()
        assert (ordered == sorted(ordered)) == (split == "val")
    assert with_seed(files, 42) == with_seed(files.repartition(7), 42) != with_seed(files, 1)


def with_seed(files, seed: int) -> dict:
    return {r.file: r.batch_id for r in folders.with_batches(files, 32, seed).collect()}


def test_tensors_leave_in_pieces():
    # A pixel of one colour, made up for the test.
    columns = [pd.Series([v] * 400) for v in (bytes(3), 1, 1, 3)]
    got = list(folders._tensors(64).func(iter([tuple(columns)])))
    assert sum(map(len, got)) == 400 and len(got) > 1
