"""Folder layouts of the photo collection and of split sets.

Raw collection:  <raw_prefix>/<collection>/images/<class>/<file>
Split set:       <sets_prefix>/<set>/test/<class>/<file>
                 <sets_prefix>/<set>/fold<i>/{train,val}/<class>/<file>

The class is the parent directory name, NFC-normalised so that a name stored
in composed and decomposed Unicode is one class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from foldwise.functions.text import has_image_extension, nfc

RAW_PREFIX = "/data/raw"
SETS_PREFIX = "/data/sets"
IMAGE_COLUMNS = ("root", "fold", "split", "class_name", "file_name", "area")


def _quote(prefix: str) -> str:
    return "\\Q" + prefix.rstrip("/") + "\\E"


def layout_columns(path: Column, raw_prefix: str = RAW_PREFIX,
                   sets_prefix: str = SETS_PREFIX) -> dict[str, Column]:
    """root, fold, split, class_dir, file_name and area ('raw', 'test', 'fold')
    parsed from a path; all NULL for paths outside the layouts."""
    raw = f"^({_quote(raw_prefix)}/[^/]+/images)/([^/]+)/([^/]+)$"
    test = f"^({_quote(sets_prefix)}/[^/]+)/test/([^/]+)/([^/]+)$"
    fold = f"^({_quote(sets_prefix)}/[^/]+)/fold([0-9]+)/(train|val)/([^/]+)/([^/]+)$"
    is_raw, is_test, is_fold = path.rlike(raw), path.rlike(test), path.rlike(fold)

    def pick(raw_group: int | None, test_group: int | None, fold_group: int | None) -> Column:
        out = F.lit(None).cast("string")
        if raw_group is not None:
            out = F.when(is_raw, F.regexp_extract(path, raw, raw_group))
        if test_group is not None:
            out = F.when(is_test, F.regexp_extract(path, test, test_group)).otherwise(out)
        if fold_group is not None:
            out = F.when(is_fold, F.regexp_extract(path, fold, fold_group)).otherwise(out)
        return out

    area = (F.when(is_raw, F.lit("raw")).when(is_test, F.lit("test"))
            .when(is_fold, F.lit("fold")))
    split = F.when(is_test, F.lit("test")).when(is_fold, F.regexp_extract(path, fold, 3))
    return {
        "root": pick(1, 1, 1),
        "fold": F.when(is_fold, F.regexp_extract(path, fold, 2).cast("int")),
        "split": split,
        "class_dir": pick(2, 2, 4),
        "file_name": pick(3, 3, 5),
        "area": area,
    }


def with_layout(files: DataFrame, raw_prefix: str = RAW_PREFIX, sets_prefix: str = SETS_PREFIX,
                keep: tuple[str, ...] = ("path", "length")) -> DataFrame:
    """Files with their layout columns and NFC class_name (NULL outside layouts)."""
    cols = layout_columns(F.col("path"), raw_prefix, sets_prefix)
    return files.select(*keep, *[c.alias(n) for n, c in cols.items()]).withColumn(
        "class_name", nfc("class_dir")).drop("class_dir")


def raw_samples(image_files: DataFrame, raw_root: str, exact_suffix: str | None = ".jpg",
                keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Samples of the raw collection under `raw_root`: (path, class_name).

    With `exact_suffix` a sample is a file whose name ends in it exactly;
    without, any file with an image extension in any case.
    """
    root = raw_root.rstrip("/")
    pattern = f"^{_quote(root)}/([^/]+)/([^/]+)$"
    files = image_files.filter(F.col("path").startswith(root + "/")).filter(F.col("path").rlike(pattern))
    if exact_suffix is not None:
        files = files.filter(F.col("path").endswith(exact_suffix))
    else:
        files = files.filter(has_image_extension("path"))
    return files.select(*keep, nfc(F.regexp_extract("path", pattern, 1)).alias("class_name"))
