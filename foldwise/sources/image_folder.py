"""Folders of image files: written by tasks, and read straight from storage."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from foldwise.functions.codecs import raw_pixels
from foldwise.session import local_path, scratch_path, ship_package

PNG_START, PNG_END = "89504E470D0A1A0A", "49454E44AE426082"
JPEG_START, JPEG_END = "FFD8FF", "FFD9"
BATCH_BYTES = 1 << 23  # of file contents, sent on together
JPEG_TAIL = 64  # bytes that may follow a JPEG's end mark, the mark included


def list_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below `folder`, empty ones too (Spark's own file readers leave them out).

    Returns file (the path below `folder`), modification_time, length and content.
    """
    ship_package(spark)
    spark.dataSource.register(ImageFolderSource)
    return spark.read.format("image_folder").load(folder)


def below(path: Column, folder: str) -> Column:
    """The part of a file's path below `folder`, whatever scheme stands before it."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return F.regexp_extract(path, f"(?s)^.*?/\\Q{name}\\E/(.*)$", 1)


def complete_image(content: Column) -> Column:
    """Whether the bytes start as a PNG or JPEG file and reach its end mark.

    Decoders fill in what a cut-off file lacks; such files count as damaged.
    """
    mark = lambda digits: F.unhex(F.lit(digits))
    png = F.startswith(content, mark(PNG_START)) & F.contains(content, mark(PNG_END))
    tail = F.substring(content, -JPEG_TAIL, JPEG_TAIL)
    return png | F.startswith(content, mark(JPEG_START)) & F.contains(tail, mark(JPEG_END))


def decoded_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, height, width, nChannels and data of the files below `folder` that the JVM decodes.

    Data is blue-green-red, row by row, with alpha if there is one, or grey alone.
    """
    image = (spark.read.format("image").option("recursiveFileLookup", "true")
             .option("dropInvalid", "true").load(folder).select("image.*"))
    # This reader gives paths as URLs, in which a plus stays as it is.
    path = F.url_decode(F.replace("origin", F.lit("+"), F.lit("%2B")))
    return image.select(path.alias("path"), "height", "width", "nChannels", "data")


def to_rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Decoded bytes as a height x width x 3 array in red-green-blue order."""
    bgr = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return np.repeat(bgr, 3, axis=2) if channels == 1 else bgr[:, :, 2::-1]


def _pixels(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    return pd.Series([to_rgb(*row).reshape(-1).astype(np.int32)
                      for row in zip(data, height, width, channels)])


def decode_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """path, height, width and pixels (RGB, row by row) of the JPEG and PNG
    files below `folder`, decoded by the JVM; files that don't decode are left out."""
    ship_package(spark)
    rgb = F.pandas_udf(_pixels, T.ArrayType(T.IntegerType()))
    return decoded_files(spark, folder).select(
        "path", "height", "width", rgb("data", "height", "width", "nChannels").alias("pixels"))


def _storage(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    local = local_path(folder)
    return (pa.fs.LocalFileSystem(), local) if local is not None else pa.fs.FileSystem.from_uri(folder)


@dataclass
class FilesWritten(WriterCommitMessage):
    """What one task has written."""

    files: int


class _FolderWriter(DataSourceArrowWriter):
    """Writes rows (file, content) as files below a new folder.

    A task writes each file under a name of its own first and moves it to its
    place when it is whole, so repeated and stopped attempts leave no partial
    file there. The folder gets its name once all tasks are done.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.building = f"{self.folder}.building-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilesWritten:
        storage, root = _storage(self.building)
        parts, made, files = f"{root}/.parts", set(), 0
        storage.create_dir(parts, recursive=True)
        for batch in iterator:
            for file, content in zip(batch.column("file"), batch.column("content"), strict=True):
                target = f"{root}/tree/{file.as_py()}"
                folder = posixpath.dirname(target)
                if folder not in made:
                    storage.create_dir(folder, recursive=True)
                    made.add(folder)
                part = f"{parts}/{uuid.uuid4().hex}"
                with storage.open_output_stream(part) as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                storage.move(part, target)
                files += 1
        return FilesWritten(files)

    def commit(self, messages: list) -> None:
        storage, root = _storage(self.building)
        storage.create_dir(f"{root}/tree", recursive=True)  # without rows there is none yet
        storage.move(f"{root}/tree", _storage(self.folder)[1])
        storage.delete_dir(root)

    def abort(self, messages: list) -> None:
        storage, root = _storage(self.building)
        if storage.get_file_info(root).type != pa.fs.FileType.NotFound:
            storage.delete_dir(root)


class _FolderReader(DataSourceReader):
    """Reads files below a folder; each folder on the second level is one task."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def partitions(self) -> list[InputPartition]:
        storage, root = _storage(self.folder)
        files, folders = [], [root]
        for _ in range(2):
            found = [i for f in folders for i in storage.get_file_info(pa.fs.FileSelector(f))]
            files += [i.path for i in found if i.is_file]
            folders = [i.path for i in found if i.type == pa.fs.FileType.Directory]
        return [InputPartition((files, None)), *(InputPartition(([], f)) for f in folders)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(self.folder)
        files, folder = partition.value
        found = storage.get_file_info(files) if folder is None else storage.get_file_info(
            pa.fs.FileSelector(folder, recursive=True))
        rows, size = [], 0
        for info in found:
            if info.is_file:
                with storage.open_input_stream(info.path) as data:
                    content = data.read()
                rows.append((info.path[len(root) + 1:], info.mtime, len(content), content))
                size += len(content)
            if size > BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


FILES = pa.schema([("file", pa.string()), ("modification_time", pa.timestamp("us", "UTC")),
                   ("length", pa.int64()), ("content", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), FILES, strict=True)],
                           schema=FILES)


class ImageFolderSource(DataSource):
    """The format image_folder: rows (file, content) saved as files below a folder, and read back."""

    @classmethod
    def name(cls) -> str:
        return "image_folder"

    def schema(self) -> str:
        return "file string, modification_time timestamp, length long, content binary"

    def reader(self, schema: T.StructType) -> _FolderReader:
        return _FolderReader(self.options["path"])

    def writer(self, schema: T.StructType, overwrite: bool) -> _FolderWriter:
        return _FolderWriter(self.options["path"])


def write_image_folder(files: DataFrame, folder: str) -> None:
    """Write each row of `files` (file, content) as the file `folder`/file.

    Names are kept as they are and may hold slashes. `folder` must not exist;
    it appears when all files are written. Rows with one name must be equal. A
    null content gives an empty file; without rows the folder is empty.
    """
    spark = files.sparkSession
    ship_package(spark)
    spark.dataSource.register(ImageFolderSource)
    storage, path = _storage(folder)
    if storage.get_file_info(path).type != pa.fs.FileType.NotFound:
        raise FileExistsError(folder)
    storage.create_dir(posixpath.dirname(path.rstrip("/")), recursive=True)
    files.select("file", "content").write.format("image_folder").mode("append").save(folder)


@F.pandas_udf(T.BinaryType())
def _raw(data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
    return pd.Series([raw_pixels(to_rgb(d, h, w, c), c) for d, h, w, c in zip(data, height, width, channels)])


def readable_images(files: DataFrame) -> DataFrame:
    """`files` plus `readable`: their content, with JPEG images decoded to raw pixels.

    Spark's JPEG decoder only reads files, so each distinct JPEG content is
    written as one, under the checkpoint root, and read back. Tables without JPEG
    and streams come back as they are.
    """
    content = F.col("content")
    jpeg = F.coalesce(F.startswith(content, F.unhex(F.lit(JPEG_START))), F.lit(False))
    if files.isStreaming or files.where(jpeg).select("content").isEmpty():
        return files.withColumn("readable", content)
    ship_package(files.sparkSession)
    folder = scratch_path(files.sparkSession, "jpeg-files")
    write_image_folder(files.where(jpeg & complete_image(content)).select(
        F.concat(F.sha2(content, 256), F.lit(".jpg")).alias("file"), "content").dropDuplicates(["file"]), folder)
    decoded = decoded_files(files.sparkSession, folder).select(
        F.regexp_extract("path", r"([0-9a-f]{64})[.]jpg$", 1).alias("_digest"),
        _raw("data", "height", "width", "nChannels").alias("_raw"))
    found = files.where(jpeg).withColumn("_digest", F.sha2(content, 256)).join(decoded, "_digest", "left")
    return files.where(~jpeg).withColumn("readable", content).unionByName(
        found.withColumn("readable", F.coalesce("_raw", "content")).drop("_digest", "_raw"))
