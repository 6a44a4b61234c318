"""String column expressions: Unicode normalisation, trimming, files, digests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# File extensions (lower case) that the image loaders accept.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")


def nfc(col: Column | str) -> Column:
    """NFC-normalise a string column on the JVM (ICU's composing normaliser).

    Folder names may be stored decomposed (NFD); composing them makes the two
    spellings of one name equal. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                               F.lit("compose"), c, F.lit(False))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(composed)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nonblank_lines(text: Column | str) -> Column:
    """The stripped, non-blank lines of a text, in order, as array<string>."""
    c = F.col(text) if isinstance(text, str) else text
    lines = F.transform(F.split(c, "\n"), lambda s: strip(s))
    return F.filter(lines, lambda s: s != F.lit(""))


def file_name(path: Column | str) -> Column:
    """The last path segment."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)$", 1)


def parent_dir(path: Column | str) -> Column:
    """The path without its last segment."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def extension(path: Column | str) -> Column:
    """Lower-case extension of the file name, '' when it has none."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^.]*)$", 1))


def has_image_extension(path: Column | str) -> Column:
    """Whether the file name ends in an image extension, in any case."""
    return extension(path).isin(*IMAGE_EXTENSIONS)


def sha256_hex(content: Column | str) -> Column:
    """Lower-case hex SHA-256 digest of a binary column."""
    c = F.col(content) if isinstance(content, str) else content
    return F.sha2(c, 256)


def int_or_default(text: Column | str, default: int) -> Column:
    """Trimmed decimal integer text as int; NULL, empty or non-integer text
    gives `default`."""
    c = strip(text)
    value = F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))
    return F.coalesce(value, F.lit(default))
