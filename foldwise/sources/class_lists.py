"""Class dictionaries stored as classes.txt or labels.json files."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foldwise.functions.text import file_name, nonblank_lines, parent_dir


def text_class_list(class_lists: DataFrame, path: str) -> DataFrame:
    """(path, classes): the stripped non-blank lines of one classes.txt file."""
    return (class_lists.filter(F.col("path") == path)
            .select("path", nonblank_lines("content").alias("classes")))


def text_class_rows(class_lists: DataFrame, path: str) -> DataFrame:
    """(label, class_name) rows of one classes.txt file, label = line position."""
    return (text_class_list(class_lists, path)
            .select(F.posexplode("classes").alias("label", "class_name"))
            .select(F.col("label").cast("int"), "class_name"))


def load_class_lists(class_lists: DataFrame) -> DataFrame:
    """One row per directory and position of its class dictionary.

    labels.json wins when it parses as an object with a 'classes' list or as a
    bare list; otherwise classes.txt (stripped, non-blank lines); otherwise the
    directory has no dictionary and gives no rows.
    """
    files = class_lists.select(parent_dir("path").alias("dir"), file_name("path").alias("name"),
                               "content")
    json_list = F.coalesce(F.from_json("content", "struct<classes: array<string>>")["classes"],
                           F.from_json("content", "array<string>"))
    per_dir = (files.groupBy("dir")
               .agg(F.max(F.when(F.col("name") == "labels.json", json_list)).alias("from_json"),
                    F.max(F.when(F.col("name") == "classes.txt", nonblank_lines("content")))
                    .alias("from_text")))
    chosen = per_dir.select("dir", F.coalesce("from_json", "from_text").alias("classes"))
    return (chosen.select("dir", F.posexplode("classes").alias("label", "class_name"))
            .select("dir", F.col("label").cast("int"), "class_name"))


LOAD_CLASS_LISTS_SQL = r"""
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, regexp_extract(path, '([^/]*)$', 1) AS name,
    content FROM class_lists
),
j AS (
  SELECT dir, CASE
      WHEN json_valid(content) AND json_type(content) = 'OBJECT'
        AND json_type(content, '$.classes') = 'ARRAY'
        THEN CAST(json_extract(content, '$.classes') AS VARCHAR[])
      WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN CAST(content AS JSON)::VARCHAR[]
    END AS classes
  FROM f WHERE name = 'labels.json'
),
t AS (
  SELECT dir, list_filter(list_transform(string_split(content, chr(10)),
      lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '') AS classes
  FROM f WHERE name = 'classes.txt'
),
d AS (
  SELECT dir, coalesce(max(j.classes), max(t.classes)) AS classes
  FROM (SELECT dir FROM f GROUP BY dir) x LEFT JOIN j USING (dir) LEFT JOIN t USING (dir)
  GROUP BY dir
)
SELECT dir, CAST(i - 1 AS INTEGER) AS label, classes[i] AS class_name
FROM d, range(1, len(classes) + 1) r(i)
"""
