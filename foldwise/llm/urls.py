"""Judge URLs by a list of allow and block rules for hosts and paths.

A rule (host, path) fits its host and all subdomains, where the URL's path
starts with the rule's. So each URL is expanded into all pairs of a host suffix
and a path prefix that a rule could name, and these meet the rules by equality:
first on a few bytes of their digests, which keeps the join's keys short, then on
the whole digests. Of the rules that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.tables import read_table

# (host, path, verdict) of the crawl's standing rules.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
DEFAULT_VERDICT = "allow"
PREFIX_BYTES = 4
# A host such as org may be in a third of all URLs; its rules are copied to so many tasks.
SALTS = 32


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without '://'."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _expression(host: Column, path: Column) -> Column:
    """Digest of a host suffix and a path prefix; no host holds a slash."""
    return F.unhex(F.sha2(F.concat(host, F.lit("/"), path), 256))


def _expressions(host: Column, path: Column, cuts: list[tuple[int, int]]) -> Column:
    """Digests of the URL's host suffixes and path prefixes with the lengths in `cuts`."""
    pairs = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(p).alias("p")) for h, p in cuts])
    n = F.length(host)
    whole_name = lambda c: (c["h"] == n) | (F.substring(host, n - c["h"], F.lit(1)) == ".")
    possible = F.filter(pairs, lambda c: (c["h"] <= n) & (c["p"] <= F.length(path)) & whole_name(c))
    return F.transform(possible, lambda c: _expression(
        F.substring(host, n - c["h"] + 1, c["h"]), F.substring(path, F.lit(1), c["p"])))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """id, host, path, rule (host and path of the deciding one, or null) and verdict of each URL.

    `rules` holds host, path and verdict ('allow' or 'block'); a null host or
    path counts as empty, a rule without a verdict as absent. The rule with the
    most characters decides; of equally long ones that with the longer host,
    and of equal ones a block. URLs without a fitting rule get `default`, as
    do null and empty URLs unless a rule has an empty host and path. Repeated
    rows each get their verdict; an empty table gives no rows, and one without
    rules leaves all URLs to `default`. URLs may have any length: only the
    lengths that rules have are cut from them, and these few pairs of numbers
    are all that the driver sees.
    """
    known = rules.where(F.col("verdict").isNotNull()).select(
        F.translate(F.coalesce("host", F.lit("")), string.ascii_uppercase,
                    string.ascii_lowercase).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "verdict")
    known = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    cuts = [(r.h, r.p) for r in known.select(F.length("host").alias("h"), F.length("path").alias("p"))
            .distinct().collect()]
    host, path = url_parts(F.col(f"`{url_col}`"))
    urls = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    if not cuts:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    short = F.substring("digest", 1, PREFIX_BYTES)
    asked = (urls.select("*", F.explode(_expressions(F.col("host"), F.col("path"), cuts)).alias("digest"))
             .select("*", short.alias("short"), F.pmod(F.hash("id", "path"), F.lit(SALTS)).alias("salt")))
    listed = (known.select(_expression(F.col("host"), F.col("path")).alias("digest"),
                           F.struct((F.length("host") + F.length("path")).alias("length"),
                                    F.length("host").alias("host_length"), "verdict",
                                    F.concat("host", "path").alias("rule")).alias("found"))
              .select(short.alias("short"), F.col("digest").alias("whole"), "found",
                      F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    judged = (asked.join(listed, ["short", "salt"])
              .groupBy(*[F.col(c).alias(f"_{c}") for c in urls.columns])
              .agg(F.max(F.when(F.col("digest") == F.col("whole"), F.col("found"))).alias("found")))
    same = (F.col("id").eqNullSafe(F.col("_id")) & (F.col("host") == F.col("_host"))
            & (F.col("path") == F.col("_path")))
    return urls.join(judged, same, "left").select(
        *urls.columns, F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules).withColumnRenamed("id", "page_id")


PAGE_VERDICTS_SQL = r"""
WITH u AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) END AS rest
  FROM pages),
p AS (
  SELECT page_id,
    coalesce(translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    coalesce(regexp_extract(rest, '^[^/?#]*([^?#]*)', 1), '') AS path
  FROM u),
r(h, p, v) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
b AS (
  SELECT p.*, h || r.p AS rule, v AS verdict,
    row_number() OVER (PARTITION BY page_id ORDER BY length(h || r.p) DESC NULLS LAST) AS turn
  FROM p LEFT JOIN r ON (host = h OR suffix(host, '.' || h)) AND starts_with(path, r.p))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM b WHERE turn = 1
"""
