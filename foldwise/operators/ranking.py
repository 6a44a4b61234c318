"""Exact running totals and positions within groups, without one task per group.

A window partitioned only by the group key sorts a whole group in one task, so
a group holding a third of all rows would hold a third of the work. Here each
group is first cut into buckets that follow the sort order (a bucket column
that never decreases along the order). Running sums are computed inside each
(group, bucket), the per-bucket totals are reduced to a small table, their
prefix sums over buckets become offsets, and one equi-join adds the offset
back. Buckets come from the sort key itself:

- uniform hash keys use their high bits (`hash_bucket`);
- positive scores use octave and mantissa bits (`score_bucket`);
- any other key is compared with split points drawn once (`range_bucket`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HASH_BUCKET_BITS = 10
MAX_RANGES = 1024
RANGE_STEP = 32


def hash_bucket(hash_col: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Bucket of a signed 64-bit hash that is monotone in the hash value."""
    return F.shiftright(hash_col, 64 - bits)


def score_bucket(score: Column, per_octave: int = 16) -> Column:
    """Monotone (non-decreasing) bucket of a non-negative double.

    Octave (floor(log2 s)) and the first mantissa bits spread scores that
    span many orders of magnitude, such as softmax outputs; 0 is lowest.
    """
    octave = F.floor(F.log2(score))
    mantissa = F.floor((score / F.pow(F.lit(2.0), octave) - F.lit(1.0)) * per_octave)
    return F.when(score <= 0, F.lit(-(1 << 40))).otherwise(octave * per_octave + mantissa).cast("long")


def range_bucket(df: DataFrame, keys: list[str], rows_per_bucket: int = 200_000) -> DataFrame:
    """Add `_bucket`: the range of the key columns that each row falls in.

    The split points are drawn once, as the rows with the smallest key hashes,
    and the bucket is computed from the keys alone. So every branch and every
    retry of a plan puts a row into the same bucket.
    """
    parts = min(MAX_RANGES, -(-df.count() // rows_per_bucket))
    if parts <= 1:
        return df.withColumn("_bucket", F.lit(0))
    drawn = (df.select(*keys).dropna().orderBy(F.xxhash64(*keys), *keys).limit(16 * parts)
             .orderBy(*keys).collect())
    points = drawn[::16][1:]
    kind = "struct<" + ",".join(f"`{k}`:{df.schema[k].dataType.simpleString()}" for k in keys) + ">"
    literal = lambda rows: F.array(*[F.struct(*[F.lit(v) for v in r]) for r in rows]).cast(f"array<{kind}>")
    key = F.struct(*keys).cast(kind)
    passed = lambda among: F.size(F.filter(among, lambda p: p <= key))
    # Two steps, first over every 32nd point, compare a row with few of them.
    groups = [points[i:i + RANGE_STEP] for i in range(0, len(points), RANGE_STEP)]
    first = passed(literal([g[0] for g in groups]))
    inside = passed(F.get(F.array(*map(literal, groups)), first - 1))
    return df.withColumn("_bucket", F.when(first == 0, 0).otherwise((first - 1) * RANGE_STEP + inside))


def running_totals(df: DataFrame, by: list[str], order: list[Column], sums: dict[str, Column],
                   bucket: Column | str, group_totals: bool = False) -> DataFrame:
    """Add inclusive running sums (one column per `sums` entry) along `order`
    within each `by` group. `bucket` must never decrease along `order`, and
    `order` must be a total order within a group for a unique result. With
    `group_totals`, also add `<name>_total`: the sum over the whole group,
    read from the same small offsets table.
    """
    b = df.withColumn("_bucket", F.col(bucket) if isinstance(bucket, str) else bucket)
    local_w = (Window.partitionBy(*by, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.select("*", *[F.sum(e).over(local_w).alias(f"_run_{n}") for n, e in sums.items()])
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(e).alias(f"_tot_{n}") for n, e in sums.items()])
    before_w = (Window.partitionBy(*by).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    whole_w = Window.partitionBy(*by)
    extra = [F.sum(f"_tot_{n}").over(whole_w).alias(f"{n}_total") for n in sums] if group_totals else []
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{n}").over(before_w), F.lit(0)).alias(f"_off_{n}") for n in sums], *extra)
    joined = local.join(offsets, [*by, "_bucket"])
    keep = [c for c in df.columns if c not in sums]
    return joined.select(*keep, *[(F.col(f"_off_{n}") + F.col(f"_run_{n}")).alias(n) for n in sums],
                         *[f"{n}_total" for n in sums if group_totals])


def positions(df: DataFrame, by: list[str], order: list[Column], bucket: Column | str,
              name: str = "position") -> DataFrame:
    """Add the 0-based position of each row along `order` within its `by` group."""
    return running_totals(df, by, order, {name: F.lit(1)}, bucket).withColumn(
        name, F.col(name) - 1)


def group_sizes(df: DataFrame, by: list[str], name: str = "n") -> DataFrame:
    """Row count per group (partially aggregated before the shuffle)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
