"""Array column expressions over score vectors, evaluated per row on the JVM.

Values needed by every element (a row's maximum, its sum of exponentials) are
bound once per row by mapping over a one-element array, so no expression is
recomputed per element.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SOFTMAX_EPSILON = 1e-12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable."""
    return F.get(F.transform(F.array(value), body), 0)


def as_doubles(values: Column | str) -> Column:
    """An array cast element-wise to double."""
    return F.transform(_col(values), lambda x: x.cast("double"))


def softmax(logits: Column | str, epsilon: float = SOFTMAX_EPSILON) -> Column:
    """exp(z - max) / (sum exp(z - max) + epsilon), in double precision.

    NULL gives NULL and an empty array an empty array.
    """
    z = as_doubles(logits)
    return bind(F.array_max(z), lambda m: bind(
        F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)),
        lambda s: F.transform(z, lambda x: F.exp(x - m) / (s + F.lit(epsilon)))))


def log_sum_exp(values: Column | str) -> Column:
    """ln(sum exp(z)), computed stably as max + ln(sum exp(z - max))."""
    z = as_doubles(values)
    return bind(F.array_max(z), lambda m: m + F.log(
        F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))))


def argmax(values: Column | str) -> Column:
    """0-based index of the largest element; the lowest index wins ties."""
    v = _col(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """ln(sum exp(z)) - z[label]; NULL when the label is outside the array."""
    z_y = F.get(as_doubles(logits), _col(label))
    return log_sum_exp(logits) - z_y


def top_k(probs: Column | str, k: Column | int) -> Column:
    """Indices of the k largest values, largest first, lower index on ties.

    k is clamped to [1, length]. Sorting (-p, i) pairs gives both orders at once.
    """
    p = _col(probs)
    k_col = F.lit(k) if isinstance(k, int) else k
    k_eff = F.least(F.greatest(k_col, F.lit(1)), F.size(p))
    keyed = F.transform(p, lambda x, i: F.struct((-x).alias("neg"), i.alias("idx")))
    return F.transform(F.slice(F.array_sort(keyed), 1, k_eff), lambda s: s["idx"])


def label_indices(indices: Column | str, probs: Column | str,
                  classes: Column | str | None = None) -> Column:
    """array<struct<id, class, prob>> for indices in their order.

    class is classes[i] when the list has more than i entries, else the index
    written as decimal text (also when there is no list).
    """
    idx = _col(indices)
    p = _col(probs)
    names = F.lit(None).cast("array<string>") if classes is None else _col(classes)

    def entry(i: Column) -> Column:
        name = F.when(F.size(names) > i, F.get(names, i)).otherwise(i.cast("string"))
        return F.struct(i.cast("int").alias("id"), name.alias("class"),
                        F.get(p, i).cast("double").alias("prob"))

    return F.transform(idx, entry)
