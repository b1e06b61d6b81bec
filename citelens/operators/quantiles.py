"""Grouped quantiles, exact and approximate, that stay distributed for huge groups.

Exact quantiles use linear interpolation between order statistics: for ``n`` sorted values
``v[0..n-1]`` the ``p`` quantile is ``v[lo] + (v[hi] - v[lo]) * (h - lo)`` with ``h = p * (n - 1)``,
``lo = floor(h)`` and ``hi = ceil(h)``.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one task's memory,
which fails for the few, huge groups these metrics have (three author positions, two flags, a
dozen years, one global threshold).  :func:`exact_quantiles` instead selects the order
statistics in passes that never hold a whole group in one place:

1. count repeats: one row per (group, value) with its multiplicity, combined map-side; all
   later steps, and the counts and means that go with the quantiles, read only this table;
2. put each value in a logarithmic bucket (exponent plus ``MANTISSA_BUCKETS`` mantissa slices),
   a monotone function of the value, and count rows per (group, bucket);
3. a running sum over the bucket counts of each group gives every bucket's rank range; a group
   has at most a few thousand buckets, whatever its size;
4. only the buckets that hold a wanted rank are opened, and the values inside them are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions.joins import null_safe_join

MANTISSA_BUCKETS = 1024
#: The bucket of null and NaN, below all others.
NO_VALUE = -(1 << 40)
_EXP_OFFSET = 1100  # keeps the bucket of the smallest subnormal magnitude positive


def _bucket_sql(v: str) -> str:
    """SQL for the bucket of column ``v``: see :func:`value_bucket`."""
    a = f"abs({v})"
    e0 = f"floor(log2({a}))"
    e = (f"(CASE WHEN {a} < pow(2D, {e0}) THEN {e0} - 1 "
         f"WHEN {a} >= pow(2D, {e0} + 1) THEN {e0} + 1 ELSE {e0} END)")
    m = f"least(greatest(floor(({a} / pow(2D, {e}) - 1D) * {MANTISSA_BUCKETS}), 0), {MANTISSA_BUCKETS - 1})"
    mag = f"(({e} + {_EXP_OFFSET}) * {MANTISSA_BUCKETS} + {m} + 1)"
    return f"CAST(CASE WHEN {v} > 0 THEN {mag} WHEN {v} < 0 THEN -{mag} ELSE 0 END AS BIGINT)"


def value_bucket(v: Column) -> Column:
    """A long that never decreases as ``v`` grows: sign, binary exponent and mantissa slice.

    The exponent estimate from ``log2`` is corrected against exact powers of two, so the bucket
    of a value is the same wherever it is computed.
    """
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    e = (F.when(a < F.pow(F.lit(2.0), e0), e0 - 1)
         .when(a >= F.pow(F.lit(2.0), e0 + 1), e0 + 1).otherwise(e0))
    frac = a / F.pow(F.lit(2.0), e) - 1.0
    m = F.least(F.greatest(F.floor(frac * MANTISSA_BUCKETS), F.lit(0)), F.lit(MANTISSA_BUCKETS - 1))
    mag = (e + _EXP_OFFSET) * MANTISSA_BUCKETS + m + 1
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of an ungrouped aggregate (at most one row) to every row of ``df``
    as scalar subqueries: the aggregate runs once and its values are inlined, with no join.
    An empty aggregate gives nulls."""
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Rows per (group, value): ``keys``, ``_v``, its bucket ``_b`` and the count ``_c``.  With
    ``weight``, a row counts as many times as that column says.

    Null and NaN values are counted under the bucket ``NO_VALUE``.  Everything else is computed
    from this table, so its one shuffle is the only pass over the input.
    """
    ks = [_q(k) for k in keys]
    vals = df.selectExpr(*ks, f"nanvl(CAST({_q(value)} AS DOUBLE), CAST(NULL AS DOUBLE)) AS _v",
                         *([f"{_q(weight)} AS _w"] if weight else []))
    n = F.sum("_w") if weight else F.count(F.lit(1))
    return vals.groupBy(*keys, "_v").agg(n.alias("_c")).selectExpr(
        *ks, "_v", "_c", f"CASE WHEN _v IS NULL THEN {NO_VALUE} "
                         f"ELSE coalesce({_bucket_sql('_v')}, {NO_VALUE}) END AS _b")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """One row per group with at least one non-null value: ``keys`` plus one column per name in
    ``probs`` holding that exact, linearly interpolated quantile.  Null and NaN values are
    skipped.  Groups may be arbitrarily large or skewed.
    """
    return counted_quantiles(value_counts(df, keys, value), keys, probs)


def counted_quantiles(counts: DataFrame, keys: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """:func:`exact_quantiles` from the output of :func:`value_counts`."""
    keys = list(keys)
    buckets = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc")).where(F.col("_bc") > 0)
    buckets = buckets.selectExpr(*[_q(k) for k in keys], "_b", f"CASE WHEN _b = {NO_VALUE} THEN 0 ELSE _bc END AS _bc")
    wanted = _placed_buckets(buckets, keys).where(_holds_rank(probs)).drop("_bc")
    opened = null_safe_join(counts, wanted, keys, "inner", exact_keys=["_b"])
    return _pick_values(opened, [*keys, "_n"], probs).drop("_n")


def _placed_buckets(buckets: DataFrame, keys: Sequence[str], *totals: str) -> DataFrame:
    """Every bucket with the number of values before it (``_bstart``) and in its group (``_n``).  The
    columns ``totals`` become their sums over the group."""
    ks = [_q(k) for k in keys]
    part = f"PARTITION BY {', '.join(ks)} " if ks else ""
    whole = f"OVER ({part}ORDER BY _b ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return buckets.selectExpr(
        *ks, "_b", "_bc",
        f"sum(_bc) OVER ({part}ORDER BY _b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - _bc AS _bstart",
        f"sum(_bc) {whole} AS _n", *[f"sum({c}) {whole} AS {c}" for c in totals])


def _ranks(p: float) -> tuple[str, str, str]:
    """SQL for ``h = p * (n - 1)`` and the 0-based ranks of the two order statistics around it."""
    h = f"({float(p)!r}D * (_n - 1))"
    return h, f"CAST(floor({h}) AS BIGINT)", f"CAST(ceil({h}) AS BIGINT)"


def _holds_rank(probs: Mapping[str, float]) -> str:
    return " OR ".join(f"(_bstart <= {r} AND {r} < _bstart + _bc)" for p in probs.values() for r in _ranks(p)[1:])


def _pick_values(opened: DataFrame, groups: Sequence[str], probs: Mapping[str, float], *more: Column) -> DataFrame:
    """The quantiles per group, and the aggregates ``more``, from the counted values of its opened
    buckets.  ``groups`` are the keys and totals of the group, ``_n`` among them."""
    gs = [_q(g) for g in groups]
    running = f"_bstart + sum(_c) OVER (PARTITION BY {', '.join(gs + ['_b'])} ORDER BY _v " \
              f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    picks, out = [], []
    for i, (name, p) in enumerate(probs.items()):
        h, lo, hi = _ranks(p)
        picks += [F.expr(f"max(CASE WHEN _rend - _c <= {r} AND {r} < _rend THEN _v END)").alias(f"_{side}{i}")
                  for side, r in (("lo", lo), ("hi", hi))]
        out.append(f"_lo{i} + (_hi{i} - _lo{i}) * ({h} - {lo}) AS {_q(name)}")
    picked = opened.selectExpr("*", f"{running} AS _rend").groupBy(*groups).agg(*picks, *more)
    return picked.selectExpr(*gs, *out, *picked.columns[len(gs) + len(picks):])


def summarise(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
              accuracy: int | None = None, weight: str | None = None) -> DataFrame:
    """One row per group: ``keys``, ``n_rows``, ``n_values`` (not null), ``mean`` and the
    quantiles in ``probs`` (null without values), from a single pass over ``df``.  ``keys`` are never null.

    The counts are grouping columns on the way, so a condition on ``n_rows`` or ``n_values`` of the
    result drops small groups before their buckets are opened.

    Quantiles are exact, or sketched with rank error ``n / accuracy`` if that is given.  With
    ``weight`` (exact only), a row counts as many times as that column says."""
    keys = list(keys)
    if accuracy is not None:
        if weight:
            raise ValueError("weighted rows have exact quantiles only")
        v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
        wanted = [float(p) for p in probs.values()]
        sketch = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"), F.avg(v).alias("mean"),
            F.percentile_approx(v, wanted, accuracy).alias("_q"))
        return sketch.select(*keys, "n_rows", "n_values", "mean",
                             *[F.col("_q")[i].alias(n) for i, n in enumerate(probs)])
    counts = value_counts(df, keys, value, weight)
    # Dealt by bucket once, for the sums per bucket and for opening the wanted ones.
    counts = counts.repartition(*keys, "_b")
    buckets = counts.groupBy(*keys, "_b").agg(
        F.sum("_c").alias("n_rows"), F.sum(F.when(F.col("_v").isNull(), 0).otherwise(F.col("_c"))).alias("_bc"),
        F.sum(F.col("_v") * F.col("_c")).alias("_sum"))
    # A group without values keeps its one bucket, and so its row.
    wanted = _placed_buckets(buckets, keys, "n_rows", "_sum").where(f"_n = 0 OR {_holds_rank(probs)}").drop("_bc")
    found = _pick_values(counts.join(wanted, [*keys, "_b"]), [*keys, "n_rows", "_n"], probs, F.max("_sum").alias("_sum"))
    return found.selectExpr(*[_q(k) for k in keys], "n_rows", "_n AS n_values", "try_divide(_sum, _n) AS mean",
                            *[_q(name) for name in probs])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Like :func:`exact_quantiles` but from a mergeable sketch (rank error at most
    ``n / accuracy``); each result is a value of the group, not an interpolation."""
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    names = list(probs)
    agg = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", [float(probs[n]) for n in names], accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: Mapping[str, float], accuracy: int | None = None) -> DataFrame:
    """Exact quantiles, or sketch-based ones when ``accuracy`` is given."""
    if accuracy is None:
        return exact_quantiles(df, keys, value, probs)
    return approx_quantiles(df, keys, value, probs, accuracy)
