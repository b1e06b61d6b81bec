"""Exact quantiles agree with NumPy's linear interpolation; sketches stay within their rank error."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelens.operators import quantiles as Q


def numpy_quantiles(values, probs):
    arr = np.array([v for v in values if v is not None], dtype=float)
    return [float(np.quantile(arr, p)) for p in probs] if len(arr) else [None for _ in probs]


values_strategy = st.lists(
    st.one_of(st.none(), st.integers(-5, 40).map(float),
              st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False), st.just(0.0)),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(groups=st.lists(values_strategy, min_size=1, max_size=3))
def test_exact_matches_numpy(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"p01": 0.01, "med": 0.5, "p90": 0.9, "top": 1.0}
    got = {r["g"]: [r[k] for k in probs] for r in Q.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, vals in enumerate(groups):
        exp = numpy_quantiles(vals, probs.values())
        if exp[0] is None:
            assert g not in got
        else:
            assert got[g] == pytest.approx(exp, rel=1e-9, abs=1e-9)


def test_global_quantile_and_nan_are_handled(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 10, 15, 20]] + [(float("nan"),), (None,)], "v double")
    row = Q.exact_quantiles(df, [], "v", {"m": 0.5}).first()
    assert row["m"] == pytest.approx(12.5)


def test_bucket_is_monotone(spark):
    vals = sorted({0.0, -0.0, 1.0, 2.0, 2.0 - 1e-15, 4.0, 8.0, 1e-300, -1e-300, -3.5, 7.99999999, 1e300, 5e-324})
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r["b"] for r in df.select("v", Q.value_bucket(df["v"]).alias("b")).orderBy("v").collect()]
    assert got == sorted(got)


def test_skewed_group_stays_exact(spark):
    import random
    rnd = random.Random(7)
    hot = [rnd.choice([0.0, 0.0, 0.0, rnd.random() * 100]) for _ in range(5000)]
    rows = [(0, v) for v in hot] + [(1, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: (r["a"], r["b"]) for r in Q.exact_quantiles(df, ["g"], "v", {"a": 0.5, "b": 0.9}).collect()}
    assert got[0] == pytest.approx(tuple(numpy_quantiles(hot, [0.5, 0.9])))
    assert got[1] == pytest.approx((2.0, 3.6))


def test_sketch_rank_error_within_one_percent(spark):
    import random
    rnd = random.Random(3)
    vals = [rnd.expovariate(1.0) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = Q.approx_quantiles(df, [], "v", {"m": 0.5, "p": 0.9}).first()
    ordered = sorted(vals)
    for name, p in (("m", 0.5), ("p", 0.9)):
        rank = ordered.index(got[name])
        assert abs(rank - p * (len(vals) - 1)) <= 0.01 * len(vals)


def test_summary_of_groups_with_nulls_repeats_and_weights(spark):
    nan = float("nan")
    rows = [("a", 1.0, 2), ("a", 4.0, 1), ("a", 4.0, 1), ("a", None, 3), ("b", None, 1), ("b", nan, 4), ("", 0.0, 5)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    probs = {"m": 0.5, "top": 1.0}
    got = {tuple(r) for r in Q.summarise(df, ["g"], "v", probs).collect()}
    assert got == {("a", 4, 3, 3.0, 4.0, 4.0), ("b", 2, 0, None, None, None), ("", 1, 1, 0.0, 0.0, 0.0)}
    got = {tuple(r) for r in Q.summarise(df, ["g"], "v", probs, weight="w").collect()}
    assert got == {("a", 7, 4, 2.5, 2.5, 4.0), ("b", 5, 0, None, None, None), ("", 5, 5, 0.0, 0.0, 0.0)}
    assert Q.summarise(df.limit(0), ["g"], "v", probs).count() == 0
