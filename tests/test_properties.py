"""Properties of scoring and histograms, and accuracy of the sketch-based jobs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citelens.operators import normalize as N
from citelens.plans import metric_jobs as M

WORKS_DDL = "work_id bigint, venue string, year bigint, cited_by_count bigint"

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", None]), st.sampled_from([2019, 2020, None]),
              st.one_of(st.none(), st.integers(0, 50))),
    min_size=1, max_size=80)


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy)
def test_scoring_keeps_every_row_and_large_groups_average_one(spark, rows):
    df = spark.createDataFrame([(i, v, y, c) for i, (v, y, c) in enumerate(rows)], WORKS_DDL)
    scored = N.normalize(df, min_group=3)
    assert scored.count() == len(rows)
    assert scored.where(F.col("year").isNull() & F.col("norm_cites").isNotNull()).count() == 0
    groups = (scored.where("venue IS NOT NULL AND year IS NOT NULL")
              .groupBy("venue", "year")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("norm_cites").alias("m"),
                   F.avg("cited_by_count").alias("c")).collect())
    for g in groups:
        if g["n"] >= 3 and g["c"] is not None and g["c"] > 1:
            assert g["m"] == pytest.approx(1.0, rel=1e-6)


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    works = spark.read.parquet(f"{sf001}/works.parquet")
    a = sorted(map(tuple, N.normalize_mean(works).collect()), key=repr)
    b = sorted(map(tuple, N.normalize_mean(works.repartition(7, "work_id")).collect()), key=repr)
    assert a == b


def test_histogram_counts_sum_to_kept_values(spark, sf001):
    kept = M.filter_finite_scores(spark, sf001)
    hist = M.score_histogram(spark, sf001).collect()
    assert sum(r["n"] for r in hist) == kept.count()
    assert [r["bin"] for r in hist] == list(range(80))


def _rank_ok(values, got, p):
    """The returned score's rank is within max(0.01 m, 1) of the interpolated quantile's rank;
    below 100 scores no single score can be closer than one rank to an interpolated one."""
    ordered = sorted(values)
    m = len(ordered)
    exact_rank = p * (m - 1)
    lo = next(i for i, v in enumerate(ordered) if v >= got)
    hi = max(i for i, v in enumerate(ordered) if v <= got)
    tolerance = max(0.01 * m, 1.0)
    return min(abs(lo - exact_rank), abs(hi - exact_rank)) <= tolerance + 1e-9 or lo <= exact_rank <= hi


def test_approximate_venue_and_year_jobs_stay_within_rank_error(spark, sf001):
    scored = M.scored_works(spark, sf001).collect()
    by_venue, by_year = {}, {}
    for r in scored:
        if r["norm_cites"] is not None:
            if r["venue"] is not None:
                by_venue.setdefault(r["venue"], []).append(r["norm_cites"])
            if r["year"] is not None:
                by_year.setdefault(r["year"], []).append(r["norm_cites"])
    exact = {r["venue"]: r for r in M.venue_rank(spark, sf001, min_works=1).collect()}
    approx = M.venue_rank_approx(spark, sf001, min_works=1).collect()
    assert {r["venue"] for r in approx} == set(exact)
    for r in approx:
        assert r["n_works"] == exact[r["venue"]]["n_works"]
        if r["venue"] in by_venue:
            assert _rank_ok(by_venue[r["venue"]], r["median_norm"], 0.5)
            assert _rank_ok(by_venue[r["venue"]], r["p90"], 0.9)
    exact_years = {r["year"]: r for r in M.global_year_trend(spark, sf001).collect()}
    for r in M.global_year_trend_approx(spark, sf001).collect():
        assert r["n"] == exact_years[r["year"]]["n"]
        assert r["mean_norm"] == pytest.approx(exact_years[r["year"]]["mean_norm"], rel=1e-9)
        assert _rank_ok(by_year[r["year"]], r["median_norm"], 0.5)


def test_approximate_top_decile_shares_stay_close(spark, sf001):
    def shares(df):
        out = {}
        for r in df.where("year IS NOT NULL").groupBy("year").agg(
                F.avg(F.col("is_top_decile").cast("int")).alias("s")).collect():
            out[r["year"]] = r["s"]
        return out
    exact = shares(M.top_decile_by_year(spark, sf001))
    approx = shares(M.top_decile_by_year_approx(spark, sf001))
    scored = M.scored_works(spark, sf001)
    for year, s in exact.items():
        n = scored.where(F.col("year") == year).where("norm_cites IS NOT NULL").count()
        ties = scored.where(F.col("year") == year).groupBy("norm_cites").count().agg(F.max("count")).first()[0]
        assert abs(approx[year] - s) <= 0.01 + ties / max(n, 1) + 1e-9


def test_institution_approx_matches_exact_groups(spark, sf001):
    exact = {r["institution_name"]: r["n_works"] for r in M.institution_scores(spark, sf001, min_works=5).collect()}
    approx = {r["institution_name"]: r["n_works"]
              for r in M.institution_scores_approx(spark, sf001, min_works=5).collect()}
    assert exact == approx
