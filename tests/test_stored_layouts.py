"""Metrics from stored counts and from tables in buckets equal those from the curated tables."""

import pytest

from citelens.operators import metrics
from citelens.plans import bundle, metric_jobs, slice_cells
from citelens.sources.buckets import open_buckets, store_in_buckets
from citelens.sources.tables import read_authorships, read_works
from helpers import assert_same_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_slices_from_cells_equal_slices_of_the_tables(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    works, authorships = read_works(spark, folder), read_authorships(spark, folder)
    cells = slice_cells.store_cells(works, authorships, str(tmp_path))
    for lo, hi, pattern in ((None, None, ""), (2016, 2021, "journal"), (2100, None, "")):
        got = slice_cells.dashboard_slice_from_cells(spark, "nowhere", lo, hi, pattern, cells)
        assert_same_rows(map(tuple, got.collect()), map(tuple, bundle.dashboard_slice(
            spark, folder, lo, hi, pattern).collect()))


def test_works_with_rows_on_both_sides_of_a_slice(spark, tmp_path):
    """Made-up works: one with rows in two years, one repeated, one outside, and one that is missing."""
    works = spark.createDataFrame(
        [("a", 2019, "v", 4), ("a", 2021, "v", 9), ("b", 2021, "v", 1), ("b", 2021, "v", 1), ("c", 2010, None, 5),
         ("e", None, "v", 5), ("f", 2021, None, None)], "work_id string, year int, venue string, cited_by_count int")
    authorships = spark.createDataFrame([(w, "DE", f"I{i % 2}") for i, w in enumerate("abcdef" * 30)],
                                        "work_id string, countries string, institution_names string")
    authorships = authorships.selectExpr("*", "'x' AS author_id", "'first' AS author_pos", "true AS is_corresponding")
    cells = slice_cells.store_cells(works, authorships, str(tmp_path))
    for lo, hi in ((2020, 2022), (2018, 2022), (2019, 2019)):
        got, wanted = (t["country"].collect() + t["institution"].collect() for t in (
            slice_cells.slice_from_cells(spark, cells, lo, hi), bundle.slice_tables(works, authorships, lo, hi)))
        assert_same_rows(map(tuple, got), map(tuple, wanted))
        assert len(got) == 3


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_buckets_spare_the_shuffles_by_work(spark, sf001, no_broadcast):
    for stored, plain in ((metric_jobs.country_advantage_from_buckets, metric_jobs.country_advantage),
                          (metric_jobs.team_size_curve_from_buckets, metric_jobs.team_size_curve)):
        got = stored(spark, sf001, n_buckets=4)
        assert_same_rows(map(tuple, got.collect()), map(tuple, plain(spark, sf001).collect()))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(work_id" not in plan and "SortMergeJoin [work_id" in plan


def test_another_session_opens_stored_buckets(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "work_id string, n int")
    store_in_buckets(rows, n_buckets=2, name="stored_here", path=f"{tmp_path}/t")
    spark.sql("DROP TABLE stored_here")  # its files stay
    again = open_buckets(spark, "stored_here", f"{tmp_path}/t", "work_id string, n int", n_buckets=2)
    assert sorted(again.collect(), key=str) == sorted(rows.collect(), key=str)
    assert "hashpartitioning" not in metrics.team_stats(again.withColumnRenamed(
        "n", "countries"))._jdf.queryExecution().executedPlan().toString().replace("hashpartitioning(countries", "")
