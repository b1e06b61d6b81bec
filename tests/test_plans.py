"""Plan shape: filters and columns reach the scan, and Python runs only where it must."""

from citelens.operators import normalize
from citelens.plans import bundle, metric_jobs
from citelens.sources import landed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_scans(df) -> list[str]:
    """The table scans that ran, without those of a plan that was changed on the way."""
    assert df.collect()
    final = [part.split("== Initial Plan ==")[0] for part in plan_text(df).split("== Final Plan ==")[1:]]
    return [line for part in final for line in part.splitlines() if "FileScan parquet" in line]


def test_year_filter_and_column_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(metric_jobs.country_advantage_matched(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2018)" in plan
    works_scans = [line for line in plan.splitlines() if "works.parquet" in line and "ReadSchema" in line]
    assert works_scans and all("title" not in line and "source_issn_l" not in line for line in works_scans)


def test_metrics_run_without_python(spark, sf001):
    for df in (metric_jobs.country_advantage(spark, sf001), metric_jobs.institution_scores(spark, sf001),
               metric_jobs.top_decile_by_year(spark, sf001),
               bundle.slice_tables(spark.read.parquet(f"{sf001}/works.parquet"),
                                   spark.read.parquet(f"{sf001}/authorships.parquet"))["institution"]):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_landed_files_are_scanned_once(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    assert plan_text(landed.all_units(files)).count("FileScan parquet") == 1
    assert "EvalPython" not in plan_text(landed.find_units(files, "jsonl"))


def test_quantile_summaries_run_their_input_once(spark, sf001):
    scores = metric_jobs.institution_scores(spark, sf001, min_works=2)
    assert sum("institution_names" in line for line in executed_scans(scores)) == 1


def test_quantile_summaries_deal_their_values_by_bucket_once(spark, sf001):
    conf = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for key in conf:
        spark.conf.set(key, "-1")
    try:
        scores = metric_jobs.institution_scores(spark, sf001, min_works=2)
        assert scores.collect()
        final = plan_text(scores).split("== Initial Plan ==")[0]
    finally:
        for key in conf:
            spark.conf.unset(key)
    dealt = [line for line in final.splitlines() if "- Exchange hashpartitioning(" in line and ", _b#" in line]
    assert len(dealt) == 2  # the counted values, and the buckets to open


def test_small_groups_are_dropped_before_their_quantiles(spark, sf001):
    plan = metric_jobs.venue_rank(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_rend") < plan.index(">= 50")


def test_countries_of_the_same_authors_run_their_input_once(spark, sf001):
    gaps = metric_jobs.same_author_country_gap(spark, sf001, min_authors=2)
    assert sum("author_id" in line for line in executed_scans(gaps)) == 1


def test_trend_and_histogram_run_their_input_once(spark, sf001):
    trend = metric_jobs.country_trend(spark, sf001)
    assert sum("countries" in line for line in executed_scans(trend)) == 1
    histogram = metric_jobs.score_histogram(spark, sf001)
    assert executed_scans(histogram) == [] and "ReusedExchange" in plan_text(histogram)  # both ways


def test_robust_baselines_read_the_works_twice(spark, sf001):
    """Once to count the citations of every group, and once to score."""
    for job in (metric_jobs.normalize_median, metric_jobs.normalize_winsor_mean):
        assert len(executed_scans(job(spark, sf001))) == 2


def test_latest_records_shuffle_no_author_lists(spark, sf001):
    plan = plan_text(metric_jobs.dedupe_raw_works(spark, sf001))
    exchanged = plan[:plan.index("Exchange")]
    assert "authorships" not in exchanged and "concepts" not in plan


def test_no_window_over_the_works_rows(spark, sf001):
    """Windows in scoring run over per-(venue, year) aggregates, never over works rows."""
    works = spark.read.parquet(f"{sf001}/works.parquet")
    plan = normalize.normalize_mean(works)._jdf.queryExecution().optimizedPlan().toString()
    for block in plan.split("Window [")[1:]:
        assert "_rows" in block.split("\n")[0] or "_sum" in block.split("\n")[0]
