"""The metric suite as one job, the report cut of it, the dashboard slice and end-to-end runs.

Sharing across the ten metric tables: the year-filtered works are scored once and the
authorship pairs are joined once; both are written as Parquet below the run folder and read
back, which cuts their lineage (a lost executor costs a re-read, not a re-join) and lets every
metric read only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.functions.long_format import to_long, union_long
from citelens.functions.text import split_joined
from citelens.operators import curate, metrics, normalize, reports
from citelens.operators.quantiles import attach_scalars
from citelens.plans.parallel import run_concurrently
from citelens.schemas import METRIC_KEYS, METRIC_SCHEMAS
from citelens.session import new_run_folder
from citelens.sources import sinks
from citelens.sources.tables import read_authorships, read_raw_works, read_works

METRIC_NAMES = tuple(METRIC_KEYS)
PAIR_SOURCE_COLUMNS = ("work_id", "author_pos", "is_corresponding", "countries", "institution_names")


def compute_metric_tables(spark: SparkSession, works: DataFrame, authorships: DataFrame,
                          work_dir: str, min_year: int | None = 2018) -> dict[str, DataFrame]:
    """The ten metric tables plus ``works_norm``, all with default parameters.

    Works with a null year or a year below ``min_year`` are dropped before scoring; every
    authorship is kept, so authors of dropped works count with null scores.
    """
    kept = reports.filter_years(works, min_year) if min_year is not None else works
    flagged = normalize.top_decile_by_year(normalize.normalize_mean(kept))
    scored_path = sinks.write_parquet_dataset(
        flagged.select(*normalize.SCORED_COLUMNS, "is_top_decile"), f"{work_dir}/scored")
    scored = spark.read.parquet(scored_path)

    pair_rows = authorships.select(*PAIR_SOURCE_COLUMNS).join(
        scored.select("work_id", "year", "norm_cites", "is_top_decile"), "work_id", "left")
    team_rows = metrics.team_score_pairs(metrics.team_stats(authorships), scored)
    paths = run_concurrently({
        "pairs": lambda: sinks.write_parquet_dataset(pair_rows, f"{work_dir}/pairs"),
        "teams": lambda: sinks.write_parquet_dataset(team_rows, f"{work_dir}/teams"),
    })
    tables = metric_tables(spark.read.parquet(paths["pairs"]), spark.read.parquet(paths["teams"]), scored)
    return tables | {"works_norm": scored.select(*normalize.SCORED_COLUMNS)}


def metric_tables(pairs: DataFrame, teams: DataFrame, scored: DataFrame,
                  within: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The ten metric tables from scored authorship pairs, scored teams and scored works, for each
    value of the columns ``within`` on its own."""
    mentions = pairs.select(*within, "work_id", "norm_cites",
                            F.explode(split_joined(F.col("institution_names"))).alias("institution_name"))
    own = {"within": within}
    return {
        "country_advantage": metrics.country_advantage(pairs, **own),
        "country_top_decile_share": metrics.country_top_decile_share(pairs, **own),
        "country_trend": metrics.country_trend(pairs, **own),
        "institution_scores": metrics.institution_scores(mentions, **own),
        "author_position_effect": metrics.author_position_effect(pairs, **own),
        "corresponding_author_premium": metrics.corresponding_author_premium(pairs, **own),
        "team_size_curve": metrics.team_size_curve(teams, **own),
        "international_premium": metrics.international_premium(teams, **own),
        "venue_rank": metrics.venue_rank(scored, **own),
        "global_year_trend": metrics.global_year_trend(scored, **own),
    }


def write_metric_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """One CSV with a header per metric table; the scored works in many parts.  The tables are
    written concurrently."""
    def writer(name: str, df: DataFrame) -> Callable[[], str]:
        return lambda: sinks.write_csv(df, f"{out_dir}/{name}", single_file=name != "works_norm")
    return run_concurrently({name: writer(name, df) for name, df in tables.items()})


def read_metric_tables(spark: SparkSession, metrics_dir: str,
                       names=METRIC_NAMES + ("works_norm",)) -> dict[str, DataFrame]:
    """Metric CSVs that exist and have rows; missing or header-only ones are skipped."""
    found = {}
    for name in names:
        df = sinks.read_csv_optional(spark, f"{metrics_dir}/{name}", METRIC_SCHEMAS[name])
        if df is not None:
            found[name] = df
    return found


def long_metric_table(tables: dict[str, DataFrame]) -> DataFrame:
    return union_long([to_long(tables[n], n, METRIC_KEYS[n]) for n in METRIC_NAMES if n in tables])


def run_all_metrics(spark: SparkSession, works: DataFrame, authorships: DataFrame,
                    out_dir: str, min_year: int | None = 2018) -> DataFrame:
    """Compute and write the metric CSVs below ``out_dir/metrics``; return them, read back, as
    one long table."""
    tables = compute_metric_tables(spark, works, authorships, f"{out_dir}/work", min_year)
    paths = write_metric_tables(tables, f"{out_dir}/metrics")
    written = {n: sinks.read_csv(spark, paths[n], METRIC_SCHEMAS[n]) for n in METRIC_NAMES}
    return long_metric_table(written)


def all_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                min_year: int = 2018) -> DataFrame:
    """The metrics job over the curated tables in ``data_dir``."""
    out = out_dir or new_run_folder(spark, "metrics")
    return run_all_metrics(spark, read_works(spark, data_dir), read_authorships(spark, data_dir),
                           out, min_year)


def report_from_metrics(spark: SparkSession, metrics_dir: str, out_dir: str,
                        top_countries: Sequence[str] | None = None) -> DataFrame:
    """The tables behind the report's charts, cut from metric CSVs, as one long table; the
    top-200 institution list is also written as CSV.  ``top_countries`` keeps only those
    country strings in the trend."""
    t = read_metric_tables(spark, metrics_dir)
    parts = []
    if "country_advantage" in t:
        parts.append(to_long(reports.top_countries_by_advantage(t["country_advantage"]),
                             "country_advantage_bar", ["rank", "country_code"]))
    if "country_top_decile_share" in t:
        parts.append(to_long(reports.top_countries_by_decile_share(t["country_top_decile_share"]),
                             "country_top_decile_bar", ["rank", "country_code"]))
    if "country_trend" in t:
        parts.append(to_long(reports.filter_countries(t["country_trend"], top_countries),
                             "country_trend", ["country_code", "year"]))
    if "works_norm" in t:
        hist = reports.score_histogram(reports.filter_finite_scores(t["works_norm"]))
        parts.append(to_long(hist, "norm_hist", ["bin"]))
    if "team_size_curve" in t:
        parts.append(to_long(t["team_size_curve"], "team_size_curve", ["team_size"]))
    if "global_year_trend" in t:
        parts.append(to_long(t["global_year_trend"], "global_year_trend", ["year"]))
    empty_flags = spark.createDataFrame([], "flag boolean, mean_norm double, median_norm double, n bigint")
    if "international_premium" in t or "corresponding_author_premium" in t:
        ip = t.get("international_premium", empty_flags.withColumnRenamed("flag", "is_international"))
        cp = t.get("corresponding_author_premium",
                   empty_flags.withColumnRenamed("flag", "is_corresponding"))
        labelled = reports.label_groups(ip, cp)
        for source in ("international_premium", "corresponding_author_premium"):
            if source in t:
                parts.append(to_long(labelled.where(F.col("source") == source).drop("source"),
                                     source, ["group"]))
    if "author_position_effect" in t:
        parts.append(to_long(reports.order_author_positions(t["author_position_effect"]),
                             "author_position_effect", ["author_pos"]))
    if "venue_rank" in t:
        parts.append(to_long(reports.top_venues(t["venue_rank"]), "venue_rank", ["rank", "venue"]))
    if "institution_scores" in t:
        top200 = reports.top_institutions(t["institution_scores"], 200)
        path = sinks.write_csv(top200, f"{out_dir}/institution_top200")
        top200 = sinks.read_csv(spark, path, "rank int, institution_name string, "
                                "institution_median_norm double, p90 double, n_works bigint")
        parts.append(to_long(top200, "institution_top200", ["rank", "institution_name"]))
    return union_long(parts)


def report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  top_countries: Sequence[str] | None = None) -> DataFrame:
    """The report job: the metrics job (from 2018 on), then the chart tables cut from its CSVs."""
    out = out_dir or new_run_folder(spark, "report")
    run_all_metrics(spark, read_works(spark, data_dir), read_authorships(spark, data_dir),
                    f"{out}/run", 2018)
    return report_from_metrics(spark, f"{out}/run/metrics", f"{out}/reports", top_countries)


def slice_tables(works: DataFrame, authorships: DataFrame, lo: int | None = None,
                 hi: int | None = None, pattern: str = "") -> dict[str, DataFrame]:
    """Slice works by year range and venue pattern, renormalise within the slice, and cut the
    dashboard's tables.  Missing bounds default to the year bounds' ``default_lo`` and
    ``max_year``, taken from a one-row aggregate inside the plan."""
    bounds = reports.year_bounds(works)
    lo_col = F.lit(lo) if lo is not None else F.col("default_lo")
    hi_col = F.lit(hi) if hi is not None else F.col("max_year")
    with_bounds = attach_scalars(works, bounds)
    sliced = with_bounds.where(F.col("year").isNotNull() & (F.col("year") >= lo_col)
                               & (F.col("year") <= hi_col)).select(*works.columns)
    sliced = reports.filter_venue(sliced, pattern)
    scored = normalize.normalize_mean(sliced)
    pairs = metrics.join_work_scores(authorships, scored)
    mentions = metrics.institution_mention_pairs(authorships, scored)
    return {
        "kpi": reports.summary_kpis(scored),
        "country": reports.top_countries_by_advantage(metrics.country_advantage(pairs), 30),
        "institution": reports.top_institutions(metrics.institution_scores(mentions), 50),
    }


def dashboard_slice(spark: SparkSession, data_dir: str, lo: int | None = None,
                    hi: int | None = None, pattern: str = "") -> DataFrame:
    """The dashboard over the curated tables in ``data_dir``: headline figures, top 30
    countries and top 50 institutions of the renormalised slice, as one long table."""
    return slice_report(slice_tables(
        read_works(spark, data_dir), read_authorships(spark, data_dir), lo, hi, pattern))


def slice_report(t: dict[str, DataFrame]) -> DataFrame:
    """The tables of a slice as one long table."""
    return union_long([to_long(t["kpi"], "kpi", []), to_long(t["country"], "country", ["rank", "country_code"]),
                       to_long(t["institution"], "institution", ["rank", "institution_name"])])


def robustness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the findings hold?  One long table ``check_name, group_key, measure, value``: country
    trends under three baselines, the international premium within team sizes, the corresponding
    author premium within countries, and the venues that the top decile comes from."""
    folder, authorships = new_run_folder(spark, "robustness"), read_authorships(spark, data_dir)

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(sinks.write_parquet_dataset(df, f"{folder}/{name}"))

    # Works are scored by all methods in one table, and paired with their authorships once.
    scored = read_works(spark, data_dir).select("work_id", "year", "venue", "cited_by_count")
    columns = {"mean": "norm_cites", "median": "by_median", "winsor_mean": "by_winsor_mean"}
    for method, column in columns.items():
        scored = kept(normalize.normalize(scored, method, out_col=column), method)
    pairs = kept(metrics.join_work_scores(authorships, scored, score_cols=("year", *columns.values())), "pairs")
    trends = [metrics.country_trend(pairs.select("countries", "year", F.col(column).alias("norm_cites")))
              .withColumn("method", F.lit(method)) for method, column in columns.items()]
    teams = metrics.team_score_pairs(metrics.team_stats(authorships), scored).withColumn(
        "is_international", F.col("n_countries") > 1)
    top = normalize.top_decile_global(scored).where("is_top_decile").groupBy("venue").agg(
        F.count("*").alias("n_top"))
    all_top = top.agg(F.sum("n_top").alias("n_all"))
    venues = attach_scalars(top, all_top).where(F.col("venue").isNotNull()).select(
        "venue", "n_top", (F.col("n_top") / F.col("n_all")).alias("share"))
    team_keys, country_keys = ["team_size", "is_international"], ["countries", "is_corresponding"]
    return union_long([
        *(to_long(t, "baseline", ["method", "country_code", "year"]) for t in trends),
        to_long(metrics.mean_median_by(teams, team_keys), "team_size", team_keys),
        to_long(metrics.mean_median_by(pairs, country_keys), "country", country_keys),
        to_long(venues, "tail_venue", ["venue"]),
    ]).withColumnRenamed("table_name", "check_name")


def end_to_end_country_advantage(spark: SparkSession, data_dir: str, min_year: int = 2018,
                                 min_works: int = 50) -> DataFrame:
    """Raw fetched records to country advantage: latest version per work, curation, year
    filter, scoring, and the country table, as one plan."""
    latest = curate.latest_records(read_raw_works(spark, data_dir))
    works = curate.curate_works(latest)
    authorships = curate.flatten_authorships(latest)
    scored = normalize.normalize_mean(reports.filter_years(works, min_year))
    return metrics.country_advantage(metrics.join_work_scores(authorships, scored), min_works)


def write_metric_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Country advantage with ``min_works=1`` written as one CSV and read back with its types."""
    out = out_dir or new_run_folder(spark, "metric-csv")
    table = metrics.country_advantage(metrics.join_work_scores(
        read_authorships(spark, data_dir), normalize.normalize_mean(read_works(spark, data_dir))), 1)
    path = sinks.write_csv(table, f"{out}/country_advantage")
    return sinks.read_csv(spark, path, METRIC_SCHEMAS["country_advantage"])


def read_metric_csv_optional(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Venue rank (``min_works=1``) written as CSV, a header-only CSV and a missing path, each
    read optionally; the rows found, tagged with the stand-in they came from."""
    out = out_dir or new_run_folder(spark, "optional-csv")
    schema = METRIC_SCHEMAS["venue_rank"]
    table = metrics.venue_rank(normalize.normalize_mean(read_works(spark, data_dir)), 1)
    sinks.write_csv(table, f"{out}/full")
    sinks.write_csv(spark.createDataFrame([], schema), f"{out}/header_only")
    found = []
    for source in ("full", "header_only", "missing"):
        df = sinks.read_csv_optional(spark, f"{out}/{source}", schema)
        if df is not None:
            found.append(df.select(F.lit(source).alias("source"), *df.columns))
    if not found:
        return spark.createDataFrame([], "source string, " + schema)
    return union_long(found)


def write_works_norm_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             files_per_year: int = 4) -> DataFrame:
    """Scored works written to a folder partitioned by year (null years in the null partition)
    and read back; a year slice of it reads only that year's files."""
    out = out_dir or new_run_folder(spark, "works-norm")
    scored = normalize.normalize_mean(read_works(spark, data_dir))
    # Each year goes to a few tasks, not to all, so that it is written in a few files.
    dealt = scored.repartition("year", F.pmod(F.xxhash64("work_id"), F.lit(files_per_year)))
    path = sinks.write_parquet_dataset(dealt, f"{out}/works_norm", partition_by=("year",))
    back = spark.read.schema("work_id string, venue string, cited_by_count int, "
                             "norm_cites double, year int").parquet(path)
    return back.select("work_id", "year", "venue", "cited_by_count", "norm_cites")
