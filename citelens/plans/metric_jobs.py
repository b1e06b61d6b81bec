"""Single-metric jobs over the curated tables in ``data_dir``.

Each job scores all works rows with the mean method (the metric suite's default), pairs them
with authorships where needed, and returns one metric table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citelens.operators import audit, countries, curate, effects, explode, journals, metrics, normalize, reports
from citelens.session import new_run_folder
from citelens.sources.buckets import store_in_buckets
from citelens.sources.tables import read_authorships, read_raw_works, read_works


def scored_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_mean(read_works(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.join_work_scores(read_authorships(spark, data_dir), scored_works(spark, data_dir))


# -- normalisation -----------------------------------------------------------------------

def year_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.year_baseline(read_works(spark, data_dir))


def venue_year_baselines(spark: SparkSession, data_dir: str, min_group: int = 10) -> DataFrame:
    return normalize.venue_year_baselines(read_works(spark, data_dir), min_group)


def normalize_mean(spark: SparkSession, data_dir: str, min_group: int = 10) -> DataFrame:
    return normalize.normalize_mean(read_works(spark, data_dir), min_group)


def normalize_median(spark: SparkSession, data_dir: str, min_group: int = 10) -> DataFrame:
    return normalize.normalize_median(read_works(spark, data_dir), min_group)


def normalize_winsor_mean(spark: SparkSession, data_dir: str, min_group: int = 10,
                          pct: float = 0.01) -> DataFrame:
    return normalize.normalize_winsor_mean(read_works(spark, data_dir), min_group, pct)


def normalize_drop_incomplete(spark: SparkSession, data_dir: str, min_group: int = 10) -> DataFrame:
    return normalize.normalize_drop_incomplete(read_works(spark, data_dir), min_group)


def winsorize(spark: SparkSession, data_dir: str, pct: float = 0.01) -> DataFrame:
    return normalize.winsorize(read_works(spark, data_dir), pct=pct)


def _flags(scored: DataFrame) -> DataFrame:
    return scored.select("work_id", "year", "norm_cites", "is_top_decile")


def top_decile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flags(normalize.top_decile_by_year(scored_works(spark, data_dir)))


def top_decile_by_year_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    return _flags(normalize.top_decile_by_year(scored_works(spark, data_dir), accuracy=accuracy))


def top_decile_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flags(normalize.top_decile_global(scored_works(spark, data_dir)))


# -- filters -----------------------------------------------------------------------------

def filter_years(spark: SparkSession, data_dir: str, lo: int | None = 2018,
                 hi: int | None = None) -> DataFrame:
    return reports.filter_years(read_works(spark, data_dir), lo, hi)


def filter_venue(spark: SparkSession, data_dir: str, pattern: str = "journal") -> DataFrame:
    works = read_works(spark, data_dir).select("work_id", "year", "venue", "cited_by_count")
    return reports.filter_venue(works, pattern)


def filter_finite_scores(spark: SparkSession, data_dir: str, xmax: float = 5.0) -> DataFrame:
    return reports.filter_finite_scores(scored_works(spark, data_dir), xmax).select(
        "work_id", "year", "norm_cites")


def score_histogram(spark: SparkSession, data_dir: str, xmax: float = 5.0) -> DataFrame:
    return reports.score_histogram(reports.filter_finite_scores(scored_works(spark, data_dir), xmax))


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_kpis(scored_works(spark, data_dir))


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_bounds(read_works(spark, data_dir))


# -- authorship metrics ------------------------------------------------------------------

def join_work_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir)


def country_advantage(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    return metrics.country_advantage(_pairs(spark, data_dir), min_works)


def country_advantage_matched(spark: SparkSession, data_dir: str, min_year: int = 2018,
                              min_works: int = 50) -> DataFrame:
    recent = reports.filter_years(read_works(spark, data_dir), min_year)
    pairs = metrics.join_work_scores(read_authorships(spark, data_dir),
                                     normalize.normalize_mean(recent), how="inner")
    return metrics.country_advantage(pairs, min_works)


def _flagged_pairs(spark: SparkSession, data_dir: str, global_threshold: bool) -> DataFrame:
    scored = scored_works(spark, data_dir)
    flagged = (normalize.top_decile_global(scored) if global_threshold
               else normalize.top_decile_by_year(scored))
    return metrics.join_work_scores(read_authorships(spark, data_dir), flagged,
                                    cols=("work_id", "countries"),
                                    score_cols=("year", "is_top_decile"))


def country_top_decile_share(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    return metrics.country_top_decile_share(_flagged_pairs(spark, data_dir, False), min_works)


def country_top_decile_share_global(spark: SparkSession, data_dir: str,
                                    min_works: int = 50) -> DataFrame:
    return metrics.country_top_decile_share(_flagged_pairs(spark, data_dir, True), min_works)


def country_trend(spark: SparkSession, data_dir: str, min_per_year: int = 20,
                  keep_top_k: int = 12) -> DataFrame:
    return metrics.country_trend(_pairs(spark, data_dir), min_per_year, keep_top_k)


def country_trend_by_code(spark: SparkSession, data_dir: str, min_per_year: int = 20,
                          keep_top_k: int = 12) -> DataFrame:
    return metrics.country_trend_by_code(read_authorships(spark, data_dir),
                                         scored_works(spark, data_dir), min_per_year, keep_top_k)


def top_countries_by_volume(spark: SparkSession, data_dir: str, min_per_year: int = 20,
                            k: int = 12) -> DataFrame:
    cells = metrics.country_year_cells(_pairs(spark, data_dir))
    return metrics.top_countries_by_volume(cells, min_per_year, k)


def filter_countries(spark: SparkSession, data_dir: str,
                     countries: Sequence[str] | None = ("CN", "US", "DE")) -> DataFrame:
    return reports.filter_countries(country_trend(spark, data_dir), countries)


def explode_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode.explode_institutions(read_authorships(spark, data_dir))


def explode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode.explode_countries(read_authorships(spark, data_dir))


def institution_scores(spark: SparkSession, data_dir: str, min_works: int = 50,
                       accuracy: int | None = None) -> DataFrame:
    pairs = metrics.institution_mention_pairs(read_authorships(spark, data_dir),
                                              scored_works(spark, data_dir))
    return metrics.institution_scores(pairs, min_works, accuracy)


def institution_scores_approx(spark: SparkSession, data_dir: str, min_works: int = 50,
                              accuracy: int = 10000) -> DataFrame:
    return institution_scores(spark, data_dir, min_works, accuracy)


def country_advantage_by_code(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    return metrics.country_advantage_by_code(read_authorships(spark, data_dir),
                                             scored_works(spark, data_dir), min_works)


def institution_scores_by_id(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    rows = curate.flatten_author_institutions(read_raw_works(spark, data_dir))
    return metrics.institution_scores_by_id(rows, scored_works(spark, data_dir), min_works)


def institution_scores_by_country(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    rows = curate.flatten_author_institutions(read_raw_works(spark, data_dir))
    return metrics.institution_scores_by_country(rows, scored_works(spark, data_dir), min_works)


def author_position_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.author_position_effect(_pairs(spark, data_dir))


def corresponding_author_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.corresponding_author_premium(_pairs(spark, data_dir))


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.team_stats(read_authorships(spark, data_dir))


def team_size_curve(spark: SparkSession, data_dir: str, max_team: int = 50) -> DataFrame:
    teams = metrics.team_stats(read_authorships(spark, data_dir))
    pairs = metrics.team_score_pairs(teams, scored_works(spark, data_dir))
    return metrics.team_size_curve(pairs, max_team)


def international_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = metrics.team_stats(read_authorships(spark, data_dir))
    return metrics.international_premium(metrics.team_score_pairs(teams, scored_works(spark, data_dir)))


def venue_rank(spark: SparkSession, data_dir: str, min_works: int = 50,
               accuracy: int | None = None) -> DataFrame:
    return metrics.venue_rank(scored_works(spark, data_dir), min_works, accuracy)


def venue_rank_approx(spark: SparkSession, data_dir: str, min_works: int = 50,
                      accuracy: int = 10000) -> DataFrame:
    return venue_rank(spark, data_dir, min_works, accuracy)


def global_year_trend(spark: SparkSession, data_dir: str, accuracy: int | None = None) -> DataFrame:
    return metrics.global_year_trend(scored_works(spark, data_dir), accuracy)


def global_year_trend_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    return global_year_trend(spark, data_dir, accuracy)


# -- report cuts -------------------------------------------------------------------------

def top_countries_by_advantage(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    return reports.top_countries_by_advantage(country_advantage(spark, data_dir), top_n)


def top_countries_by_decile_share(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    return reports.top_countries_by_decile_share(country_top_decile_share(spark, data_dir), top_n)


def top_venues(spark: SparkSession, data_dir: str, top_n: int = 40) -> DataFrame:
    return reports.top_venues(venue_rank(spark, data_dir), top_n)


def top_institutions(spark: SparkSession, data_dir: str, top_n: int = 200) -> DataFrame:
    return reports.top_institutions(institution_scores(spark, data_dir), top_n)


def order_author_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_author_positions(author_position_effect(spark, data_dir))


def label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    auth = read_authorships(spark, data_dir)
    scored = scored_works(spark, data_dir)
    teams = metrics.team_score_pairs(metrics.team_stats(auth), scored)
    return reports.label_groups(metrics.international_premium(teams),
                                metrics.corresponding_author_premium(
                                    metrics.join_work_scores(auth, scored)))


# -- curation from raw records -----------------------------------------------------------

def curate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curate_works(read_raw_works(spark, data_dir))


def curate_works_open_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curate_works_open_access(read_raw_works(spark, data_dir))


def curate_works_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curate_works_source(read_raw_works(spark, data_dir))


def flatten_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.flatten_authorships(read_raw_works(spark, data_dir))


def flatten_author_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.flatten_author_institutions(read_raw_works(spark, data_dir))


def drop_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = curate.drop_null_ids(read_raw_works(spark, data_dir))
    return kept.select("id", "updated_date", "cited_by_count",
                       curate.n_authors().alias("n_authors"))


def select_corpus(spark: SparkSession, data_dir: str, concept: str = "C9100017",
                  from_year: int = 2018) -> DataFrame:
    return curate.select_corpus(read_raw_works(spark, data_dir), concept, from_year)


def dedupe_raw_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.dedupe_raw_works(read_raw_works(spark, data_dir))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.standardize_columns(read_authorships(spark, data_dir))


def open_access_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of open-access versus other works, flagged by each record's latest version."""
    raw = read_raw_works(spark, data_dir).select(
        "id", "updated_date", "title", "publication_year", "cited_by_count", "host_venue", "open_access")
    flags = curate.curate_works_open_access(curate.latest_records(raw))
    return metrics.open_access_premium(flags, scored_works(spark, data_dir))


def audit_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated, conflicting, incomplete and unmatched rows in the curated tables."""
    return audit.audit_curated_tables(read_works(spark, data_dir), read_authorships(spark, data_dir))


# -- tables in buckets -------------------------------------------------------------------

def store_metric_buckets(works: DataFrame, authorships: DataFrame, n_buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Scored works and authorships in buckets by ``work_id``: stored once, any number of metrics pair
    them without a shuffle."""
    return (store_in_buckets(normalize.normalize_mean(works), n_buckets=n_buckets),
            store_in_buckets(authorships.select(*metrics.PAIR_COLUMNS, "institution_names"), n_buckets=n_buckets))


def country_advantage_from_buckets(spark: SparkSession, data_dir: str, min_works: int = 50,
                                   n_buckets: int = 64) -> DataFrame:
    """:func:`country_advantage` over tables in buckets: authorships are only moved as sums per country."""
    scored, authorships = store_metric_buckets(
        read_works(spark, data_dir), read_authorships(spark, data_dir), n_buckets)
    return metrics.country_advantage(metrics.join_work_scores(authorships, scored), min_works)


def team_size_curve_from_buckets(spark: SparkSession, data_dir: str, max_team: int = 50,
                                 n_buckets: int = 64) -> DataFrame:
    """:func:`team_size_curve` over tables in buckets: teams are counted and paired where they lie."""
    scored, authorships = store_metric_buckets(
        read_works(spark, data_dir), read_authorships(spark, data_dir), n_buckets)
    return metrics.team_size_curve(metrics.team_score_pairs(metrics.team_stats(authorships), scored), max_team)


# -- behind the differences --------------------------------------------------------------

def resolve_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return journals.resolve_journals(read_works(spark, data_dir))


def country_collaborations(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    return countries.country_collaborations(
        read_authorships(spark, data_dir), scored_works(spark, data_dir), min_works)


def same_author_country_gap(spark: SparkSession, data_dir: str, min_authors: int = 50) -> DataFrame:
    return countries.same_author_country_gap(
        read_authorships(spark, data_dir), scored_works(spark, data_dir), min_authors)


def adjusted_country_effects(spark: SparkSession, data_dir: str, min_works: int = 50) -> DataFrame:
    """Country differences left once position, corresponding role, team size and international
    collaboration are accounted for."""
    folder = new_run_folder(spark, "effect-cells")
    effects.observation_cells(read_authorships(spark, data_dir), scored_works(spark, data_dir)).write.parquet(folder)
    return effects.country_effects(spark.read.parquet(folder), min_works)
