"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from citelens.plans import bundle as B
from citelens.plans import curation as C
from citelens.plans import metric_jobs as M
from citelens.plans import reference_sql
from citelens.plans import refresh as R

JOBS = {
    "year_baseline": M.year_baseline,
    "normalize_mean": M.normalize_mean,
    "venue_year_baselines": M.venue_year_baselines,
    "normalize_median": M.normalize_median,
    "normalize_winsor_mean": M.normalize_winsor_mean,
    "normalize_drop_incomplete": M.normalize_drop_incomplete,
    "winsorize": M.winsorize,
    "top_decile_by_year": M.top_decile_by_year,
    "top_decile_global": M.top_decile_global,
    "filter_years": M.filter_years,
    "filter_venue": M.filter_venue,
    "filter_finite_scores": M.filter_finite_scores,
    "score_histogram": M.score_histogram,
    "summary_kpis": M.summary_kpis,
    "year_bounds": M.year_bounds,
    "join_work_scores": M.join_work_scores,
    "country_advantage": M.country_advantage,
    "country_advantage_matched": M.country_advantage_matched,
    "country_top_decile_share": M.country_top_decile_share,
    "country_top_decile_share_global": M.country_top_decile_share_global,
    "country_trend": M.country_trend,
    "country_trend_by_code": M.country_trend_by_code,
    "top_countries_by_volume": M.top_countries_by_volume,
    "filter_countries": M.filter_countries,
    "explode_institutions": M.explode_institutions,
    "explode_countries": M.explode_countries,
    "institution_scores": M.institution_scores,
    "country_advantage_by_code": M.country_advantage_by_code,
    "institution_scores_by_id": M.institution_scores_by_id,
    "institution_scores_by_country": M.institution_scores_by_country,
    "author_position_effect": M.author_position_effect,
    "corresponding_author_premium": M.corresponding_author_premium,
    "team_stats": M.team_stats,
    "team_size_curve": M.team_size_curve,
    "international_premium": M.international_premium,
    "venue_rank": M.venue_rank,
    "resolve_journals": M.resolve_journals,
    "country_collaborations": M.country_collaborations,
    "same_author_country_gap": M.same_author_country_gap,
    "open_access_premium": M.open_access_premium,
    "audit_curated_tables": M.audit_curated_tables,
    "global_year_trend": M.global_year_trend,
    "top_countries_by_advantage": M.top_countries_by_advantage,
    "top_countries_by_decile_share": M.top_countries_by_decile_share,
    "top_venues": M.top_venues,
    "top_institutions": M.top_institutions,
    "order_author_positions": M.order_author_positions,
    "label_groups": M.label_groups,
    "curate_works": M.curate_works,
    "curate_works_open_access": M.curate_works_open_access,
    "curate_works_source": M.curate_works_source,
    "flatten_authorships": M.flatten_authorships,
    "flatten_author_institutions": M.flatten_author_institutions,
    "drop_null_ids": M.drop_null_ids,
    "select_corpus": M.select_corpus,
    "dedupe_raw_works": M.dedupe_raw_works,
    "read_landed_jsonl": C.read_landed_jsonl,
    "read_landed_json_documents": C.read_landed_json_documents,
    "read_api_pages": C.read_api_pages,
    "curate_raw_works": C.curate_raw_works,
    "write_curated_parquet": C.write_curated_parquet,
    "scan_jsonl_inferred": C.scan_jsonl_inferred,
    "write_works_norm_by_year": B.write_works_norm_by_year,
    "write_metric_csv": B.write_metric_csv,
    "end_to_end_country_advantage": B.end_to_end_country_advantage,
    "all_metrics": B.all_metrics,
    "dashboard_slice": B.dashboard_slice,
    "robustness_checks": B.robustness_checks,
    "read_metric_csv_optional": B.read_metric_csv_optional,
    "report_tables": B.report_tables,
    "refresh_all_metrics": R.refresh_all_metrics,
    "upsert_curated_works": R.upsert_curated_works,
    "upsert_curated_authorships": R.upsert_curated_authorships,
}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)


LOW_THRESHOLD = ["country_collaborations", "institution_scores", "institution_scores_by_id", "institution_scores_by_country",
                 "venue_rank", "country_advantage", "country_advantage_by_code",
                 "country_top_decile_share"]
