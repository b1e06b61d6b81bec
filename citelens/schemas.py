"""Schemas of the raw, curated and metric tables.

Raw records are read with one explicit superset schema: inference costs a full pass over the
input and types an always-null struct as a string, after which nested access fails.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
])
INSTITUTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])
AFFILIATION = T.StructType([T.StructField("raw_affiliation_string", T.StringType())])
AUTHORSHIP = T.StructType([
    T.StructField("author", AUTHOR),
    T.StructField("author_position", T.StringType()),
    T.StructField("is_corresponding", T.BooleanType()),
    T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("institutions", T.ArrayType(INSTITUTION)),
    T.StructField("affiliations", T.ArrayType(AFFILIATION)),
])
CONCEPT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
HOST_VENUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("publisher", T.StringType()),
])
SOURCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("issn_l", T.StringType()),
])
PRIMARY_LOCATION = T.StructType([T.StructField("source", SOURCE)])
OPEN_ACCESS = T.StructType([T.StructField("is_oa", T.BooleanType())])

# One fetched work record, as the works API returns it.
RAW_WORK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("publication_date", T.DateType()),
    T.StructField("type_crossref", T.StringType()),
    T.StructField("cited_by_count", T.IntegerType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField("concepts", T.ArrayType(CONCEPT)),
    T.StructField("host_venue", HOST_VENUE),
    T.StructField("primary_location", PRIMARY_LOCATION),
    T.StructField("open_access", OPEN_ACCESS),
    T.StructField("authorships", T.ArrayType(AUTHORSHIP)),
])

# One saved works-API response.
API_PAGE = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("count", T.LongType()),
        T.StructField("next_cursor", T.StringType()),
    ])),
    T.StructField("results", T.ArrayType(RAW_WORK)),
])

LANDED_FILE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WORKS = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("venue", T.StringType()),
    T.StructField("cited_by_count", T.IntegerType()),
    T.StructField("source_issn_l", T.StringType()),
])

AUTHORSHIPS = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("work_title", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("author_pos", T.StringType()),
    T.StructField("is_corresponding", T.BooleanType()),
    T.StructField("countries", T.StringType()),
    T.StructField("institution_names", T.StringType()),
    T.StructField("affiliation_strings", T.StringType()),
])

# Metric tables, as written to CSV and read back by the report job.
METRIC_SCHEMAS: dict[str, str] = {
    "country_advantage": "country_code string, country_advantage double, n_works bigint",
    "country_top_decile_share": "country_code string, avg_share_top10 double, n_works bigint",
    "country_trend": "country_code string, year int, mean_norm double, n bigint",
    "institution_scores": (
        "institution_name string, institution_median_norm double, p90 double, n_works bigint"
    ),
    "author_position_effect": "author_pos string, mean_norm double, median_norm double, n bigint",
    "corresponding_author_premium": (
        "is_corresponding boolean, mean_norm double, median_norm double, n bigint"
    ),
    "team_size_curve": "team_size bigint, median_norm double, mean_norm double, n bigint",
    "international_premium": (
        "is_international boolean, mean_norm double, median_norm double, n bigint"
    ),
    "venue_rank": "venue string, median_norm double, p90 double, n_works bigint",
    "global_year_trend": "year int, mean_norm double, median_norm double, n bigint",
    "works_norm": "work_id string, year int, venue string, cited_by_count int, norm_cites double",
}

# Key columns of each metric table, used when tables are reshaped into one long table.
METRIC_KEYS: dict[str, tuple[str, ...]] = {
    "country_advantage": ("country_code",),
    "country_top_decile_share": ("country_code",),
    "country_trend": ("country_code", "year"),
    "institution_scores": ("institution_name",),
    "author_position_effect": ("author_pos",),
    "corresponding_author_premium": ("is_corresponding",),
    "team_size_curve": ("team_size",),
    "international_premium": ("is_international",),
    "venue_rank": ("venue",),
    "global_year_trend": ("year",),
}

LONG_TABLE = "table_name string, group_key string, measure string, value double"
