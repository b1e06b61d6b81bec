"""Curation: raw work records (nested, as fetched) to flat ``works`` and ``authorships`` rows.

All functions are projections, filters and generators over the raw table, so they run as one
map-only stage fused into the scan; only :func:`dedupe_raw_works` shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions.text import join_list, last_path_segment


def n_authors(col: str = "authorships") -> Column:
    """Length of the author list; 0 when it is null."""
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(F.col(col))).cast("int")


def drop_null_ids(raw: DataFrame) -> DataFrame:
    """Drop records without a work id (an empty-string id is kept)."""
    return raw.where(F.col("id").isNotNull())


def venue_name() -> Column:
    """The legacy host venue's name when it is set, else the primary source's name."""
    return F.coalesce(F.col("host_venue.display_name"),
                      F.col("primary_location.source.display_name"))


def curate_works(raw: DataFrame, *keep: str) -> DataFrame:
    """One ``works`` row per raw record with an id; text is copied exactly.  Columns named in ``keep``
    come along."""
    return drop_null_ids(raw).select(
        *keep,
        F.col("id").alias("work_id"),
        F.col("title"),
        F.col("publication_year").try_cast("int").alias("year"),
        venue_name().alias("venue"),
        F.col("cited_by_count").try_cast("int").alias("cited_by_count"),
        F.col("primary_location.source.issn_l").alias("source_issn_l"),
    )


def curate_works_open_access(raw: DataFrame) -> DataFrame:
    """Works with the open-access flag; the venue comes from the legacy host venue only."""
    return drop_null_ids(raw).select(
        F.col("id").alias("work_id"),
        "title",
        F.col("publication_year").alias("year"),
        F.col("host_venue.display_name").alias("venue"),
        "cited_by_count",
        F.col("open_access.is_oa").alias("is_oa"),
    )


def curate_works_source(raw: DataFrame) -> DataFrame:
    """Works with the primary source's id, name, type and linking ISSN."""
    return drop_null_ids(raw).select(
        F.col("id").alias("work_id"),
        "title",
        "publication_year",
        "cited_by_count",
        F.col("primary_location.source.id").alias("source_id"),
        F.col("primary_location.source.display_name").alias("source_display_name"),
        F.col("primary_location.source.type").alias("source_type"),
        F.col("primary_location.source.issn_l").alias("source_issn_l"),
    )


def flatten_authorships(raw: DataFrame) -> DataFrame:
    """One row per work and listed author; a work without authors keeps one placeholder row.

    Countries, institution names and raw affiliation strings are joined with ``"; "`` in list
    order; null elements are skipped and a null or empty list gives ``""``.
    """
    exploded = drop_null_ids(raw).select(
        "id", "title", F.explode_outer("authorships").alias("a"))
    a = F.col("a")
    return exploded.select(
        F.col("id").alias("work_id"),
        F.col("title").alias("work_title"),
        a["author"]["id"].alias("author_id"),
        a["author"]["display_name"].alias("author_name"),
        a["author_position"].alias("author_pos"),
        a["is_corresponding"].alias("is_corresponding"),
        join_list(a["countries"]).alias("countries"),
        join_list(F.transform(a["institutions"], lambda i: i["display_name"])).alias(
            "institution_names"),
        join_list(F.transform(a["affiliations"], lambda x: x["raw_affiliation_string"])).alias(
            "affiliation_strings"),
    )


def flatten_author_institutions(raw: DataFrame) -> DataFrame:
    """One row per work, author and institution.  Works without authors and authors without
    institutions give no rows."""
    authors = drop_null_ids(raw).select("id", F.explode("authorships").alias("a"))
    rows = authors.select("id", "a", F.explode(F.col("a.institutions")).alias("i"))
    return rows.select(
        F.col("id").alias("work_id"),
        F.col("a.author.id").alias("author_id"),
        F.col("a.author.display_name").alias("author_name"),
        F.col("a.author_position").alias("author_pos"),
        F.col("i.id").alias("institution_id"),
        F.col("i.display_name").alias("institution_name"),
        F.col("i.country_code").alias("country_code"),
    )


def select_corpus(raw: DataFrame, concept: str = "C9100017", from_year: int = 2018) -> DataFrame:
    """Journal articles tagged with ``concept`` (a bare id, compared with the last segment of
    the concept URL) and published on or after 1 January ``from_year``."""
    tagged = F.exists("concepts", lambda c: last_path_segment(c["id"]) == F.lit(concept))
    start = F.make_date(F.lit(from_year), F.lit(1), F.lit(1))
    kept = raw.where((F.col("type_crossref") == F.lit("journal-article"))
                     & (F.col("publication_date") >= start) & tagged)
    return kept.select(
        "id", "title", "publication_year", "cited_by_count", "updated_date",
        n_authors().alias("n_authors"),
        F.col("primary_location.source.display_name").alias("venue_name"),
        F.col("open_access.is_oa").alias("is_oa"),
    )


def latest_records(raw: DataFrame) -> DataFrame:
    """The latest fetched version of every work id, with the columns of ``raw`` and ``n_fetches``.

    One aggregation per id with ``max_by``, which combines map-side, so a work fetched very
    many times never lands whole in one task.  Select the columns you need before the call:
    all of them are shuffled.  Records sharing an id and ``updated_date`` are identical, so any
    of them may win a tie.
    """
    cols = [c for c in raw.columns]
    latest = (drop_null_ids(raw)
              .groupBy("id")
              .agg(F.max_by(F.struct(*cols), F.col("updated_date")).alias("r"),
                   F.count(F.lit(1)).alias("n_fetches")))
    return latest.select(*[F.col("r")[c].alias(c) for c in cols], "n_fetches")


def dedupe_raw_works(raw: DataFrame) -> DataFrame:
    """One row per work id: the latest version, with the number of fetches seen.  Only the
    length of the author list is shuffled, not the list."""
    return latest_records(raw.select("id", "updated_date", "title", "publication_year",
                                     "cited_by_count", n_authors().alias("n_authors")))


# Alias columns, tried in order, that a retired helper renamed to the standard names.
COUNTRY_ALIASES = ("countries", "country", "country_alpha2")
INSTITUTION_ID_ALIASES = ("institution_ids", "inst_id")
INSTITUTION_NAME_ALIASES = ("institution_names", "affiliation", "affiliation_strings", "inst_name")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Give an authorship-like table ``country_code``, ``institution_id`` and
    ``institution_name`` columns: the first alias found is renamed; without one, the column is
    added as null text."""
    out = df
    for target, aliases in (("country_code", COUNTRY_ALIASES),
                            ("institution_id", INSTITUTION_ID_ALIASES),
                            ("institution_name", INSTITUTION_NAME_ALIASES)):
        if target not in out.columns:
            alias = next((c for c in aliases if c in out.columns), None)
            out = (out.withColumnRenamed(alias, target) if alias
                   else out.withColumn(target, F.lit(None).cast("string")))
    return out
