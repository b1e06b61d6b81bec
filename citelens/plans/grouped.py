"""The metric suite for many groups of works at once: every field of study, or every month.

A record can belong to several groups.  Each group is scored among its own works and gets the ten
metric tables that a run over its works alone would give.  All groups share the same aggregations, so
thousands of them cost no more jobs than one, and a large group is spread like any other key.
Authorships are joined once with their record, whose groups and scores come along as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelens.functions.long_format import to_long, union_long
from citelens.functions.text import last_path_segment
from citelens.operators import curate, metrics, normalize, reports
from citelens.operators.quantiles import attach_scalars
from citelens.plans.bundle import METRIC_NAMES, PAIR_SOURCE_COLUMNS, metric_tables
from citelens.plans.parallel import run_concurrently
from citelens.schemas import METRIC_KEYS
from citelens.session import new_run_folder
from citelens.sources.sinks import write_parquet_dataset
from citelens.sources.tables import read_raw_works

COUNTRY_AND_VENUE_TABLES = ("country_advantage", "country_top_decile_share", "country_trend", "venue_rank")
#: What curation and grouping read of a raw record.
RECORD_COLUMNS = ("id", "title", "publication_year", "cited_by_count", "host_venue", "primary_location", "authorships")


def metrics_by_group(records: DataFrame, group: str, work_dir: str, min_year: int = 2018,
                     names: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """``<group>, table_name, group_key, measure, value`` for the metric tables in ``names``.

    ``records`` are raw records with unique ids and a column ``groups``, the distinct groups of each.
    Works with a null year or a year below ``min_year`` are dropped before scoring, and their authors
    count with null scores."""
    spark = records.sparkSession
    works = curate.curate_works(records, "groups").select(
        F.explode("groups").alias(group), "work_id", "year", "venue", "cited_by_count")
    flagged = normalize.top_decile_by_year(
        normalize.normalize(reports.filter_years(works, min_year), within=[group]), within=[group])
    scored = spark.read.parquet(write_parquet_dataset(flagged, f"{work_dir}/scored"))

    # Every record with its groups, and its score in each if it has one.
    entry = F.struct(group, "year", "norm_cites", "is_top_decile")
    found = scored.groupBy("work_id").agg(F.collect_list(entry).alias("scores"))
    listed = curate.drop_null_ids(records).select(F.col("id").alias("work_id"), "groups").join(found, "work_id", "left")
    kind = listed.schema["scores"].dataType.simpleString()
    unscored = F.transform("groups", lambda g: F.struct(
        g.alias(group), F.lit(None).alias("year"), F.lit(None).alias("norm_cites"), F.lit(None).alias("is_top_decile")))
    listed = listed.select("work_id", F.coalesce("scores", unscored.cast(kind)).alias("scores"))

    authorships = curate.flatten_authorships(records).select(*PAIR_SOURCE_COLUMNS)
    tables = {"pairs": authorships, "teams": metrics.team_stats(authorships)}
    unfolded = {name: df.join(listed, "work_id").select(*df.columns, F.inline("scores")) for name, df in tables.items()}
    paths = run_concurrently({name: lambda name=name, df=df: write_parquet_dataset(df, f"{work_dir}/{name}")
                              for name, df in unfolded.items()})
    found = metric_tables(spark.read.parquet(paths["pairs"]), spark.read.parquet(paths["teams"]), scored, [group])
    return union_long([to_long(found[name], name, METRIC_KEYS[name], [group]) for name in names])


def field_records(raw: DataFrame, fields: Sequence[str] | None = None, from_year: int = 2018) -> DataFrame:
    """The latest version of every journal article published from ``from_year`` on, with the last
    segments of its concept ids (only those in ``fields``, if given) as ``groups``."""
    latest = curate.latest_records(raw.select(
        *RECORD_COLUMNS, "updated_date", "type_crossref", "publication_date", "concepts"))
    tags = F.array_distinct(F.transform("concepts", lambda c: last_path_segment(c["id"])))
    tags = F.filter(tags, lambda tag: tag.isNotNull() & (F.lit(True) if fields is None else tag.isin(list(fields))))
    start = F.make_date(F.lit(from_year), F.lit(1), F.lit(1))
    return latest.where((F.col("type_crossref") == "journal-article") & (F.col("publication_date") >= start)).select(
        *RECORD_COLUMNS, tags.alias("groups")).where(F.size("groups") > 0)


def monthly_records(raw: DataFrame) -> DataFrame:
    """The versions of every work that were its latest at the end of some month, with those months
    (the first day of each, UTC) as ``groups``.  Only months in which any record changed count."""
    utc = F.to_utc_timestamp("updated_date", F.current_timezone())
    dated = curate.drop_null_ids(raw).select(*RECORD_COLUMNS, "updated_date", F.trunc(utc, "month").alias("month"))
    months = dated.agg(F.collect_set("month").alias("months"))
    versions = dated.groupBy("id", "month").agg(
        F.max_by(F.struct(*RECORD_COLUMNS), "updated_date").alias("r"))
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    known = attach_scalars(versions.withColumn("following", following), months)
    latest_in = F.filter("months", lambda m: (m >= F.col("month")) & (
        F.col("following").isNull() | (m < F.col("following"))))
    return known.select(F.concat_ws("|", "id", "month").alias("id"),
                        *[F.col("r")[c].alias(c) for c in RECORD_COLUMNS if c != "id"], latest_in.alias("groups"))


def _run(spark: SparkSession, records: DataFrame, group: str, min_year: int,
         names: Sequence[str] = METRIC_NAMES) -> DataFrame:
    folder = new_run_folder(spark, f"metrics-by-{group}")
    records = spark.read.parquet(write_parquet_dataset(records, f"{folder}/records"))
    return metrics_by_group(records, group, folder, min_year, names)


def field_metrics(spark: SparkSession, data_dir: str, fields: Sequence[str] | None = None,
                  from_year: int = 2018) -> DataFrame:
    """The ten metric tables of every field of study (``concept_id``), each scored among its own works."""
    return _run(spark, field_records(read_raw_works(spark, data_dir), fields, from_year), "concept_id", from_year)


def field_metrics_long(spark: SparkSession, data_dir: str, fields: Sequence[str] | None = None,
                       from_year: int = 2018) -> DataFrame:
    """The country and venue tables of :func:`field_metrics`, for corpora with thousands of fields."""
    records = field_records(read_raw_works(spark, data_dir), fields, from_year)
    return _run(spark, records, "concept_id", from_year, COUNTRY_AND_VENUE_TABLES)


def metrics_history(spark: SparkSession, data_dir: str, min_year: int = 2018) -> DataFrame:
    """The ten metric tables as they stood at the end of each ``month``, from the versions fetched by then."""
    return _run(spark, monthly_records(read_raw_works(spark, data_dir)), "month", min_year)
