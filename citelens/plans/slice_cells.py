"""Dashboard slices from stored counts, so that a new slice reads no authorship rows.

A slice is a year range and a venue pattern, and scores its works among themselves.  A score depends
on the citations of a work and on its venue and year alone, so counts of equal works are enough:

* ``works``: the number of works rows per (venue, year, citations);
* ``countries`` and ``institutions``: the number of authorship rows or mentions per key and list of
  ``versions``, which are the works rows of the authorship's work.  A work may have several rows, and a
  slice can hold some of them, so they stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.functions.joins import null_safe_join
from citelens.operators import explode, normalize, reports
from citelens.operators.quantiles import attach_scalars, summarise
from citelens.plans.bundle import slice_report
from citelens.plans.parallel import run_concurrently
from citelens.session import new_run_folder
from citelens.sources.sinks import write_parquet_dataset
from citelens.sources.tables import read_authorships, read_works

KINDS = ("works", "countries", "institutions")


def count_cells(works: DataFrame, authorships: DataFrame) -> dict[str, DataFrame]:
    """The three tables of counts.  A work's rows are counted before they are gathered, so a work that
    is repeated very often has no long list."""
    n = F.count(F.lit(1)).alias("n")
    version = ["venue", "year", "cited_by_count"]
    versions = works.groupBy("work_id", *version).agg(n).groupBy("work_id").agg(
        F.sort_array(F.collect_list(F.struct(*version, "n"))).alias("versions"))
    mentions = explode.explode_institutions(authorships)
    return {"works": works.groupBy(*version).agg(n),
            "countries": authorships.select("work_id", "countries").join(versions, "work_id", "left")
            .groupBy("countries", "versions").agg(n),
            "institutions": mentions.join(versions, "work_id", "left").groupBy("institution_name", "versions").agg(n)}


def store_cells(works: DataFrame, authorships: DataFrame, folder: str) -> str:
    """Write the tables of :func:`count_cells` below ``folder``, and return it."""
    run_concurrently({kind: lambda kind=kind, df=df: write_parquet_dataset(df, f"{folder}/{kind}")
                      for kind, df in count_cells(works, authorships).items()})
    return folder


def slice_from_cells(spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None,
                     pattern: str = "") -> dict[str, DataFrame]:
    """The dashboard's tables (headline figures, top countries, top institutions) for one slice.
    Missing bounds default to those of the dashboard."""
    works, countries, institutions = (spark.read.parquet(f"{folder}/{kind}") for kind in KINDS)
    bounds = reports.year_bounds(works)
    first, last = (F.col("default_lo") if lo is None else F.lit(lo)), (F.col("max_year") if hi is None else F.lit(hi))

    def inside(year: Column, venue: Column) -> Column:
        return year.isNotNull() & (year >= first) & (year <= last) & (
            reports.venue_matches(pattern, venue) if pattern else F.lit(True))

    kept = attach_scalars(works, bounds).where(inside(F.col("year"), F.col("venue"))).select(works.columns)
    cites, n = F.col("cited_by_count"), F.col("n")
    cells = kept.groupBy("venue", "year").agg(
        F.sum("n").alias("n_rows"), F.sum(cites * n).alias("_sum"),
        F.sum(F.when(cites.isNotNull(), n).otherwise(0)).alias("_cnt"))
    baselines = normalize.cell_baselines(cells).select("venue", "year", "baseline")

    def scored(df: DataFrame) -> DataFrame:
        return null_safe_join(df, baselines, ["venue", "year"], "left").withColumn(
            "norm_cites", cites / (F.col("baseline") + normalize.EPSILON))

    def pairs(df: DataFrame, key: str) -> DataFrame:
        """One row per version inside the slice, or one without score if there is none."""
        versions = F.filter("versions", lambda v: inside(v["year"], v["venue"]))
        rows = attach_scalars(df, bounds).select(key, "n", F.explode_outer(versions).alias("v"))
        return scored(rows.select(key, "v.venue", "v.year", "v.cited_by_count",
                                  (n * F.coalesce("v.n", F.lit(1))).alias("n")))

    def mean(value: str) -> Column:
        return F.sum(F.col(value) * n) / F.sum(F.when(F.col(value).isNotNull(), n))

    kpi = scored(kept).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("papers"),
                           F.bround(mean("cited_by_count"), 2).alias("avg_cites"),
                           F.bround(mean("norm_cites"), 3).alias("avg_norm"))
    country = pairs(countries, "countries").where("countries IS NOT NULL").groupBy(
        F.col("countries").alias("country_code")).agg(
        mean("norm_cites").alias("country_advantage"), F.sum("n").alias("n_works"))
    institution = summarise(pairs(institutions, "institution_name"), ["institution_name"], "norm_cites",
                            {"institution_median_norm": 0.5, "p90": 0.9}, weight="n")
    institution = institution.withColumnRenamed("n_rows", "n_works").select(
        "institution_name", "institution_median_norm", "p90", "n_works")
    return {"kpi": kpi, "country": reports.top_countries_by_advantage(country.where("n_works >= 50"), 30),
            "institution": reports.top_institutions(institution.where("n_works >= 50"), 50)}


def dashboard_slice_from_cells(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None,
                               pattern: str = "", folder: str | None = None) -> DataFrame:
    """The dashboard's long table for a slice, from counts stored in ``folder`` by :func:`store_cells`
    (default: stored anew from the curated tables)."""
    folder = folder or store_cells(read_works(spark, data_dir), read_authorships(spark, data_dir),
                                   new_run_folder(spark, "slice-cells"))
    return slice_report(slice_from_cells(spark, folder, lo, hi, pattern))
