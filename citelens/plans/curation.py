"""Curation jobs: raw records or landed files to the curated Parquet datasets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.functions import json_values as J
from citelens.operators import curate
from citelens.plans.parallel import run_concurrently
from citelens.session import new_run_folder
from citelens.sources import landed, sinks
from citelens.sources.tables import read_landed_files, read_raw_works, read_works


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "dataset string, n_rows bigint")


def curate_records(spark: SparkSession, raw: DataFrame, works_out: str, authorships_out: str,
                   repartition: int = 0) -> DataFrame:
    """Write ``works`` and ``authorships`` from raw records (null ids dropped), each replacing
    its folder, optionally into ``repartition`` files; return rows written per dataset.  Rows
    are counted while they are written."""
    kept = curate.drop_null_ids(raw)
    counts = run_concurrently({
        "works": lambda: sinks.write_counted_parquet(curate.curate_works(kept), works_out, repartition),
        "authorships": lambda: sinks.write_counted_parquet(curate.flatten_authorships(kept),
                                                           authorships_out, repartition),
    })
    return _counts(spark, counts)


def curate_raw_works(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     repartition: int = 0) -> DataFrame:
    """The curation job over ``raw_works``: ``works`` and ``authorships`` folders below
    ``out_dir``, with rows written per dataset."""
    out = out_dir or new_run_folder(spark, "curated")
    return curate_records(spark, read_raw_works(spark, data_dir), f"{out}/works",
                          f"{out}/authorships", repartition)


def write_curated_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          repartition: int = 0) -> DataFrame:
    """The works table written to a replaced Parquet folder and read back."""
    out = out_dir or new_run_folder(spark, "works-copy")
    path = sinks.write_parquet_dataset(read_works(spark, data_dir), f"{out}/works", repartition)
    return spark.read.parquet(path)


def curate_landed(spark: SparkSession, landed_files: DataFrame, out_dir: str) -> DataFrame:
    """Landed files of all four framings to ``works``, ``authorships`` and a ``quarantine``
    table of rejected units (with their raw text); return rows written per dataset.

    Every body is parsed once: the units, with their typed record or their reject reason, are
    written below ``out_dir/units`` and both outputs read that.
    """
    tagged = landed.with_reason(landed.all_units(landed_files)).select(
        "file_id", "path", "landed_at", "framing", "unit_no", "reason",
        F.when(F.col("reason").isNotNull(), F.col("raw_text")).alias("raw_text"),
        F.when(F.col("reason").isNull(), landed.raw_record(F.col("obj"))).alias("record"))
    units_path = sinks.write_parquet_dataset(tagged, f"{out_dir}/units")
    stored = spark.read.parquet(units_path)
    records = stored.where(F.col("reason").isNull()).select("record.*")
    rejects = stored.where(F.col("reason").isNotNull()).select(
        "file_id", "path", "unit_no", "reason", "framing", "raw_text")
    counts = run_concurrently({
        "works": lambda: sinks.write_counted_parquet(curate.curate_works(records), f"{out_dir}/works"),
        "authorships": lambda: sinks.write_counted_parquet(curate.flatten_authorships(records),
                                                           f"{out_dir}/authorships"),
        "quarantine": lambda: sinks.write_counted_parquet(rejects, f"{out_dir}/quarantine"),
    })
    return _counts(spark, counts)


def curate_landed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curation straight from ``landed_files``: works, authorships and quarantine folders
    below ``out_dir``, with rows written per dataset."""
    out = out_dir or new_run_folder(spark, "landed")
    return curate_landed(spark, landed.spread(read_landed_files(spark, data_dir)), out)


def curate_jsonl_path(spark: SparkSession, path: str, works_out: str, authorships_out: str,
                      repartition: int = 0,
                      rejects_out: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Curate the JSON-lines files at ``path`` into ``works`` and ``authorships`` folders, each
    replacing what was there, optionally in ``repartition`` files.

    Returns the curated objects, as works rows with their number of authorships rows, and the rows
    written per dataset.  Lines that are not one JSON object go to ``rejects_out`` (by default a
    new folder of the session) as they are; objects without an id are dropped.
    """
    run = new_run_folder(spark, "jsonl-path")
    lines = spark.read.parquet(sinks.write_parquet_dataset(landed.read_jsonl_path(spark, path), f"{run}/lines"))
    objects = lines.where("obj IS NOT NULL").where(J.text_field(F.col("obj"), "$.id").isNotNull())
    works = objects.select(*landed.work_fields(F.col("obj")))
    authorships = landed.authorship_rows(objects)
    rejects = lines.where("obj IS NULL").select("raw_text")
    n_authorships = F.greatest(J.list_length(F.col("obj"), "$.authorships"), F.lit(1)).cast("long")
    counts = run_concurrently({
        "works": lambda: sinks.write_counted_parquet(works, works_out, repartition),
        "authorships": lambda: sinks.write_counted_parquet(authorships, authorships_out, repartition),
        "rejects": lambda: sinks.write_counted_parquet(rejects, rejects_out or f"{run}/rejects"),
    })
    return objects.select(*landed.work_fields(F.col("obj")), n_authorships.alias("n_authorships")), counts


def curate_documents_path(spark: SparkSession, path: str, works_out: str, authorships_out: str,
                          repartition: int = 0,
                          rejects_out: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Curate a path of JSON documents (``.json``), saved API pages (``.page.json``) and files of
    back-to-back objects (``.txt``) into ``works`` and ``authorships`` folders, each replacing what was
    there, optionally in ``repartition`` files.

    Returns one row per work object, with its file's name and its place in the file, and the rows
    written per dataset.  Files and objects that cannot become a work go to ``rejects_out`` (by default
    a new folder of the session) with a reason and their raw text, and stop no others.
    """
    run = new_run_folder(spark, "documents-path")
    units = landed.with_reason(landed.find_units(landed.read_files(spark, path), "document", "page", "concatenated"))
    units = spark.read.parquet(sinks.write_parquet_dataset(units.drop("page_meta"), f"{run}/units"))
    objects = units.where("reason IS NULL")
    rejects = units.where("reason IS NOT NULL").select("path", "unit_no", "reason", "framing", "raw_text")
    works = landed.work_fields(F.col("obj"))
    counts = run_concurrently({
        "works": lambda: sinks.write_counted_parquet(objects.select(*works), works_out, repartition),
        "authorships": lambda: sinks.write_counted_parquet(landed.authorship_rows(objects), authorships_out, repartition),
        "rejects": lambda: sinks.write_counted_parquet(rejects, rejects_out or f"{run}/rejects"),
    })
    n_authorships = F.greatest(J.list_length(F.col("obj"), "$.authorships"), F.lit(1)).cast("long")
    return objects.select(F.col("path").alias("file_name"), "unit_no", *works,
                          n_authorships.alias("n_authorships")), counts


def _read_framing(spark: SparkSession, data_dir: str, out: str, framing: str,
                  records: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Typed records of one framing.  Each unit is parsed once, into ``out/units``; those that are
    not one JSON object are written with their raw text to ``out/rejected``."""
    units = landed.find_units(landed.spread(read_landed_files(spark, data_dir)), framing)
    found = spark.read.parquet(sinks.write_parquet_dataset(units, f"{out}/units"))
    sinks.write_parquet_dataset(landed.unparseable(found), f"{out}/rejected")
    return records(found)


def read_landed_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of the landed JSON-lines files; unparseable lines go to ``out_dir/rejected``."""
    return _read_framing(spark, data_dir, out_dir or new_run_folder(spark, "jsonl"), "jsonl",
                         landed.jsonl_records)


def read_landed_json_documents(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """One row per work object of the whole-file JSON documents; invalid bodies go to
    ``out_dir/rejected``."""
    return _read_framing(spark, data_dir, out_dir or new_run_folder(spark, "documents"), "document",
                         landed.document_records)


def read_api_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per returned work of the saved API pages, with the page count and next cursor;
    invalid bodies go to ``out_dir/rejected``."""
    return _read_framing(spark, data_dir, out_dir or new_run_folder(spark, "pages"), "page",
                         landed.page_records)


def read_concatenated_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per recovered object of the files holding objects written back to back; candidates
    that are not valid JSON go to ``out_dir/rejected``."""
    return _read_framing(spark, data_dir, out_dir or new_run_folder(spark, "concatenated"),
                         "concatenated", landed.concatenated_records)


def quarantine_bad_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected unit of the landed files; the rejects, with raw text, are also written
    as a quarantine table below ``out_dir``."""
    out = out_dir or new_run_folder(spark, "quarantine")
    path = sinks.write_parquet_dataset(
        landed.quarantine_bad_records(landed.spread(read_landed_files(spark, data_dir))), f"{out}/quarantine")
    return spark.read.parquet(path).select("file_id", "path", "unit_no", "reason")


def sink_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw records written as JSON lines (nulls kept, text as UTF-8) and read back with the
    fixed raw schema."""
    from citelens.schemas import RAW_WORK
    out = out_dir or new_run_folder(spark, "raw-jsonl")
    path = sinks.write_jsonl(read_raw_works(spark, data_dir), f"{out}/raw_works")
    return sinks.read_jsonl(spark, path, RAW_WORK)


def scan_jsonl_inferred(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw records written as JSON lines and read back with schema inference (an extra pass
    over the files); the top-level scalar fields."""
    out = out_dir or new_run_folder(spark, "raw-jsonl-inferred")
    path = sinks.write_jsonl(read_raw_works(spark, data_dir), f"{out}/raw_works")
    inferred = sinks.read_jsonl(spark, path)
    return inferred.select("id", "title", F.col("publication_year").cast("int").alias("publication_year"),
                           F.col("cited_by_count").cast("int").alias("cited_by_count"))
