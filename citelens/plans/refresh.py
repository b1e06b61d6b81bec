"""Refresh jobs: fold re-fetched raw records into the curated tables, then recompute metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelens.operators import curate, upsert
from citelens.plans.bundle import run_all_metrics
from citelens.plans.parallel import run_concurrently
from citelens.session import new_run_folder
from citelens.sources.tables import read_authorships, read_raw_works, read_works


def upsert_works(spark: SparkSession, table_path: str, raw_batch: DataFrame) -> str:
    """Merge the latest version of every fetched work into the works table at ``table_path``."""
    batch = curate.curate_works(curate.latest_records(raw_batch))
    return upsert.upsert(spark, table_path, batch)


def upsert_authorships(spark: SparkSession, table_path: str, raw_batch: DataFrame) -> str:
    """Replace the author rows of every fetched work by those of its latest version."""
    batch = curate.flatten_authorships(curate.latest_records(raw_batch))
    return upsert.upsert(spark, table_path, batch)


def _tables_from(spark: SparkSession, data_dir: str, out: str) -> tuple[str, str]:
    paths = run_concurrently({
        "works": lambda: upsert.create_table(read_works(spark, data_dir), f"{out}/works", ["work_id"]),
        "authorships": lambda: upsert.create_table(read_authorships(spark, data_dir),
                                                   f"{out}/authorships", ["work_id"]),
    })
    return paths["works"], paths["authorships"]


def upsert_curated_works(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed copy of the works table, upserted with the raw records, read back."""
    out = out_dir or new_run_folder(spark, "works-table")
    path = upsert.create_table(read_works(spark, data_dir), f"{out}/works", ["work_id"])
    upsert_works(spark, path, read_raw_works(spark, data_dir))
    return upsert.read_table(spark, path)


def upsert_curated_authorships(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Keyed copy of the authorships table, upserted with the raw records, read back."""
    out = out_dir or new_run_folder(spark, "authorships-table")
    path = upsert.create_table(read_authorships(spark, data_dir), f"{out}/authorships", ["work_id"])
    upsert_authorships(spark, path, read_raw_works(spark, data_dir))
    return upsert.read_table(spark, path)


def refresh_all_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        min_year: int = 2018) -> DataFrame:
    """Upsert the raw records into keyed copies of both curated tables, then run the metrics
    job on the refreshed tables (its CSVs are written below ``out_dir/run``)."""
    out = out_dir or new_run_folder(spark, "refresh")
    works_path, auth_path = _tables_from(spark, data_dir, out)
    raw = read_raw_works(spark, data_dir)
    run_concurrently({"works": lambda: upsert_works(spark, works_path, raw),
                      "authorships": lambda: upsert_authorships(spark, auth_path, raw)})
    return run_all_metrics(spark, upsert.read_table(spark, works_path),
                           upsert.read_table(spark, auth_path), f"{out}/run", min_year)
