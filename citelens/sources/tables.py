"""Load the curated and raw tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("works", "authorships", "raw_works", "landed_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet dataset ``<data_dir>/<name>.parquet``.

    Reading is lazy: column pruning and filters of the job that uses the table reach the scan.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_footers(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """One row with the number of rows ``n_rows`` of a Parquet dataset, and ``min_<c>`` and ``max_<c>`` of
    each of its ``columns`` (numbers, dates or booleans), all from the metadata in the files' footers.

    No rows are read.  Spark pushes such aggregates down only in a reader that a session has to choose,
    so the result belongs to a session of its own with that setting."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"), *(
        f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))))


def read_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "works")


def read_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "authorships")


def read_raw_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_works")


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")
