"""Tables stored in buckets by a key: joins and aggregations on that key need no shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from citelens.session import new_run_folder


def store_in_buckets(df: DataFrame, key: str = "work_id", n_buckets: int = 64, name: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` with one file per bucket of ``key``, sorted by it, and return the
    table.  Tables that are joined need the same ``n_buckets``; 128 to 512 MB a bucket read well.
    Without ``name`` and ``path`` the table gets fresh ones in the session's shared folder."""
    name = name or f"buckets_{uuid.uuid4().hex[:12]}"
    path = path or new_run_folder(df.sparkSession, "buckets")
    (df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def open_buckets(spark: SparkSession, name: str, path: str, schema: str, key: str = "work_id",
                 n_buckets: int = 64) -> DataFrame:
    """Make a stored table known to a session whose catalogue lacks it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet CLUSTERED BY ({key}) "
              f"SORTED BY ({key}) INTO {int(n_buckets)} BUCKETS LOCATION '{path}'")
    return spark.table(name)
