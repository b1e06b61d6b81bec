"""Write an intermediate table to the session's shared folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citelens.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table below ``spark.checkpoint.dir``.

    Later jobs read it instead of computing ``df`` again, and a lost executor costs them nothing.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
