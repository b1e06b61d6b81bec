"""Keyed tables in plain Parquet that take upserts in proportion to the batch.

A table folder holds ``rows-*`` folders and a ``log`` with one row per committed version.  An
upsert writes its batch to a folder of its own and then adds it to the log; readers only see
folders in the log.  A write that stops half-way is therefore never seen, and nothing that is
already there is touched.  On reading, the newest version of a key wins.  :func:`compact` folds
all versions into a new base and starts a new epoch of the log, so that later readers neither read
nor combine what came before; folders of older versions stay for readers that still use them.  A
table takes one writer at a time.

A version can name its origin, such as a stream and its batch number.  The log keeps the last batch
of every origin, so that work that runs again after a stop is not added twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "_version"
LOG_SCHEMA = ("version bigint, folder string, is_base boolean, keys array<string>, "
              "batches map<string, bigint>")


@dataclass(frozen=True)
class Versions:
    """The live part of a table: its base folder, the folders of later versions, its keys, the epoch
    of its log, and the last batch of every origin."""
    last: int
    base: str
    later: list[str]
    keys: list[str]
    epoch: int = 0
    batches: dict[str, int] = field(default_factory=dict)


def read_log(spark: SparkSession, path: str) -> Versions | None:
    """The live versions of the table at ``path``, or None before its first commit."""
    try:
        files = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    if not files:
        return None
    epoch = max(int(re.search(r"/epoch=(\d+)/", name)[1]) for name in files)
    rows = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log/epoch={epoch}").orderBy("version").collect()
    batches: dict[str, int] = {}
    for row in rows:
        batches.update(row.batches)
    base, *later = rows
    return Versions(rows[-1].version, base.folder, [r.folder for r in later], base["keys"], epoch, batches)


def commit(rows: DataFrame, path: str, keys: Sequence[str], log: Versions | None, is_base: bool = False,
           batches: dict[str, int] | None = None) -> None:
    """Write ``rows`` as the next version of the table whose log is ``log``, and make it visible.
    A base opens a new epoch of the log.  ``batches`` holds the batch number of each origin that the
    rows come from."""
    spark, folder = rows.sparkSession, f"{path}/rows-{uuid.uuid4().hex[:12]}"
    version = log.last + 1 if log else 0
    is_base = is_base or log is None
    epoch = (log.epoch if log else -1) + is_base
    rows.withColumn(VERSION, F.lit(version).cast("long")).write.parquet(folder)
    spark.createDataFrame([(version, folder, is_base, list(keys), batches or {})], LOG_SCHEMA).coalesce(
        1).write.mode("append").parquet(f"{path}/log/epoch={epoch}")


def create_table(df: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Make ``df`` the content of the keyed table at ``path``, whatever it held before."""
    log = read_log(df.sparkSession, path)
    commit(df, path, keys, log, is_base=True, batches=log.batches if log else None)
    return path


def upsert(spark: SparkSession, path: str, batch: DataFrame) -> str:
    """Replace every row of ``path`` whose key occurs in ``batch`` by the batch's rows for that
    key, keeping all other rows (repeats included)."""
    log = _existing(spark, path)
    commit(batch, path, log.keys, log)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest version of each key.  The base is only compared with the keys that
    later versions hold."""
    log = _existing(spark, path)
    base = spark.read.parquet(log.base)
    if not log.later:
        return base.drop(VERSION)
    changes = spark.read.schema(base.schema).parquet(*log.later)
    newest = changes.groupBy(*log.keys).agg(F.max(VERSION).alias(VERSION))
    kept = base.join(newest, log.keys, "left_anti")
    changed = changes.join(newest, [*log.keys, VERSION], "left_semi")
    return kept.unionByName(changed).drop(VERSION)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all live versions, for tables that combine versions instead of replacing them."""
    log = _existing(spark, path)
    return spark.read.parquet(log.base, *log.later).drop(VERSION)


def compact(spark: SparkSession, path: str,
            read: Callable[[SparkSession, str], DataFrame] = read_table) -> str:
    """Fold all versions, as ``read`` combines them, into a new base."""
    log = _existing(spark, path)
    commit(read(spark, path), path, log.keys, log, is_base=True, batches=log.batches)
    return path


def _existing(spark: SparkSession, path: str) -> Versions:
    log = read_log(spark, path)
    if log is None:
        raise ValueError(f"no keyed table at {path}")
    return log
