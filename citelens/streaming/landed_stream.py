"""Continuous ingestion of landed files.

The landing area is a folder of Parquet files with the ``landed_files`` layout (one row per
raw file: ``file_id, path, landed_at, body``); new files appear as raw files arrive.  A
streaming query reads that folder, and every micro-batch is added to a keyed output table:

* the batch's work objects are reduced to one row per id (latest ``updated_date`` wins, a
  null date loses; ``first_landed_at`` is the earliest landing time seen);
* they are committed as one version of the table, so a batch writes in proportion to its own
  size; readers combine the versions by the same rule, and compaction does so for good;
* rejected units go to ``quarantine/stream_id=<id>/batch_id=<n>``, replaced if the batch runs again.

A version appears with a single log entry.  A stop before it leaves no trace, and a batch that
runs again after it is skipped, so a restart neither loses nor doubles files.  Batch numbers count
for one stream only: a stream that starts with a new checkpoint numbers its batches afresh, reads
all files again and adds them to the table, where rows of the same id combine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelens import schemas
from citelens.operators import curate, upsert
from citelens.sources import landed

OLDEST = "0001-01-01 00:00:00"
#: Where Spark keeps the id of the stream that a batch belongs to; its checkpoint stores the id.
STREAM_ID = "sql.streaming.queryId"


def latest_by_id(rows: DataFrame, key: str, value_cols: list[str],
                 first_col: str = "first_landed_at") -> DataFrame:
    """One row per ``key``: ``value_cols`` from the row with the greatest ``updated_date``
    (null dates lose) and the smallest ``first_col``."""
    rank = F.coalesce(F.col("updated_date"), F.lit(OLDEST).cast("timestamp"))
    return rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), rank).alias("_v"),
        F.min(first_col).alias(first_col),
    ).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols], first_col)


def _jsonl_units(batch: DataFrame) -> DataFrame:
    """Parsed JSON-lines units of a batch, typed once: reason, raw text and record fields."""
    units = landed.with_reason(landed.find_units(batch, "jsonl"))
    return units.select("file_id", "path", "unit_no", "reason", "raw_text", "parsed", "landed_at",
                        F.when(F.col("parsed"), F.struct(*landed.record_fields(F.col("obj")))).alias("r"))


def _jsonl_objects(units: DataFrame) -> DataFrame:
    kept = units.where(F.col("parsed") & F.col("r.id").isNotNull())
    return kept.select("r.id", "r.updated_date", "r.title", "r.publication_year", "r.cited_by_count",
                       F.col("landed_at").alias("first_landed_at"))


def _jsonl_rejects(units: DataFrame) -> DataFrame:
    return units.where(F.col("reason") == "unparseable")


def _all_units(batch: DataFrame) -> DataFrame:
    """Units of all four framings, typed once: reason, raw text and the raw record."""
    units = landed.with_reason(landed.all_units(batch))
    return units.select("file_id", "path", "unit_no", "reason", "landed_at",
                        F.when(F.col("reason").isNotNull(), F.col("raw_text")).alias("raw_text"),
                        F.when(F.col("reason").isNull(), landed.raw_record(F.col("obj"))).alias("r"))


def _curated_objects(units: DataFrame) -> DataFrame:
    works = units.where(F.col("reason").isNull()).select("landed_at", "r.*")
    return works.select(
        F.col("id").alias("work_id"), F.col("title"), F.col("publication_year").alias("year"),
        curate.venue_name().alias("venue"), F.col("cited_by_count"),
        F.col("primary_location.source.issn_l").alias("source_issn_l"),
        F.col("updated_date"), F.col("landed_at").alias("first_landed_at"))


def _all_rejects(units: DataFrame) -> DataFrame:
    return units.where(F.col("reason").isNotNull())


def _commit_batch(spark: SparkSession, table_path: str, stream_id: str, batch_id: int, rows: DataFrame,
                  key: str, value_cols: list[str]) -> None:
    """Add a batch's reduced rows as one version; a batch of the stream that runs again adds nothing."""
    log = upsert.read_log(spark, table_path)
    if log is None or log.batches.get(stream_id, -1) < batch_id:
        upsert.commit(latest_by_id(rows, key, value_cols), table_path, [key], log, batches={stream_id: batch_id})


def _batch_writer(table_path: str, quarantine_path: str, key: str, value_cols: list[str],
                  parse: Callable[[DataFrame], DataFrame], objects: Callable[[DataFrame], DataFrame],
                  rejects: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream_id = spark.sparkContext.getLocalProperty(STREAM_ID)
        units = parse(batch).persist()
        try:
            (rejects(units).select("file_id", "path", "unit_no", "reason", "raw_text")
             .withColumn("stream_id", F.lit(stream_id)).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("stream_id", "batch_id").parquet(quarantine_path))
            _commit_batch(spark, table_path, stream_id, batch_id, objects(units), key, value_cols)
        finally:
            units.unpersist()
    return write


def _start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str | None,
           key: str, value_cols: list[str], parse, objects, rejects, max_files_per_trigger: int | None,
           available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.LANDED_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(landing_dir)
    writer = files.writeStream.foreachBatch(
        _batch_writer(f"{out_dir}/table", f"{out_dir}/quarantine", key, value_cols, parse, objects, rejects))
    writer = writer.option("checkpointLocation", checkpoint_dir or f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_landed_jsonl_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                              checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir/table`` at one row per work id from landed JSON-lines files:
    ``id, updated_date, title, publication_year, cited_by_count, first_landed_at``."""
    return _start(spark, landing_dir, out_dir, checkpoint_dir, "id",
                  ["updated_date", "title", "publication_year", "cited_by_count"],
                  _jsonl_units, _jsonl_objects, _jsonl_rejects, max_files_per_trigger, available_now)


def start_curated_works_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                               checkpoint_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep ``out_dir/table`` at one curated works row per work id from landed files of all
    four framings, with the ``updated_date`` of the version it came from."""
    return _start(spark, landing_dir, out_dir, checkpoint_dir, "work_id",
                  ["title", "year", "venue", "cited_by_count", "source_issn_l", "updated_date"],
                  _all_units, _curated_objects, _all_rejects, max_files_per_trigger, available_now)


def _newest(spark: SparkSession, table_path: str) -> DataFrame:
    rows = upsert.read_versions(spark, table_path)
    key, *others = rows.columns
    return latest_by_id(rows, key, [c for c in others if c != "first_landed_at"])


def read_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per work id, combined from all batches so far."""
    return _newest(spark, f"{out_dir}/table")


def compact_output(spark: SparkSession, out_dir: str) -> None:
    """Combine all batches so far into one, so that later reads start from it.  Run it between
    runs of the stream."""
    upsert.compact(spark, f"{out_dir}/table", _newest)
