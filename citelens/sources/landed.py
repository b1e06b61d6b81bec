"""Landed raw files: one row per file with its whole ``body`` and the framing in its suffix.

Framings and their units (the things that become work records or are rejected):

* ``.jsonl``: one work object per line; units are non-blank lines, numbered from 1 over all
  lines (``\\r`` before the newline is dropped).
* ``.json`` (not ``.page.json``): one JSON document, an object (unit 0) or an array (unit =
  position of each element that is an object).
* ``.page.json``: one saved works-API response; units are the elements of ``results``.
* ``.txt``: objects written back to back with junk between them; units are the brace-matched
  candidates, numbered from 0.

All readers share one pass: :func:`find_units` cuts the bodies into units and parses each unit on
its own, so the size of a file is no limit.  Lines are cut by built-in functions; the other
framings need Python to walk over the text.  Files are the unit of parallelism.

Readers set ``KEEP_LAST_KEY`` for the session, since Spark reads it when a job runs: from then on JSON
objects that repeat a key parse, in all queries of the session.  Where Python cuts files, they also set
``BATCH_BYTES``, unless the session has a value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import schemas
from citelens.functions import json_values as J
from citelens.functions.documents import cut_bodies
from citelens.functions.text import join_list, unicode_strip

FRAMINGS = ("jsonl", "document", "page", "concatenated")
#: The setting under which an object with a repeated key parses, with the key's last value.
KEEP_LAST_KEY = "spark.sql.variant.allowDuplicateKeys"
#: The setting for how much Spark hands a Python worker at once.  By default a worker holds two batches of
#: 64 MB; small ones keep its memory the same however many files a task has.  A larger file comes alone.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = "4m"
UNIT_COLUMNS = ("file_id", "path", "landed_at", "framing", "unit_no", "raw_text", "obj", "parsed")


def _framing(path: Column) -> Column:
    return (F.when(path.endswith(".jsonl"), "jsonl")
            .when(path.endswith(".page.json"), "page")
            .when(path.endswith(".json"), "document")
            .when(path.endswith(".txt"), "concatenated"))


def spread(landed: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Deal the files over the cluster in ``n_partitions``, which moves every body once.

    Parsing is CPU-bound, and a small table may store all files in one row group, which one task would
    parse alone.  So by default the files are dealt anew only if their scan has fewer tasks than the
    cluster has cores; otherwise they stay where they are read."""
    n_cores = landed.sparkSession.sparkContext.defaultParallelism
    if n_partitions is None and landed.rdd.getNumPartitions() >= n_cores:
        return landed
    return landed.repartition(n_partitions or n_cores, "file_id")


def with_framing(landed: DataFrame) -> DataFrame:
    return landed.withColumn("framing", _framing(F.col("path")))


def _lines(body: Column) -> Column:
    """The non-blank lines of a body with their numbers from 1."""
    lines = F.transform(F.split(body, "\n", -1), lambda line, i: F.struct(
        (i + 1).alias("unit_no"), F.regexp_replace(line, "\r$", "").alias("raw_text")))
    return F.filter(lines, lambda x: unicode_strip(x["raw_text"]) != F.lit(""))


def find_units(landed: DataFrame, *framings: str) -> DataFrame:
    """The units of all files with one of the framings (default: all), from one scan.

    ``obj`` holds each unit that is exactly one JSON object; otherwise ``parsed`` is false.  An
    invalid document or page is one such unit with its whole body.  ``page_meta`` is the ``meta``
    text of the page that a unit came from.
    """
    framings = framings or FRAMINGS
    landed.sparkSession.conf.set(KEEP_LAST_KEY, "true")
    files = with_framing(landed).where(F.col("framing").isin(*framings))
    units, meta, valid = _lines(F.col("body")), F.lit(None).cast("string"), F.lit(True)
    if framings != ("jsonl",):
        if landed.sparkSession.conf.get(BATCH_BYTES, None) is None:
            landed.sparkSession.conf.set(BATCH_BYTES, SMALL_BATCH)
        is_lines = F.col("framing") == "jsonl"
        files = files.withColumn("cut", cut_bodies(F.col("framing"), F.when(~is_lines, F.col("body"))))
        meta, valid = F.col("cut.meta"), F.col("cut.valid")
        units = F.when(is_lines, units).otherwise(F.arrays_zip(
            F.col("cut.numbers").alias("unit_no"), F.col("cut.texts").alias("raw_text")))
        valid = is_lines | valid
    rows = files.select("file_id", "path", "landed_at", "framing", meta.alias("page_meta"),
                        valid.alias("valid"), F.inline(units))
    obj = F.when(F.col("valid"), J.parse_single_object(F.col("raw_text")))
    return rows.withColumn("obj", obj).withColumn("parsed", F.col("obj").isNotNull()).drop("valid")


def read_jsonl_path(spark: SparkSession, path: str) -> DataFrame:
    """``raw_text, obj`` for every non-blank line of the JSON-lines files at ``path`` (a file, a
    folder or a wildcard).  Large files are split between tasks; ``obj`` is null for a line that is
    not exactly one JSON object."""
    spark.conf.set(KEEP_LAST_KEY, "true")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", "\r$", "").alias("raw_text"))
    return lines.where(unicode_strip(F.col("raw_text")) != F.lit("")).withColumn(
        "obj", J.parse_single_object(F.col("raw_text")))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files at ``path`` (a file, a folder or a wildcard) as landed files: one row each, with its
    whole body.  ``path`` is the name without folders, and ``landed_at`` when the file last changed.  Spark passes over empty files.
    Each file is one task's at a time; for JSON documents of many gigabytes see
    :mod:`citelens.sources.large_documents`."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_name").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body"))


def all_units(landed: DataFrame) -> DataFrame:
    """Every unit of every framing, in one table."""
    return find_units(landed).select(*UNIT_COLUMNS)


def _id_usable(obj: Column) -> Column:
    ident = J.text_field(obj, "$.id")
    return ident.isNotNull() & (unicode_strip(ident) != F.lit(""))


def with_reason(units: DataFrame) -> DataFrame:
    """Add ``reason``: ``unparseable``, ``missing_id`` (absent, null, not text, or blank after
    trimming), or null for a usable work object."""
    reason = (F.when(~F.col("parsed"), F.lit("unparseable"))
              .when(~_id_usable(F.col("obj")), F.lit("missing_id")))
    return units.withColumn("reason", reason)


def quarantine(units: DataFrame) -> DataFrame:
    """Units that cannot become a work record, with their reason and raw text."""
    return (with_reason(units).where(F.col("reason").isNotNull())
            .select("file_id", "path", "unit_no", "reason", "framing", "raw_text"))


def usable_units(units: DataFrame) -> DataFrame:
    """Parsed work objects with a usable id."""
    return units.where(F.col("parsed") & _id_usable(F.col("obj")))


def record_fields(obj: Column) -> list[Column]:
    """The top-level scalar fields of a work object, by the strict type rules."""
    return [
        J.text_field(obj, "$.id").alias("id"),
        J.text_field(obj, "$.title").alias("title"),
        J.text_field(obj, "$.type_crossref").alias("type_crossref"),
        J.int_field(obj, "$.publication_year").alias("publication_year"),
        J.int_field(obj, "$.cited_by_count").alias("cited_by_count"),
        J.timestamp_field(obj, "$.updated_date").alias("updated_date"),
        J.list_length(obj, "$.authorships").alias("n_authors"),
    ]


def raw_record(obj: Column) -> Column:
    """A work object as a typed raw record (the ``raw_works`` layout); absent fields are null
    and nested fields of the wrong type become null."""
    raw = schemas.RAW_WORK
    return F.struct(
        J.text_field(obj, "$.id").alias("id"),
        J.text_field(obj, "$.title").alias("title"),
        J.int_field(obj, "$.publication_year").alias("publication_year"),
        J.date_field(obj, "$.publication_date").alias("publication_date"),
        J.text_field(obj, "$.type_crossref").alias("type_crossref"),
        J.int_field(obj, "$.cited_by_count").alias("cited_by_count"),
        J.timestamp_field(obj, "$.updated_date").alias("updated_date"),
        *[J.typed_field(obj, f"$.{name}", raw[name].dataType.simpleString()).alias(name)
          for name in ("concepts", "host_venue", "primary_location", "open_access", "authorships")],
    )


def work_fields(obj: Column) -> list[Column]:
    """The columns of a curated works row, each read on its own: a field or level that is absent,
    null or of another type is null and spoils no other."""
    venues = ("$.host_venue.display_name", "$.primary_location.source.display_name")
    return [J.text_field(obj, "$.id").alias("work_id"), J.text_field(obj, "$.title").alias("title"),
            J.int_field(obj, "$.publication_year").alias("year"),
            F.coalesce(*(J.text_field(obj, v) for v in venues)).alias("venue"),
            J.int_field(obj, "$.cited_by_count").alias("cited_by_count"),
            J.text_field(obj, "$.primary_location.source.issn_l").alias("source_issn_l")]


def authorship_rows(objects: DataFrame) -> DataFrame:
    """Curated authorships rows of work objects (``obj``), read as tolerantly as ``work_fields``."""
    authors = F.try_variant_get("obj", "$.authorships", "array<variant>")
    rows = objects.select(J.text_field(F.col("obj"), "$.id").alias("work_id"),
                          J.text_field(F.col("obj"), "$.title").alias("work_title"),
                          F.explode_outer(authors).alias("a"))

    def texts(path: str, field: str = "$") -> Column:
        items = F.try_variant_get("a", path, "array<variant>")
        return join_list(F.transform(items, lambda item: J.text_field(item, field)))

    corresponding = J.value_type(F.col("a"), "$.is_corresponding") == "BOOLEAN"
    return rows.select(
        "work_id", "work_title", J.text_field(F.col("a"), "$.author.id").alias("author_id"),
        J.text_field(F.col("a"), "$.author.display_name").alias("author_name"),
        J.text_field(F.col("a"), "$.author_position").alias("author_pos"),
        F.when(corresponding, F.try_variant_get("a", "$.is_corresponding", "boolean")).alias(
            "is_corresponding"),
        texts("$.countries").alias("countries"),
        texts("$.institutions", "$.display_name").alias("institution_names"),
        texts("$.affiliations", "$.raw_affiliation_string").alias("affiliation_strings"))


def raw_records(units: DataFrame) -> DataFrame:
    """Usable units as ``raw_works`` rows, with the file they came from."""
    kept = usable_units(units).select("file_id", "path", "landed_at", "unit_no",
                                      raw_record(F.col("obj")).alias("r"))
    return kept.select("file_id", "path", "landed_at", "unit_no", "r.*")


# -- per-framing readers -----------------------------------------------------------------

# Each takes the units of its framing, as found by ``find_units``.

def jsonl_records(units: DataFrame) -> DataFrame:
    """Typed records of every parsed ``.jsonl`` line; objects with a null id are kept."""
    return units.where("parsed").select("file_id", F.col("unit_no").alias("line_no"),
                                        *record_fields(F.col("obj")))


def _short_fields(obj: Column) -> list[Column]:
    return [J.text_field(obj, "$.id").alias("id"),
            J.text_field(obj, "$.title").alias("title"),
            J.int_field(obj, "$.publication_year").alias("publication_year"),
            J.int_field(obj, "$.cited_by_count").alias("cited_by_count")]


def document_records(units: DataFrame) -> DataFrame:
    return units.where("parsed").select(
        "file_id", F.col("unit_no").alias("item_no"), *_short_fields(F.col("obj")),
        J.list_length(F.col("obj"), "$.authorships").alias("n_authors"))


def page_records(units: DataFrame) -> DataFrame:
    meta = J.parse_single_object(F.col("page_meta"))
    return units.where("parsed").select(
        "file_id", F.col("unit_no").alias("result_no"), J.long_field(meta, "$.count").alias("page_count"),
        J.text_field(meta, "$.next_cursor").alias("next_cursor"), *_short_fields(F.col("obj")))


def concatenated_records(units: DataFrame) -> DataFrame:
    return units.where("parsed").select("file_id", F.col("unit_no").alias("obj_no"),
                                        *_short_fields(F.col("obj")))


def unparseable(units: DataFrame) -> DataFrame:
    """Units that are not one JSON object, with their raw text."""
    return units.where("not parsed").select("file_id", "path", "unit_no", "raw_text")


def quarantine_bad_records(landed: DataFrame) -> DataFrame:
    return quarantine(all_units(landed))
