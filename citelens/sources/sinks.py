"""Writers and optional readers for curated Parquet folders and metric CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

# CSV settings that let values survive a round trip: nulls are written as \N so that an
# empty string stays an empty string, quotes are doubled, and white space is kept.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_parquet_dataset(df: DataFrame, path: str, repartition: int = 0,
                          partition_by: tuple[str, ...] = ()) -> str:
    """Replace the Parquet folder ``path`` with ``df``; with ``repartition > 0`` the rows are
    spread round-robin over that many files.  Returns ``path``."""
    out = df.repartition(repartition) if repartition and repartition > 0 else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_counted_parquet(df: DataFrame, path: str, repartition: int = 0) -> int:
    """Write like :func:`write_parquet_dataset` and return the number of rows written, counted
    during the write itself (no second pass over the input)."""
    obs = Observation()
    write_parquet_dataset(df.observe(obs, F.count(F.lit(1)).alias("n")), path, repartition)
    return int(obs.get["n"])


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Replace the CSV folder ``path`` with ``df`` and a header line.  ``single_file`` writes
    one part (for summary tables, which have one row per group); otherwise the writer keeps
    the input's parallelism and writes many parts."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_optional(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The CSV at ``path`` read with ``schema``; ``None`` when the path does not exist or the
    file holds only a header."""
    try:
        df = read_csv(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    if df.isEmpty():
        return None
    return df


# Microseconds survive the round trip, and text without a zone reads in the session's zone.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}


def write_jsonl(df: DataFrame, path: str) -> str:
    """Replace ``path`` with one UTF-8 JSON object per line, nulls kept as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").options(**JSON_TIMES).json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON lines; with no ``schema`` it is inferred (one extra pass), and bad lines come
    back as rows of nulls instead of failing the read."""
    reader = spark.read.option("mode", "PERMISSIVE").options(**JSON_TIMES)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def split_jsonl(spark: SparkSession, path: str, schema: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """The records of JSON lines, and the lines that are none (``raw_text``) with their whole text.

    With no ``schema`` it is inferred from the good lines (one extra pass).  A line with a value of
    another type than the schema's is a bad line."""
    bad = "_bad_line"
    if schema is None:
        inferred = spark.read.option("columnNameOfCorruptRecord", bad).options(**JSON_TIMES).json(path).schema
        schema = StructType([f for f in inferred if f.name != bad])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad, **JSON_TIMES}
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    read = lines.select("value", F.from_json("value", StructType([*schema, StructField(bad, StringType())]), options).alias("r"))
    is_bad = F.col("r").isNull() | F.col(f"r.{bad}").isNotNull()
    return read.where(~is_bad).select("r.*").drop(bad), read.where(is_bad).select(F.col("value").alias("raw_text"))


def read_json_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files that each hold one JSON object or one array of objects."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
