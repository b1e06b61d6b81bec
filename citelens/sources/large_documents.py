"""Read the objects of very large JSON documents with many tasks for each file.

A document is one array of objects, or one object, over many lines.  Spark deals its lines out in
blocks of the file, and nobody can tell from a block alone how deep in the document it begins.  So a
first pass notes, for each block, how the nesting changes and where elements could end at every depth
that it may begin in.  These notes, one small row for each block, give the place of every block in its
document, and a second pass cuts the lines into elements.  Only elements that reach over the edge of a
block are moved.  A line break inside a string is no valid JSON, so lines never begin within one.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelens.functions import json_values as J
from citelens.sources.landed import KEEP_LAST_KEY
from citelens.sources.sinks import write_parquet_dataset

_PARTS = re.compile(r'"(?:[^"\\]|\\.)*"?|[][{},]')
_NOTES = "file string, block long, opening string, change int, ends map<int,long>"
_PIECES = "file string, block long, number long, text string, whole boolean"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ends(line: str, depth: int) -> Iterator[tuple[int, int, int]]:
    """Where elements can end in a line that begins at ``depth``: the depth of the array around them,
    the place, and the depth after it.  A bracket of the array itself also ends what is before it."""
    for part in _PARTS.finditer(line):
        mark = part[0]
        if mark == ",":
            yield depth - 1, part.start(), depth
        elif mark in "[{":
            depth += 1
            yield depth - 1, part.start(), depth
        elif mark in "]}":
            depth -= 1
            yield depth, part.start(), depth


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of each block, which follow each other; the last column is the line."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, lambda row: row[:-1])


def _note_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, block), rows in _in_blocks(batches):
        depth, opening, ends = 0, None, Counter()
        for *_, line in rows:
            opening = opening or line.strip()[:1] or None
            for around, _, depth in _ends(line, depth):
                ends[around] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([file]), pa.array([block], pa.int64()), pa.array([opening], pa.string()),
             pa.array([depth], pa.int32()), pa.array([list(ends.items())], pa.map_(pa.int32(), pa.int64()))],
            names=["file", "block", "opening", "change", "ends"])


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, block, depth, number, is_array), rows in _in_blocks(batches):
        found, text, whole = [], [], False
        for *_, line in rows:
            at = 0
            for around, place, depth in _ends(line, depth) if is_array else ():
                if around == 0:
                    found.append((number, "".join([*text, line[at:place]]), whole))
                    number, text, at, whole = number + 1, [], place + 1, True
            text.append(line[at:] + "\n")
        found.append((number, "".join(text), False))
        for start in range(0, len(found), 10_000):
            numbers, texts, wholes = zip(*found[start:start + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(texts)), pa.array([block] * len(texts), pa.int64()),
                 pa.array(numbers, pa.int64()), pa.array(texts), pa.array(wholes)],
                names=["file", "block", "number", "text", "whole"])


def read_large_documents(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """``file, unit_no, raw_text, obj`` for every element of the JSON arrays, or the object, in the files
    at ``path``.

    ``unit_no`` counts the elements of a document from 0.  ``obj`` is null for an element that is not
    exactly one JSON object; text outside the array comes as an element of its own.  Each element is
    judged alone, so damage in one place spoils no other.  Pieces are written below ``work_dir``.
    """
    spark.conf.set(KEEP_LAST_KEY, "true")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    notes = spark.read.parquet(write_parquet_dataset(lines.mapInArrow(_note_blocks, _NOTES), f"{work_dir}/blocks"))
    in_order = Window.partitionBy("file").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = notes.select(
        "file", "block", "ends", F.coalesce(F.sum("change").over(before), F.lit(0)).cast("int").alias("depth"),
        (F.first("opening", ignorenulls=True).over(in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)) == "[").alias("is_array"))
    ended = F.coalesce(F.try_element_at("ends", -F.col("depth")), F.lit(0))
    placed = placed.select("file", "block", "depth", "is_array",
                           F.coalesce(F.sum(ended).over(before), F.lit(0)).alias("number"))
    # The notes hold a few dozen bytes for each block of the files (128 MB by default).
    known = lines.join(F.broadcast(placed), ["file", "block"]).select(
        "file", "block", "depth", F.when(F.col("is_array"), F.col("number")).otherwise(0).alias("number"),
        "is_array", "value")
    pieces = spark.read.parquet(write_parquet_dataset(known.mapInArrow(_cut_blocks, _PIECES), f"{work_dir}/pieces"))
    over_edges = pieces.where("not whole").groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("block", "text"))).alias("parts")).select(
        "file", "number", F.array_join(F.col("parts.text"), "").alias("text"))
    texts = pieces.where("whole").select("file", "number", "text").unionByName(over_edges)
    # The array's own bracket ends an empty piece, numbered 0.
    is_array = placed.select("file", "is_array").distinct()
    texts = texts.where(F.trim(F.regexp_replace("text", r"\s+", " ")) != "").join(F.broadcast(is_array), "file")
    return texts.select(
        "file", (F.col("number") - F.col("is_array").cast("int")).alias("unit_no"),
        F.col("text").alias("raw_text"), J.parse_single_object(F.col("text")).alias("obj"))
