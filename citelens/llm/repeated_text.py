"""Remove passages that occur earlier in the corpus, to the byte.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts earlier: in a document with
a smaller id, or further up in the same one.

1. Every window of ``SPAN`` bytes has an anchor, its short run of bytes with the smallest hash.
   Equal windows have equal anchors at the same place, so only anchors need to meet.  Anchors that
   occur once are dropped; where the text around an anchor is the same as at an earlier one, all
   of it is repeated.
2. What is left are the edges of repeated passages: equal anchors in different surroundings.
   Their pieces of text are the shards of a Burrows-Wheeler merge.  The merge starts from the
   shards in sequence and refines how their suffixes interleave: each pass puts every suffix
   behind the symbols in front of it, so after ``k`` passes the order is right for ``k`` symbols
   and the borders between blocks tell where common prefixes end.  Suffixes that stand alone are
   dropped from later passes.  Blocks left at depth ``SPAN`` are the repeated intervals.
3. Pieces that share an anchor too common for one task are compared by the hash of each window.

All steps see whole texts, and only hashes, positions and edge pieces are shuffled before the
ranges to remove are joined with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from citelens.llm.stored import stored

SPAN = 100
GRAM = 24
#: Bytes of a window in front of its anchor, at most.
REACH = SPAN - GRAM
#: Windows that start less than ``HALF`` bytes before their anchor share more text behind it.
HALF = (REACH + 1) // 2
PIECES_PER_GROUP = 16_000
COMMON = 40_000
#: Edge positions up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_POSITIONS = 4_000_000

_CHUNK = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
_RANDOM = np.random.default_rng(5)
_BYTES = _RANDOM.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_FACTORS = _RANDOM.integers(0, 1 << 64, 6, np.uint64, endpoint=False) | np.uint64(1)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every run of ``GRAM`` bytes, built from runs of 1, 2, 4, 8 and 16."""
    runs = {1: _BYTES[data]}
    for size, factor in zip((1, 2, 4, 8), _FACTORS):
        runs[2 * size] = runs[size][:-size] * factor + runs[size][size:]
    n = len(data) - GRAM + 1
    hashes = runs[16][:n] * _FACTORS[4] + runs[8][16:16 + n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[5]
    return hashes ^ hashes >> np.uint64(29)


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of all windows start, and their hashes; none in texts under ``SPAN``."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(text) - SPAN + 1, _CHUNK):
        grams = _gram_hashes(np.frombuffer(text, np.uint8)[start:start + _CHUNK + SPAN - 1])
        least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)  # leftmost among equals
        covered = 1
        while covered < REACH + 1:
            step = min(covered, REACH + 1 - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        at = (least & _PLACE).astype(np.int64)
        at = at[np.flatnonzero(np.diff(at, prepend=-1))]
        places.append(at + start)
        hashes.append(grams[at])
    found, first = np.unique(np.concatenate(places), return_index=True)
    return found, np.concatenate(hashes)[first]


def _surroundings(text: bytes, places: np.ndarray) -> list[int]:
    """A hash of all text that the windows of an anchor can cover, and of the anchor's place in it."""
    return [_signed(xxh3_64_intdigest(text[max(0, at - REACH):at + SPAN], min(at, REACH)))
            for at in places.tolist()]


def _raw(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "replace")


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text; of those in equal surroundings, the first in the text."""
    for batch in batches:
        ids, places, grams, around = [], [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = _raw(text)
            at, hashes = find_anchors(text)
            if len(at):
                own, first = np.unique(np.array(_surroundings(text, at), np.int64), return_index=True)
                ids.append(np.full(len(own), doc_id))
                places.append(at[first])
                grams.append(hashes[first].view(np.int64))
                around.append(own)
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64)
                   for c in (ids, places, grams, around)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns],
                                         names=["doc_id", "at", "gram", "around"])


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, at, again``: anchors in surroundings met before (``again``), and the first ones
    whose anchor also occurs in other surroundings."""
    rows = docs.mapInArrow(_anchor_rows, "doc_id long, at long, gram long, around long")
    same_gram, same_text = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    place = F.struct("doc_id", "at")
    return (rows.withColumn("uses", F.count("*").over(same_gram))
            .withColumn("other", F.min("around").over(same_gram) != F.max("around").over(same_gram))
            .filter("uses > 1")
            .withColumn("again", place != F.min(place).over(same_text))
            .filter("again or other").select("doc_id", "at", "again"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around edge anchors, in two pieces each, with a hash of what their windows share."""
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                        batch.column("places")):
            text = _raw(text)
            for at in places.as_py():
                for first, last in ((at - REACH, at - HALF), (at - HALF + 1, at)):
                    start, end = max(first, 0), min(last, len(text) - SPAN) + SPAN
                    if end - start >= SPAN:
                        rows.append((doc_id, start, text[start:end], _signed(
                            xxh3_64_intdigest(text[last:first + SPAN], last == at))))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
            names=["doc_id", "start", "piece", "shared"])


def merge_shards(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the joined pieces where a string of ``SPAN`` bytes starts that occurs again
    inside a piece, and the number of its interval.

    At depth ``k``, only suffixes that start ``SPAN - k`` bytes into a window can still begin a
    repeated string, so each pass orders one suffix per window."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    pairs = text[:-1].astype(np.uint16) << 8 | text[1:]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    windows = np.maximum(sizes - SPAN + 1, 0)
    first = np.cumsum(sizes) - sizes - (np.cumsum(windows) - windows)
    order = np.repeat(first, windows) + np.arange(SPAN, SPAN + windows.sum())
    block = np.zeros(len(order), np.int32)
    for _ in range(SPAN // 2):  # two symbols a pass
        order = order - 2
        symbols = pairs[order]
        moved = np.argsort(symbols, kind="stable")
        order, block, symbols = order[moved], block[moved], symbols[moved]
        border = np.ones(len(order) + 1, bool)
        border[1:-1] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        shared = ~(border[:-1] & border[1:])
        order, block = order[shared], np.cumsum(border[:-1], dtype=np.int32)[shared]
    return order, block


def _later_windows(group: pa.Table) -> pa.Table:
    """Runs of windows in a group of pieces that also start earlier: ``doc_id, start, end``."""
    pieces = group["piece"].to_pylist()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    at, block = merge_shards(pieces)
    piece = np.searchsorted(ends, at, side="right")
    doc_id = group["doc_id"].to_numpy()[piece]
    start = group["start"].to_numpy()[piece] + at - (ends - sizes)[piece]
    order = np.lexsort((start, doc_id, block))
    block, doc_id, start = block[order], doc_id[order], start[order]
    heads = np.flatnonzero(np.diff(block, prepend=-1))
    head = np.repeat(heads, np.diff(np.append(heads, len(block))))
    later = (doc_id != doc_id[head]) | (start != start[head])
    return _runs(doc_id[later], start[later])


def _runs(doc_id: np.ndarray, start: np.ndarray) -> pa.Table:
    """Join windows that start at neighbouring bytes into one range each."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    first = np.ones(len(start) + 1, bool)
    first[1:-1] = (np.diff(doc_id) != 0) | (np.diff(start) > 1)
    return pa.table({"doc_id": doc_id[first[:-1]], "start": start[first[:-1]],
                     "end": start[first[1:]] + SPAN})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc_id, start + i, _signed(xxh3_64_intdigest(piece[i:i + SPAN])))
                for doc_id, start, piece in zip(*(batch.column(c).to_pylist()
                                                  for c in ("doc_id", "start", "piece")))
                for i in range(len(piece) - SPAN + 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 3],
            names=["doc_id", "start", "window"])


def _edge_ranges(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Repeated ranges at the edges of passages: ``doc_id, start, end``."""
    edges = anchors.filter("not again").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    n_edges = anchors.filter("not again").count()
    if n_edges <= BROADCAST_POSITIONS:
        edges = F.broadcast(edges)
    groups = F.lit(2 * n_edges // PIECES_PER_GROUP + 1)
    pieces = docs.join(edges, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _pieces, "doc_id long, start long, piece binary, shared long").withColumn(
        "group", F.pmod("shared", groups)).withColumn(
        "uses", F.count("*").over(Window.partitionBy("group", "shared"))).filter("uses > 1")
    pieces = stored(pieces, "edge-pieces")
    schema = "doc_id long, start long, end long"
    merged = pieces.filter(F.col("uses") <= COMMON).select(
        "group", "doc_id", "start", "piece").groupBy("group").applyInArrow(_later_windows, schema)
    windows = pieces.filter(F.col("uses") > COMMON).mapInArrow(
        _window_rows, "doc_id long, start long, window long")
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    common = windows.join(first.filter("first <> last"), "window").filter(
        place != F.col("first")).select("doc_id", "start", (F.col("start") + SPAN).alias("end"))
    return merged.unionByName(common)


def repeated_bytes(text: bytes, ranges: list[tuple[int, int]]) -> np.ndarray:
    """Which bytes go, from the ranges found elsewhere and the repeats inside the text itself."""
    marks = np.zeros(len(text) + 1, np.int64)
    places, _ = find_anchors(text)
    if len(places):
        around = np.array(_surroundings(text, places), np.int64)
        again = np.ones(len(places), bool)
        again[np.unique(around, return_index=True)[1]] = False
        ranges = ranges + [(max(0, at - REACH), at + SPAN) for at in places[again].tolist()]
    for start, end in ranges:
        marks[start] += 1
        marks[min(end, len(text))] -= 1
    return np.cumsum(marks[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            text = _raw(text)
            gone = repeated_bytes(text, [(r["start"], r["end"]) for r in ranges.as_py() or ()])
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            n_spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            rows.append((kept, len(text), len(text) - len(kept), n_spans, sha256(kept).hexdigest()))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [()] * len(kinds), kinds))],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Needs ``doc_id long, text string`` with unique ids.  ``kept`` holds the remaining UTF-8 bytes;
    a cut may fall inside a character.  Null texts are empty, and texts under ``SPAN`` bytes stay.
    """
    docs = docs.select("doc_id", "text")
    anchors = stored(_repeated_anchors(docs), "repeated-anchors")
    again = anchors.filter("again").select(
        "doc_id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"),
        (F.col("at") + SPAN).alias("end"))
    ranges = again.unionByName(_edge_ranges(docs, anchors)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, "
              "kept_sha256 string")
