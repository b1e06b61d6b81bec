"""Group documents whose word shingles overlap, by an inverted join of MinHash signatures.

1. Every document gets the set of its word shingles, a hash of that set, and a signature of
   ``COORDINATES`` minima.  Documents with equal sets are one class from here on.
2. Classes are posted under each (coordinate, value) pair.  Two classes over the wanted
   similarity agree in at least ``least_matches`` coordinates.  With the pairs ordered from rare
   to common, they must then share one of their first ``COORDINATES - least_matches + 1`` pairs,
   so only those are kept (prefix), and pairs of a single class are left out (skip).  A passage
   that many documents hold is common, and seldom gets into a prefix.
3. The smallest class of a pair is its leader.  Classes with the same leader are compared on
   their full sets in one group, where shared shingles are counted by inverted lists, and only one
   link per class leaves the group.  A group over ``GROUP_ROWS`` is cut into blocks, and every two
   blocks are compared in a task of their own, so no link is lost.
4. Connected components of the links give the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from citelens.llm.components import connected_components
from citelens.llm.shingles import shingle_set
from citelens.llm.stored import stored

COORDINATES = 64
GROUP_ROWS = 4_000
#: Ids up to this number are sent to all tasks (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, np.uint64) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Coordinates that two sets of the given similarity share, less five standard deviations."""
    p = percent / 100
    return max(1, math.floor(COORDINATES * p - 5 * math.sqrt(COORDINATES * p * (1 - p))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function, as 32-bit numbers."""
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[None, start:start + 4096] * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1) >> np.uint64(32), out=least)
    return least.astype(np.uint32).view(np.int32)


def _sketches(n_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_ids, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), n_words)
                sizes.append(len(shingles))
                set_ids.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_id", "signature"])
    return sketch


def _candidate_groups(classes: DataFrame, least: int) -> DataFrame:
    """``class_id, leader``: every two similar classes have a leader in common."""
    tokens = classes.select("class_id", F.posexplode("signature").alias("at", "value")).select(
        "class_id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("uses")).filter("uses > 1")
    ranked = (tokens.join(shared, "token").groupBy("class_id")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "token"))).alias("tokens")))
    # Unshared pairs come first in the order, so they use up part of the prefix.
    length = F.size("tokens") - (least - 1)
    prefix = stored(ranked.filter(length > 0).select(
        "class_id", F.explode(F.slice("tokens", F.lit(1), length)).alias("first")).select(
        "class_id", "first.token"), "near-prefixes")
    leaders = prefix.groupBy("token").agg(F.min("class_id").alias("leader"),
                                          F.count("*").alias("uses")).filter("uses > 1")
    return prefix.join(leaders, "token").select("class_id", "leader").distinct()


def _blocks(groups: DataFrame) -> DataFrame:
    """Cut large groups so that every two classes of a group meet in one ``leader, block``."""
    sizes = groups.groupBy("leader").agg(
        F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("cuts")).filter("cuts > 1")
    cut = groups.join(sizes, "leader", "left").withColumn(
        "cuts", F.coalesce("cuts", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("class_id"), F.col("cuts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    return cut.withColumn("other", other).select(
        "class_id", "leader", (F.least("own", "other") * F.col("cuts")
                               + F.greatest("own", "other")).alias("block"))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(id, smallest id of its component)`` among sets that are similar in pairs."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    posted = owner[np.argsort(codes, kind="stable")]
    starts = np.cumsum(uses) - uses
    label = np.arange(len(sets))
    ends = np.cumsum(sizes)
    for i, end in enumerate(ends.tolist()):
        own = codes[end - sizes[i]:end]
        own = own[uses[own] > 1]
        if not len(own):
            continue
        counts = uses[own]
        at = np.repeat(starts[own] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        common = np.bincount(posted[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        for old in np.unique(label[near]).tolist():
            if old != label[i]:
                label[label == old] = label[i]
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return [(a, b) for a, b in zip(ids.tolist(), smallest[label].tolist()) if a != b]


def _sets(n_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), n_words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                             names=["class_id", "shingles"])
    return read


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that can be reached over links between documents whose
    shingle sets have at least ``percent`` hundredths of their union in common.  Texts without
    words are linked with nothing.  Ids should be unique: rows with one id count as one document.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketches(n_words), "doc_id long, n_shingles long, "
                                      "set_id binary, signature array<int>"), "near-sketches")
    classes = stored(sketches.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.any_value("signature").alias("signature")),
        "near-classes")
    groups = stored(_candidate_groups(classes, least_matches(percent)), "near-groups")
    wanted = groups.select(F.col("class_id").alias("doc_id")).distinct()
    if groups.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(
        _sets(n_words), "class_id long, shingles binary")

    def link(group: pa.Table) -> pa.Table:
        found = link_sets(group["class_id"].to_numpy(),
                          [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = sets.join(_blocks(groups), "class_id").groupBy("leader", "block").applyInArrow(
        link, "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.select("set_id", "class_id").join(components, "class_id", "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group stays, the one with the smallest id; rows stay as they are."""
    extra = near_duplicates(docs, n_words, percent).filter("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
