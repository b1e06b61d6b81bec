"""Find hard negatives: rows of another label that score nearly as high as a row of the same label.

Scores are exact inner products of whole-number vectors.  Candidates are packed: their components,
biased so that none is negative, lie in separate fields of one wide integer.  One product with each
component of an anchor then gives the scores of all packed candidates at once, each in its field.

Anchors and candidates meet in blocks of bounded size, first within each label (positives), then
over all labels (negatives).  A block only hands on the few best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.stored import stored

ANCHORS_IN_BLOCK = 8192
ROWS_IN_BLOCK = 2048
ANCHORS_AT_ONCE = 256
#: Doubles hold all whole numbers below 2^53, so a matrix product of such columns is exact.
EXACT_BITS = 53
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``id, label, vector`` of the rows (``vec_id, label, embedding``) that can be compared: each
    component is ``floor(scale * x)``.  Rows with a null label, a null vector, or a null, infinite or
    NaN component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, the shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy().astype(np.int64)
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row (one vector a line, whole numbers)."""
    shift = max(0, *(-int(x.min(initial=0)) for x in (anchors, rows)))
    width = anchors.shape[1]
    most = [int(x.max(initial=0)) + shift for x in (anchors, rows)]
    bits = max(1, (width * most[0] * most[1]).bit_length())
    # Fields that are too wide for a double are multiplied as Python's whole numbers, of any width.
    kind, fields = (np.float64, EXACT_BITS // bits) if bits <= EXACT_BITS else (object, 2)
    n_packed = -(-len(rows) // fields)
    biased = np.zeros((n_packed * fields, width), object if kind is object else np.int64)
    biased[:len(rows)] = rows
    biased[:len(rows)] += shift
    packed = sum(part << (bits * i) for i, part in enumerate(np.split(biased, fields)))
    if kind is object:
        anchors, rows = anchors.astype(object), rows.astype(object)
    products = (anchors + shift).astype(kind) @ packed.astype(kind).T
    if kind is np.float64:
        products = products.astype(np.int64)
    scores = np.concatenate([(products >> (bits * i)) & ((1 << bits) - 1) for i in range(fields)], axis=1)
    # (a + s)(r + s) summed over the components is a.r + s * (sum of a) + s * (sum of r) + s * s * width.
    extra = shift * (anchors.sum(axis=1)[:, None] + rows.sum(axis=1)[None, :] + shift * width)
    return (scores[:, :len(rows)] - extra).astype(np.int64)


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` best rows of each group: by score, then by the smaller id."""
    order = np.lexsort((ids, -score, group))
    place, of = np.arange(len(order)), group[order]
    begins = np.append(True, of[1:] != of[:-1])[:len(order)]
    return order[place - np.maximum.accumulate(np.where(begins, place, 0)) < n]


def _searching(pick: Callable[..., Iterator[tuple]]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the anchors and rows of a block, and let ``pick`` choose among them."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        schema = pa.schema([(name, pa.int64()) for name in (x.split()[0] for x in _FOUND.split(", "))])
        if not anchors.num_rows or not rows.num_rows:
            return schema.empty_table()
        width = max(max(x["vector"].combine_chunks().value_lengths().to_pylist()) for x in (anchors, rows))
        vectors, found = _matrix(rows["vector"], width), []
        for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
            part = anchors.slice(start, ANCHORS_AT_ONCE)
            scores = packed_scores(_matrix(part["vector"], width), vectors)
            found += pick(part, rows, scores)
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)], schema=schema)
    return search


def _blocks(anchors: DataFrame, rows: DataFrame, *keys: str) -> tuple:
    """Both sides dealt into blocks so that every anchor meets every row with the same ``keys`` once."""
    n_anchors, n_rows = (-(-max(df.count(), 1) // most) for df, most in (
        (anchors, ANCHORS_IN_BLOCK), (rows, ROWS_IN_BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Anchors may derive from the same table; as new columns they are told apart from the rows.
    anchors = anchors.select(F.struct("*").alias("anchor")).select("anchor.*")
    anchors = anchors.withColumn("anchor_block", own(n_anchors)).withColumn("row_block", every(n_rows))
    rows = rows.withColumn("row_block", own(n_rows)).withColumn("anchor_block", every(n_anchors))
    return (x.groupBy(*keys, "anchor_block", "row_block") for x in (anchors, rows))


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(rows: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5,
         lowest_percent: int = 80) -> DataFrame:
    """Hard negatives for each of the ``anchors`` and its nearest positives.

    Both tables come from :func:`whole_vectors`.  Rows are ranked by score, ties by the smaller id.  An
    anchor's positives are its first ``n_positives`` other rows of the same label.  For each, the first
    ``n_negatives`` rows of other labels count that score between ``lowest_percent`` of the positive's
    score and that score: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows that share the anchor's id are the anchor itself.  Shorter vectors count as
    filled up with zeros.
    """
    def positives(part: pa.Table, block: pa.Table, scores: np.ndarray) -> Iterator[tuple]:
        anchor, ids = part["id"].to_numpy(), block["id"].to_numpy()
        a, r = np.nonzero(anchor[:, None] != ids)
        kept = _best(a, scores[a, r], ids[r], n_positives)
        a, r = a[kept], r[kept]
        yield anchor[a], ids[r], scores[a, r], ids[r], scores[a, r]

    def negatives(part: pa.Table, block: pa.Table, scores: np.ndarray) -> Iterator[tuple]:
        ids, other = block["id"].to_numpy(), part["label"].to_numpy()[:, None] != block["label"].to_numpy()
        high = part["positive_score"].to_numpy()
        a, r = np.nonzero(other & (100 * scores >= lowest_percent * high[:, None]) & (scores <= high[:, None]))
        kept = _best(a, scores[a, r], ids[r], n_negatives)
        a, r = a[kept], r[kept]
        yield part["id"].to_numpy()[a], part["positive_id"].to_numpy()[a], high[a], ids[r], scores[a, r]

    of_anchor, of_rows = _blocks(anchors, rows, "label")
    near = _first(of_anchor.cogroup(of_rows).applyInArrow(_searching(positives), _FOUND), ["anchor_id"], n_positives)
    wanted = stored(anchors.join(near.select(
        F.col("anchor_id").alias("id"), "positive_id", "positive_score"), "id"), "anchor-positives")
    of_anchor, of_rows = _blocks(wanted, rows)
    hard = of_anchor.cogroup(of_rows).applyInArrow(_searching(negatives), _FOUND)
    return _first(hard, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
