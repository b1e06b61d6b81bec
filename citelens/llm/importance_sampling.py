"""Sample the documents that look most like a target set, by importance resampling.

Two hashed n-gram models are counted: one over all documents, one over labelled good documents.
A document's weight is the ratio of its probabilities under the two.  Adding Gumbel noise to the
log weights and keeping the largest sums draws a sample without replacement in proportion to the
weights (Gumbel top-k), and the noise comes from the document id, so reruns agree.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.mixing import count_words
from citelens.llm.splitters import KEY_END, find_splitters
from citelens.llm.stored import stored

#: At most so many labelled documents define the target, chosen by the hash of their id.
MAX_LABELLED = 200_000
SMOOTHING = 1.0
#: Standard deviations by which a bucket's target count must differ from what all texts suggest.
EVIDENCE = 4.0
#: Buckets whose counts travel together.
SLICE = 1 << 16


@dataclass(frozen=True)
class Ratio:
    """Log probability in the target less that in all documents, for the buckets where it is not 0."""
    n_buckets: int
    bucket: np.ndarray
    log_ratio: np.ndarray

    def dense(self) -> np.ndarray:
        ratio = np.zeros(self.n_buckets, np.float32)
        ratio[self.bucket] = self.log_ratio
        return ratio


def features(text: str | None, n_buckets: int) -> np.ndarray:
    """The bucket of every word and word pair of a text."""
    words = (text or "").encode("utf-8", "replace").split()
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate((single, pairs >> np.uint64(32))) % np.uint64(n_buckets)


def model_size(target_words: int) -> int:
    """Buckets for a target of so many words: one for every 8 to 16 words, and 2^20 at least.

    Scaled to the size of the target, all other texts then add about as much to a bucket in a large corpus
    as in a small one, so a rare telling word stands out from what shares its bucket."""
    return 1 << max(20, target_words.bit_length() - 4)


def _count(n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bucket counts of one task's documents, all of them and those of the target, compressed by slice."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_buckets), np.uint32)
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("target").to_pylist()):
                found = features(text.as_py(), n_buckets)
                np.add.at(sums[0], found, np.uint32(1))
                if target:
                    np.add.at(sums[1], found, np.uint32(1))
        for at in range(0, n_buckets, SLICE):
            part = sums[:, at:at + SLICE]
            if part[0].any():
                # Byte by byte, as the higher bytes are nearly all zero.
                packed = pa.compress(np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({
                    "slice": [at // SLICE], "counts": [packed],
                    "raw": [int(part[0].sum(dtype=np.int64))], "target": [int(part[1].sum(dtype=np.int64))]})
    return count


def _compare(n_raw: int, n_target: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the counts of each slice and list the buckets that are more or less likely in the target."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, packed in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                unpacked = pa.decompress(packed.as_py(), 8 * SLICE, "zstd", asbytes=True)
                counts = np.ascontiguousarray(np.frombuffer(unpacked, np.uint8).reshape(4, -1).T).view(np.uint32)
                total = sums.setdefault(at, np.zeros((2, SLICE), np.int64))
                total += counts.reshape(2, SLICE)
        for at, (raw, target) in sums.items():
            expected = raw * (n_target / n_raw)
            told = np.flatnonzero(np.abs(target - expected) >= EVIDENCE * np.sqrt(expected + 1))
            ratio = np.log((target[told] + SMOOTHING) / (expected[told] + SMOOTHING))
            yield pa.RecordBatch.from_arrays([pa.array(told + at * SLICE), pa.array(ratio)],
                                             names=["bucket", "log_ratio"])
    return compare


def fit_ratio(docs: DataFrame, target: DataFrame) -> Ratio:
    """Compare the n-grams of target documents with those of all documents.

    ``target`` lists the ``doc_id`` of at most ``MAX_LABELLED`` documents.  A bucket without ``EVIDENCE``
    of a difference counts as equally likely in both, so rare words add no noise.  Only the others
    reach the session.  Each takes four n-grams of the target or more, seen or expected, so their number
    is bounded by the target's size, however large the corpus."""
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target.select("doc_id").distinct().withColumn("target", F.lit(True))),
        "doc_id", "left").select("text", "target")
    n_buckets = model_size(marked.filter("target").agg(F.sum(count_words(F.col("text")))).first()[0] or 0)
    counted = stored(marked.mapInArrow(
        _count(n_buckets), "slice long, counts binary, raw long, target long"), "ngram-counts")
    n_raw, n_target = counted.agg(F.sum("raw"), F.sum("target")).first()
    told = counted.select("slice", "counts").repartition(n_buckets // SLICE, "slice").mapInArrow(
        _compare(n_raw or 1, n_target or 0), "bucket long, log_ratio double").toArrow()
    return Ratio(n_buckets, *(column.to_numpy() for column in told.columns))


def _weigh(ratio: Ratio) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = ratio.dense()
        for batch in batches:
            weights = [float(dense[features(text.as_py(), ratio.n_buckets)].sum())
                       for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())],
                                             names=["doc_id", "log_weight"])
    return weigh


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None) -> DataFrame:
    """The sampled documents of ``docs`` (``doc_id, text``): ``doc_id, log_weight, sample_key``.

    ``labels`` (``doc_id, quality, toxic``) names good documents: quality 1 and not toxic.  The
    sample holds ``share`` of all documents, by default the share of good ones among the labelled.
    Texts without words have weight 1.  Without good labels every weight is 1.  Repeated rows count
    as often as they occur; with equal id and text they share one sample key.  Rows whose keys tie at
    the cut are all taken or all left, whichever comes nearer to the wanted size.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    if share is None:
        share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0] or 0.0
    target = labels.filter(good).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        MAX_LABELLED)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) + 0.5) / float(1 << 53)
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(fit_ratio(docs, target)), "doc_id long, log_weight double").withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    # Whole numbers in the order of the sample keys, for finding the k-th largest by histograms.
    limit = float(1 << 24)
    place = F.greatest(F.lit(0.0), F.least(F.lit(2 * limit - 1), F.col("sample_key") + limit))
    rows = stored(weighed.withColumn("place", (place * (KEY_END / (2 * limit))).cast("long"))
                  .withColumn("one", F.lit(1)), "sample-keys")
    n = rows.count()
    cut = find_splitters(rows, "place", "one", [n - round(share * n)], 0)[0]
    return rows.filter(F.col("place") >= cut.key).select("doc_id", "log_weight", "sample_key")
