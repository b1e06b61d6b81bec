"""Deal documents into shards of equal bytes with one exchange.

Documents get a key from their text and id.  Histogram rounds find the keys that cut the total
bytes into equal parts (see ``splitters``), and each row then knows its shard by comparing its
own key with the splitters.  The leading key bits come from the text, so copies stay together
unless their group is too large for one shard; the trailing bits come from the id, so even a
group that holds most rows can be cut.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.splitters import KEY_END, Splitter, find_splitters
from citelens.llm.stored import stored
from citelens.session import new_run_folder

#: Boundaries may miss their target by this share of a shard.
TOLERANCE = 0.001
ROWS_PER_PIECE = 20_000


def shard_key(text: Column, doc_id: Column) -> Column:
    """38 bits of the text's hash, then 22 bits of the id's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 26), 22) + F.shiftrightunsigned(
        F.xxhash64(doc_id), 42)


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 plus one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balance(rows: DataFrame, n_shards: int) -> list[Splitter]:
    """Splitters that cut ``rows`` (``key long, size long``) into ``n_shards`` equal parts."""
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = [total * i // n_shards for i in range(1, n_shards)]
    return find_splitters(rows, "key", "size", targets, int(TOLERANCE * total / n_shards))


def shard_of(key: Column, splitters: list[Splitter]) -> Column:
    """The number of splitters at or below the key."""
    ends = [0, *sorted(s.key for s in splitters), KEY_END]
    shard = F.lit(len(splitters))
    for i, (low, end) in enumerate(pairwise(ends)):
        shard = F.when((key >= low) & (key < end), F.lit(i)).otherwise(shard)
    return shard.cast("int")


def number_slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add ``slot``, counting the rows of each ``shard`` from 0 without gaps.

    A shard is numbered in pieces of about ``ROWS_PER_PIECE`` rows, dealt by the hash of the id,
    and each piece starts where the counts of the earlier ones end.  This is the one exchange.
    """
    n_pieces = n_rows // ROWS_PER_PIECE + 1
    pieces = rows.withColumn("piece", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(n_pieces)))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "piece").orderBy("key", "doc_id")
    return (pieces.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "piece"])
            .withColumn("slot", F.col("start") + F.col("place"))
            .drop("piece", "place", "start"))


def write_shards(docs: DataFrame, n_shards: int, files_per_shard: int = 1) -> str:
    """Write ``docs`` (``doc_id, text`` and others) as a Parquet folder with one part per shard.

    Returns the new folder below ``spark.checkpoint.dir``.  A column named ``shard`` is replaced.
    """
    key = shard_key(F.col("text"), F.col("doc_id"))
    sizes = docs.select(key.alias("key"), text_size(F.col("text")).alias("size"))
    splitters = balance(stored(sizes, "shard-sizes"), n_shards)
    path = new_run_folder(docs.sparkSession, "shards")
    (docs.withColumn("shard", shard_of(key, splitters))
     .repartition(n_shards * files_per_shard, "shard",
                  F.pmod(F.xxhash64("doc_id"), F.lit(files_per_shard)))
     .write.partitionBy("shard").parquet(path))
    return path
