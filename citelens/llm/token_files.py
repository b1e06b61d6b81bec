"""Encode documents as token ids and keep them in ORC files.

A token file holds one row per document in ascending id order: ``doc_id`` and ``tokens``, an
array of whole numbers that ORC packs with run-length encoding.  Row indexes and a Bloom filter
on ``doc_id`` let a reader skip stripes and row groups without a wanted document, and the stripes
of one file can be read by different tasks.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citelens.llm.stored import stored
from citelens.session import new_run_folder

END_ID = 1
ROWS_AT_ONCE = 2_000
#: Words whose ids a worker remembers; at this number it starts afresh.
REMEMBERED_WORDS = 1_000_000
STRIPE_BYTES = 16 << 20

#: The printable stand-in of each byte in byte-level vocabularies: printable Latin-1 characters
#: stand for themselves, the others follow from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}


class WordIds(dict):
    """The ids of each word, as little-endian 32-bit numbers, found when first asked for.

    Fits tokenizers that drop white space and split letters from punctuation: they give a word
    the same ids wherever it stands.  Words made of letters go straight to the BPE model, once for
    all their spellings with capitals or punctuation after them; all others take the tokenizer's
    full path.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self[""] = b""

    def clear(self) -> None:
        super().clear()
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        letters = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
        core = letters.rstrip(string.punctuation)
        # The lower case of a capital sigma depends on its place, and only in Python.
        if not core.isalpha() or "Σ" in word:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif core != word:
            found = self[core] + self[letters[len(core):]]
        else:
            if not core.isascii():
                core = core.encode().decode("latin-1").translate(BYTE_CHARS)
            found = array("I", [t.id for t in self.model.tokenize(core)]).tobytes()
        self[word] = found
        return found


@lru_cache(maxsize=1)
def _known_words(tokenizer_json: str) -> WordIds:
    """The words that this Python worker knows; they stay for its next tasks."""
    return WordIds(Tokenizer.from_str(tokenizer_json))


def encode_texts(texts: pa.Array, word_ids: WordIds, end_id: int) -> pa.ListArray:
    """The ids of every text with ``end_id`` after them; a null text has the end id alone."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = words.flatten().dictionary_encode()
    found = list(map(word_ids.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)))
    pool = np.frombuffer(b"".join(found), "<u4")
    counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
    at = coded.indices.to_numpy()
    n_ids = counts[at]
    ends = np.cumsum(n_ids)
    first_in_pool = (np.cumsum(counts) - counts)[at]
    total = int(ends[-1]) if len(ends) else 0
    ids = pool[np.repeat(first_in_pool - (ends - n_ids), n_ids) + np.arange(total)]
    text_ends = np.concatenate(([0], ends))[words.offsets.to_numpy()[1:]]
    ids = np.insert(ids.astype(np.int32), text_ends, end_id)
    offsets = np.concatenate(([0], text_ends + np.arange(1, len(texts) + 1))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def _encoding(tokenizer_json: str, end_id: int) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _known_words(tokenizer_json)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                if len(word_ids) > REMEMBERED_WORDS:
                    word_ids.clear()
                tokens = encode_texts(part.column("text"), word_ids, end_id)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens],
                                                 names=["doc_id", "tokens"])
    return encode_batches


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> str:
    """Write the ids of ``docs`` (``doc_id long, text string``) and return the new folder.

    Texts are dealt by id ranges and sorted before they are encoded, so that file ``n`` holds
    smaller ids than file ``n + 1``.  Rows with the same id stay next to each other; a null id
    comes first.
    """
    path = new_run_folder(docs.sparkSession, "tokens")
    encode = _encoding(Path(tokenizer_path).read_text("utf-8"), end_id)
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, tokens array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", str(STRIPE_BYTES)).orc(path))
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, tokens`` of a token folder; filters on ``doc_id`` skip stripes by their metadata."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B")
        ends = (4 * tokens.offsets.to_numpy().astype(np.int64)).tolist()
        sums = [zlib.crc32(ids[a:b]) for a, b in pairwise(ends)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("doc_id"), pc.list_value_length(tokens).cast("int64"),
             pa.array(sums, pa.int64())], names=["file", "doc_id", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in a token folder: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Files are numbered by their first id,
    so only one sum per file crosses from one file to the next.
    """
    rows = stored(read_tokens(spark, path).select(
        F.col("_metadata.file_name").alias("file"), "doc_id", "tokens").mapInArrow(
        _checksums, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-sums")
    earlier = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first_id")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    before = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .join(starts, "file")
            .select("doc_id", (F.col("start") + F.col("file_start")).alias("start"), "n_tokens",
                    "ids_crc32"))
