"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, data_dir)``.

A job applies one operator to its whole table and returns one row per document, page or match,
with digests (counts, checksums, spans) in place of the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.llm import (
    decontaminate,
    importance_sampling,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_text,
    sentence_pieces,
    sharding,
    token_alignment,
    token_files,
    url_filter,
)
from citelens.llm.stored import stored
from citelens.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and document rules over ``documents``: counts, and whether each document is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.clean_documents(docs).select(
        "doc_id", *(f"report.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_removed_lines", "base_failed", "kept")))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Deal ``documents`` into shards of near equal bytes and number the rows of each."""
    text = F.col("text")
    rows = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", sharding.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.shard_key(text, F.col("doc_id")).alias("key")), "shard-rows")
    splitters = sharding.balance(rows, n_shards)
    dealt = rows.withColumn("shard", sharding.shard_of(F.col("key"), splitters))
    return sharding.number_slots(dealt, rows.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, with its source's target."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text", mixing.count_words(text).alias("size"))
    rows = stored(docs.select("doc_id", "source", "size", mixing.sample_key(
        F.col("doc_id"), mixing.text_quality(text, F.col("size"))).alias("key")), "mix-rows")
    return mixing.with_copies(rows, mixing.plan_mix(rows), F.col("key")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return tokenizer_file("word_bpe_49k.json")


def write_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``documents`` into token files, and list where each document lies in them."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.token_index(spark, token_files.write_tokens(
        docs, tokenizer or default_tokenizer()))


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_sentence_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode ``documents`` with a SentencePiece model and decode them again: the number of ids, and
    checksums of the ids and of the decoded text."""
    pieces = sentence_pieces.PieceModel.load(model or tokenizer_file("piece_bpe_32k.model"))
    encoded = sentence_pieces.encode_documents(read_table(spark, data_dir, "documents"), pieces)
    return sentence_pieces.decode_documents(encoded, pieces).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in ``documents``, and how
    common the linked pairs of ids are."""
    return token_alignment.align_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"), hashed=True).withColumnRenamed("groups", "groups_sha256")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` items in ``documents``, also with small edits."""
    return decontaminate.find_passages(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles, and whom to keep."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), 3, 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each text of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = personal_data.find_personal_data(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("spans"))
    fixed = list(personal_data.FORMATS)
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    found = docs.select("doc_id").join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", none))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(
        f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.list_spans(F.col("spans"), fixed), 256).alias("base_sha256"),
        personal_data.list_spans(F.col("spans"), personal_data.KINDS).alias("spans"))


def sample_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample of ``documents`` that resembles those labelled good, with weights."""
    return importance_sampling.resample(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "labels"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every url of ``pages``, by rule or by how it reads."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each text of ``documents`` occurs earlier, and a checksum of what stays."""
    return repeated_text.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
