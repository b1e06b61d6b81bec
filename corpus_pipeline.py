"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet
and read again before the next stage starts, so a lost executor never reaches back further than
one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelens.llm import decontaminate, mixing, near_duplicates, quality_rules, token_files
from citelens.llm.jobs import default_tokenizer
from citelens.llm.stored import stored
from citelens.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that are no running text and reject documents that lose too much."""
    return quality_rules.keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark, also with small edits."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source comes near its share of the words."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files, and list where each document lies in them."""
    return token_files.token_index(spark, token_files.write_tokens(docs, default_tokenizer()))


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark", drop_benchmark),
    ("mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the result of the last one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
