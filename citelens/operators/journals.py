"""Bring together the spellings of one journal, and keep apart journals that share a name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions.joins import null_safe_join
from citelens.functions.text import unicode_strip
from citelens.operators import normalize


def compared_name(venue: Column) -> Column:
    """A venue's name for comparing: lower case, trimmed, inner white space as one space; null if blank."""
    name = F.lower(F.regexp_replace(unicode_strip(venue), r"(?U)[\s\x{1C}-\x{1F}]+", " "))
    return F.when(name != "", name)


def resolve_journals(works: DataFrame) -> DataFrame:
    """``works`` with ``journal``, ``journal_name`` and ``norm_cites`` scored by journal and year.

    A journal is known by its linking ISSN.  A work without one takes the ISSN that works of the same
    name carry, if that is a single one, and else the name itself.  ``journal_name`` is the spelling that
    most of the journal's works use, ties to the first by code point.
    """
    issn = F.when(unicode_strip(F.col("source_issn_l")) != "", F.col("source_issn_l"))
    named = works.select("work_id", "year", "venue", "cited_by_count", issn.alias("_issn"),
                         compared_name(F.col("venue")).alias("_name"))
    known = named.where("_issn IS NOT NULL AND _name IS NOT NULL").groupBy("_name").agg(
        F.min("_issn").alias("_first"), F.max("_issn").alias("_last")).where("_first = _last").select("_name", "_first")
    journals = named.join(known, "_name", "left").withColumn("journal", F.coalesce("_issn", "_first", "_name"))
    spellings = journals.where("journal IS NOT NULL AND _name IS NOT NULL").groupBy("journal", "venue").agg(
        F.count("*").alias("n"))
    names = spellings.groupBy("journal").agg(F.min(F.struct(-F.col("n"), "venue"))["venue"].alias("journal_name"))
    scored = normalize.normalize(journals.select("work_id", "year", "venue", "cited_by_count", "journal"),
                                 by=("journal", "year"))
    return null_safe_join(scored, names, ["journal"], "left").select(
        "work_id", "year", "venue", "cited_by_count", "journal", "journal_name", "norm_cites")
