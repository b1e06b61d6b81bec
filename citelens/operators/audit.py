"""Audit of the curated tables: rows that would distort scores and counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.operators.normalize import venue_year_baselines


def _as_checks(one_row: DataFrame) -> DataFrame:
    """One row per column of an ungrouped aggregate: ``check_name, n``."""
    pairs = [F.struct(F.lit(c).alias("check_name"),
                      F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n")) for c in one_row.columns]
    return one_row.select(F.inline(F.array(*pairs)))


def _total(condition: Column, uses: str = "uses") -> Column:
    return F.sum(F.when(condition, F.col(uses)).otherwise(0))


def audit_curated_tables(works: DataFrame, authorships: DataFrame) -> DataFrame:
    """``check_name, n``: repeated, conflicting, incomplete and unmatched rows.

    Equal rows are first counted together, map-side, so repeats cost nothing later; ids meet in
    one join of the distinct ids of both tables.
    """
    work_rows = works.groupBy(*works.columns).agg(F.count("*").alias("uses"))
    work_checks = work_rows.agg(
        F.sum("uses").alias("works_rows"),
        _total(F.col("venue").isNull()).alias("works_no_venue"),
        _total(F.col("year").isNull()).alias("works_no_year"),
        _total(F.col("cited_by_count").isNull()).alias("works_no_citations"),
        F.sum(F.col("uses") - 1).alias("works_repeated"))
    author_rows = authorships.groupBy(*authorships.columns).agg(F.count("*").alias("uses"))
    author_checks = author_rows.agg(
        F.sum("uses").alias("authorships_rows"),
        _total(F.col("countries") == "").alias("authorships_no_country"),
        F.sum(F.col("uses") - 1).alias("authorships_repeated"))
    fallback = venue_year_baselines(works).agg(
        _total(~F.col("qualifies"), "n_rows").alias("works_year_baseline"))
    work_ids = work_rows.groupBy("work_id").agg(F.count("*").alias("versions"))
    author_ids = authorships.groupBy("work_id").agg(F.count("*").alias("n_authors"))
    matched = work_ids.join(author_ids, "work_id", "full").agg(
        F.count_if(F.col("versions") > 1).alias("works_conflicting"),
        F.count_if(F.col("n_authors").isNull()).alias("works_no_authorships"),
        _total(F.col("versions").isNull(), "n_authors").alias("authorships_orphan"))
    return reduce(DataFrame.unionAll, map(_as_checks, (work_checks, author_checks, fallback, matched)))
