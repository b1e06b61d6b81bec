"""Unnesting of the joined lists stored in ``authorships``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.functions.text import split_joined


def explode_institutions(authorships: DataFrame, *keep: str) -> DataFrame:
    """One row per institution mention: ``institution_names`` split on ``;``, each piece
    stripped of Unicode white space, empty pieces dropped, duplicates kept."""
    return authorships.select(
        "work_id", *keep, F.explode(split_joined(F.col("institution_names"))).alias("institution_name"))


def explode_countries(authorships: DataFrame, *keep: str) -> DataFrame:
    """One row per authorship and single country code, the documented reading of
    ``countries``; an authorship with ``""`` gives no row."""
    return authorships.select(
        "work_id", "author_id", *keep, F.explode(split_joined(F.col("countries"))).alias("country_code"))
