"""Curation and filter parameters beyond their defaults."""

from pyspark.sql import functions as F
from citelens.operators import curate, reports


def test_standardize_columns_renames_first_alias_and_adds_typed_null(spark):
    df = spark.createDataFrame([("US", "X", "I1")], "countries string, institution_names string, inst_id string")
    out = curate.standardize_columns(df)
    assert set(out.columns) == {"country_code", "institution_name", "institution_id"}
    bare = curate.standardize_columns(spark.createDataFrame([(1,)], "work_id int"))
    assert bare.schema["country_code"].dataType.simpleString() == "string"
    assert bare.columns == ["work_id", "country_code", "institution_id", "institution_name"]
    assert bare.first()["country_code"] is None and bare.first()["institution_id"] is None
    kept = curate.standardize_columns(spark.createDataFrame([("DE", "US")], "country_code string, countries string"))
    assert kept.first()["country_code"] == "DE"


def test_select_corpus_parameters(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_works.parquet")
    default = curate.select_corpus(raw).count()
    later = curate.select_corpus(raw, from_year=2023).count()
    other = curate.select_corpus(raw, concept="C0000000").count()
    assert later <= default and other == 0
    assert curate.select_corpus(raw).where(F.col("n_authors") < 0).count() == 0


def test_filter_years_range_and_countries(spark, sf001):
    works = spark.read.parquet(f"{sf001}/works.parquet")
    ranged = reports.filter_years(works, 2019, 2020)
    assert ranged.where((F.col("year") < 2019) | (F.col("year") > 2020) | F.col("year").isNull()).count() == 0
    assert reports.filter_years(works, None, None).count() == works.where("year IS NOT NULL").count()
    trend = spark.createDataFrame([("CN", 2020, 1.0, 3), ("GB; US", 2020, 2.0, 4)],
                                  "country_code string, year int, mean_norm double, n bigint")
    assert reports.filter_countries(trend, ["GB; US", "FR"]).count() == 1
    assert reports.filter_countries(trend, []).count() == 2 and reports.filter_countries(trend, None).count() == 2
