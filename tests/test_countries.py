"""Differences between countries within the works of one author, on a few rows made up for the test."""

from citelens.operators import countries

AUTHORSHIPS = [
    ("w1", "a", "DE"), ("w1", "a", "DE"), ("w2", "a", "FR; DE"), ("w2", "a", "DE;FR"), ("w3", "a", "FR"),
    ("w4", "a", ""), ("w5", "a", "DE"), ("gone", "a", "FR"),
    ("w1", "b", "DE"), ("w3", "b", "DE"),
    ("w1", None, "DE"), ("w3", None, "FR"),
    ("w1", "", "DE"), ("w3", "", None), ("w2", "", "FR"),
]
WORKS = [("w1", 1.0), ("w2", 4.0), ("w2", 2.0), ("w2", None), ("w3", 8.0), ("w4", 9.0), ("w5", None)]


def test_gap_with_null_authors_repeated_rows_and_missing_scores(spark):
    authorships = spark.createDataFrame(AUTHORSHIPS, "work_id string, author_id string, countries string")
    scored = spark.createDataFrame(WORKS, "work_id string, norm_cites double")
    got = {tuple(r) for r in countries.same_author_country_gap(authorships, scored, min_authors=1).collect()}
    # Author a: DE in w1 and w2, out in w3; FR in w2 and w3, out in w1.  Author "": DE in w1, FR in w2.
    assert got == {("DE", (-6.0 - 2.0) / 2, -4.0, 2), ("FR", (4.5 + 2.0) / 2, 3.25, 2)}
    assert countries.same_author_country_gap(authorships.limit(0), scored, min_authors=1).count() == 0
