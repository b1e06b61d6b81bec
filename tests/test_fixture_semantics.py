"""Small hand-built inputs with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from citelens.operators import metrics as Mx
from citelens.operators import normalize as N
from citelens.operators import reports as R

WORKS_DDL = "work_id bigint, venue string, year bigint, cited_by_count bigint"
FOUR_WORKS = [(1, "A", 2020, 10), (2, "A", 2020, 20), (3, "B", 2020, 5), (4, "B", 2020, 15)]


def scores(df, col="norm_cites"):
    return {r["work_id"]: r[col] for r in df.collect()}


def test_small_groups_fall_back_to_year_mean(spark):
    works = spark.createDataFrame(FOUR_WORKS, WORKS_DDL)
    got = scores(N.normalize(works))
    assert got == pytest.approx({1: 0.8, 2: 1.6, 3: 0.4, 4: 1.2}, rel=1e-6)


def test_min_group_two_uses_venue_means(spark):
    works = spark.createDataFrame(FOUR_WORKS, WORKS_DDL)
    got = scores(N.normalize(works, min_group=2))
    assert got == pytest.approx({1: 2 / 3, 2: 4 / 3, 3: 0.5, 4: 1.5}, rel=1e-6)


def group(spark, cites, venue="V", year=2020):
    rows = [(i, venue, year, c) for i, c in enumerate(cites)]
    return spark.createDataFrame(rows, WORKS_DDL)


def baseline(df, method):
    out = N.normalize(df, method).where(F.col("cited_by_count") == 1).select("norm_cites").first()
    return 1 / out[0]


def test_exactly_ten_rows_form_a_group(spark):
    df = group(spark, [0, 1, 2, 3, 4, 5, 6, 7, 8, 64])
    assert baseline(df, "mean") == pytest.approx(10.0, rel=1e-6)
    assert baseline(df, "median") == pytest.approx(4.5, rel=1e-6)
    assert baseline(df, "winsor_mean") == pytest.approx(9.505, rel=1e-6)


def test_nine_rows_use_the_year_mean_for_every_method(spark):
    df = group(spark, [0, 1, 2, 3, 4, 5, 6, 7, 8])
    for method in ("mean", "median", "winsor_mean"):
        assert baseline(df, method) == pytest.approx(4.0, rel=1e-6)


def test_null_citation_counts_towards_group_size(spark):
    rows = [(i, "V", 2020, 2) for i in range(9)] + [(9, "V", 2020, None)]
    got = scores(N.normalize(spark.createDataFrame(rows, WORKS_DDL)))
    assert [v for k, v in sorted(got.items()) if k < 9] == pytest.approx([1.0] * 9, rel=1e-6)
    assert got[9] is None


def test_zero_groups_and_zero_medians(spark):
    zeros = scores(N.normalize(group(spark, [0] * 10)))
    assert set(zeros.values()) == {0.0}
    df = group(spark, [0] * 9 + [3])
    by_mean = N.normalize(df, "mean").where(F.col("cited_by_count") == 3).first()["norm_cites"]
    by_median = N.normalize(df, "median").where(F.col("cited_by_count") == 3).first()["norm_cites"]
    assert by_mean == pytest.approx(10.0, rel=1e-6)
    assert by_median == pytest.approx(3e9, rel=1e-6)


def test_null_venue_takes_year_baseline_and_null_year_gives_null(spark):
    rows = [(i, None, 2020, c) for i, c in enumerate(range(10))] + [(10, "V", None, 5)]
    got = scores(N.normalize(spark.createDataFrame(rows, WORKS_DDL)))
    assert got[3] == pytest.approx(3 / 4.5, rel=1e-6)
    assert got[10] is None
    dropped = N.normalize(spark.createDataFrame(rows, WORKS_DDL), drop_incomplete=True)
    assert dropped.count() == 0


def test_unknown_method_raises(spark):
    with pytest.raises(ValueError):
        N.normalize(group(spark, [1, 2]), "mode")


AUTH_DDL = ("work_id bigint, author_id string, author_pos string, is_corresponding boolean, "
            "countries string, institution_names string")
# Work 4 has only a placeholder row; work 5 has no works row.
AUTHORSHIPS = [
    (1, "a1", "first", True, "US", "X; Y"),
    (1, "a2", "last", False, "", ""),
    (2, "a3", "first", True, "GB; US", "X"),
    (3, "a4", "first", True, "US", "X"),
    (3, "a5", "last", False, "US", "X"),
    (4, None, None, None, "", ""),
    (5, "a6", "first", False, "US", "Y"),
]


@pytest.fixture()
def metric_inputs(spark):
    works = spark.createDataFrame([(i, v, y, c, None) for i, v, y, c in FOUR_WORKS],
                                  WORKS_DDL + ", title string")
    scored = N.normalize(works)
    auth = spark.createDataFrame(AUTHORSHIPS, AUTH_DDL)
    return auth, scored


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for x, y in zip(g, e):
            if isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-6), (got, expected)
            else:
                assert x == y, (got, expected)


def test_country_metrics_keep_joined_strings_and_orphans(metric_inputs):
    auth, scored = metric_inputs
    pairs = Mx.join_work_scores(auth, scored)
    approx_rows(rows(Mx.country_advantage(pairs, min_works=1)),
                [("GB; US", 1.6, 1), ("", 1.0, 2), ("US", 0.533333, 4)])
    flagged = Mx.join_work_scores(auth, N.top_decile_by_year(scored), cols=("work_id", "countries"),
                                  score_cols=("year", "is_top_decile"))
    approx_rows(rows(Mx.country_top_decile_share(flagged, min_works=1)),
                [("GB; US", 1.0, 1), ("", 0.0, 2), ("US", 0.0, 4)])
    approx_rows(rows(Mx.country_trend(pairs, min_per_year=1, keep_top_k=2)),
                [("", 2020, 1.0, 2), ("US", 2020, 0.533333, 3)])


def test_institution_and_author_metrics(metric_inputs):
    auth, scored = metric_inputs
    approx_rows(rows(Mx.institution_scores(Mx.institution_mention_pairs(auth, scored), min_works=1)),
                [("Y", 0.8, 0.8, 2), ("X", 0.6, 1.36, 4)])
    pairs = Mx.join_work_scores(auth, scored)
    approx_rows(rows(Mx.author_position_effect(pairs)),
                [("first", 0.933333, 0.8, 4), ("last", 0.6, 0.6, 2)])
    approx_rows(rows(Mx.corresponding_author_premium(pairs)),
                [(True, 0.933333, 0.8, 3), (False, 0.6, 0.6, 3)])


def test_team_metrics(metric_inputs):
    auth, scored = metric_inputs
    teams = Mx.team_score_pairs(Mx.team_stats(auth), scored)
    approx_rows(rows(Mx.team_size_curve(teams)), [(1, 1.4, 1.4, 3), (2, 0.6, 0.6, 2)])
    approx_rows(rows(Mx.international_premium(teams)), [(False, 1.066667, 1.2, 4), (True, 0.8, 0.8, 1)])


def test_venue_and_year_metrics(metric_inputs):
    _, scored = metric_inputs
    approx_rows(rows(Mx.venue_rank(scored, min_works=1)), [("A", 1.2, 1.52, 2), ("B", 0.8, 1.12, 2)])
    approx_rows(rows(Mx.global_year_trend(scored)), [(2020, 1.0, 1.0, 4)])


def test_team_of_a_placeholder_is_one_and_empty_country_counts(spark):
    auth = spark.createDataFrame(
        [(1, None, None, None, "", ""), (2, "a", "first", True, "US", ""), (2, "b", "last", False, "", ""),
         (3, "c", "first", True, "GB; US", "")], AUTH_DDL)
    got = {r["work_id"]: (r["team_size"], r["n_countries"]) for r in Mx.team_stats(auth).collect()}
    assert got == {1: (1, 1), 2: (2, 2), 3: (1, 1)}


def test_histogram_bins_cover_min_to_max(spark):
    vals = spark.createDataFrame([(float(x),) for x in (0.0, 0.5, 1.0, 4.0)], "norm_cites double")
    hist = R.score_histogram(vals).collect()
    assert len(hist) == 80 and sum(r["n"] for r in hist) == 4
    assert hist[0]["bin_lo"] == 0.0 and hist[-1]["bin_hi"] == pytest.approx(4.0)
    assert hist[79]["n"] == 1 and hist[10]["n"] == 1
    const = R.score_histogram(spark.createDataFrame([(2.0,), (2.0,)], "norm_cites double")).collect()
    assert const[40]["n"] == 2 and const[0]["bin_lo"] == pytest.approx(1.5)
    empty = spark.createDataFrame([], "norm_cites double")
    assert R.score_histogram(empty).count() == 0


def test_kpis_round_half_to_even(spark):
    df = spark.createDataFrame([(1, 2.675, 2.675)], "work_id int, cited_by_count double, norm_cites double")
    row = R.summary_kpis(df).first()
    assert (row["papers"], row["avg_cites"], row["avg_norm"]) == (1, 2.68, 2.675)


def test_order_author_positions_falls_back_to_effect_order(spark):
    ddl = "author_pos string, mean_norm double, median_norm double, n bigint"
    std = spark.createDataFrame([("last", 2.0, 1.0, 1), ("first", 1.0, 1.0, 1), ("middle", 3.0, 1.0, 1)], ddl)
    assert [(r["ord"], r["author_pos"]) for r in R.order_author_positions(std).collect()] == \
        [(1, "first"), (2, "middle"), (3, "last")]
    other = spark.createDataFrame([("last", 2.0, 1.0, 1), ("First", 1.0, 1.0, 1), ("middle", 3.0, 1.0, 1)], ddl)
    assert [(r["ord"], r["author_pos"]) for r in R.order_author_positions(other).collect()] == \
        [(1, "middle"), (2, "last"), (3, "First")]


def test_venue_filter_is_unicode_case_insensitive(spark):
    works = spark.createDataFrame([(1, "Journal of X"), (2, "ÉDITION"), (3, None), (4, "Letters")],
                                  "work_id int, venue string")
    assert sorted(r[0] for r in R.filter_venue(works, "journal").collect()) == [1]
    assert sorted(r[0] for r in R.filter_venue(works, "édition").collect()) == [2]
    assert R.filter_venue(works, "").count() == 4
    assert sorted(r[0] for r in R.filter_venue(works, "^$").collect()) == [3]


def test_grouping_without_year_uses_venue_over_all_years(spark):
    rows = [(i, "A", 2019 + i % 2, c) for i, c in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13])]
    rows += [(20, "B", 2019, 4), (21, None, 2020, 6)]
    got = scores(N.normalize(spark.createDataFrame(rows, WORKS_DDL), by=("venue",)))
    assert got[0] == pytest.approx(1 / 6.583333333, rel=1e-6)
    year_2019 = [c for i, v, y, c in rows if y == 2019]
    assert got[20] == pytest.approx(4 / (sum(year_2019) / len(year_2019)), rel=1e-6)
    year_2020 = [c for i, v, y, c in rows if y == 2020]
    assert got[21] == pytest.approx(6 / (sum(year_2020) / len(year_2020)), rel=1e-6)
    med = scores(N.normalize(spark.createDataFrame(rows, WORKS_DDL), "median", by=("venue",)))
    assert med[0] == pytest.approx(1 / 6.5, rel=1e-6)


def test_trend_by_code_splits_countries(metric_inputs):
    auth, scored = metric_inputs
    got = rows(Mx.country_trend_by_code(auth, scored, min_per_year=1, keep_top_k=2))
    approx_rows(got, [("GB", 2020, 1.6, 1), ("US", 2020, 0.8, 4)])
