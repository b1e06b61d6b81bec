"""Metrics of many groups at once equal a run over each group alone."""

import datetime

import pytest
from pyspark.sql import functions as F

from citelens.operators import curate
from citelens.plans import bundle, grouped
from citelens.sources.tables import read_raw_works
from helpers import assert_same_rows

LONG = ("table_name", "group_key", "measure", "value")


def alone(spark, records, folder, min_year=2018):
    tables = bundle.compute_metric_tables(
        spark, curate.curate_works(records), curate.flatten_authorships(records), str(folder), min_year)
    return [tuple(r) for r in bundle.long_metric_table(tables).select(*LONG).collect()]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_a_field_equals_a_run_over_its_works(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    got = grouped.field_metrics(spark, folder).collect()
    raw = read_raw_works(spark, folder)
    latest = curate.latest_records(raw).where(
        "type_crossref = 'journal-article' AND publication_date >= '2018-01-01'")
    field = max({r.concept_id for r in got}, key=lambda c: sum(r.concept_id == c for r in got))
    its = latest.where(F.exists("concepts", lambda c: F.substring_index(c["id"], "/", -1) == field))
    wanted = alone(spark, its, tmp_path)
    assert wanted
    assert_same_rows([tuple(r)[1:] for r in got if r.concept_id == field], wanted)
    asked = grouped.field_metrics_long(spark, folder, fields=[field]).collect()
    assert_same_rows([tuple(r) for r in asked], [
        tuple(r) for r in got if r.concept_id == field and r.table_name in grouped.COUNTRY_AND_VENUE_TABLES])


def test_a_month_equals_a_run_over_what_was_known_by_then(spark, sf001, tmp_path):
    got = grouped.metrics_history(spark, sf001).collect()
    raw = read_raw_works(spark, sf001)
    months = sorted({r.month for r in got})
    for n, month in enumerate([months[len(months) // 2], months[-1]]):
        after = (month.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
        known = curate.latest_records(raw.where(F.col("updated_date") < F.lit(after)))
        assert_same_rows([tuple(r)[1:] for r in got if r.month == month], alone(spark, known, tmp_path / str(n)))
