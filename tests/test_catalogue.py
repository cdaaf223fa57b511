"""Catalogue read jobs against reference SQL and hand-worked cases."""

import datetime as dt
import json

import pytest

from parkline.functions.parse import parse_page
from parkline.operators import catalog as cat
from parkline.plans import catalogue, reference_sql
from compare import assert_matches_sql, spark_rows

SQL_CHECKED = ["attractions_page", "sessions_page", "page_row_number", "page_count",
               "session_schedule", "format_listings", "lookup_by_key",
               "lookup_account_by_username", "session_capacity_drift", "session_occupancy",
               "user_booking_totals", "attraction_demand_daily", "rows_to_documents",
               "search_catalogue", "attraction_search_hits"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    assert_matches_sql(getattr(catalogue, name)(spark, sf_dir), duck, reference_sql(name))


@pytest.mark.parametrize("text,expected", [("2", 2), (" 3 ", 3), ("+4", 4), ("0", 1), ("-2", 1),
                                           ("x", 1), ("", 1), (None, 1), ("2.5", 1)])
def test_page_parameter(text, expected):
    assert parse_page(text) == expected


def test_page_past_end_is_empty(spark, sf_dir):
    assert catalogue.attractions_page(spark, sf_dir, "100000").count() == 0
    assert catalogue.sessions_page(spark, sf_dir, "99999999999999999999").count() == 0


def test_blank_search_lists_everything(spark, sf_dir, duck):
    got = [r.id for r in catalogue.search_catalogue(spark, sf_dir, "  \t ", "2").collect()]
    expected = [r[0] for r in duck.sql("SELECT id FROM attractions ORDER BY id LIMIT 6 OFFSET 6").fetchall()]
    assert got == expected


def test_records_to_json_parse(spark, sf_dir, duck):
    recs = {(r.kind, r.id): json.loads(r.json) for r in catalogue.records_to_json(spark, sf_dir).collect()}
    attractions = duck.sql("SELECT id, name, description, availability, max_seats FROM attractions").fetchall()
    for a in attractions:
        assert recs[("attraction", a[0])] == dict(zip(
            ["id", "name", "description", "availability", "max_seats"], a))
    sessions = duck.sql("""SELECT id, attraction_id, start_time, end_time, available_spots, duration
                           FROM sessions""").fetchall()
    for s in sessions:
        exp = dict(zip(["id", "attraction_id", "start_time", "end_time", "available_spots", "duration"], s))
        exp["start_time"] = exp["start_time"].isoformat()
        exp["end_time"] = exp["end_time"].isoformat() if exp["end_time"] else None
        assert recs[("session", s[0])] == exp
    assert len(recs) == len(attractions) + len(sessions)


def test_session_json_keeps_null_end_time(spark):
    # Made-up session row with a null end time and a time with microseconds.
    sessions = spark.createDataFrame(
        [(1, 1, dt.datetime(2026, 1, 1, 10, 0, 0, 5), None, 20, 30)],
        "id bigint, attraction_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
        "available_spots int, duration int")
    attractions = spark.createDataFrame([], "id bigint, name string, description string, "
                                            "availability boolean, max_seats int")
    rec = json.loads(cat.records_to_json(attractions, sessions).collect()[0].json)
    assert rec["end_time"] is None and rec["start_time"] == "2026-01-01T10:00:00.000005"


def test_tied_start_times_page_by_id(spark):
    t = dt.datetime(2026, 1, 1, 9, 0)
    rows = [(i, 1, t, None, 5, 5, 30) for i in (30, 10, 20)] + [(5, 1, t + dt.timedelta(hours=1), None, 5, 5, 30)]
    sessions = spark.createDataFrame(rows, "id bigint, attraction_id bigint, start_time timestamp_ntz, "
                                           "end_time timestamp_ntz, capacity int, available_spots int, duration int")
    assert [r.id for r in cat.sessions_page(sessions, "1").collect()] == [10, 20, 30, 5]
    ranks = sorted(spark_rows(cat.page_row_number(sessions)))
    assert ranks == [(5, 1, 4), (10, 1, 1), (20, 1, 2), (30, 1, 3)]


def test_late_pages_are_ranked_not_gathered(spark):
    rows = spark.range(10_995)
    late = cat.page(rows, ["id"], "1100", 10)
    assert sorted(map(tuple, late.collect())) == [(k + 1, 10_990 + k) for k in range(5)]
    assert late.columns == cat.page(rows, ["id"], "1", 10).columns
    assert "TakeOrdered" not in late._jdf.queryExecution().toString()
    assert cat.page(rows, ["id"], "9" * 5000, 10).count() == 0


def test_search_hits_strip_queries_as_the_search_does(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/attractions.parquet").write.parquet(f"{tmp_path}/attractions.parquet")
    queries = [(1, "the"), (2, "\u00a0the\u2003"), (3, "\u00a0"), (4, None)]
    spark.createDataFrame(queries, "request_id long, query string").write.parquet(f"{tmp_path}/request_log.parquet")
    hits = dict(spark_rows(catalogue.attraction_search_hits(spark, str(tmp_path))))
    assert hits[1] == hits[2] > 0 and hits[3] == hits[4] == spark.read.parquet(f"{tmp_path}/attractions.parquet").count()
