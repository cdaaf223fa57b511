"""Booking jobs against reference SQL and a sequential, one-request-at-a-time loop."""

import datetime as dt

import pytest
from parkline.plans import bookings, reference_sql
from compare import assert_matches_sql, assert_same_rows, spark_rows

SQL_CHECKED = ["validate_booking_requests", "distinct_booking_requests", "peak_attendance_daily",
               "account_booking_overlaps", "attractions_booked_together"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    assert_matches_sql(getattr(bookings, name)(spark, sf_dir), duck, reference_sql(name))


def sequential_decisions(duck):
    """The allocation done the slow, obvious way: one request at a time."""
    spots = dict(duck.sql("SELECT id, available_spots FROM sessions").fetchall())
    reqs = duck.sql("""SELECT DISTINCT request_id, ts, session_id, seats FROM booking_requests
                       ORDER BY ts, request_id""").fetchall()
    out = {}
    for rid, _ts, sid, seats in reqs:
        ok = seats is not None and seats.isascii() and seats.isdigit() and int(seats) >= 1
        if not ok:
            out[rid] = (rid, sid, "invalid_seats", 0, None)
        elif sid not in spots:
            out[rid] = (rid, sid, "unknown_session", 0, None)
        elif int(seats) <= spots[sid]:
            spots[sid] -= int(seats)
            out[rid] = (rid, sid, "accepted", int(seats), spots[sid])
        else:
            out[rid] = (rid, sid, "not_enough_spots", 0, spots[sid])
    return out, spots


@pytest.fixture(scope="module")
def decided(spark, sf_dir):
    return bookings.allocation(spark, sf_dir)


def test_allocation_matches_sequential_loop(spark, duck, decided):
    expected, _ = sequential_decisions(duck)
    got = spark_rows(spark.read.parquet(f"{decided}/decisions").select(*bookings.DECISION_COLUMNS))
    assert_same_rows(got, list(expected.values()))


def test_written_bookings_and_sessions_agree(spark, duck, decided):
    expected, final = sequential_decisions(duck)
    new = spark.read.parquet(f"{decided}/new_bookings")
    assert new.count() == sum(1 for r in expected.values() if r[2] == "accepted")
    assert new.select("status").distinct().collect()[0][0] == "Pending"
    assert new.select("id").distinct().count() == new.count()
    max_id = duck.sql("SELECT max(id) FROM bookings").fetchall()[0][0]
    assert new.agg({"id": "min"}).collect()[0][0] > max_id
    sessions = dict(spark.read.parquet(f"{decided}/sessions").select("id", "available_spots").collect())
    assert sessions == final


def test_summaries_add_up(spark, sf_dir):
    summary = bookings.booking_outcome_summary(spark, sf_dir)
    bad = summary.where("accepted + not_enough_spots + invalid_seats + unknown_session != requests")
    assert bad.count() == 0
    remaining = bookings.remaining_spots(spark, sf_dir)
    assert remaining.where("final_spots != start_spots - granted").count() == 0
    daily = bookings.daily_booking_report(spark, sf_dir)
    total = daily.agg({"requests": "sum"}).collect()[0][0]
    assert total == bookings.distinct_booking_requests(spark, sf_dir).count()


def test_ingest_splits_clean_and_quarantine(spark, sf_dir):
    clean = bookings.ingest_booking_requests(spark, sf_dir)
    distinct = bookings.distinct_booking_requests(spark, sf_dir).count()
    valid = bookings.validate_booking_requests(spark, sf_dir).where("status = 'valid'").count()
    assert clean.count() == valid < distinct
    assert dict(clean.dtypes)["seats"] == "bigint"


def test_registered_jobs_match_sequential_loop(spark, sf_dir, duck):
    expected, final = sequential_decisions(duck)
    got = spark_rows(bookings.allocate_bookings(spark, sf_dir))
    assert_same_rows(got, list(expected.values()))
    start = dict(duck.sql("SELECT id, available_spots FROM sessions").fetchall())
    remaining = {r[0]: r for r in spark_rows(bookings.remaining_spots(spark, sf_dir))}
    assert set(remaining) == set(start)
    for sid, (_sid, s0, _acc, granted, left) in remaining.items():
        assert s0 == start[sid] and left == final[sid] and granted == start[sid] - final[sid]
    per_session = {}
    for _rid, sid, outcome, seats, _left in expected.values():
        row = per_session.setdefault(sid, {"n": 0, "seats": 0})
        row["n"] += 1
        row[outcome] = row.get(outcome, 0) + 1
        row["seats"] += seats
    summary = spark_rows(bookings.booking_outcome_summary(spark, sf_dir))
    assert_same_rows(summary, [(sid, r["n"], r.get("accepted", 0), r.get("not_enough_spots", 0),
                                r.get("invalid_seats", 0), r.get("unknown_session", 0), r["seats"])
                               for sid, r in per_session.items()])


def test_daily_report_matches_sequential_loop(spark, sf_dir, duck):
    expected, _ = sequential_decisions(duck)
    day_of = dict(duck.sql("SELECT DISTINCT request_id, CAST(ts AS DATE) FROM booking_requests").fetchall())
    days = {}
    for rid, _sid, outcome, seats, _left in expected.values():
        d = days.setdefault(day_of[rid], [0, 0, 0, 0, 0])
        d[0] += 1
        d[1] += outcome == "accepted"
        d[2] += outcome == "not_enough_spots"
        d[3] += outcome in ("invalid_seats", "unknown_session")
        d[4] += seats
    got = spark_rows(bookings.daily_booking_report(spark, sf_dir))
    assert_same_rows(got, [(dt.datetime(day.year, day.month, day.day), *v) for day, v in days.items()])
