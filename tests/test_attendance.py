"""Overlapping bookings, seats in use and rides booked together, on small tables with odd rows."""

import datetime as dt
from itertools import combinations

from parkline.operators import attendance
from compare import spark_rows

SESSIONS = "id bigint, attraction_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, duration int"
BOOKINGS = "user_id bigint, session_id bigint, status string, seats int"
DAY = dt.datetime(2026, 3, 28)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def tables(spark):
    sessions = [(1, 1, at(9), None, 60), (2, 2, at(9.5), at(11), 5), (3, 1, at(10), None, 30), (4, 3, at(23), at(26), 0),
                (5, 3, at(8), at(8), 10), (6, 4, at(0), at(2000), 1), (7, 2, at(9), None, 60), (8, 5, at(48), None, 10), (9, 5, at(25.5), None, -5)]
    bookings = [(1, k, None if k % 2 else " CANCELLED " if k == 8 else "Pending", k) for k in range(1, 10)]
    bookings += [(1, 1, "Pending", 1), (2, 1, "Pending", 1), (2, 2, "cancelled", 1), (2, 3, None, 1), (2, 6, None, 1), (3, 77, None, 1)]
    return spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame(bookings, BOOKINGS)


def test_overlaps_of_sessions_of_any_length(spark):
    sessions, bookings = tables(spark)
    span = {s.id: (s.start_time, s.end_time or s.start_time + dt.timedelta(minutes=s.duration)) for s in sessions.collect()}
    held = {(b.user_id, b.session_id) for b in bookings.collect() if (b.status or "").strip().lower() != "cancelled" and b.session_id in span}
    want = []
    for (u, a), (v, b) in combinations(sorted(held), 2):
        start, end = max(span[a][0], span[b][0]), min(span[a][1], span[b][1])
        if u == v and start < end and span[a][0] < span[a][1] and span[b][0] < span[b][1]:
            want.append((u, a, b, start, end))
    assert sorted(spark_rows(attendance.booking_overlaps(bookings, sessions))) == sorted(want) and len(want) > 5


def test_seats_in_use_carry_on_past_midnight(spark):
    sessions, bookings = tables(spark)
    got = {day.day: (peak, when) for day, peak, when in spark_rows(attendance.peak_attendance(sessions, bookings))}
    # Session 6 runs for weeks with 7 seats; 1 and 7 begin together at nine, and 2 joins them.
    assert got == {28: (7 + 3 + 7 + 2, at(9.5)), 29: (7 + 4, at(24)), 30: (7, at(48))}


def test_pairs_of_attractions_in_small_blocks(spark):
    rows = [(u, a, None, 1) for u in range(6) for a in range(1, 12) if (u * a) % 4 or u == 0]
    bookings = spark.createDataFrame(rows, BOOKINGS)
    sessions = spark.createDataFrame([(a, a, at(a), None, 10) for a in range(1, 12)], SESSIONS)
    who = {a: {u for u, b, *_ in rows if a == b} for a in range(1, 12)}
    want = [(a, b, len(who[a] & who[b]), len(who[a]), len(who[b])) for a, b in combinations(who, 2) if len(who[a] & who[b]) > 1]
    for block in (2, 1000):
        assert sorted(spark_rows(attendance.booked_together(bookings, sessions, block=block))) == want
