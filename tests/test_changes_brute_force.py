"""Catalogue change jobs over the sf0.01 forms against plain Python loops that
apply one form at a time in (ts, request_id) order."""

import datetime as dt
import re

import pytest

from parkline.plans import catalogue_changes
from compare import assert_same_rows, spark_rows

BLANK = " \t\n\x0b\x0c\r"
INT_TEXT = re.compile(f"[{BLANK}]*([+-]?[0-9]+)[{BLANK}]*")
TIME_TEXT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?")


def int_value(text):
    m = INT_TEXT.fullmatch(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def time_value(text):
    m = TIME_TEXT.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
    s = int(m.group(6) or 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def attraction_error(name, seats):
    if name is None or name.strip() == "":
        return "Name is required."
    v = int_value(seats)
    if v is None or v < 1:
        return "Max seats must be a positive integer."
    return None


def rows(duck, sql):
    return duck.sql(sql).fetchall()


def test_insert_attractions(spark, sf_dir, duck):
    expected = []
    for rid, name, desc, avail, seats in rows(duck, """SELECT request_id, name, description, availability,
            max_seats FROM attraction_forms WHERE action = 'create'"""):
        err = attraction_error(name, seats)
        if err is None and (len(name) > 100 or (desc is not None and len(desc) > 255)):
            err = "too_long"
        if err:
            expected.append((rid, err, None, None, None, None))
        else:
            expected.append((rid, "accepted", name, desc, avail == "True", int_value(seats)))
    assert_same_rows(spark_rows(catalogue_changes.insert_attractions(spark, sf_dir)), expected)


def test_update_attractions(spark, sf_dir, duck):
    table = {r[0]: list(r) for r in rows(duck, """SELECT id, name, description, availability, max_seats,
            created_at FROM attractions""")}
    for _ts, _rid, aid, name, desc, avail, seats in rows(duck, """SELECT ts, request_id, attraction_id, name,
            description, availability, max_seats FROM attraction_forms WHERE action = 'edit'
            ORDER BY ts, request_id"""):
        if aid not in table or attraction_error(name, seats):
            continue
        if len(name) > 100 or (desc is not None and len(desc) > 255):
            continue
        table[aid][1:5] = [name, desc, avail == "True", int_value(seats)]
    got = spark_rows(catalogue_changes.update_attractions(spark, sf_dir))
    assert_same_rows(got, [tuple(v) for v in table.values()])


@pytest.fixture(scope="module")
def catalogue(duck):
    sessions = {r[0]: dict(zip(["id", "attraction_id", "start_time", "end_time", "capacity", "available_spots",
                                "duration"], r))
                for r in rows(duck, """SELECT id, attraction_id, start_time, end_time, capacity, available_spots,
                                      duration FROM sessions""")}
    seats = dict(rows(duck, "SELECT id, max_seats FROM attractions"))
    return sessions, seats


def test_upsert_sessions(spark, sf_dir, duck, catalogue):
    sessions, seats = catalogue
    expected = []
    for rid, action, sid, aid, start, duration, spots in rows(duck, """SELECT request_id, action, session_id,
            attraction_id, start_time, duration, available_spots FROM session_forms
            WHERE action IN ('create', 'post')"""):
        a, t, sp, d = int_value(aid), time_value(start), int_value(spots), int_value(duration)
        if action == "post" and sid not in sessions:
            out = "Session not found"
        elif a is None or a not in seats:
            out = "invalid_attraction"
        elif t is None:
            out = "invalid_start"
        elif sp is None:
            out = "invalid_spots"
        elif action == "create" and d is None:
            out = "invalid_duration"
        else:
            out = "accepted"
        if out != "accepted":
            expected.append((rid, out, None, None, None, None, None, None))
        elif action == "create":
            expected.append((rid, out, a, t, seats[a], sp, d, t + dt.timedelta(minutes=d)))
        else:
            old = sessions[sid]
            expected.append((rid, out, a, t, seats[a], sp, old["duration"], old["end_time"]))
    assert_same_rows(spark_rows(catalogue_changes.upsert_sessions(spark, sf_dir)), expected)


def test_patch_sessions(spark, sf_dir, duck, catalogue):
    sessions, seats = catalogue
    table = {k: dict(v) for k, v in sessions.items()}
    for sid, aid, start, duration, spots in rows(duck, """SELECT session_id, attraction_id, start_time,
            duration, available_spots FROM session_forms WHERE action = 'patch' ORDER BY ts, request_id"""):
        if sid not in table:
            continue
        if duration is not None and int_value(duration) is None:
            continue
        if spots is not None and int_value(spots) is None:
            continue
        if aid is not None and (int_value(aid) is None or int_value(aid) not in seats):
            continue
        if start is not None and time_value(start) is None:
            continue
        row = table[sid]
        if aid is not None:
            row["attraction_id"] = int_value(aid)
        if start is not None:
            row["start_time"] = time_value(start)
        if duration is not None:
            row["duration"] = int_value(duration)
        if spots is not None:
            row["available_spots"] = int_value(spots)
    expected = [(r["id"], r["attraction_id"], r["start_time"], r["duration"], r["available_spots"], r["capacity"],
                 r["end_time"]) for r in table.values()]
    assert_same_rows(spark_rows(catalogue_changes.patch_sessions(spark, sf_dir)), expected)


def test_delete_jobs_write_tables_without_deleted_ids(spark, sf_dir, duck):
    outcomes = catalogue_changes.delete_sessions(spark, sf_dir)
    deleted = {r.session_id for r in outcomes.where("outcome = 'deleted'").collect()}
    before = {r[0] for r in rows(duck, "SELECT id FROM sessions")}
    blocked = {r[0] for r in rows(duck, "SELECT DISTINCT session_id FROM bookings")}
    assert deleted and not deleted & blocked and deleted <= before
