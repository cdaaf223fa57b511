"""The replay of admin forms against a loop that applies one form at a time, in the order they came."""

import datetime as dt

import pytest

from compare import assert_same_rows, spark_rows
from parkline.operators.replay import apply_admin_forms
from parkline.sources.tables import read_table
from test_changes_brute_force import attraction_error, int_value, time_value

FORMS = {"attraction_forms": "request_id long, ts timestamp_ntz, action string, attraction_id long, name string, description string, availability string, max_seats string",
         "session_forms": "request_id long, ts timestamp_ntz, action string, session_id long, attraction_id string, start_time string, duration string, available_spots string"}
TABLES = ("attraction_forms", "session_forms", "attractions", "sessions", "bookings")


def replay(tables):
    """Outcomes and final tables, one form after the other."""
    attractions = {r["id"]: dict(r) for r in tables["attractions"]}
    sessions = {r["id"]: dict(r) for r in tables["sessions"]}
    known_a, known_s = set(attractions), set(sessions)
    base_a, base_s = max(known_a, default=0), max(known_s, default=0)
    booked = {r["session_id"] for r in tables["bookings"]}
    forms = [(f["ts"], f["request_id"], source, f) for source in FORMS for f in tables[source]]
    outcomes = []
    for ts, rid, source, f in sorted(forms, key=lambda form: form[:3]):
        action, out = f["action"], "accepted"
        if source == "attraction_forms":
            target = aid = f["attraction_id"]
            there = aid in known_a and aid in attractions
            if action == "delete":
                out = "not_found" if not there else "blocked" if any(s["attraction_id"] == aid for s in sessions.values()) else "deleted"
                if out == "deleted":
                    del attractions[aid]
            elif action == "edit" and not there:
                out = "not_found"
            else:
                too_long = len(f["name"] or "") > 100 or len(f["description"] or "") > 255
                out = attraction_error(f["name"], f["max_seats"]) or ("too_long" if too_long else "accepted")
                if out == "accepted":
                    key = aid if action == "edit" else base_a + rid
                    row = attractions.setdefault(key, {"id": key, "created_at": ts})
                    row |= {"name": f["name"], "description": f["description"], "availability": f["availability"] == "True", "max_seats": int_value(f["max_seats"])}
        else:
            target = sid = f["session_id"]
            there = sid in known_s and sid in sessions
            aid, start, spots, minutes = int_value(f["attraction_id"]), time_value(f["start_time"]), int_value(f["available_spots"]), int_value(f["duration"])
            on = aid in known_a and aid in attractions
            if action == "delete":
                out = "not_found" if not there else "blocked" if sid in booked else "deleted"
                if out == "deleted":
                    del sessions[sid]
            elif action == "patch":
                out = ("Session not found" if not there else "Duration must be a number." if f["duration"] is not None and minutes is None
                       else "Available spots must be a number." if f["available_spots"] is not None and spots is None
                       else "invalid_attraction" if f["attraction_id"] is not None and not on
                       else "invalid_start" if f["start_time"] is not None and start is None else "accepted")
                if out == "accepted":
                    new = {"attraction_id": aid, "start_time": start, "available_spots": spots, "duration": minutes}
                    sessions[sid] |= {name: value for name, value in new.items() if f[name] is not None}
            else:
                out = ("Session not found" if action == "post" and not there else "invalid_attraction" if not on else "invalid_start" if start is None
                       else "invalid_spots" if spots is None else "invalid_duration" if action == "create" and minutes is None else "accepted")
                if out == "accepted":
                    new = {"attraction_id": aid, "start_time": start, "available_spots": spots, "capacity": attractions[aid]["max_seats"]}
                    if action == "create":
                        sid = base_s + rid
                        sessions[sid] = {"id": sid, "created_at": ts, "duration": minutes, "end_time": start + dt.timedelta(minutes=minutes)}
                    sessions[sid] |= new
        outcomes.append((source, rid, action, target, out))
    return outcomes, attractions.values(), sessions.values()


def check(frames, tables):
    outcomes, attractions, sessions = apply_admin_forms(*[frames[name] for name in TABLES])
    expected, left, open_sessions = replay(tables)
    assert_same_rows(spark_rows(outcomes), expected)
    assert_same_rows(spark_rows(attractions), [tuple(r[c] for c in attractions.columns) for r in left])
    assert_same_rows(spark_rows(sessions), [tuple(r[c] for c in sessions.columns) for r in open_sessions])
    return {(source, rid): out for source, rid, _, _, out in expected}


@pytest.mark.parametrize("delete_more", [False, True])
def test_stored_forms(spark, sf_dir, delete_more):
    frames = {name: read_table(spark, sf_dir, name) for name in TABLES}
    if delete_more:  # nearly all attractions have sessions from the start; with few sessions, many can be deleted
        frames["sessions"] = frames["sessions"].where("id % 15 = 0")
        frames["bookings"] = frames["bookings"].where("session_id % 30 = 0")
    outcomes = check(frames, {name: [r.asDict() for r in frame.collect()] for name, frame in frames.items()})
    assert not delete_more or "deleted" in {out for (source, _), out in outcomes.items() if source == "attraction_forms"}


def test_forms_that_depend_on_each_other(spark, small_dir):
    """Made-up forms: each deletion decides whether the next one can happen."""
    def at(minute):
        return dt.datetime(2026, 1, 1, 10, minute)

    def ride(i, minute, action, aid, seats=None):
        return (i, at(minute), action, aid, f"Ride {i}", None, "True", seats)

    def slot(i, minute, action, sid, aid=None, start="2026-02-01 10:00", duration=None, spots=None):
        return (i, at(minute), action, sid, aid, start, duration, spots)

    forms = {"attraction_forms": [ride(1, 1, "delete", 1), ride(2, 3, "delete", 2), ride(3, 5, "delete", 3), ride(4, 6, "edit", 4, "70"),
                                  ride(5, 8, "edit", 4, "80"), ride(6, 9, "edit", 1, "5"), ride(7, 10, "delete", 1), ride(8, 11, "delete", 4)],
             "session_forms": [slot(1, 2, "patch", 20, "1"), slot(2, 4, "patch", 20, "3"), slot(3, 7, "create", None, "4", duration="30", spots="9"),
                               slot(4, 7, "post", 30, "2", spots="3"), slot(5, 12, "delete", 30), slot(6, 13, "post", 30, "4", spots="3"),
                               slot(7, 2, "create", None, "1", duration="5", spots="5")]}
    frames = {name: spark.createDataFrame(rows, FORMS[name]) for name, rows in forms.items()}
    schemas = {name: read_table(spark, small_dir, name).schema for name in TABLES[2:]}
    rides = [{"id": i, "name": f"Ride {i}", "max_seats": 10 * i, "availability": True, "description": None, "created_at": at(0)} for i in range(1, 5)]
    slots = [{"id": i, "attraction_id": a, "start_time": at(0), "end_time": at(30), "capacity": 5, "available_spots": 5, "created_at": at(0), "duration": 30}
             for i, a in [(20, 2), (30, 4)]]
    for name, rows in {"attractions": rides, "sessions": slots, "bookings": []}.items():
        frames[name] = spark.createDataFrame([tuple(r[c] for c in schemas[name].names) for r in rows], schemas[name])
    outcomes = check(frames, {name: [r.asDict() for r in frame.collect()] for name, frame in frames.items()})
    assert outcomes["attraction_forms", 1] == "deleted"
    assert outcomes["session_forms", 7] == "invalid_attraction"  # a create that names an attraction deleted a minute earlier
    assert outcomes["attraction_forms", 2] == "blocked"          # as the session could not move away
