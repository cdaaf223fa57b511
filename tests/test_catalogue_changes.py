"""Catalogue change jobs against reference SQL and hand-worked forms."""

import datetime as dt

import pytest

from parkline.operators import changes as ch
from parkline.plans import catalogue_changes, reference_sql
from compare import assert_matches_sql, assert_same_rows, spark_rows

SQL_CHECKED = ["validate_attractions", "delete_attractions", "delete_sessions", "check_constraints",
               "sync_catalogue_index"]

ATTR_FORMS = ("request_id bigint, ts timestamp_ntz, action string, attraction_id bigint, name string, "
              "description string, availability string, max_seats string")
SESSION_FORMS = ("request_id bigint, ts timestamp_ntz, action string, session_id bigint, attraction_id string, "
                 "start_time string, duration string, available_spots string")
T0 = dt.datetime(2026, 2, 1, 8)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    assert_matches_sql(getattr(catalogue_changes, name)(spark, sf_dir), duck, reference_sql(name))


@pytest.fixture(scope="module")
def attractions(spark):
    return spark.createDataFrame(
        [(1, "Loop", "Fast", True, 20, T0), (2, "Wheel", None, False, 40, T0)],
        "id bigint, name string, description string, availability boolean, max_seats int, created_at timestamp_ntz")


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(
        [(10, 1, at(60), None, 20, 5, T0, 30), (11, 1, at(90), at(120), 20, 0, T0, 30)],
        "id bigint, attraction_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, capacity int, "
        "available_spots int, created_at timestamp_ntz, duration int")


def test_attraction_form_rules(spark):
    forms = spark.createDataFrame([
        (1, T0, "create", None, "Roller Coaster", "High-speed thrill ride", "True", "20"),
        (2, T0, "create", None, "", "Test description", "True", "40"),
        (3, T0, "create", None, "test name", "Test description", "True", ""),
        (4, T0, "create", None, "\t ", "x", "True", "5"),
        (5, T0, "create", None, "a", "x", "True", " 30 "), (6, T0, "create", None, "a", "x", "True", "+5"),
        (7, T0, "create", None, "a", "x", "True", "1_0"), (8, T0, "create", None, "a", "x", "True", "2.5"),
        (9, T0, "create", None, "a", "x", "True", "0"), (10, T0, "create", None, "a", "x", "True", "-3"),
        (11, T0, "create", None, "a", "x", "True", "٣"), (12, T0, "create", None, "a", "x", "True", None),
        (13, T0, "edit", 1, "a", "x", "True", "2147483648"), (14, T0, "delete", 1, None, None, None, None),
    ], ATTR_FORMS)
    got = dict(spark_rows(ch.validate_attractions(forms)))
    seats = "Max seats must be a positive integer."
    assert got == {1: None, 2: "Name is required.", 3: seats, 4: "Name is required.", 5: None, 6: None,
                   7: seats, 8: seats, 9: seats, 10: seats, 11: seats, 12: seats, 13: seats}


def test_insert_values_and_ids(spark, attractions):
    forms = spark.createDataFrame([
        (1, at(1), "create", None, " Ferris Wheel", "A relaxing ride with a great view", "True", "40"),
        (2, at(2), "create", None, "Spin", None, " True", "+7"),
        (3, at(3), "create", None, "x" * 101, None, "True", "7"),
        (4, at(4), "create", None, "", None, "True", "7"),
    ], ATTR_FORMS)
    outcomes, table = ch.insert_attractions(forms, attractions)
    assert_same_rows(spark_rows(outcomes), [
        (1, "accepted", " Ferris Wheel", "A relaxing ride with a great view", True, 40),
        (2, "accepted", "Spin", None, False, 7), (3, "too_long", None, None, None, None),
        (4, "Name is required.", None, None, None, None)])
    new = table.where("id > 2").collect()
    assert len(new) == 2 and {r.created_at for r in new} == {at(1), at(2)}


def test_update_last_accepted_edit_wins(spark, attractions):
    forms = spark.createDataFrame([
        (1, at(5), "edit", 1, "Later", None, "true", "9"),
        (2, at(1), "edit", 1, "Earlier", "d", "True", "8"),
        (3, at(9), "edit", 1, "", "bad", "True", "8"),
        (4, at(2), "edit", 99, "Ghost", "d", "True", "8"),
    ], ATTR_FORMS)
    outcomes, table = ch.update_attractions(forms, attractions)
    assert dict(spark_rows(outcomes)) == {1: "accepted", 2: "accepted", 3: "Name is required.", 4: "not_found"}
    assert_same_rows(spark_rows(table), [(1, "Later", None, False, 9, T0), (2, "Wheel", None, False, 40, T0)])


def test_delete_attraction_order(spark, attractions, sessions):
    forms = spark.createDataFrame([
        (1, at(2), "delete", 2, None, None, None, None), (2, at(1), "delete", 2, None, None, None, None),
        (3, at(1), "delete", 1, None, None, None, None), (4, at(1), "delete", 7, None, None, None, None),
    ], ATTR_FORMS)
    outcomes, table = ch.delete_attractions(forms, attractions, sessions)
    assert_same_rows(spark_rows(outcomes), [(1, 2, "not_found"), (2, 2, "deleted"), (3, 1, "blocked"),
                                            (4, 7, "not_found")])
    assert [r.id for r in table.collect()] == [1]


def test_upsert_sessions_rules(spark, sessions, attractions):
    forms = spark.createDataFrame([
        (1, at(1), "create", None, "2", "2026-03-01T10:00", "45", "12"),
        (2, at(2), "post", 10, " 1 ", "2026-03-02 11:15:30", None, "-4"),
        (3, at(3), "post", 99, "1", "2026-03-02 11:15", None, "4"),
        (4, at(4), "create", None, "5", "2026-03-02 11:15", "30", "4"),
        (5, at(5), "create", None, "1", "2026-02-30 11:15", "30", "4"),
        (6, at(6), "create", None, "1", "2026-03-01", "30", "4"),
        (7, at(7), "create", None, "1", "2026-03-01T10:00", "30", "four"),
        (8, at(8), "create", None, "1", "2026-03-01T10:00", None, "4"),
        (9, at(9), "post", 10, "2", "2026-03-05T09:00", "15", "6"),
    ], SESSION_FORMS)
    outcomes, table = ch.upsert_sessions(forms, sessions, attractions)
    got = {r[0]: r[1:] for r in spark_rows(outcomes)}
    assert got[1] == ("accepted", 2, dt.datetime(2026, 3, 1, 10), 40, 12, 45, dt.datetime(2026, 3, 1, 10, 45))
    assert got[2] == ("accepted", 1, dt.datetime(2026, 3, 2, 11, 15, 30), 20, -4, 30, None)
    assert [got[i][0] for i in range(3, 9)] == ["Session not found", "invalid_attraction", "invalid_start",
                                              "invalid_start", "invalid_spots", "invalid_duration"]
    rows = {r.id: r for r in table.collect()}
    assert len(rows) == 3 and rows[10].attraction_id == 2 and rows[10].available_spots == 6
    assert rows[10].capacity == 40 and rows[10].duration == 30 and rows[11].available_spots == 0


def test_patch_sessions_fields(spark, sessions, attractions):
    forms = spark.createDataFrame([
        (1, at(1), "patch", 10, None, None, "45", None),
        (2, at(2), "patch", 10, None, "2026-04-01T08:00", None, "x"),
        (3, at(3), "patch", 10, "2", None, None, " 9 "),
        (4, at(4), "patch", 10, "7", None, None, None),
        (5, at(5), "patch", 11, None, "2026-13-01T08:00", None, None),
        (6, at(0), "patch", 10, None, None, "15", "3"),
        (7, at(6), "patch", 12, None, None, "15", None),
    ], SESSION_FORMS)
    outcomes, table = ch.patch_sessions(forms, sessions, attractions)
    assert dict((r[0], r[2]) for r in spark_rows(outcomes)) == {
        1: "accepted", 2: "Available spots must be a number.", 3: "accepted", 4: "invalid_attraction",
        5: "invalid_start", 6: "accepted", 7: "Session not found"}
    rows = {r.id: r for r in table.collect()}
    assert (rows[10].attraction_id, rows[10].start_time, rows[10].duration, rows[10].available_spots) == \
        (2, at(60), 45, 9)
    assert rows[10].capacity == 20 and rows[10].end_time is None and rows[11].start_time == at(90)


def test_constraint_report_hand_worked(spark, attractions, sessions):
    accounts = spark.createDataFrame(
        [(1, "ann", "a@x", "user"), (1, "Ann", "b@x", "x" * 51), (2, "bob", None, None), (3, "bob", "c", None)],
        "id bigint, username string, email string, role string")
    bookings = spark.createDataFrame([(5, 1, 99, T0, "Pending", 2)],
                                     "id bigint, user_id bigint, session_id bigint, booking_time timestamp_ntz, "
                                     "status string, seats int")
    got = spark_rows(ch.check_constraints(accounts, attractions, sessions, bookings))
    assert_same_rows(got, [("accounts", 1, "duplicate_key", "id"), ("accounts", 1, "too_long", "role"),
                           ("accounts", 2, "not_null", "email"), ("accounts", 2, "unique", "username"),
                           ("accounts", 3, "unique", "username"),
                           ("bookings", 5, "missing_reference", "session_id")])
