"""Applying admin forms to the catalogue, and checking its declared rules.

A form is one row of raw text fields.  Every job takes a table of forms and
the current catalogue tables, and returns both an outcome per form and the
new table; ids and times come from the forms, so reruns agree.

Ordering is by ``(ts, request_id)``.  "Last accepted value wins" is a
``max_by`` keyed on that order, and "first delete wins" a ``min`` of it:
both are aggregates with map-side partial steps, so an attraction or session
drawing a third of all forms is still combined in every task before the
shuffle, and no window gathers a key's forms in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkline.functions.parse import integer_value, is_blank, timestamp_value

NAME_REQUIRED = "Name is required."
SEATS_INVALID = "Max seats must be a positive integer."
TOO_LONG = "too_long"
ACCEPTED = "accepted"
NOT_FOUND = "not_found"
BLOCKED = "blocked"
DELETED = "deleted"
SESSION_NOT_FOUND = "Session not found"
INVALID_ATTRACTION = "invalid_attraction"
INVALID_START = "invalid_start"
INVALID_SPOTS = "invalid_spots"
INVALID_DURATION = "invalid_duration"
DURATION_NOT_NUMBER = "Duration must be a number."
SPOTS_NOT_NUMBER = "Available spots must be a number."

# Declared bounds of the catalogue's text columns, in characters.
MAX_LENGTH = {
    "accounts": {"username": 50, "email": 100, "role": 50},
    "attractions": {"name": 100, "description": 255},
    "bookings": {"status": 20},
}
# Columns declared NOT NULL, besides the id.
NOT_NULL = {
    "accounts": ["username", "email"],
    "attractions": ["name", "max_seats"],
    "sessions": ["attraction_id", "start_time", "capacity", "available_spots", "duration"],
    "bookings": ["user_id", "session_id", "booking_time", "seats"],
}

ATTRACTION_TABLE = ["id", "name", "description", "availability", "max_seats", "created_at"]
SESSION_TABLE = ["id", "attraction_id", "start_time", "end_time", "capacity", "available_spots",
                 "created_at", "duration"]


def _order() -> Column:
    return F.struct("ts", "request_id")


def _forms(forms: DataFrame, *actions: str) -> DataFrame:
    return forms.where(F.col("action").isin(*actions))


def _next_id_base(table: DataFrame) -> Column:
    """Largest id of ``table`` (0 when empty) as a scalar subquery.

    New rows get ``base + request_id``: unique, above every existing id and
    the same on every rerun.
    """
    return F.coalesce(table.agg(F.max("id")).scalar(), F.lit(0))


# ---------------------------------------------------------------- attractions

def attraction_form_error(name="name", max_seats="max_seats") -> Column:
    """The first failing rule of an attraction form, else null."""
    seats = integer_value(max_seats, "int")
    return (F.when(is_blank(name), F.lit(NAME_REQUIRED))
            .when(seats.isNull() | (seats < 1), F.lit(SEATS_INVALID)))


def validate_attractions(forms: DataFrame) -> DataFrame:
    """``(request_id, error)`` for every create and edit form."""
    return _forms(forms, "create", "edit").select("request_id", attraction_form_error().alias("error"))


def attraction_values(forms: DataFrame) -> DataFrame:
    """Create and edit forms with their outcome and, where accepted, the values they set."""
    too_long = (F.length("name") > MAX_LENGTH["attractions"]["name"]) | \
        F.coalesce(F.length("description") > MAX_LENGTH["attractions"]["description"], F.lit(False))
    outcome = F.coalesce(attraction_form_error(), F.when(too_long, F.lit(TOO_LONG)), F.lit(ACCEPTED))
    ok = outcome == ACCEPTED
    return forms.select(
        "request_id", "ts", "attraction_id", outcome.alias("outcome"),
        F.when(ok, F.col("name")).alias("name"), F.when(ok, F.col("description")).alias("description"),
        F.when(ok, F.col("availability").eqNullSafe("True")).alias("availability"),
        F.when(ok, integer_value("max_seats", "int")).alias("max_seats"))


def insert_attractions(forms: DataFrame, attractions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of create forms, and ``attractions`` with the accepted ones appended."""
    decided = attraction_values(_forms(forms, "create"))
    outcomes = decided.select("request_id", "outcome", "name", "description", "availability", "max_seats")
    added = decided.where(F.col("outcome") == ACCEPTED).select(
        (_next_id_base(attractions) + F.col("request_id")).cast("bigint").alias("id"),
        "name", "description", "availability", "max_seats", F.col("ts").alias("created_at"))
    return outcomes, attractions.select(*ATTRACTION_TABLE).unionByName(added)


def update_attractions(forms: DataFrame, attractions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of edit forms, and ``attractions`` after the last accepted edit of each."""
    edits = _forms(forms, "edit")
    known = attractions.select(F.col("id").alias("attraction_id"), F.lit(True).alias("_known"))
    decided = attraction_values(edits.join(known, "attraction_id", "left").where(F.col("_known").isNotNull())
                                 .drop("_known"))
    unknown = edits.join(known, "attraction_id", "left_anti").select(
        "request_id", F.lit(NOT_FOUND).alias("outcome"))
    outcomes = decided.select("request_id", "outcome").unionByName(unknown)
    last = (decided.where(F.col("outcome") == ACCEPTED).groupBy("attraction_id")
            .agg(F.max_by(F.struct("name", "description", "availability", "max_seats"), _order()).alias("e")))
    joined = attractions.join(last.withColumnRenamed("attraction_id", "id"), "id", "left")
    edited = F.col("e").isNotNull()
    table = joined.select(
        "id", *[F.when(edited, F.col(f"e.{c}")).otherwise(F.col(c)).alias(c)
                for c in ["name", "description", "availability", "max_seats"]],
        "created_at")
    return outcomes, table


def _first_delete(deletes: DataFrame, key: str, table: DataFrame, refs: DataFrame) -> DataFrame:
    """Outcome of delete forms on ``key``: the first form of an existing, unreferenced
    id deletes it; later ones find nothing; a referenced id blocks every form."""
    first = deletes.groupBy(key).agg(F.min(_order())["request_id"].alias("_first"))
    exists = table.select(F.col("id").alias(key), F.lit(True).alias("_exists"))
    blocked = refs.select(F.col(key)).distinct().withColumn("_blocked", F.lit(True))
    j = deletes.join(first, key, "left").join(exists, key, "left").join(blocked, key, "left")
    outcome = (F.when(F.col("_exists").isNull(), F.lit(NOT_FOUND))
               .when(F.col("_blocked").isNotNull(), F.lit(BLOCKED))
               .when(F.col("request_id") == F.col("_first"), F.lit(DELETED))
               .otherwise(F.lit(NOT_FOUND)))
    return j.select("request_id", key, outcome.alias("outcome"))


def delete_attractions(forms: DataFrame, attractions: DataFrame, sessions: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Outcomes of delete forms, and ``attractions`` without the deleted ids."""
    deletes = _forms(forms, "delete").select("request_id", "ts", "attraction_id")
    outcomes = _first_delete(deletes, "attraction_id", attractions, sessions)
    gone = outcomes.where(F.col("outcome") == DELETED).select(F.col("attraction_id").alias("id"))
    return outcomes, attractions.join(gone, "id", "left_anti")


# ------------------------------------------------------------------- sessions

def upsert_sessions(forms: DataFrame, sessions: DataFrame, attractions: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Outcomes of create and post forms, and ``sessions`` with inserts and the
    last accepted post of each id applied.

    Create derives ``end_time`` from the start and the duration in minutes;
    post keeps the session's duration and end time.  ``capacity`` is the
    attraction's ``max_seats``.
    """
    posts = _forms(forms, "create", "post").select(
        "request_id", "ts", "action", "session_id", integer_value("attraction_id", "int").alias("_aid"),
        timestamp_value("start_time").alias("_start"),
        integer_value("available_spots", "int").alias("_spots"),
        integer_value("duration", "int").alias("_duration"))
    current = sessions.select(F.col("id").alias("session_id"), F.col("duration").alias("_old_duration"),
                              F.col("end_time").alias("_old_end"), F.lit(True).alias("_known"))
    seats = attractions.select(F.col("id").cast("bigint").alias("_aid_key"), F.col("max_seats").alias("_cap"),
                               F.lit(True).alias("_attr"))
    j = (posts.join(current, "session_id", "left")
         .join(seats, F.col("_aid").cast("bigint") == F.col("_aid_key"), "left"))
    is_create = F.col("action") == "create"
    outcome = (F.when(~is_create & F.col("_known").isNull(), F.lit(SESSION_NOT_FOUND))
               .when(F.col("_attr").isNull(), F.lit(INVALID_ATTRACTION))
               .when(F.col("_start").isNull(), F.lit(INVALID_START))
               .when(F.col("_spots").isNull(), F.lit(INVALID_SPOTS))
               .when(is_create & F.col("_duration").isNull(), F.lit(INVALID_DURATION))
               .otherwise(F.lit(ACCEPTED)))
    ok = outcome == ACCEPTED
    duration = F.when(is_create, F.col("_duration")).otherwise(F.col("_old_duration"))
    end = F.when(is_create, F.timestamp_add("MINUTE", F.col("_duration"), F.col("_start"))) \
        .otherwise(F.col("_old_end"))
    decided = j.select(
        "request_id", "ts", "action", "session_id", outcome.alias("outcome"),
        F.when(ok, F.col("_aid").cast("bigint")).alias("attraction_id"),
        F.when(ok, F.col("_start")).alias("start_time"), F.when(ok, F.col("_cap")).alias("capacity"),
        F.when(ok, F.col("_spots")).alias("available_spots"), F.when(ok, duration).alias("duration"),
        F.when(ok, end).alias("end_time"))
    outcomes = decided.select("request_id", "outcome", "attraction_id", "start_time", "capacity",
                              "available_spots", "duration", "end_time")
    accepted = decided.where(F.col("outcome") == ACCEPTED)
    inserted = accepted.where(F.col("action") == "create").select(
        (_next_id_base(sessions) + F.col("request_id")).cast("bigint").alias("id"), "attraction_id",
        "start_time", "end_time", "capacity", "available_spots", F.col("ts").alias("created_at"), "duration")
    last_post = (accepted.where(F.col("action") == "post").groupBy("session_id")
                 .agg(F.max_by(F.struct("attraction_id", "start_time", "capacity", "available_spots"),
                               _order()).alias("p"))
                 .withColumnRenamed("session_id", "id"))
    posted = sessions.join(last_post, "id", "left")
    hit = F.col("p").isNotNull()
    table = posted.select(
        "id", *[F.when(hit, F.col(f"p.{c}")).otherwise(F.col(c)).alias(c)
                for c in ["attraction_id", "start_time"]],
        "end_time", *[F.when(hit, F.col(f"p.{c}")).otherwise(F.col(c)).alias(c)
                      for c in ["capacity", "available_spots"]],
        "created_at", "duration")
    return outcomes, table.select(*SESSION_TABLE).unionByName(inserted.select(*SESSION_TABLE))


PATCH_FIELDS = ["attraction_id", "start_time", "duration", "available_spots"]


def patch_sessions(forms: DataFrame, sessions: DataFrame, attractions: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Outcomes of patch forms, and ``sessions`` with each field's last accepted value.

    A null field was not supplied and changes nothing; one bad supplied
    field rejects the whole form.  ``capacity`` and ``end_time`` stay.
    """
    patches = _forms(forms, "patch").select(
        "request_id", "ts", "session_id", "attraction_id", "start_time", "duration", "available_spots",
        integer_value("attraction_id", "int").alias("_aid"), timestamp_value("start_time").alias("_start"),
        integer_value("duration", "int").alias("_duration"),
        integer_value("available_spots", "int").alias("_spots"))
    known = sessions.select(F.col("id").alias("session_id"), F.lit(True).alias("_known"))
    attr = attractions.select(F.col("id").cast("bigint").alias("_aid_key"), F.lit(True).alias("_attr"))
    j = (patches.join(known, "session_id", "left")
         .join(attr, F.col("_aid").cast("bigint") == F.col("_aid_key"), "left"))
    given = {c: F.col(c).isNotNull() for c in PATCH_FIELDS}
    outcome = (F.when(F.col("_known").isNull(), F.lit(SESSION_NOT_FOUND))
               .when(given["duration"] & F.col("_duration").isNull(), F.lit(DURATION_NOT_NUMBER))
               .when(given["available_spots"] & F.col("_spots").isNull(), F.lit(SPOTS_NOT_NUMBER))
               .when(given["attraction_id"] & F.col("_attr").isNull(), F.lit(INVALID_ATTRACTION))
               .when(given["start_time"] & F.col("_start").isNull(), F.lit(INVALID_START))
               .otherwise(F.lit(ACCEPTED)))
    decided = j.select("request_id", "ts", "session_id", outcome.alias("outcome"),
                       *[F.col(c).isNotNull().alias(f"_given_{c}") for c in PATCH_FIELDS],
                       F.col("_aid").cast("bigint").alias("v_attraction_id"),
                       F.col("_start").alias("v_start_time"), F.col("_duration").alias("v_duration"),
                       F.col("_spots").alias("v_available_spots"))
    outcomes = decided.select("request_id", "session_id", "outcome")
    accepted = decided.where(F.col("outcome") == ACCEPTED)
    last = accepted.groupBy("session_id").agg(*[
        F.max_by(F.col(f"v_{c}"), F.when(F.col(f"_given_{c}"), _order())).alias(f"n_{c}")
        for c in PATCH_FIELDS], *[F.max(F.col(f"_given_{c}").cast("int")).alias(f"g_{c}")
                                  for c in PATCH_FIELDS])
    joined = sessions.join(last.withColumnRenamed("session_id", "id"), "id", "left")
    table = joined.select(
        "id", *[F.when(F.col(f"g_{c}") == 1, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
                for c in PATCH_FIELDS],
        "capacity", "end_time", "created_at")
    return outcomes, table


def delete_sessions(forms: DataFrame, sessions: DataFrame, bookings: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Outcomes of delete forms, and ``sessions`` without the deleted ids."""
    deletes = _forms(forms, "delete").select("request_id", "ts", "session_id")
    outcomes = _first_delete(deletes, "session_id", sessions, bookings)
    gone = outcomes.where(F.col("outcome") == DELETED).select(F.col("session_id").alias("id"))
    return outcomes, sessions.join(gone, "id", "left_anti")


# ---------------------------------------------------------------- constraints

def _violations(df: DataFrame, table: str, rule: str, column: str, cond: Column) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                                 F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _row_rule_violations(df: DataFrame, table: str) -> DataFrame:
    """Not-null and length violations of ``table`` from a single scan.

    Every row rule becomes an element of an array that is null when the
    rule holds; exploding the non-null elements gives one row per broken
    rule.
    """
    rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    rules += [("too_long", c, F.length(c) > limit) for c, limit in MAX_LENGTH.get(table, {}).items()]
    checks = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                       for rule, c, cond in rules])
    broken = df.select(F.col("id").alias("row_id"),
                       F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("v"))
    return broken.select(F.lit(table).alias("table_name"), "row_id", F.col("v.rule").alias("rule"),
                         F.col("v.column_name").alias("column_name"))


def check_constraints(accounts: DataFrame, attractions: DataFrame, sessions: DataFrame,
                      bookings: DataFrame) -> DataFrame:
    """``(table_name, row_id, rule, column_name)`` for every broken declared rule.

    Key and uniqueness counts are aggregates with partial steps; references
    are anti-joins against the referenced keys; the not-null and length
    rules of a table are checked together in one scan.  Rows are distinct, so a duplicated id breaking a rule
    reports it once.
    """
    tables = {"accounts": accounts, "attractions": attractions, "sessions": sessions, "bookings": bookings}
    parts = []
    for name, df in tables.items():
        dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                F.lit("duplicate_key").alias("rule"), F.lit("id").alias("column_name")))
        parts.append(_row_rule_violations(df, name))
    shared = (accounts.where(F.col("username").isNotNull()).groupBy("username")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("username"))
    parts.append(accounts.join(shared, "username", "left_semi").select(
        F.lit("accounts").alias("table_name"), F.col("id").alias("row_id"), F.lit("unique").alias("rule"),
        F.lit("username").alias("column_name")))
    attr_ids = attractions.select(F.col("id").alias("attraction_id"))
    parts.append(_violations(sessions.where(F.col("attraction_id").isNotNull())
                             .join(attr_ids, "attraction_id", "left_anti"),
                             "sessions", "missing_reference", "attraction_id", F.lit(True)))
    session_ids = sessions.select(F.col("id").alias("session_id"))
    parts.append(_violations(bookings.where(F.col("session_id").isNotNull())
                             .join(session_ids, "session_id", "left_anti"),
                             "bookings", "missing_reference", "session_id", F.lit(True)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
