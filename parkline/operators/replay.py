"""Replaying admin forms of every kind against the catalogue in the order they came.

Forms are ordered by ``(ts, request_id)``, attraction forms first where both agree. Each form meets the
catalogue as all earlier forms left it: a session cannot be put on an attraction that is already deleted, an
attraction cannot be deleted while a session is on it, and a session takes the seats its attraction has at
that time. Forms name rows that the catalogue held at the start; the ids of rows made by the same replay are
not known yet when forms are written.

No job walks through the forms one by one. When attractions are deleted depends on where sessions are, and
that depends on when attractions are deleted, but only ever on earlier forms. So the times of deletion are
guessed (at first: never), all forms are decided at once under that guess, and the times that follow become
the next guess. Each pass settles at least the earliest form still in doubt, so the guess that repeats itself
is the result; in practice that is the second or third.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkline.functions.parse import integer_value, timestamp_value
from parkline.operators import changes as ch
from parkline.operators.ordering import last_before, running_sum
from parkline.session import checkpoint_root

OUTCOME_COLUMNS = ["source", "request_id", "action", "target_id", "outcome"]
ATTRACTION_FORMS, SESSION_FORMS = "attraction_forms", "session_forms"
_GONE = "id long, gone struct<ts: timestamp_ntz, request_id: long, source: string>"


def timed(forms: DataFrame, source: str) -> DataFrame:
    """``forms`` with ``moment``, their place in the order of all forms."""
    return forms.withColumn("moment", F.struct("ts", F.col("request_id").cast("long").alias("request_id"), F.lit(source).alias("source")))


def _attraction_named() -> Column:
    return integer_value("attraction_id", "int").cast("long")


def _forget_deleted(forms: DataFrame, gone: DataFrame, named: Column, column: str, blank: str | None) -> DataFrame:
    """``forms`` with ``blank`` for ``column`` where the row it names was deleted earlier, so that the usual checks refuse them."""
    keyed = forms.withColumn("_named", named).join(gone.withColumnRenamed("id", "_named"), "_named", "left")
    late = F.coalesce(F.col("moment") > F.col("gone"), F.lit(False))
    return keyed.withColumn(column, F.when(late, F.lit(blank)).otherwise(F.col(column))).select(*forms.columns)


def accepted_session_forms(forms: DataFrame, sessions: DataFrame, attractions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, accepted)``: what becomes of create, post and patch forms, and the accepted ones whole."""
    outcomes = ch.upsert_sessions(forms, sessions, attractions)[0].select("request_id", "outcome").unionByName(
        ch.patch_sessions(forms, sessions, attractions)[0].select("request_id", "outcome"))
    return outcomes, forms.join(outcomes.where(F.col("outcome") == ch.ACCEPTED).select("request_id"), "request_id", "left_semi")


def changed_sessions(accepted: DataFrame, sessions: DataFrame) -> DataFrame:
    """``sessions`` with the last value that accepted post and patch forms give each field.

    ``accepted`` has ``moment`` and may have ``capacity``, which posts set. A post sets all fields but the
    duration, a patch those it supplies.
    """
    post = F.col("action") == "post"
    values = {"attraction_id": _attraction_named(), "start_time": timestamp_value("start_time"),
              "available_spots": integer_value("available_spots", "int"), "duration": integer_value("duration", "int")}
    given = {name: F.col(name).isNotNull() for name in values} | {"duration": ~post & F.col("duration").isNotNull()}
    if "capacity" in accepted.columns:
        values["capacity"], given["capacity"] = F.col("capacity"), post
    last = accepted.where(F.col("action").isin("post", "patch")).groupBy(F.col("session_id").alias("id")).agg(*[
        F.max_by(F.struct(value.alias("v")), F.when(given[name], F.col("moment"))).alias(f"_{name}") for name, value in values.items()])
    joined = sessions.join(last, "id", "left")
    return joined.select(*[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).alias(c) if c in values else c
                           for c in sessions.columns])


def _free_deletes(deletes: DataFrame, accepted: DataFrame, gone_sessions: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(id, gone)``: each attraction's first delete form that meets no session on it."""
    arrivals = accepted.where("attraction_id IS NOT NULL").select("action", "session_id", "moment", _attraction_named().alias("attraction_id"))
    steps = arrivals.where("action <> 'create'").select("session_id", "moment", "attraction_id").unionByName(
        gone_sessions.select(F.col("id").alias("session_id"), F.col("gone").alias("moment"), F.lit(None).cast("long").alias("attraction_id")))
    steps = last_before(steps, ["session_id"], [F.col("moment")], "attraction_id", "left")
    starts = sessions.select(F.col("id").alias("session_id"), F.col("attraction_id").alias("_first"))
    leaving = steps.join(starts, "session_id").select(F.coalesce("left", "_first").alias("attraction_id"), "moment", F.lit(-1).alias("change"))
    moves = leaving.unionByName(arrivals.select("attraction_id", "moment", F.lit(1).alias("change"))).withColumn("asks", F.lit(False))
    asked = deletes.select("attraction_id", "moment", F.lit(0).alias("change"), F.lit(True).alias("asks"))
    moves = moves.join(deletes.select("attraction_id").distinct(), "attraction_id", "left_semi")
    counted = running_sum(asked.unionByName(moves), ["attraction_id"], [F.col("moment")], F.col("change"), "moved").where("asks")
    at_first = sessions.groupBy("attraction_id").agg(F.count(F.lit(1)).alias("n"))
    free = counted.join(at_first, "attraction_id", "left").where(F.coalesce("n", F.lit(0)) + F.col("moved") == 0)
    return free.groupBy(F.col("attraction_id").alias("id")).agg(F.min("moment").alias("gone"))


def _with_capacity(accepted: DataFrame, edits: DataFrame, attractions: DataFrame) -> DataFrame:
    """``accepted`` with ``capacity``: the seats of the attraction each form names, as of the form's time."""
    named = accepted.select("moment", _attraction_named().alias("id"), F.lit(None).cast("int").alias("seats")).where("id IS NOT NULL")
    edits = edits.select("moment", F.col("attraction_id").alias("id"), integer_value("max_seats", "int").alias("seats"))
    seen = last_before(named.unionByName(edits), ["id"], [F.col("moment")], "seats", "edited")
    seats = seen.join(attractions.select("id", "max_seats"), "id").select("moment", F.coalesce("edited", "max_seats").alias("capacity"))
    return accepted.join(seats, "moment", "left")


def _reported(source: str, forms: DataFrame, outcomes: DataFrame, target: str) -> DataFrame:
    keyed = forms.select("request_id", "action", F.col(target).cast("long").alias("target_id"))
    return outcomes.select("request_id", F.col("outcome").cast("string").alias("outcome")).join(keyed, "request_id").select(
        F.lit(source).alias("source"), "request_id", "action", "target_id", "outcome")


def apply_admin_forms(attraction_forms: DataFrame, session_forms: DataFrame, attractions: DataFrame,
                      sessions: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(outcomes, attractions, sessions)`` after replaying all forms in time order.

    ``outcomes`` has one row per form: its source table, id, action, the id it names (null for creates) and
    its outcome.
    """
    spark = attractions.sparkSession
    checkpoint_root(spark)
    attractions, sessions = attractions.select(*ch.ATTRACTION_TABLE), sessions.select(*ch.SESSION_TABLE)
    of_attractions, of_sessions = timed(attraction_forms, ATTRACTION_FORMS), timed(session_forms, SESSION_FORMS)

    # Only bookings, which no form changes, keep a session from being deleted.
    session_deletes, _ = ch.delete_sessions(session_forms, sessions, bookings)
    gone_sessions = session_deletes.where(F.col("outcome") == ch.DELETED).select("request_id", F.col("session_id").alias("id")).join(
        of_sessions.select("request_id", F.col("moment").alias("gone")), "request_id").select("id", "gone").checkpoint()
    changes = of_sessions.where("action <> 'delete'")
    changes = _forget_deleted(changes, gone_sessions, F.col("session_id").cast("long"), "session_id", None).checkpoint()

    deletes = of_attractions.where("action = 'delete'").join(attractions.select(F.col("id").alias("attraction_id")), "attraction_id", "left_semi")
    gone, settled = spark.createDataFrame([], _GONE), False
    while not settled:
        timely = _forget_deleted(changes, gone, _attraction_named(), "attraction_id", "")
        session_outcomes, accepted = accepted_session_forms(timely, sessions, attractions)
        accepted = accepted.checkpoint()
        found = _free_deletes(deletes, accepted, gone_sessions, sessions).checkpoint()
        settled = found.subtract(gone).isEmpty() and gone.subtract(found).isEmpty()
        gone = found

    edits = _forget_deleted(of_attractions.where("action = 'edit'"), gone, F.col("attraction_id").cast("long"), "attraction_id", None)
    edit_outcomes, edited = ch.update_attractions(edits, attractions)
    create_outcomes, grown = ch.insert_attractions(attraction_forms, attractions)
    created = grown.join(attractions.select("id"), "id", "left_anti")
    new_attractions = edited.join(gone, "id", "left_anti").select(*ch.ATTRACTION_TABLE).unionByName(created.select(*ch.ATTRACTION_TABLE))

    dated = of_attractions.where("action = 'delete'").join(gone.withColumnRenamed("id", "attraction_id"), "attraction_id", "left").join(
        attractions.select(F.col("id").alias("attraction_id"), F.lit(True).alias("_known")), "attraction_id", "left")
    delete_outcomes = dated.select("request_id", F.when(F.col("_known").isNull() | (F.col("moment") > F.col("gone")), ch.NOT_FOUND)
                                   .when(F.col("moment") == F.col("gone"), ch.DELETED).otherwise(ch.BLOCKED).alias("outcome"))

    done = edits.join(edit_outcomes.where(F.col("outcome") == ch.ACCEPTED).select("request_id"), "request_id", "left_semi")
    accepted = _with_capacity(accepted, done, attractions).checkpoint()
    start, minutes = timestamp_value("start_time"), integer_value("duration", "int")
    base = F.coalesce(sessions.agg(F.max("id")).scalar(), F.lit(0))
    opened = accepted.where("action = 'create'").select(
        (base + F.col("request_id")).cast("long").alias("id"), _attraction_named().alias("attraction_id"), start.alias("start_time"),
        F.timestamp_add("MINUTE", minutes, start).alias("end_time"), "capacity", integer_value("available_spots", "int").alias("available_spots"),
        F.col("ts").alias("created_at"), minutes.alias("duration"))
    new_sessions = changed_sessions(accepted, sessions).join(gone_sessions, "id", "left_anti").select(*ch.SESSION_TABLE).unionByName(opened)

    of_each = [(ATTRACTION_FORMS, attraction_forms, create_outcomes, "attraction_id"), (ATTRACTION_FORMS, attraction_forms, edit_outcomes, "attraction_id"),
               (ATTRACTION_FORMS, attraction_forms, delete_outcomes, "attraction_id"), (SESSION_FORMS, session_forms, session_outcomes, "session_id"),
               (SESSION_FORMS, session_forms, session_deletes, "session_id")]
    outcomes = _reported(*of_each[0])
    for kind in of_each[1:]:
        outcomes = outcomes.unionByName(_reported(*kind))
    return outcomes, new_attractions, new_sessions
