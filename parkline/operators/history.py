"""What a run of admin forms did to the catalogue over time, and whom it concerns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkline.operators import changes as ch
from parkline.operators.ordering import last_before, running_sum
from parkline.operators.replay import SESSION_FORMS, accepted_session_forms, changed_sessions, timed

_STATE = ["name", "description", "availability", "max_seats"]


def attraction_history(forms: DataFrame, attractions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every state of every attraction, with the time from ``valid_from`` up to, not including, ``valid_to``.

    ``kind`` is ``existing``, with the attraction's id, or ``created``, with the id of the form that made it.
    Of several forms at one time only the last counts, and a form that changes nothing begins no new
    ``version``. An attraction with a third of all forms is looked at in many ranges of time.
    """
    deletes, _ = ch.delete_attractions(forms, attractions, sessions)
    ordered = forms.select("request_id", "ts", F.struct("ts", "request_id").alias("moment"))
    gone = deletes.where(F.col("outcome") == ch.DELETED).join(ordered, "request_id").select("attraction_id", "ts", "moment")
    outcomes, _ = ch.update_attractions(forms, attractions)
    edits = forms.join(outcomes.where(F.col("outcome") == ch.ACCEPTED).select("request_id"), "request_id", "left_semi")
    edits = edits.join(gone.select("attraction_id", F.col("moment").alias("_gone")), "attraction_id", "left").where(
        F.col("_gone").isNull() | (F.struct("ts", "request_id") < F.col("_gone")))
    state = F.struct(*_STATE, F.lit(True).alias("there"))
    values = ch.attraction_values(edits).select("attraction_id", "ts", F.struct("ts", "request_id").alias("moment"), state.alias("state"))
    nothing = F.struct(*[F.lit(None).cast(attractions.schema[c].dataType).alias(c) for c in _STATE], F.lit(False).alias("there"))
    steps = values.unionByName(gone.select("attraction_id", "ts", "moment", nothing.alias("state")))
    steps = steps.groupBy("attraction_id", "ts").agg(F.max_by("state", "moment").alias("state"))
    first = attractions.select(F.col("id").alias("attraction_id"), F.lit(None).cast("timestamp_ntz").alias("ts"), state.alias("state"))
    steps = last_before(steps.unionByName(first), ["attraction_id"], [F.col("ts")], "state", "before")
    steps = steps.where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    steps = running_sum(steps, ["attraction_id"], [F.col("ts")], F.lit(1), "version")
    steps = last_before(steps, ["attraction_id"], [F.desc("ts")], "ts", "valid_to").where("state.there")
    existing = steps.select(F.lit("existing").alias("kind"), F.col("attraction_id").alias("id"), F.col("version").cast("int").alias("version"),
                            F.col("ts").alias("valid_from"), "valid_to", *[f"state.{c}" for c in _STATE])
    made, _ = ch.insert_attractions(forms, attractions)
    made = made.where(F.col("outcome") == ch.ACCEPTED).join(forms.select("request_id", "ts"), "request_id")
    return existing.unionByName(made.select(F.lit("created").alias("kind"), F.col("request_id").alias("id"), F.lit(1).alias("version"), F.col("ts").alias("valid_from"),
                                            F.lit(None).cast("timestamp_ntz").alias("valid_to"), *_STATE))


def rescheduled_bookings(forms: DataFrame, sessions: DataFrame, attractions: DataFrame, bookings: DataFrame,
                         accounts: DataFrame) -> DataFrame:
    """Every booking still held whose session ends up at another time or attraction, with whom to tell.

    A booking is held unless its status is ``cancelled``, whatever its case and blanks around it.
    """
    _, accepted = accepted_session_forms(timed(forms, SESSION_FORMS), sessions, attractions)
    new = changed_sessions(accepted, sessions).select("id", F.col("start_time").alias("new_start"), F.col("attraction_id").alias("new_attraction_id"))
    old = sessions.select("id", F.col("start_time").alias("old_start"), F.col("attraction_id").alias("old_attraction_id"))
    same = F.col("new_start").eqNullSafe(F.col("old_start")) & F.col("new_attraction_id").eqNullSafe(F.col("old_attraction_id"))
    moved = old.join(new, "id").where(~same).withColumnRenamed("id", "session_id")
    held = bookings.where(F.coalesce(F.lower(F.trim("status")) != "cancelled", F.lit(True)))
    mail = accounts.select(F.col("id").alias("user_id"), "email")
    return held.select(F.col("id").alias("booking_id"), "user_id", "session_id").join(moved, "session_id").join(mail, "user_id", "left").select(
        "booking_id", "user_id", "email", "session_id", "old_start", "new_start", "old_attraction_id", "new_attraction_id")
