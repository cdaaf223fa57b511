"""Who is in the park at the same time: seats in use, overlapping bookings, and rides booked by the same accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkline.operators.catalog import held_bookings

#: The shortest stretch of time that bookings are dealt out by, in microseconds.
SHORTEST = 15 * 60 * 1_000_000
#: An account's attractions are compared in blocks of about this many.
BLOCK = 1000


def session_end() -> Column:
    """A session's stated end, or its start plus its duration in minutes."""
    return F.coalesce("end_time", F.timestamp_add("MINUTE", F.col("duration"), F.col("start_time")))


def microseconds(time: str) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session's time zone."""
    t = F.col(time)
    of_day = F.hour(t) * 3600 + F.minute(t) * 60
    return F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000 + of_day.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def running_sessions(sessions: DataFrame) -> DataFrame:
    """``(session_id, start, end)`` of the sessions that end after their start."""
    return sessions.select(F.col("id").alias("session_id"), F.col("start_time").alias("start"), session_end().alias("end")).where("end > start")


def peak_attendance(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """``(day, peak, peak_time)``: for each date on which a session starts, the most seats in use at a moment.

    Seats come into use when a session starts and go out of use when it ends. The changes are summed up by
    moment and then by day; the days, no more than a calendar has, carry on what midnight finds in use.
    """
    seats = held_bookings(bookings).groupBy("session_id").agg(F.sum("seats").alias("seats"))
    booked = running_sessions(sessions).join(seats, "session_id")
    changes = booked.select(F.explode(F.array(F.struct(F.col("start").alias("moment"), F.col("seats").alias("change")),
                                              F.struct(F.col("end").alias("moment"), (-F.col("seats")).alias("change")))).alias("c")).select("c.*")
    days = sessions.where("start_time IS NOT NULL").select(F.to_date("start_time").alias("day"), F.lit(True).alias("opening")).distinct()
    # Each opening day has a moment at midnight, so that what still runs then counts.
    moments = changes.unionByName(days.select(F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("change")))
    moments = moments.groupBy("moment").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("moment"))
    daily = moments.groupBy("day").agg(F.sum("change").alias("total"))
    carried = daily.select("day", (F.sum("total").over(Window.orderBy("day")) - F.col("total")).alias("carried")).join(days, "day")
    within = Window.partitionBy("day").orderBy("moment")
    in_use = moments.withColumn("in_use", F.sum("change").over(within)).join(carried, "day")
    most = F.max(F.struct((F.col("carried") + F.col("in_use")).alias("peak"), (-microseconds("moment")).alias("earliest"), "moment"))
    return in_use.groupBy("day").agg(most.alias("m")).select("day", F.col("m.peak").alias("peak"), F.col("m.moment").alias("peak_time"))


def booking_overlaps(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(user_id, session_a, session_b, overlap_start, overlap_end)``: sessions that an account holds at the same time.

    Of two overlapping sessions, the later one starts while the earlier one runs. Sessions are grouped by
    length, doubling from a quarter of an hour; a session lies in at most two stretches of its group's
    length, and meets only the starts of the account's other sessions in these. An account with very many
    bookings is so spread over the calendar.
    """
    held = held_bookings(bookings).select("user_id", "session_id").distinct().join(running_sessions(sessions), "session_id")
    held = held.withColumns({"from": microseconds("start"), "to": microseconds("end")})
    longer = F.greatest(F.lit(0), F.ceil(F.log2((F.col("to") - F.col("from")) / F.lit(SHORTEST)))).cast("int")
    groups = running_sessions(sessions).select((microseconds("end") - microseconds("start")).alias("to"), F.lit(0).alias("from")).select(longer.alias("g")).distinct()
    present = F.array(*[F.lit(row.g) for row in groups.collect()]).cast("array<int>")  # a few dozen at most
    width = lambda g: F.lit(SHORTEST) * F.pow(F.lit(2.0), g).cast("long")
    stretch = lambda t, g: F.floor(t / width(g)).cast("long")
    earlier = held.withColumn("group", longer).select(
        "user_id", "group", F.explode(F.sequence(stretch(F.col("from"), F.col("group")), stretch(F.col("to") - 1, F.col("group")))).alias("stretch"),
        F.col("session_id").alias("a"), F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    later = held.withColumn("group", F.explode(present)).select(
        "user_id", "group", stretch(F.col("from"), F.col("group")).alias("stretch"), F.col("session_id").alias("b"), F.col("start").alias("b_start"), F.col("end").alias("b_end"))
    meet = earlier.join(later, ["user_id", "group", "stretch"]).where(
        "b_start < a_end AND (b_start > a_start OR (b_start = a_start AND b > a))")
    return meet.select("user_id", F.least("a", "b").alias("session_a"), F.greatest("a", "b").alias("session_b"),
                       F.col("b_start").alias("overlap_start"), F.least("a_end", "b_end").alias("overlap_end"))


def booked_together(bookings: DataFrame, sessions: DataFrame, least: int = 2, block: int = BLOCK) -> DataFrame:
    """``(attraction_a, attraction_b, accounts, accounts_a, accounts_b)``: pairs that ``least`` accounts or more both booked.

    Pairs are made between blocks of an account's attractions, so that no task makes all pairs of an account
    that has booked nearly everything. Attractions that fewer than ``least`` accounts booked are left out before.
    """
    visited = (held_bookings(bookings).join(sessions.select(F.col("id").alias("session_id"), "attraction_id"), "session_id")
               .where("attraction_id IS NOT NULL").select("user_id", "attraction_id").distinct())
    counts = visited.groupBy("attraction_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    visited = visited.join(counts.select("attraction_id"), "attraction_id")
    blocks = visited.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("long").alias("blocks"))
    own = visited.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("attraction_id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = own.select("user_id", F.col("block").alias("i"), every.alias("j"), F.col("attraction_id").alias("attraction_a"))
    second = own.select("user_id", every.alias("i"), F.col("block").alias("j"), F.col("attraction_id").alias("attraction_b"))
    pairs = first.join(second, ["user_id", "i", "j"]).where("attraction_a < attraction_b")
    both = pairs.groupBy("attraction_a", "attraction_b").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= least)
    for side in ("a", "b"):
        both = both.join(counts.select(F.col("attraction_id").alias(f"attraction_{side}"), F.col("n").alias(f"accounts_{side}")), f"attraction_{side}")
    return both.select("attraction_a", "attraction_b", "accounts", "accounts_a", "accounts_b")
