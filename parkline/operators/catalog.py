"""Reading the catalogue: pages, joins, display fields and summaries.

Tables: ``attractions``, ``sessions`` (timed slots of an attraction),
``bookings`` and ``accounts``.  Joins from a large table to a keyed one
aggregate the large side first where the result allows it, so a popular
key is collapsed by map-side combining before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkline.functions.parse import parse_page
from parkline.operators.ordering import rank_rows

ATTRACTIONS_PER_PAGE = 6
SESSIONS_PER_PAGE = 10
LAST_TOP_K_ROW = 10_000
ATTRACTION_COLUMNS = ["id", "name", "description", "availability", "max_seats"]
SESSION_COLUMNS = ["id", "attraction_id", "start_time", "end_time", "capacity", "available_spots",
                   "duration"]


def page(df: DataFrame, order: list, page_text: str | None, per_page: int) -> DataFrame:
    """Rows ``per_page*(p-1)+1 .. per_page*p`` of ``df`` in ``order``, with ``pos``.

    An early page is planned as a distributed top-k; the page itself is numbered
    after the limit, so the window sees at most ``per_page`` rows.  A top-k would
    gather every row before a later page, which is found by a distributed rank.
    """
    offset = (parse_page(page_text) - 1) * per_page
    if offset > LAST_TOP_K_ROW:
        # No rank lies beyond the largest 64-bit number.
        offset = min(offset, 2**63 - 1 - per_page)
        ranked = rank_rows(df, order, "_rank").where(F.col("_rank").between(offset + 1, offset + per_page))
        return ranked.select((F.col("_rank") - offset).cast("int").alias("pos"), *df.columns)
    top = df.orderBy(*order).offset(offset).limit(per_page) if offset else \
        df.orderBy(*order).limit(per_page)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "*")


def attractions_page(attractions: DataFrame, page_text: str | None = "1") -> DataFrame:
    """One page of six attractions ordered by id."""
    return page(attractions.select(*ATTRACTION_COLUMNS), [F.col("id")], page_text,
                ATTRACTIONS_PER_PAGE)


def sessions_page(sessions: DataFrame, page_text: str | None = "1") -> DataFrame:
    """One page of ten sessions, earliest start first, ties by id."""
    return page(sessions.select(*SESSION_COLUMNS), [F.col("start_time"), F.col("id")], page_text,
                SESSIONS_PER_PAGE)


def page_row_number(sessions: DataFrame) -> DataFrame:
    """Every session's schedule page and its row within the page."""
    ranked = rank_rows(sessions.select("id", "start_time"), [F.col("start_time"), F.col("id")])
    page_no = F.ceil(F.col("rank") / SESSIONS_PER_PAGE)
    return ranked.select("id", page_no.cast("int").alias("page"),
                         (F.col("rank") - (page_no - 1) * SESSIONS_PER_PAGE).cast("int").alias("row"))


def page_count(attractions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Row and page counts of the attraction and session listings."""
    def one(name: str, df: DataFrame, per_page: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("listing"), "rows", F.lit(per_page).cast("int").alias("per_page"),
            F.ceil(F.col("rows") / per_page).cast("bigint").alias("pages"))
    return one("attractions", attractions, ATTRACTIONS_PER_PAGE).unionByName(
        one("sessions", sessions, SESSIONS_PER_PAGE))


def session_schedule(sessions: DataFrame, attractions: DataFrame) -> DataFrame:
    """Sessions with their attraction's name; sessions of unknown attractions are left out."""
    names = attractions.select(F.col("id").alias("attraction_id"), F.col("name").alias("attraction_name"))
    return sessions.join(names, "attraction_id").select(
        "id", "attraction_id", "attraction_name", "start_time", "end_time", "capacity",
        "available_spots", "duration")


def format_listings(sessions: DataFrame, attractions: DataFrame) -> DataFrame:
    """Display fields of the public listing: minute times, label, bookable flag."""
    attr = attractions.select(F.col("id").alias("attraction_id"), F.col("name").alias("attraction_name"),
                              "availability")
    return sessions.join(attr, "attraction_id").select(
        "id", "attraction_name",
        minute_time("start_time").alias("start_text"),
        minute_time("end_time").alias("end_text"),
        F.when(F.col("availability"), "Available").otherwise("Not Available").alias("label"),
        (F.col("available_spots") > 0).alias("bookable"))


def minute_time(col: str) -> F.Column:
    """Date, hour and minute of a time as stored, whatever the session's time zone."""
    return F.regexp_extract(F.col(col).cast("string"), "^(.+:[0-9]{2}):", 1)


def iso_time(col) -> F.Column:
    """ISO 8601 text of a time, with microseconds only when they are not zero."""
    text = F.translate((F.col(col) if isinstance(col, str) else col).cast("string"), " ", "T")
    micros = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.contains("."), F.concat(F.substring_index(text, ".", 1), F.lit("."), micros)).otherwise(text)


def records_to_json(attractions: DataFrame, sessions: DataFrame) -> DataFrame:
    """The JSON record of every attraction and session, nulls written as null."""
    opts = {"ignoreNullFields": "false"}
    a = attractions.select(F.lit("attraction").alias("kind"), "id", F.to_json(F.struct(
        "id", "name", "description", "availability", "max_seats"), opts).alias("json"))
    s = sessions.select(F.lit("session").alias("kind"), "id", F.to_json(F.struct(
        "id", "attraction_id", iso_time("start_time").alias("start_time"),
        iso_time("end_time").alias("end_time"), "available_spots", "duration"), opts).alias("json"))
    return a.unionByName(s)


def lookup_by_key(keys: DataFrame, sessions: DataFrame, key: str = "session_id") -> DataFrame:
    """Every distinct key with a ``found`` flag and the session's fields."""
    distinct_keys = keys.select(F.col(key).alias("session_id")).distinct()
    found = sessions.select(F.col("id").alias("session_id"), "attraction_id", "start_time",
                            "available_spots", F.lit(True).alias("_hit"))
    return distinct_keys.join(found, "session_id", "left").select(
        "session_id", F.coalesce("_hit", F.lit(False)).alias("found"), "attraction_id", "start_time",
        "available_spots")


def lookup_account(accounts: DataFrame, username: str) -> DataFrame:
    """The account whose username equals ``username`` exactly."""
    return accounts.where(F.col("username") == F.lit(username)).select(
        "id", "username", "email", "role", "created_at")


def session_capacity_drift(sessions: DataFrame, attractions: DataFrame) -> DataFrame:
    """Sessions whose capacity differs from their attraction's current seat count."""
    seats = attractions.select(F.col("id").alias("attraction_id"), "max_seats")
    return (sessions.join(seats, "attraction_id")
            .where(~F.col("capacity").eqNullSafe(F.col("max_seats")))
            .select(F.col("id").alias("session_id"), "attraction_id", "capacity", "max_seats"))


def held_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that still hold seats: any status but cancelled (null holds)."""
    status = F.lower(F.regexp_replace("status", r"^[\s\p{Z}]+|[\s\p{Z}]+\z", ""))
    return bookings.where(status.isNull() | (status != "cancelled"))


def session_occupancy(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Seats held per session against its capacity."""
    per_session = held_bookings(bookings).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("seats").alias("booked_seats"))
    joined = sessions.select(F.col("id").alias("session_id"), "capacity").join(
        per_session, "session_id", "left")
    booked = F.coalesce("booked_seats", F.lit(0)).cast("bigint")
    return joined.select(
        "session_id", "capacity", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        booked.alias("booked_seats"),
        F.when(F.col("capacity") > 0, booked / F.col("capacity")).cast("double").alias("fill_ratio"))


def user_booking_totals(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bookings, seats and first and last booking time per user id."""
    per_user = bookings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("seats").cast("bigint").alias("seats"),
        F.min("booking_time").alias("first_booking"), F.max("booking_time").alias("last_booking"))
    names = accounts.select(F.col("id").alias("user_id"), "username")
    return per_user.join(names, "user_id", "left").select(
        "user_id", "username", "bookings", "seats", "first_booking", "last_booking")


def attraction_demand_daily(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Bookings and seats per attraction and day of the session start."""
    per_session = bookings.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("seats").alias("s"))
    slots = sessions.select(F.col("id").alias("session_id"), "attraction_id",
                            F.to_date("start_time").alias("day"))
    return (per_session.join(slots, "session_id")
            .groupBy("attraction_id", "day")
            .agg(F.sum("n").cast("bigint").alias("bookings"), F.sum("s").cast("bigint").alias("seats")))
