"""Booking jobs: clean and validate requests, allocate seats, report outcomes.

The allocation writes its decisions once to a new folder under the shared
checkpoint folder and derives the new bookings and the updated sessions from
that written table, so the three outputs always agree and later reports read
the decisions instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.operators import attendance
from parkline.operators import bookings as bk
from parkline.session import run_folder
from parkline.sources.tables import read_table

DECISION_COLUMNS = ["request_id", "session_id", "outcome", "seats_granted", "spots_left"]


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return bk.distinct_requests(read_table(spark, folder, "booking_requests"))


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return bk.validate_requests(_requests(spark, folder), read_table(spark, folder, "sessions"))


def distinct_booking_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per booking request, retries removed."""
    return _requests(spark, folder)


def validate_booking_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Status and seat count of every distinct booking request."""
    return _validated(spark, folder).select("request_id", "session_id", "status", "seats_value")


def ingest_booking_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid requests to ``clean`` and the others to ``quarantine``; return the clean table."""
    out = out or run_folder(spark, "ingest_booking_requests")
    validated = _validated(spark, folder)
    staged = f"{out}/validated"
    validated.write.parquet(staged)
    checked = spark.read.parquet(staged)
    clean = checked.where(F.col("status") == bk.VALID).select(
        "request_id", "ts", "user_id", "session_id", F.col("seats_value").alias("seats"))
    clean.write.parquet(f"{out}/clean")
    (checked.where(F.col("status") != bk.VALID).select(*bk.REQUEST_COLUMNS, "status")
     .write.parquet(f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/clean")


def allocation(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Run the whole allocation; returns the folder holding ``decisions``,
    ``new_bookings`` and ``sessions`` (with updated ``available_spots``)."""
    out = out or run_folder(spark, "allocate_bookings")
    bk.decide(_validated(spark, folder)).write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    bookings = read_table(spark, folder, "bookings")
    id_base = F.coalesce(bookings.agg(F.max("id")).scalar(), F.lit(0))
    bk.new_bookings(decisions, id_base).write.parquet(f"{out}/new_bookings")
    sessions = read_table(spark, folder, "sessions")
    bk.updated_sessions(sessions, decisions).write.parquet(f"{out}/sessions")
    return out


def allocate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The decision on every booking request."""
    out = allocation(spark, folder)
    return spark.read.parquet(f"{out}/decisions").select(*DECISION_COLUMNS)


def _decisions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{allocation(spark, folder)}/decisions")


def remaining_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Seats left in every session once all requests are decided."""
    return bk.remaining_spots(read_table(spark, folder, "sessions"), _decisions(spark, folder))


def booking_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested session: outcome counts and seats granted."""
    return bk.outcome_summary(_decisions(spark, folder))


def daily_booking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per request day: requests, accepted, refused, invalid and seats granted."""
    return bk.daily_report(_decisions(spark, folder))


def peak_attendance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """For each opening day, the most seats in use at one moment, and when."""
    return attendance.peak_attendance(read_table(spark, folder, "sessions"), read_table(spark, folder, "bookings"))


def account_booking_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sessions at overlapping times that one account has booked."""
    return attendance.booking_overlaps(read_table(spark, folder, "bookings"), read_table(spark, folder, "sessions"))


def attractions_booked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of attractions that the same accounts book."""
    return attendance.booked_together(read_table(spark, folder, "bookings"), read_table(spark, folder, "sessions"))
