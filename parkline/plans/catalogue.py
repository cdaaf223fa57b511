"""Catalogue read jobs: pages, schedules, display fields and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.functions.parse import is_blank, stripped
from parkline.operators import catalog as cat
from parkline.operators import index as ix
from parkline.operators import search as se
from parkline.sources.tables import read_table


def attractions_page(spark: SparkSession, folder: str, page: str | None = "2") -> DataFrame:
    """One page of six attractions by id."""
    return cat.attractions_page(read_table(spark, folder, "attractions"), page)


def sessions_page(spark: SparkSession, folder: str, page: str | None = "3") -> DataFrame:
    """One page of ten sessions, earliest first."""
    return cat.sessions_page(read_table(spark, folder, "sessions"), page)


def page_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Page and row of every session in the schedule."""
    return cat.page_row_number(read_table(spark, folder, "sessions"))


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the attraction and session listings."""
    return cat.page_count(read_table(spark, folder, "attractions"),
                          read_table(spark, folder, "sessions"))


def session_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with their attraction's name."""
    return cat.session_schedule(read_table(spark, folder, "sessions"),
                                read_table(spark, folder, "attractions"))


def format_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Display fields of the public session listing."""
    return cat.format_listings(read_table(spark, folder, "sessions"),
                               read_table(spark, folder, "attractions"))


def records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON detail record of every attraction and session."""
    return cat.records_to_json(read_table(spark, folder, "attractions"),
                               read_table(spark, folder, "sessions"))


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every session named by a booking request, found or not."""
    return cat.lookup_by_key(read_table(spark, folder, "booking_requests"),
                             read_table(spark, folder, "sessions"))


def lookup_account_by_username(spark: SparkSession, folder: str,
                               username: str = "Vax00002_0") -> DataFrame:
    """The account with exactly this username."""
    return cat.lookup_account(read_table(spark, folder, "accounts"), username)


def session_capacity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose capacity no longer matches their attraction."""
    return cat.session_capacity_drift(read_table(spark, folder, "sessions"),
                                      read_table(spark, folder, "attractions"))


def session_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Seats held per session against capacity."""
    return cat.session_occupancy(read_table(spark, folder, "sessions"),
                                 read_table(spark, folder, "bookings"))


def user_booking_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and seats per user."""
    return cat.user_booking_totals(read_table(spark, folder, "bookings"),
                                   read_table(spark, folder, "accounts"))


def attraction_demand_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Seats booked per attraction and day."""
    return cat.attraction_demand_daily(read_table(spark, folder, "bookings"),
                                       read_table(spark, folder, "sessions"))


def attraction_documents(attractions: DataFrame) -> DataFrame:
    """One searchable document per attraction: name, a space, then description."""
    return attractions.select(F.col("id").alias("doc_id"), F.concat(
        F.col("name"), F.lit(" "), F.coalesce(F.col("description"), F.lit(""))).alias("text"))


def rows_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Searchable documents of all attractions."""
    return attraction_documents(read_table(spark, folder, "attractions"))


def catalogue_postings(attractions: DataFrame) -> DataFrame:
    """Posting table of the attractions, keyed by attraction id."""
    return ix.term_frequencies(attraction_documents(attractions))


def search_catalogue_frame(attractions: DataFrame, query: str | None, page: str | None) -> DataFrame:
    """Attractions matching every query token, one page of six by id.

    A query that is blank after stripping lists every attraction.
    """
    rows = attractions.select(*cat.ATTRACTION_COLUMNS)
    stripped = (query or "").strip()
    if stripped:
        hits = se.search_all_terms(catalogue_postings(attractions), stripped)
        rows = rows.join(hits.withColumnRenamed("doc_id", "id"), "id", "left_semi")
    return cat.page(rows, [F.col("id")], page, cat.ATTRACTIONS_PER_PAGE)


def search_catalogue(spark: SparkSession, folder: str, query: str | None = "the",
                     page: str | None = "1") -> DataFrame:
    """The public attraction search."""
    return search_catalogue_frame(read_table(spark, folder, "attractions"), query, page)


def attraction_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For every logged search, how many attractions the public search lists.

    The log's queries are answered against the attractions' own posting
    table with the batch search; a query that is blank after stripping lists
    every attraction.
    """
    attractions = read_table(spark, folder, "attractions")
    log = read_table(spark, folder, "request_log").select("request_id", "query")
    counts = se.search_hit_counts(catalogue_postings(attractions), log.withColumn("query", stripped("query")))
    total = attractions.agg(F.count(F.lit(1))).scalar()
    blank = log.select("request_id", is_blank("query").alias("_blank"))
    return counts.join(blank, "request_id").select(
        "request_id", F.when(F.col("_blank"), total).otherwise(F.col("hits")).cast("bigint").alias("attractions"))
