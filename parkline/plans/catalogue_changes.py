"""Jobs that apply admin forms to the stored catalogue.

Each job writes the outcome of every form and the new table to a new folder
under the shared checkpoint folder, then returns what the job is asked for,
read back from what it wrote, so the returned rows and the stored table
cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.operators import changes as ch
from parkline.operators import history, index_sync
from parkline.operators.index import term_frequencies
from parkline.operators.replay import apply_admin_forms
from parkline.plans.catalogue import attraction_documents
from parkline.session import checkpoint_root, run_folder
from parkline.sources import index_store as st
from parkline.sources.tables import read_table


def _store(spark: SparkSession, job: str, outcomes: DataFrame, table: DataFrame,
           table_name: str) -> tuple[DataFrame, DataFrame]:
    out = run_folder(spark, job)
    outcomes.write.parquet(f"{out}/outcomes")
    table.write.parquet(f"{out}/{table_name}")
    return spark.read.parquet(f"{out}/outcomes"), spark.read.parquet(f"{out}/{table_name}")


def validate_attractions(spark: SparkSession, folder: str) -> DataFrame:
    """First error of every attraction create and edit form, or null."""
    return ch.validate_attractions(read_table(spark, folder, "attraction_forms"))


def insert_attractions(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and stored values of every create form; accepted ones are appended."""
    outcomes, table = ch.insert_attractions(read_table(spark, folder, "attraction_forms"),
                                            read_table(spark, folder, "attractions"))
    return _store(spark, "insert_attractions", outcomes, table, "attractions")[0]


def update_attractions(spark: SparkSession, folder: str) -> DataFrame:
    """Every attraction after the accepted edit forms."""
    outcomes, table = ch.update_attractions(read_table(spark, folder, "attraction_forms"),
                                            read_table(spark, folder, "attractions"))
    return _store(spark, "update_attractions", outcomes, table, "attractions")[1].select(
        "id", "name", "description", "availability", "max_seats", "created_at")


def delete_attractions(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every attraction delete form; deleted ids leave the table."""
    outcomes, table = ch.delete_attractions(read_table(spark, folder, "attraction_forms"),
                                            read_table(spark, folder, "attractions"),
                                            read_table(spark, folder, "sessions"))
    return _store(spark, "delete_attractions", outcomes, table, "attractions")[0].select(
        "request_id", "attraction_id", "outcome")


def upsert_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and resulting values of every session create and post form."""
    outcomes, table = ch.upsert_sessions(read_table(spark, folder, "session_forms"),
                                         read_table(spark, folder, "sessions"),
                                         read_table(spark, folder, "attractions"))
    return _store(spark, "upsert_sessions", outcomes, table, "sessions")[0]


def patch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every session after the accepted patch forms."""
    outcomes, table = ch.patch_sessions(read_table(spark, folder, "session_forms"),
                                        read_table(spark, folder, "sessions"),
                                        read_table(spark, folder, "attractions"))
    return _store(spark, "patch_sessions", outcomes, table, "sessions")[1].select(
        "id", "attraction_id", "start_time", "duration", "available_spots", "capacity", "end_time")


def delete_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every session delete form; deleted ids leave the table."""
    outcomes, table = ch.delete_sessions(read_table(spark, folder, "session_forms"),
                                         read_table(spark, folder, "sessions"),
                                         read_table(spark, folder, "bookings"))
    return _store(spark, "delete_sessions", outcomes, table, "sessions")[0].select(
        "request_id", "session_id", "outcome")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the catalogue tables breaking a declared rule."""
    return ch.check_constraints(*[read_table(spark, folder, t)
                                  for t in ("accounts", "attractions", "sessions", "bookings")])


def replay_admin_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replay every admin form against the catalogue; write the final tables and
    return the outcome of every form."""
    checkpoint_root(spark)
    out = out or run_folder(spark, "replay_admin_changes")
    outcomes, attractions, sessions = apply_admin_forms(
        read_table(spark, folder, "attraction_forms"), read_table(spark, folder, "session_forms"),
        read_table(spark, folder, "attractions"), read_table(spark, folder, "sessions"),
        read_table(spark, folder, "bookings"))
    attractions.write.parquet(f"{out}/attractions")
    sessions.write.parquet(f"{out}/sessions")
    outcomes.write.parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def attraction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each attraction went through as forms were applied, and when it held."""
    return history.attraction_history(*[read_table(spark, folder, t) for t in ("attraction_forms", "attractions", "sessions")])


def notify_rescheduled_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Held bookings whose session moved to another time or attraction, with the account's address."""
    return history.rescheduled_bookings(*[read_table(spark, folder, t)
                                          for t in ("session_forms", "sessions", "attractions", "bookings", "accounts")])


def sync_catalogue_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all attraction forms, bring the search index in line, and return the postings that changed.

    Writes the new attractions table and publishes the updated index below ``out``. An attraction made by a
    form is named by the form's ``request_id``, any other by its own id.
    """
    out = out or run_folder(spark, "sync_catalogue_index")
    forms, old = read_table(spark, folder, "attraction_forms"), read_table(spark, folder, "attractions")
    index = st.publish_index(spark, f"{out}/index", term_frequencies(attraction_documents(old)))
    _, edited = ch.update_attractions(forms, old)
    deletes, _ = ch.delete_attractions(forms, old, read_table(spark, folder, "sessions"))
    gone = deletes.where(F.col("outcome") == ch.DELETED).select(F.col("attraction_id").alias("id"))
    _, grown = ch.insert_attractions(forms, old)
    created = grown.join(old.select("id"), "id", "left_anti")
    edited.join(gone, "id", "left_anti").select(*ch.ATTRACTION_TABLE).unionByName(created.select(*ch.ATTRACTION_TABLE)).write.parquet(f"{out}/attractions")
    new = spark.read.schema(old.select(*ch.ATTRACTION_TABLE).schema).parquet(f"{out}/attractions")
    index_sync.changed_documents(attraction_documents(old), attraction_documents(new)).write.parquet(f"{out}/changed-documents")
    changed = spark.read.schema("doc_id long, old_text string, new_text string").parquet(f"{out}/changed-documents")
    st.publish_index(spark, f"{out}/index", index_sync.updated_postings(index, changed))
    base = F.coalesce(old.agg(F.max("id")).scalar(), F.lit(0))  # ids of new attractions begin here
    made = F.col("doc_id") > base
    return index_sync.changed_postings(changed).select(
        F.when(made, "created").otherwise("existing").alias("kind"), F.when(made, F.col("doc_id") - base).otherwise(F.col("doc_id")).alias("id"),
        "term", "old_freq", "new_freq")
