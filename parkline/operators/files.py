"""Tracking a folder tree of text files: listings, change detection and
folding new file versions into the posting table.

A file is identified by its path; its document id comes from the path
alone (:func:`parkline.functions.text.document_id`), so a changed file keeps
its id.  Two upsert modes exist:

* ``merge``: new counts overwrite old ones, and terms a document lost stay
  indexed (a reindex never removes postings);
* ``replace``: all postings of a changed document are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkline.functions.text import CORPUS_ROOT, document_id
from parkline.operators.index import term_frequencies

MODIFIED, UNCHANGED, MISSING, NEW = "modified", "unchanged", "missing", "new"
# Leading ASCII digits, then any characters, then an underscore.
SEQUENCE_NAME = r"^([0-9]+)[^_]*_"


def file_name(path) -> F.Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def parent_folder(path) -> F.Column:
    """The part of a path before its last ``/`` (empty when there is none)."""
    whole = F.col(path) if isinstance(path, str) else path
    before = F.length(whole) - F.length(file_name(whole)) - 1
    return F.when(~whole.contains("/"), "").otherwise(F.substr(whole, F.lit(1), before))


def list_directory(files: DataFrame, folder: str, n: int = 249) -> DataFrame:
    """``(path, mtime)`` of the first ``n`` files directly inside ``folder``, in path order.

    The prefix test is pushed to the scan; the first ``n`` are a distributed
    top-k, each task keeping at most ``n`` rows.
    """
    prefix = folder + "/"
    inside = files.where(F.col("path").startswith(prefix)).where(
        ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/"))
    return inside.select("path", "mtime").orderBy("path").limit(max(n, 0))


def filter_sequence_range(files: DataFrame, lo: int = 4000, hi: int = 4250) -> DataFrame:
    """Files whose name starts with a number in ``[lo, hi)``, at most ``hi - lo`` per folder.

    ``number`` is the value of the leading digits of a name that has an
    underscore somewhere after them.  Within each folder the first
    ``hi - lo`` qualifying paths in path order are kept.  The per-folder
    limit is a ``row_number`` filter, which Spark plans with a partial group
    limit before the shuffle, so a folder holding most files sends at most
    ``hi - lo`` rows per task.
    """
    named = files.select("path", parent_folder("path").alias("folder"),
                         F.regexp_extract(file_name("path"), SEQUENCE_NAME, 1).alias("digits"))
    numbered = named.where(F.col("digits") != "").select(
        "path", "folder", F.col("digits").try_cast("bigint").alias("number"))
    in_range = numbered.where((F.col("number") >= lo) & (F.col("number") < hi))
    width = hi - lo
    if width <= 0:
        return in_range.limit(0)
    rank = F.row_number().over(Window.partitionBy("folder").orderBy("path"))
    return in_range.withColumn("_rank", rank).where(F.col("_rank") <= width).drop("_rank")


def changed_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """``(path, status, old_mtime, new_mtime)`` for every path in either input."""
    old = manifest.select("path", F.col("mtime").alias("old_mtime"), F.lit(True).alias("_old"))
    new = listing.select("path", F.col("mtime").alias("new_mtime"), F.lit(True).alias("_new"))
    both = old.join(new, "path", "full")
    status = (F.when(F.col("_old").isNull(), F.lit(NEW))
              .when(F.col("_new").isNull(), F.lit(MISSING))
              .when(F.col("old_mtime") == F.col("new_mtime"), F.lit(UNCHANGED))
              .otherwise(F.lit(MODIFIED)))
    return both.select("path", status.alias("status"), "old_mtime", "new_mtime")


def latest_readable_versions(versions: DataFrame) -> DataFrame:
    """``(path, version, text)``: each path's highest version with non-null text.

    Re-delivered copies are identical rows, so they do not change the
    result.  ``max_by`` is combined partially in every task, so a path with
    many versions never gathers them in one place.
    """
    readable = versions.where(F.col("text").isNotNull())
    best = readable.groupBy("path").agg(F.max_by(F.struct("version", "text"), "version").alias("v"))
    return best.select("path", F.col("v.version").alias("version"), F.col("v.text").alias("text"))


def version_documents(latest: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``(doc_id, text)`` of file versions, ids from their paths."""
    return latest.select(document_id("path", root).alias("doc_id"), "text")


def upsert_merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keyed union on ``(term, doc_id)``: new rows win, other old rows stay."""
    kept = (old.select("term", "doc_id", "freq")
            .join(new.select("term", "doc_id"), ["term", "doc_id"], "left_anti")
            .select("term", "doc_id", "freq"))
    return kept.unionByName(new.select("term", "doc_id", "freq"))


def upsert_replace(old: DataFrame, new: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Drop every old row of a changed document, then add the new rows."""
    kept = (old.select("term", "doc_id", "freq").join(changed_ids.select("doc_id"), "doc_id", "left_anti")
            .select("term", "doc_id", "freq"))
    return kept.unionByName(new.select("term", "doc_id", "freq"))


def reindex_versions(old: DataFrame, versions: DataFrame, mode: str = "merge",
                     root: str = CORPUS_ROOT) -> DataFrame:
    """Fold the newest readable version of each changed file into ``old``."""
    docs = version_documents(latest_readable_versions(versions), root)
    new = term_frequencies(docs)
    if mode == "merge":
        return upsert_merge(old, new)
    if mode == "replace":
        return upsert_replace(old, new, docs.select("doc_id"))
    raise ValueError(f"unknown upsert mode {mode!r}")


def changed_postings(old: DataFrame, versions: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``(term, doc_id, path, old_freq, new_freq)``: what folding ``versions`` into
    ``old`` in merge mode adds or overwrites.

    Only keys whose count is new or different appear; unchanged counts and
    kept old rows do not.
    """
    latest = latest_readable_versions(versions)
    docs = latest.select(document_id("path", root).alias("doc_id"), "path", "text")
    new = term_frequencies(docs.select("doc_id", "text")).join(docs.select("doc_id", "path"), "doc_id")
    before = old.select("term", "doc_id", F.col("freq").alias("old_freq"))
    joined = new.join(before, ["term", "doc_id"], "left")
    return (joined.where(~F.col("old_freq").eqNullSafe(F.col("freq")))
            .select("term", "doc_id", "path", "old_freq", F.col("freq").alias("new_freq")))
