"""Jobs that store, export, refresh and list the corpus index.

Each job reads the stored tables under ``folder``, writes what it must
write to a new folder under the shared checkpoint folder
(:func:`parkline.session.run_folder`) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.operators import files as fl
from parkline.operators import index as ix
from parkline.plans.catalogue import attraction_documents
from parkline.session import run_folder
from parkline.sources import files
from parkline.sources import index_store as st
from parkline.sources.tables import read_table, read_texts


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_texts(spark, folder, "corpus_files")


def build_store(files: DataFrame, out: str) -> str:
    """Index every readable file of ``files`` into ``out``: postings and manifest."""
    st.write_postings(ix.term_frequencies(ix.corpus_documents(files)), f"{out}/postings")
    st.write_manifest(files.select("path", "mtime"), f"{out}/manifest")
    return out


def stored_postings(spark: SparkSession, out: str) -> DataFrame:
    return st.read_postings(spark, f"{out}/postings").select("term", "doc_id", "freq")


def build_index_from_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Index the whole corpus, store postings and manifest, return the stored postings."""
    out = build_store(_corpus(spark, folder), out or run_folder(spark, "index"))
    return stored_postings(spark, out)


def clear_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored index, then empty it; the manifest stays."""
    out = build_store(_corpus(spark, folder), run_folder(spark, "index"))
    # This run made the stored index just now, so it may replace it.
    st.write_postings(st.empty_postings(spark), f"{out}/postings", mode="overwrite")
    return stored_postings(spark, out)


def export_index_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus postings partitioned by term bucket; return them with the bucket."""
    out = run_folder(spark, "index")
    st.write_postings(ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder))), f"{out}/postings")
    return st.read_postings(spark, f"{out}/postings")


def index_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Index every attraction's name and description under its id; return the stored postings."""
    out = run_folder(spark, "catalogue-index")
    docs = attraction_documents(read_table(spark, folder, "attractions"))
    st.write_postings(ix.term_frequencies(docs), f"{out}/postings")
    return stored_postings(spark, out)


def save_index_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the corpus postings as JSON lines; return each written line with its term.

    The export replaces the one written to ``out`` before.
    """
    export = st.export_json(ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder))),
                            out or run_folder(spark, "export"))
    lines = spark.read.text(export)
    name = F.regexp_extract("value", rf"(?s)\A\{{({st.JSON_STRING})", 1)
    return lines.select(F.from_json(F.concat(F.lit('{"t":'), name, F.lit("}")), "t string")["t"].alias("term"),
                        F.col("value").alias("line"))


def load_index_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the corpus postings as JSON lines, then import them as the index stored at ``out``."""
    out = out or run_folder(spark, "loaded-index")
    export = st.export_json(ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder))), f"{out}/export")
    return st.publish_index(spark, f"{out}/index", st.load_json(spark, export))


def restore_index(spark: SparkSession, root: str, export: str, attractions: DataFrame) -> DataFrame:
    """Replace the index at ``root`` by the saved ``export``, then add the attractions' postings.

    Nothing of the old index is kept.  An export that is missing or damaged fails before anything is
    replaced.  The manifest of tracked files is no part of the index and stays as it is.
    """
    restored = st.publish_index(spark, root, st.load_json(spark, export))
    added = ix.term_frequencies(attraction_documents(attractions))
    # Only postings under an attraction's id can be overwritten; the files' postings need no comparison.
    ids = attractions.select(F.col("id").alias("doc_id"))
    merged = fl.upsert_merge(st.postings_under(restored, ids), added)
    return st.publish_index(spark, root, restored.join(ids, "doc_id", "left_anti").unionByName(merged))


def restore_saved_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Recover the search index of files and catalogue from a JSON export.

    The export is that of the indexed corpus; the stored index has taken in changed files since.
    """
    out = out or run_folder(spark, "restored-index")
    build_store(_corpus(spark, folder), f"{out}/corpus")
    indexed = stored_postings(spark, f"{out}/corpus")
    export = st.export_json(indexed, f"{out}/export", "gzip")  # plain, it is several times as large as the index
    st.publish_index(spark, f"{out}/index", fl.reindex_versions(indexed, read_table(spark, folder, "file_versions")))
    return restore_index(spark, f"{out}/index", export, read_table(spark, folder, "attractions"))


def index_text_folder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index every readable file at any depth below ``root``, store postings and manifest, return the postings.

    Document ids come from paths relative to ``root``, so a moved folder keeps them.
    """
    found = files.read_tree(spark, root)
    out = out or run_folder(spark, "folder-index")
    found.write.parquet(f"{out}/files")  # each file is read once
    return stored_postings(spark, build_store(spark.read.parquet(f"{out}/files"), f"{out}/index"))


def dump_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readable dump of the corpus postings; return each line with its term.

    Terms never hold a colon (punctuation is deleted from words), so the
    term is the text before the first colon.
    """
    out = f"{run_folder(spark, 'export')}/dump"
    st.write_dump(ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder))), out)
    lines = spark.read.text(out)
    return lines.select(F.substring_index("value", ":", 1).alias("term"), F.col("value").alias("line"))


def list_directory(spark: SparkSession, folder: str, directory: str = "/corpus/reviews/train/neg",
                   n: int = 249) -> DataFrame:
    """The first ``n`` files directly inside ``directory``, in path order."""
    return fl.list_directory(_corpus(spark, folder), directory, n)


def filter_sequence_range(spark: SparkSession, folder: str, lo: int = 4000, hi: int = 4250) -> DataFrame:
    """Corpus files whose leading number lies in ``[lo, hi)``, at most ``hi - lo`` per folder."""
    return fl.filter_sequence_range(_corpus(spark, folder), lo, hi)


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every path of the indexed corpus and of the newer listing."""
    return fl.changed_files(_corpus(spark, folder).select("path", "mtime"),
                            read_table(spark, folder, "file_listing"))


def upsert_postings(spark: SparkSession, folder: str, mode: str = "merge") -> DataFrame:
    """The corpus postings with the newest readable version of every changed file folded in."""
    old = ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder)))
    return fl.reindex_versions(old, read_table(spark, folder, "file_versions"), mode)


def upsert_postings_replace(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`upsert_postings`, dropping each changed file's old postings first."""
    return upsert_postings(spark, folder, "replace")


def refresh_store(spark: SparkSession, source: str, listing: DataFrame, versions: DataFrame,
                  out: str) -> str:
    """One polling pass: reindex modified files of the store at ``source`` into ``out``.

    Only paths whose listing time differs from the manifest's are read from
    ``versions`` (a semi-join on the modified paths), and they are merged into
    the old postings.  The manifest keeps every old path and takes the
    listing's time for the modified ones.
    """
    manifest = st.read_manifest(spark, f"{source}/manifest")
    changes = fl.changed_files(manifest, listing.select("path", "mtime"))
    modified = changes.where(F.col("status") == fl.MODIFIED).select("path", "new_mtime")
    content = versions.join(modified.select("path"), "path", "left_semi")
    old = st.read_postings(spark, f"{source}/postings")
    st.write_postings(fl.reindex_versions(old, content, "merge"), f"{out}/postings")
    updated = (manifest.join(modified, "path", "left")
               .select("path", F.coalesce("new_mtime", "mtime").alias("mtime")))
    st.write_manifest(updated, f"{out}/manifest")
    return out


def refresh_index_from_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored index, then refresh it from the newer listing; return the refreshed postings."""
    root = run_folder(spark, "index")
    build_store(_corpus(spark, folder), f"{root}/v0")
    refresh_store(spark, f"{root}/v0", read_table(spark, folder, "file_listing"),
                  read_table(spark, folder, "file_versions"), f"{root}/v1")
    return stored_postings(spark, f"{root}/v1")


def refreshed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest a polling pass leaves behind: every indexed path, with the
    listing's time for the modified ones."""
    root = run_folder(spark, "index")
    build_store(_corpus(spark, folder), f"{root}/v0")
    refresh_store(spark, f"{root}/v0", read_table(spark, folder, "file_listing"),
                  read_table(spark, folder, "file_versions"), f"{root}/v1")
    return st.read_manifest(spark, f"{root}/v1/manifest")


def refresh_changed_postings(spark: SparkSession, folder: str) -> DataFrame:
    """What one polling pass adds to or overwrites in the stored index."""
    manifest = _corpus(spark, folder).select("path", "mtime")
    changes = fl.changed_files(manifest, read_table(spark, folder, "file_listing"))
    modified = changes.where(F.col("status") == fl.MODIFIED).select("path")
    content = read_table(spark, folder, "file_versions").join(modified, "path", "left_semi")
    old = ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder)))
    return fl.changed_postings(old, content)
