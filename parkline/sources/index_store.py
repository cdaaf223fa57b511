"""The stored corpus index: a posting table, a manifest and text exports.

Layout of a stored index (any folder the caller names):

* postings: Parquet ``(term, doc_id, freq)`` partitioned by ``bucket``, a
  fixed hash of the term into 64 parts.  A lookup of one term adds the
  bucket of the literal to its filter, so only that partition's files are
  listed and read.  Rows are rebalanced on the bucket before writing, so a
  task writes files of one bucket only, and adaptive execution splits a
  bucket holding a very common term over several tasks and merges small
  ones; sorting by ``(term, doc_id)`` inside each task lets Parquet
  row-group statistics on ``term`` prune further inside a bucket.
* manifest: Parquet ``(path, mtime)``, the files the index reflects.

Writers never replace existing data unless told to, and never write a path
they read from; callers give every new version its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkline.functions.text import distinct_tokens
from parkline.operators.index import POSTINGS_SCHEMA
from parkline.operators.search import search_all_terms
from parkline.sources import versions

INDEX_BUCKETS = 64
STORED_SCHEMA = T.StructType(POSTINGS_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])
MANIFEST_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                                T.StructField("mtime", T.TimestampType())])


def term_bucket(term, buckets: int = INDEX_BUCKETS) -> Column:
    """The partition of a term: 64-bit xxHash of its UTF-8 bytes modulo ``buckets``."""
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int")


def write_postings(postings: DataFrame, path: str, buckets: int = INDEX_BUCKETS,
                   mode: str = "errorifexists") -> None:
    """Store ``postings`` at the new folder ``path``.

    Existing data is never replaced unless the caller, owning the folder,
    passes ``mode="overwrite"``.
    """
    rows = postings.select("term", "doc_id", "freq", term_bucket("term", buckets).alias("bucket"))
    (rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term", "doc_id")
     .write.mode(mode).partitionBy("bucket").parquet(path))


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """The stored postings with their ``bucket``; an empty index reads as no rows."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select("term", "doc_id", "freq", "bucket")


def postings_under(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``stored`` postings of the documents in ``ids.doc_id``.

    The least and greatest id are part of the filter, so stored blocks without any id between them are not read.
    Files have negative ids and attractions positive ones, so attractions are found without reading files' postings.
    """
    low, high = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    return stored.where(F.col("doc_id").between(low, high)).join(ids, "doc_id", "left_semi")


def lookup_term(spark: SparkSession, path: str, term: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """``(doc_id, freq)`` of one exact term, reading only the term's bucket."""
    stored = read_postings(spark, path)
    return (stored.where((F.col("bucket") == term_bucket(F.lit(term), buckets))
                         & (F.col("term") == F.lit(term)))
            .select("doc_id", "freq"))


def search_stored(spark: SparkSession, path: str, query: str | None,
                  buckets: int = INDEX_BUCKETS) -> DataFrame:
    """``(doc_id)`` of documents holding every token of ``query``, from the stored index.

    The query's distinct tokens are computed on the driver from the query
    text alone (it is a parameter, not data), so the scan carries literal
    term and bucket filters: only the partitions of the query's buckets are
    listed and read, and row-group statistics on ``term`` prune inside them.
    """
    tokens = spark.range(1).select(distinct_tokens(F.lit(query).cast("string")).alias("t")).first()["t"] or []
    if not tokens:
        return spark.createDataFrame([], "doc_id bigint")
    stored = read_postings(spark, path)
    wanted = stored.where(F.col("bucket").isin([term_bucket(F.lit(t), buckets) for t in tokens])
                          & F.col("term").isin(tokens))
    return search_all_terms(wanted.select("term", "doc_id", "freq"), query)


def empty_postings(spark: SparkSession) -> DataFrame:
    """A posting table without rows."""
    return spark.createDataFrame([], POSTINGS_SCHEMA)


def write_manifest(manifest: DataFrame, path: str) -> None:
    manifest.select("path", "mtime").write.parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def _sorted_lists(postings: DataFrame) -> DataFrame:
    """``(term, plist)``: each term's ``(doc_id, freq)`` structs sorted by doc_id.

    A term's whole list becomes one row, which both text formats require.
    """
    return postings.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "freq"))).alias("plist"))


def json_lines(postings: DataFrame) -> DataFrame:
    """``(term, line)``: one JSON object ``{term: [{docId, freq}, ...]}`` per term."""
    lists = _sorted_lists(postings)
    entries = F.transform("plist", lambda p: F.struct(p["doc_id"].alias("docId"), p["freq"].alias("freq")))
    return lists.select("term", F.to_json(F.create_map(F.col("term"), entries)).alias("line"))


def save_json(postings: DataFrame, path: str, compression: str = "none") -> None:
    """Write the index as JSON lines, one object per term, to the new folder ``path``."""
    json_lines(postings).select("line").write.text(path, compression=compression)


def export_json(postings: DataFrame, root: str, compression: str = "none") -> str:
    """Write a JSON export that replaces any earlier one at ``root``; returns its folder.

    Until it is complete, the earlier export stays the current one.
    """
    out = versions.new_folder(root)
    save_json(postings, out, compression)
    versions.publish(postings.sparkSession, root, out)
    return out


def publish_index(spark: SparkSession, root: str, postings: DataFrame) -> DataFrame:
    """Replace the index at ``root`` by ``postings`` in one step, and return it as stored.

    ``postings`` may read the current index.  If they cannot be computed, as for a damaged export, the
    current index stays.
    """
    out = versions.new_folder(root)
    write_postings(postings, out)
    versions.publish(spark, root, out)
    return current_index(spark, root)


def current_index(spark: SparkSession, root: str) -> DataFrame:
    """``(term, doc_id, freq)`` of the index published last at ``root``."""
    return read_postings(spark, versions.current(spark, root)).select("term", "doc_id", "freq")


# A JSON string (possessive, so that long ones cost no stack), and a member from term to postings.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_MEMBER = rf"(?s){JSON_STRING}\s*+:\s*+\[[^\]]*+\]"
_STRICT = {"mode": "FAILFAST"}


def parse_json_terms(text: DataFrame) -> DataFrame:
    """``(term, doc_id, freq)`` of the JSON objects from term to postings in ``text.value``.

    Terms may be of any length: they are cut out as strings first, since JSON parsers bound the length of
    member names.  Text that is no such object, as a damaged or cut-off line, raises an error; ``null`` and
    blank text hold nothing.
    """
    rest = F.regexp_replace("value", JSON_MEMBER, "@")
    whole = rest.rlike(r"\A\s*\{\s*(@\s*(,\s*@\s*)*+)?\}\s*\z") | rest.rlike(r"\A\s*(null)?\s*\z")
    shown = F.concat(F.lit("not a JSON object from term to postings: "), F.substring("value", 1, 80))
    members = F.when(whole, F.regexp_extract_all("value", F.lit(JSON_MEMBER), 0)).otherwise(F.raise_error(shown))
    member = text.select(F.explode(members).alias("m")).select(
        "m", F.regexp_extract("m", rf"(?s)\A({JSON_STRING})", 1).alias("name"))
    term = F.from_json(F.concat(F.lit('{"t":'), F.col("name"), F.lit("}")), "t string", _STRICT)["t"]
    postings = F.regexp_replace(F.expr("substring(m, length(name) + 1)"), r"\A\s*:\s*", "")
    parsed = member.select(term.alias("term"), F.from_json(postings, "array<struct<docId: bigint, freq: bigint>>",
                                                           _STRICT).alias("plist"))
    missing = F.exists("plist", lambda p: p["docId"].isNull() | p["freq"].isNull())
    # Checked inside inline: of a plain column, Spark would first filter out empty lists, parsing each list again.
    checked = F.when(missing, F.raise_error(F.lit("a posting lacks its document or count"))).otherwise(F.col("plist"))
    return parsed.select("term", F.inline(checked)).select("term", F.col("docId").alias("doc_id"), "freq")


def load_json(spark: SparkSession, path: str, form: str = "lines") -> DataFrame:
    """Postings ``(term, doc_id, freq)`` read from a JSON export.

    ``form="lines"`` reads one object per line, as :func:`save_json` writes.
    ``form="document"`` reads files that each hold one object from term to
    list, possibly indented over many lines, or the literal ``null`` of an
    empty index.  A missing path raises, and so does text that cannot be parsed.
    """
    if form == "lines":
        text = spark.read.text(path)
    elif form == "document":
        text = spark.read.text(path, wholetext=True)
    else:
        raise ValueError(f"unknown JSON form {form!r}")
    return parse_json_terms(text)


def dump_lines(postings: DataFrame) -> DataFrame:
    """``(term, line)`` in term order: ``term: (doc D, freq F) (doc D, freq F) `` per term.

    A distributed sort reads its input twice, first to sample it, so lists are sorted and lines made from them after.
    """
    lists = _sorted_lists(postings).orderBy("term")
    parts = F.transform("plist", lambda p: F.format_string("(doc %d, freq %d) ", p["doc_id"], p["freq"]))
    return lists.select("term", F.concat(F.col("term"), F.lit(": "), F.array_join(parts, "")).alias("line"))


def write_dump(postings: DataFrame, path: str) -> None:
    """Write the readable dump as text, lines in term order across the part files."""
    dump_lines(postings).select("line").write.text(path)
