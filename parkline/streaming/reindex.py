"""Folding a stream of file versions into the stored corpus index.

The stream delivers ``(path, version, mtime, text)`` rows, roughly in time
order, some late and some delivered twice.  The result must not depend on
batch boundaries or arrival order, so each batch keeps a small table of what
the stream has decided so far and writes a complete index next to it:

* merge mode keeps, per ``(term, doc_id)``, the count from the highest
  version holding the term (``streamed``: term, doc_id, version, freq);
* replace mode keeps, per document, its highest readable version
  (``docs``: doc_id, version) and that version's postings (``streamed``).

The index is the starting index with the streamed keys (merge) or streamed
documents (replace) swapped in.  Batch ``n`` reads the tables of batch
``n - 1`` and writes a fresh folder of its own, never a path it reads, and
commits it to an append-only log (:mod:`parkline.streaming.commits`), so a
batch replayed after a failure writes the same rows again elsewhere and
nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkline.functions.text import CORPUS_ROOT, document_id, normalize_word, words
from parkline.sources import index_store as st
from parkline.streaming import commits
from parkline.streaming.sources import run_available

STREAMED_MERGE = T.StructType([T.StructField("term", T.StringType()), T.StructField("doc_id", T.LongType()),
                               T.StructField("version", T.LongType()), T.StructField("freq", T.LongType())])
STREAMED_DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("version", T.LongType())])
def _versioned_counts(docs: DataFrame) -> DataFrame:
    """``(term, doc_id, version, freq)`` of ``(doc_id, version, text)`` rows."""
    ws = docs.select("doc_id", "version", F.explode(words("text")).alias("w"))
    return (ws.select(normalize_word("w").alias("term"), "doc_id", "version")
            .groupBy("term", "doc_id", "version").agg(F.count(F.lit(1)).alias("freq")))


def _highest(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per ``keys``, the row with the highest version (ties are identical copies)."""
    best = df.groupBy(*keys).agg(F.max_by(F.struct("version", *value_cols), "version").alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in ["version", *value_cols]])


def _previous(spark: SparkSession, chain: commits.Chain, batch_id: int, name: str,
              schema: T.StructType) -> DataFrame:
    prev = chain.previous(batch_id)
    if prev is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{prev}/{name}")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, chain: commits.Chain, base: str,
                corpus_root: str = CORPUS_ROOT) -> None:
    """Fold one batch in merge mode and write its tables and complete index."""
    docs = (batch.where(F.col("text").isNotNull()).dropDuplicates(["path", "version"])
            .select(document_id("path", corpus_root).alias("doc_id"), "version", "text"))
    fresh = _highest(_versioned_counts(docs), ["term", "doc_id"], ["freq"])
    prev = _previous(spark, chain, batch_id, "streamed", STREAMED_MERGE)
    streamed = _highest(prev.unionByName(fresh), ["term", "doc_id"], ["freq"])
    out = commits.attempt_folder(chain.root, batch_id)
    streamed.write.parquet(f"{out}/streamed")
    streamed = spark.read.schema(STREAMED_MERGE).parquet(f"{out}/streamed")
    base_rows = st.read_postings(spark, f"{base}/postings").select("term", "doc_id", "freq")
    kept = base_rows.join(streamed.select("term", "doc_id"), ["term", "doc_id"], "left_anti")
    st.write_postings(kept.select("term", "doc_id", "freq").unionByName(
        streamed.select("term", "doc_id", "freq")), f"{out}/index")
    chain.commit(batch_id, out)


def replace_batch(spark: SparkSession, batch: DataFrame, batch_id: int, chain: commits.Chain, base: str,
                  corpus_root: str = CORPUS_ROOT) -> None:
    """Fold one batch in replace mode and write its tables and complete index."""
    readable = batch.where(F.col("text").isNotNull()).select(
        document_id("path", corpus_root).alias("doc_id"), "version", "text")
    latest = _highest(readable, ["doc_id"], ["text"])
    prev_docs = _previous(spark, chain, batch_id, "docs", STREAMED_DOCS)
    prev_rows = _previous(spark, chain, batch_id, "streamed", st.POSTINGS_SCHEMA)
    prior = prev_docs.select("doc_id", F.col("version").alias("_prior"))
    winners = (latest.join(prior, "doc_id", "left")
               .where(F.col("_prior").isNull() | (F.col("version") > F.col("_prior")))
               .select("doc_id", "version", "text"))
    docs = (prev_docs.join(winners.select("doc_id"), "doc_id", "left_anti")
            .unionByName(winners.select("doc_id", "version")))
    new_rows = _versioned_counts(winners).select("term", "doc_id", "freq")
    rows = (prev_rows.join(winners.select("doc_id"), "doc_id", "left_anti")
            .select("term", "doc_id", "freq").unionByName(new_rows))
    out = commits.attempt_folder(chain.root, batch_id)
    docs.write.parquet(f"{out}/docs")
    rows.write.parquet(f"{out}/streamed")
    docs = spark.read.schema(STREAMED_DOCS).parquet(f"{out}/docs")
    rows = spark.read.schema(st.POSTINGS_SCHEMA).parquet(f"{out}/streamed")
    base_rows = st.read_postings(spark, f"{base}/postings").select("term", "doc_id", "freq")
    kept = base_rows.join(docs.select("doc_id"), "doc_id", "left_anti").select("term", "doc_id", "freq")
    st.write_postings(kept.unionByName(rows), f"{out}/index")
    chain.commit(batch_id, out)


def current_index(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The index after the last committed batch (the starting index before any)."""
    last = commits.last_folder(spark, root, f"{root}/checkpoint")
    path = f"{base}/postings" if last is None else f"{last}/index"
    return st.read_postings(spark, path).select("term", "doc_id", "freq")


def reindex_query(spark: SparkSession, versions: DataFrame, root: str, base: str, mode: str = "merge",
                  corpus_root: str = CORPUS_ROOT):
    """A ``DataStreamWriter`` folding ``versions`` into the index stored at ``base``."""
    fold = {"merge": merge_batch, "replace": replace_batch}[mode]
    chain = commits.Chain(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fold(spark, batch, batch_id, chain, base, corpus_root)

    return versions.writeStream.foreachBatch(apply)


def run_reindex(spark: SparkSession, versions: DataFrame, root: str, base: str, mode: str = "merge",
                corpus_root: str = CORPUS_ROOT) -> DataFrame:
    """Fold everything available now into the index; return the current index."""
    run_available(reindex_query(spark, versions, root, base, mode, corpus_root), f"{root}/checkpoint")
    return current_index(spark, root, base)
