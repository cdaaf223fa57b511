"""Building and summarizing the inverted index.

The index is a flat table ``postings(term, doc_id, freq)``, unique on
``(term, doc_id)``.  Keeping it flat means a very common term is spread over
as many rows, tasks and files as it has documents, instead of one huge list.
The nested one-list-per-term form exists only as an export view
(:func:`build_index`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkline.functions.text import (CORPUS_ROOT, WORD_PATTERN, document_id, has_non_ascii,
                                     normalize_word, tokens, words)

POSTINGS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("freq", T.LongType()),
])


def document_ids(corpus_files: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``(path, doc_id)`` for every file, readable or not."""
    return corpus_files.select("path", document_id("path", root).alias("doc_id"))


def corpus_documents(corpus_files: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``(doc_id, path, text)`` of every readable file (text not null).

    Empty and white-space-only files are kept; they just have no tokens.
    """
    return (corpus_files.where(F.col("text").isNotNull())
            .select(document_id("path", root).alias("doc_id"), "path", "text"))


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``(doc_id, pos, token)``, ``pos`` from 1.

    The text is exploded first and each word normalized afterwards, which
    keeps the per-word work in generated code rather than in an interpreted
    higher-order function.
    """
    exploded = docs.select(
        F.col(id_col).alias("doc_id"), F.posexplode(words(text_col)).alias("pos0", "word"))
    return exploded.select("doc_id", (F.col("pos0") + 1).cast("int").alias("pos"),
                           normalize_word("word").alias("token"))


def term_frequencies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(term, doc_id, freq)``: how often each term occurs in each document.

    A document is one row, so its terms are counted within the row and nothing
    is shuffled: equal terms stand together once sorted, and each run of them,
    from one start to the next, is one count. Document ids are unique.
    """
    sorted_terms = docs.where(F.col(text_col).rlike(WORD_PATTERN)).select(
        F.col(id_col).alias("doc_id"), F.sort_array(tokens(text_col)).alias("terms"))
    n = F.size("terms")
    starts = F.filter(F.sequence(F.lit(0), n - 1),
                      lambda i: (i == 0) | (F.get("terms", i) != F.get("terms", i - 1)))
    runs = sorted_terms.select("doc_id", "terms", F.concat(starts, F.array(n)).alias("cuts"))
    counts = F.transform(F.sequence(F.lit(0), F.size("cuts") - 2), lambda k: F.struct(
        F.get("terms", F.get("cuts", k)).alias("term"),
        (F.get("cuts", k + 1) - F.get("cuts", k)).cast("long").alias("freq")))
    return runs.select("doc_id", F.explode(counts).alias("run")).select("run.term", "doc_id", "run.freq")


def build_index(postings: DataFrame) -> DataFrame:
    """One row per term with its posting list sorted by ``doc_id``.

    ``postings`` is ``ARRAY<STRUCT<doc_id, freq>>`` and ``doc_count`` its
    length.  This is the export form; a term's whole list is one row by
    definition, so keep the flat table for anything else.
    """
    return (postings.groupBy("term")
            .agg(F.sort_array(F.collect_list(F.struct("doc_id", "freq"))).alias("postings"))
            .select("term", "postings", F.size("postings").cast("bigint").alias("doc_count")))


def document_frequency(postings: DataFrame) -> DataFrame:
    """``(term, doc_count, total_freq)`` for every term."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"),
                                        F.sum("freq").alias("total_freq"))


def top_terms(postings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms held by the most documents, ties by term.

    Planned as a distributed top-k (each task keeps its best ``k``); only the
    final ``k`` rows are numbered.
    """
    best = document_frequency(postings).orderBy(F.desc("doc_count"), F.asc("term")).limit(max(k, 0))
    return _number_small(best, [F.desc("doc_count"), F.asc("term")]).select(
        "rank", "term", "doc_count")


def _number_small(df: DataFrame, order: list) -> DataFrame:
    """Number the rows of an already limited, small DataFrame from 1."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def index_statistics(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """One-row summary of a corpus and its index.

    Two global aggregates (documents, postings) combined through a scalar
    subquery, so no cross join is planned.
    """
    doc_stats = docs.agg(F.struct(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(has_non_ascii("text")).alias("non_ascii_documents")).alias("s"))
    per_term = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"),
                                            F.sum("freq").alias("n_tokens"))
    term_stats = per_term.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("terms"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce(F.sum(F.when(F.col("term") == "", F.col("n_docs"))), F.lit(0))
        .cast("bigint").alias("empty_term_documents"))
    s = doc_stats.scalar()
    return term_stats.select(
        s["documents"].alias("documents"), "tokens", "terms", "postings", "empty_term_documents",
        s["non_ascii_documents"].alias("non_ascii_documents"),
        F.when(s["documents"] > 0, F.col("tokens") / s["documents"]).cast("double")
        .alias("mean_tokens"))


def approx_document_frequency(postings: DataFrame, n_documents: Column, eps: float = 0.001,
                              delta: float = 1e-9, seed: int = 7) -> DataFrame:
    """Estimated document count per term from a count-min sketch.

    Each posting adds one to ``depth`` counters, one per hash row; a term's
    estimate is the least of its counters.  The estimate never falls below the
    exact count.  It exceeds it by more than ``eps * n_documents`` in a given
    row with probability at most ``1/e``, so in all rows with probability at
    most ``delta``.  The sketch has at most ``depth * width`` counters however
    large the corpus grows: ``width`` is ``e * postings / (eps * documents)``,
    which depends on the mean number of distinct terms per document, not on
    the number of documents.
    """
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    mass = postings.agg(F.count(F.lit(1)).alias("m")).scalar()
    width = F.greatest(F.lit(1), F.ceil(F.lit(math.e) * mass / (F.lit(eps) * n_documents)))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")

    def bucket(term_col: Column) -> Column:
        return F.pmod(F.xxhash64(term_col, F.col("row"), F.lit(seed)), width.cast("bigint"))

    hashed = postings.select("term", rows).select("term", "row", bucket(F.col("term")).alias("b"))
    counters = hashed.groupBy("row", "b").agg(F.count(F.lit(1)).alias("c"))
    probes = postings.select("term").distinct().select("term", rows).select(
        "term", "row", bucket(F.col("term")).alias("b"))
    return (probes.join(counters, ["row", "b"]).groupBy("term")
            .agg(F.min("c").alias("est_docs")))
