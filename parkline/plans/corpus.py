"""Text-index jobs over a deployment's corpus table.

Each job takes a session and the folder holding the stored tables, reads
``corpus_files(path, mtime, text)`` (and, for the search jobs, the request
log) and returns a lazy DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.llm.storing import stored
from parkline.operators import index as ix
from parkline.operators import search as se
from parkline.operators.ranking import rank_matches
from parkline.sources.tables import read_table, read_texts


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_texts(spark, folder, "corpus_files")


def corpus_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequencies of every readable corpus file."""
    return ix.term_frequencies(ix.corpus_documents(_corpus(spark, folder)))


def scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Readable corpus files as documents ``(doc_id, path, text)``."""
    return ix.corpus_documents(_corpus(spark, folder))


def assign_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, doc_id)`` for every corpus file, readable or not."""
    return ix.document_ids(_corpus(spark, folder))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, pos, token)``: one row per word occurrence."""
    return ix.tokenize(ix.corpus_documents(_corpus(spark, folder)))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, freq)`` over the whole corpus."""
    return corpus_postings(spark, folder)


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """One posting list per term, sorted by document id."""
    return ix.build_index(corpus_postings(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_count, total_freq)`` for every term."""
    return ix.document_frequency(corpus_postings(spark, folder))


def top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms held by the most documents."""
    return ix.top_terms(corpus_postings(spark, folder), k)


def index_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of documents, tokens, terms and postings."""
    docs = ix.corpus_documents(_corpus(spark, folder))
    return ix.index_statistics(docs, ix.term_frequencies(docs))


def approx_document_frequency(spark: SparkSession, folder: str, eps: float = 0.001) -> DataFrame:
    """Document count per term from a count-min sketch, within ``eps`` of the corpus size."""
    docs = ix.corpus_documents(_corpus(spark, folder))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return ix.approx_document_frequency(ix.term_frequencies(docs), n_docs, eps)


def search_term(spark: SparkSession, folder: str, term: str = "movie") -> DataFrame:
    """Documents holding one exact term."""
    return se.search_term(corpus_postings(spark, folder), term)


def term_postings(spark: SparkSession, folder: str, term: str = "movie") -> DataFrame:
    """Documents and counts of one exact term."""
    return se.term_postings(corpus_postings(spark, folder), term)


def search_all_terms(spark: SparkSession, folder: str, query: str | None = "The movie, is") -> DataFrame:
    """Documents holding every token of ``query``."""
    return se.search_all_terms(corpus_postings(spark, folder), query)


def _stored_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus postings written once, compressed, below the shared checkpoint folder.

    The batch searches read them several times; the corpus is tokenized once.
    """
    return stored(corpus_postings(spark, folder), "search-postings")


def search_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged search request answered against the corpus."""
    log = read_table(spark, folder, "request_log").select("request_id", "query")
    return se.search_batch(_stored_postings(spark, folder), log)


def search_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of matching documents of every logged request."""
    log = read_table(spark, folder, "request_log").select("request_id", "query")
    return se.search_hit_counts(_stored_postings(spark, folder), log)


def top_queries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent logged query forms."""
    return se.top_queries(read_table(spark, folder, "request_log").select("query"), k)


def rank_search_results(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The first page of every distinct logged query, best match first."""
    log = read_table(spark, folder, "request_log").select("query")
    return rank_matches(_stored_postings(spark, folder), log, k)
