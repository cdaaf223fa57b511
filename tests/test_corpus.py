"""Text-index jobs against reference SQL and hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from parkline.operators import index as ix
from parkline.plans import corpus
from compare import spark_rows

SQL_CHECKED = ["term_frequencies", "tokenize_corpus", "assign_document_ids", "scan_text_files",
               "document_frequency", "top_terms", "search_term", "term_postings",
               "search_all_terms", "build_index", "search_batch", "search_hit_counts", "top_queries"]


# Hand-worked documents: punctuation glued to words, the empty term,
# non-ASCII letters, blank and null text.
HAND_DOCS = [(1, "High-speed ride, RIDE!"), (2, "wait -- don't<br />stop"),
             (3, "ÉTÉ «x» $5+a_b"), (4, " \t\n "), (5, None)]


@pytest.fixture()
def hand_postings(spark):
    docs = spark.createDataFrame(HAND_DOCS, "doc_id bigint, text string")
    return ix.term_frequencies(docs)


def test_hand_term_counts(hand_postings):
    got = sorted(spark_rows(hand_postings))
    assert got == sorted([("highspeed", 1, 1), ("ride", 1, 2), ("wait", 2, 1), ("", 2, 1),
                          ("dontbr", 2, 1), ("stop", 2, 1), ("ÉtÉ", 3, 1), ("«x»", 3, 1),
                          ("5ab", 3, 1)])


def test_frequencies_sum_to_tokens(spark, sf_dir):
    toks = corpus.tokenize_corpus(spark, sf_dir).groupBy("doc_id").count()
    tf = corpus.term_frequencies(spark, sf_dir).groupBy("doc_id").agg(F.sum("freq").alias("s"))
    assert toks.join(tf, "doc_id", "full").where("count is null or s is null or count != s").count() == 0


def test_build_index_explodes_back(spark, sf_dir):
    built = corpus.build_index(spark, sf_dir)
    back = built.select("term", F.inline("postings"))
    tf = corpus.term_frequencies(spark, sf_dir)
    assert back.exceptAll(tf).count() == 0 and tf.exceptAll(back).count() == 0
    assert built.where("doc_count < 1").count() == 0


def test_approx_document_frequency_bounds(spark, sf_dir):
    est = corpus.approx_document_frequency(spark, sf_dir)
    exact = corpus.document_frequency(spark, sf_dir)
    n = corpus.scan_text_files(spark, sf_dir).count()
    j = exact.join(est, "term", "full")
    assert j.where("est_docs is null or doc_count is null").count() == 0
    assert j.where(F.col("est_docs") < F.col("doc_count")).count() == 0
    assert j.where(F.col("est_docs") > F.col("doc_count") + 0.001 * n).count() == 0


def test_search_filters_before_postings_are_shuffled(spark, small_dir, tmp_path):
    pieces = spark.read.parquet(f"{small_dir}/corpus_files.parquet").repartition(4 * spark.sparkContext.defaultParallelism)
    pieces.write.parquet(f"{tmp_path}/corpus_files.parquet")
    plan = corpus.search_all_terms(spark, str(tmp_path), "the movie")._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("LeftSemi"):]  # what happens to the postings before they are filtered
    assert "explode" in below and "Aggregate" not in below and "Repartition" not in plan
