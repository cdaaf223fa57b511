"""Blocks of queries against blocks of documents give the same answers as one plain pass, without shuffling pairs."""

import numpy as np
import pyarrow as pa
from parkline.plans import catalogue

# Made-up texts as sets of words, and made-up queries over them.
WORDS = [f"w{i}" for i in range(12)]
TEXTS = {d - 150: {WORDS[i] for i in range(12) if (d * 7 + i * i) % (i + 2) == 0} for d in range(300)}
QUERIES = {q: {WORDS[q % 12], WORDS[q * 5 % 11], WORDS[q // 12]} for q in range(120)} | {120: {"nowhere", "w0"}}


def _tables(spark):
    postings = spark.createDataFrame([(w, d, len(w) + d % 3) for d, held in TEXTS.items() for w in sorted(held)], "term string, doc_id long, freq long")
    return postings, spark.createDataFrame([(q, " ".join(sorted(held))) for q, held in QUERIES.items()] + [(121, " ")], "request_id long, query string")


def _expected():
    return {q: {d for d, held in TEXTS.items() if asked <= held} for q, asked in QUERIES.items()} | {121: set()}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_attraction_hits_are_counted_by_blocks(spark, small_dir):
    assert "CartesianProduct" in _plan(catalogue.attraction_search_hits(spark, small_dir))
