"""Every stage of the corpus pipeline on a small table with odd rows and extra columns."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from parkline.llm import jobs, mixing, quality_rules, repeated_passages, secrets
from pyspark.sql import functions as F

EXTRA = ("n_words", "size", "repeats", "secrets", "chosen", "kept", "_words")
PROSE = "the sea was calm and the boats of the village lay on the sand while old men spoke of storms that had come from the north in other years and of those who did not return "


@pytest.fixture(scope="module")
def docs(spark):
    unique = [" ".join(f"{w}{k}{i}" if i % 3 == 0 else w for i, w in enumerate((PROSE * 2).split())) for k in range(4)]
    # The key is made up for the test.
    texts = [*unique, unique[0], unique[1] + "again", unique[2].replace("boats", "password: hunter2hunter2"), None, "", "too short"]
    rows = [(k, text, "en", f"s{k % 2}" if k else None, len(text or ""), *[f"{name}-{k}" for name in EXTRA]) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in EXTRA))


def untouched(rows):
    return all(row[name] == f"{name}-{row.doc_id}" for row in rows for name in EXTRA)


def test_quality_rules_drop_short_and_empty_texts(spark, docs):
    out = pipeline.keep_good_texts(spark, docs, "")
    rows = out.collect()
    assert out.columns == docs.columns and untouched(rows) and {row.doc_id for row in rows} == set(range(7))


def test_one_of_each_group_stays(spark, docs):
    rows = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert untouched(rows) and {4, 5}.isdisjoint(row.doc_id for row in rows) and {0, 1, 2, 3} <= {row.doc_id for row in rows}


def test_secrets_are_hidden_and_counted(spark, docs):
    rows = {row.doc_id: row for row in pipeline.hide_secrets(spark, docs, "").collect()}
    assert untouched(rows.values()) and len(rows) == docs.count()
    assert "hunter2" not in rows[6].text and rows[6].n_chars == len(rows[6].text) and rows[7].text is None
    assert all(rows[row.doc_id].text == row.text for row in docs.collect() if row.doc_id != 6)


def test_mixing_repeats_whole_rows(spark, docs):
    out = pipeline.mix_by_weight(spark, docs, "")
    rows = out.collect()
    assert out.columns == docs.columns and untouched(rows)
    assert set(rows) <= set(docs.collect()) and max(Counter(row.doc_id for row in rows).values()) <= 3


def test_tokens_decode_to_the_texts(spark, docs):
    rows = pipeline.encode_to_tokens(spark, docs.where("text IS NOT NULL"), "").collect()
    assert len(rows) == docs.count() - 1 and all(row.intact for row in rows)


def test_results_replace_columns_of_their_names(docs):
    assert {row.n_words for row in quality_rules.apply_rules(docs).collect()} >= {0, 2}
    assert {row.n_words for row in repeated_passages.remove_repeated_passages(docs).collect()} >= {0, 2}
    assert secrets.find_secrets(docs).where(F.size("secrets") > 0).count() == 1
    mixed, _ = mixing.mix_sources(docs, F.array("source"), jobs.count_words(), F.col("doc_id"))
    assert {size for size, in mixed.select("size").collect()} >= {0, 2}
