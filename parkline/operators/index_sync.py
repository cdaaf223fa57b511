"""Keeping a stored index in step with a table whose rows were added, edited and deleted.

Only documents whose text changed are tokenized; all other postings stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkline.operators.files import upsert_replace
from parkline.operators.index import term_frequencies


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(doc_id, old_text, new_text)`` of every document that was added, removed or has another text.

    Both inputs are ``(doc_id, text)`` with non-null texts; a null text says that there is no such document.
    """
    before = old.select("doc_id", F.col("text").alias("old_text"))
    after = new.select("doc_id", F.col("text").alias("new_text"))
    return before.join(after, "doc_id", "full").where(~F.col("old_text").eqNullSafe(F.col("new_text")))


def changed_postings(changed: DataFrame) -> DataFrame:
    """``(doc_id, term, old_freq, new_freq)`` of every posting whose count differs; null stands for none."""
    old, new = (term_frequencies(changed.where(F.col(text).isNotNull()), text_col=text).withColumnRenamed("freq", freq)
                for text, freq in (("old_text", "old_freq"), ("new_text", "new_freq")))
    both = old.join(new, ["doc_id", "term"], "full")
    return both.where(~F.col("old_freq").eqNullSafe(F.col("new_freq"))).select("doc_id", "term", "old_freq", "new_freq")


def updated_postings(postings: DataFrame, changed: DataFrame) -> DataFrame:
    """``postings`` with those of the changed documents replaced."""
    new = term_frequencies(changed.where(F.col("new_text").isNotNull()), text_col="new_text")
    return upsert_replace(postings, new, changed)
