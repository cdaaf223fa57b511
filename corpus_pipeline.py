"""From raw documents to training tokens: five stages, each stored before the next one begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.llm import byte_pairs, mixing, near_duplicates, quality_rules, secrets
from parkline.llm.jobs import count_words, tokenizer_file
from parkline.llm.storing import stored
from parkline.sources.tables import read_table


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` beside ``_row``, which holds all of them, so that no name can clash with those that a stage adds."""
    return docs.select(*columns, F.struct(*docs.columns).alias("_row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break none of the quality rules. A null text has no words and goes."""
    return quality_rules.apply_rules(whole_rows(docs, "text")).where("kept").select("_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; of equal rows, one. Texts without words are in no group and stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    chosen = groups.where("kept").select(F.col("doc_id").alias("chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi").dropDuplicates(["doc_id", "text"])


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars`` follows the text. Null texts stay null."""
    clean = secrets.redact_secrets(secrets.find_secrets(whole_rows(docs, "text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(name, F.col("_row")[name]).alias(name) for name in docs.columns])


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources holds them. Null is a source like any other."""
    mixed, _ = mixing.mix_sources(whole_rows(docs, "source", "doc_id", "text"), F.array("source"), count_words(), F.col("doc_id"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))
    return mixed.where("repeats > 0").select("_row", copies).select("_row.*")


def encode_to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, and whether decoding them gives its text again. A null text has no ids."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", (F.col("decoded") == F.encode("text", "UTF-8")).alias("intact"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mixing", mix_by_weight),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents stored in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
