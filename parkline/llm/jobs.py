"""Whole jobs over a folder of stored tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkline.llm import byte_pairs, language_model, mixing, near_duplicates, packing, phrases, quality_classifier, quality_rules, repeated_passages, secrets, token_alignment, token_files, vector_search
from parkline.llm.storing import sent_if_small, stored
from parkline.session import checkpoint_root
from parkline.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both results."""
    ranks = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.encode_and_decode(docs, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's tokens to coded files, read them back, and give each one's place and checksum."""
    docs = read_table(spark, folder, "documents")
    out = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokens = stored(token_files.tokenize(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id), "tokens")
    token_files.write_token_files(tokens, out)
    return token_files.read_token_files(spark, out).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document against the quality rules and decide whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(docs).drop("text")


def list_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document; counts by kind, all places, and a digest of the patterns' places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs).drop("text")
    kinds = [p.kind for p in secrets.PATTERNS]

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def count_words(text: str = "text") -> Column:
    """Runs of characters other than the ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources by weights 5, 2, 1 and give the words taken of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed, quotas = mixing.mix_sources(docs, F.array("source"), count_words(), F.col("doc_id"))
    return mixed.join(sent_if_small(quotas), mixed["source"].eqNullSafe(quotas["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share four fifths of their four-word shingles, and keep one of each group."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicate_groups(docs, words=4)


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 35 words that occurs more than once and give a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a model that learns from three quarters of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def top_similar_vectors(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """For every vector whose id is divisible by ``every``, the ``k`` others of highest inner product in 64ths."""
    rows = read_table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return vector_search.top_matches(vectors, vectors.where(F.col("id") % every == 0), k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def score_by_word_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under the word sequences of all the others."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def compare_tokenizers(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align two tokenizers' ids over every document, with digests of the groups and how common the linked ids are."""
    files = first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")
    encoded = token_alignment.encode_twice(read_table(spark, folder, "documents"), *files)
    groups = token_alignment.align(encoded, *files)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return (groups.select("row", "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"))
            .join(token_alignment.count_links(encoded, *files), "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def pack_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Pack every document's tokens into sequences of ``size``, and give each piece's place and checksum."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), size)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def list_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two to five words that belong together most."""
    return phrases.rank_phrases(*phrases.count_phrases(read_table(spark, folder, "documents")))
