"""The corpus operators applied to whole stored tables: one ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    exact_topk,
    importance,
    language_id,
    mixing,
    neighbours,
    packing,
    secret_scan,
    simhash,
    spelling,
    substring_dedup,
    suffix_dedup,
)
from . import token_counts as tokens


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    docs = read_table(spark, tables_dir, "documents")
    return tokens.count_tokens(docs, tokenizer_file("byte_bpe_50k.json").decode())


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, digested, with a digest of what they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = language_id.fit_languages(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify(texts, net).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest quantised inner products of every 50th vector with all others."""
    return exact_topk.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest neighbours found for every 20th vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document, as spans."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of those kept."""
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def earlier_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that an earlier one holds in the same order, and a digest of the rest."""
    found = suffix_dedup.remove_earlier_strings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of the documents with their near spellings, after one slip in 97 words."""
    return spelling.group_spellings(read_table(spark, tables_dir, "documents"), slip=97)
