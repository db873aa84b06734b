"""Prepare a text corpus for training: five stages, each working on all that the one before kept.

Every stage takes ``(spark, docs, tables_dir)``, where ``docs`` has the columns of ``documents``
(doc_id, text, lang, source, n_chars) and perhaps others, and returns a DataFrame. All but the last return
the columns they got. ``run`` writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_refinery.llm import byte_bpe, language_id, mixing, secret_scan, simhash
from sales_refinery.llm.queries import tokenizer_file
from sales_refinery.session import checkpoint_root

# Score from which a predicted language replaces a label that differs.
CONFIDENT = 0.95

# Pre-tokens a worker remembers while encoding (about 30 MB). Workers still hold memory from the earlier stages.
ENCODER_CACHE = 150_000


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without a letter), fill in and correct ``lang``.

    The network learns from the labels that are there. A document gets its prediction if it has no label,
    or if the prediction's score is at least ``CONFIDENT``; otherwise it keeps its label.
    """
    found = language_id.identify(docs.select("text", F.struct("*").alias("row")), language_id.fit_languages(docs))
    kept = found.where(~F.col("lang_pred").eqNullSafe(language_id.UNDETERMINED))
    sure = F.col("lang_pred").isNotNull() & (F.col("score") >= CONFIDENT)
    lang = F.when(sure, F.col("lang_pred")).otherwise(F.coalesce("row.lang", "lang_pred"))
    return kept.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Documents without an id stay, as nothing tells their copies apart.
    """
    groups = simhash.near_duplicates(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(groups.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret in its text."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources' words come near their target weights.

    A document is returned as often as the mix takes it, rounded; at most one document of each
    source and shard is taken in part. Documents without an id or a word are returned once.
    """
    mix = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("taken").alias("_taken"), F.max("size").alias("_size"))
    copies = F.coalesce(F.round(F.try_divide("_taken", "_size")), F.lit(1)).cast("int")
    return (
        docs.join(mix, "doc_id", "left")
        .where(copies > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
        .select(*docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers, with their digests."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=True, cache_entries=ENCODER_CACHE)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
