"""The text operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import digest_index, mixing, near_duplicates, neighbours, quality, ranked_search, sentencepiece, sharding, token_counts, toxicity
from contrail.plans import tables
from contrail.session import scratch_path


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = spark.read.parquet(tables.table_path(data_dir, "labels"))
    return labels.where(~held_out()).select("doc_id", label)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.character_model(docs)
    lexicon = toxicity.fit_lexicon(docs, training_labels(spark, data_dir, "toxic"), model)
    scored = toxicity.score_toxicity(docs, model, lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    path = scratch_path(spark, "digest-index")
    return digest_index.deduplicate(tables.documents(spark, data_dir), digest_index.open_index(spark, path), "first")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights 5, 2, 1 takes."""
    plan = mixing.mixture(tables.documents(spark, data_dir))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shuffled shards whose row counts differ by one at most."""
    placed = sharding.shuffled_shards(tables.documents(spark, data_dir), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or else the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every paragraph of every document, from one encoding of the whole text."""
    docs = tables.documents(spark, data_dir)
    return token_counts.section_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece identifiers of every document, and whether decoding them gives its text back."""
    docs, model = tables.documents(spark, data_dir).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")
    decoded = sentencepiece.decode(sentencepiece.encode(docs, model), model)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), exact.alias("restored"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, learned from the labels that are not held out."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs, training_labels(spark, data_dir, "quality")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(tables.table_path(data_dir, "embeddings"))
    return neighbours.nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of near duplicates: 0.8 or more of all five-word shingles shared."""
    return near_duplicates.near_duplicate_classes(tables.documents(spark, data_dir))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(tables.table_path(data_dir, "benchmark"))
    return ranked_search.ranked_documents(tables.documents(spark, data_dir), items)
