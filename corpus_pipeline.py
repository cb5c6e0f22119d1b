"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept. Stages are written as Parquet and
read again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import digest_index, mixing, near_duplicates, sentencepiece, toxicity
from contrail.llm.common import numbered, stored
from contrail.llm.queries import tokenizer_file, training_labels
from contrail.plans import tables
from contrail.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.character_model(docs)
    lexicon = toxicity.fit_lexicon(docs, training_labels(spark, data_dir, "toxic"), model)
    rows = numbered(docs)
    scored = toxicity.score_toxicity(rows.select("_row", "text"), model, lexicon)
    return _without(rows, scored.where("score >= 0.5").select("_row"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    rows = numbered(docs)
    index = digest_index.open_index(spark, scratch_path(spark, "corpus-digests"))
    decided = digest_index.deduplicate(rows, index, "corpus", row="_row")
    return _without(rows, decided.where("NOT kept").select("_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    rows = numbered(docs)
    classes = near_duplicates.near_duplicate_classes(rows, key="_row")
    return _without(rows, classes.where("_row != class_id").select("_row"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's SentencePiece identifiers."""
    encoded = sentencepiece.encode(docs, tokenizer_file("piece_bpe_32k.model"), keep_text=False, keep_words=False)
    return encoded.select("doc_id", "source", "lang", "tokens")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not among ``dropped``, without it; a list of up to a million numbers is broadcast."""
    dropped = stored(dropped, "dropped")
    dropped = F.broadcast(dropped) if dropped.count() <= near_duplicates.FEW_IDS else dropped
    return rows.join(dropped, "_row", "left_anti").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
