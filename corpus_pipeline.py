"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` takes the ``documents`` table of ``folder`` through the
stages. Each stage's result is written to the shared checkpoint folder and read
back, so a later failure does not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchstar.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality
from watchstar.llm.texts import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network accepts. Empty texts are judged like others."""
    return quality.keep_good(docs, jobs.quality_network(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that a mix of all sources by weight takes, as documents, one for each unbroken run."""
    return mixing.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences of 2048 tokens: every document's token ids in pieces, and each piece's place."""
    return packing.pack_documents(docs, jobs.byte_vocabulary(), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
