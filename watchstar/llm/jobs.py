"""Runnable text jobs: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet table per name: ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.llm import clustering, exact_dedup, html_text, lm_scoring, mixing, near_dedup, neighbours, packing, quality, warc, whitening
from watchstar.llm import licenses as license_scan

HELD_OUT_EVERY = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), byte_vocabulary())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, white space aside, and which of them stays."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def held_out() -> Column:
    """A fifth of all ids, by a hash, on which no model is trained."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT_EVERY == 0


def quality_network(spark: SparkSession, folder: str) -> quality.Network:
    """The quality network, trained on labelled documents outside the held-out fifth."""
    labels = table(spark, folder, "labels").where(~held_out())
    sample = quality.training_texts(table(spark, folder, "documents"), labels)
    return quality.fit(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text."""
    scored = quality.score_quality(table(spark, folder, "documents"), quality_network(spark, folder), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_dedup.near_copies(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences documents state."""
    return license_scan.scan(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    return lm_scoring.score_domain(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives, in order of URL and time."""
    return warc.archived(table(spark, folder, "pages"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of every vector, uncorrelated and of equal spread."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every vector of 64 components."""
    return clustering.cluster(table(spark, folder, "embeddings"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"), ["page_id", "url"])
