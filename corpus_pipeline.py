"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.llm import bpe, exact_dedup, mixing, near_dedup, quality_classifier, queries
from schoolrisk.llm.common import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labelled = docs.select("doc_id", "text").join(read(spark, base_dir, "labels"), "doc_id")
    model = quality_classifier.train(labelled, docs)
    return quality_classifier.keep(docs, model, queries.KEEP_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of exact copies keep the one with the smallest doc_id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the one with the smallest doc_id."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring sources to their target weights; no document is repeated."""
    row = F.struct(*docs.columns).alias("row")  # whatever the columns are called
    placed = queries.with_domain(docs.select("doc_id", "text", "lang", "source", row))
    chosen = mixing.mix(placed, queries.MIXING_LEVELS, queries.MIXING_WEIGHTS, queries.mixing_budget(docs, 0.8), max_epochs=1)
    return chosen.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    coded = bpe.encode_documents(docs, queries.tokenizer_definition())
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "pipeline-" + name.lower().replace(" ", "-"))
    return docs
