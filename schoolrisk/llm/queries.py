"""The text operators applied to whole tables, each taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.llm import (bpe, exact_dedup, language, line_dedup, mixing, near_dedup, page_text, personal_data,
                            quality_classifier, quality_rules, resampling, toxicity)
from schoolrisk.llm.common import fold, read

#: Documents that score at least this are good enough to train on.
KEEP_QUALITY = 0.3
MIXING_LEVELS = ["domain", "lang", "source"]
#: Target weights among siblings; nodes that are not listed weigh 1.
MIXING_WEIGHTS = {("long_form",): 2.0, ("short_form",): 1.0, ("long_form", "en"): 3.0, ("short_form", "en"): 3.0}


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-level BPE file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train(docs.where(~held_out))
    return (language.predict(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    coded = bpe.encode_documents(read(spark, base_dir, "documents"), tokenizer_definition())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _labelled(spark: SparkSession, base_dir: str, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their labels, and all documents, both without the held-out fifth."""
    training = docs.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "text")
    labels = read(spark, base_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return training.join(labels, "doc_id"), training


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from four fifths of the labels."""
    docs = read(spark, base_dir, "documents")
    field = toxicity.train(_labelled(spark, base_dir, docs)[0])
    return (toxicity.score(docs, field)
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read(spark, base_dir, "documents")
    model = quality_classifier.train(*_labelled(spark, base_dir, docs))
    return (quality_classifier.score(docs, model)
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents, with the one that stays."""
    return exact_dedup.find_copies(read(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    found = personal_data.find_personal_data(read(spark, base_dir, "documents"))
    base = F.concat(*personal_data.BASE_KINDS)
    every = F.concat(*[kind.name for kind in personal_data.KINDS])
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
                        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(every).alias("spans"),
                        F.transform(every, lambda s: s["score"]).alias("scores"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the domain by which they are mixed: long or short form."""
    return docs.withColumn("domain", F.when(F.length("text") >= 2000, "long_form").otherwise("short_form"))


def training_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents enter the training mixture, and in how many epochs."""
    docs = with_domain(read(spark, base_dir, "documents"))
    return (mixing.mix(docs, MIXING_LEVELS, MIXING_WEIGHTS, mixing_budget(docs, 0.8))
            .select("doc_id", "domain", "lang", "source", "copies"))


def mixing_budget(docs: DataFrame, share: float) -> int:
    """A token budget relative to the text at hand, taking six characters for a word."""
    return int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / 6 * share)


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    return quality_rules.judge(read(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    found = page_text.extract(read(spark, base_dir, "pages"), page_text.train(page_text.sample_pages()))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.find_groups(read(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of each document go because other documents hold them too, and a digest of what stays."""
    left = line_dedup.drop_repeated_lines(read(spark, base_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
