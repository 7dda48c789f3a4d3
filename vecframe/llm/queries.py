"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm import (
    jaccard_join, language, lm_scoring, metric_join, packing, phrases, prefix_tokens, quality, resampling, token_lengths, toxicity, tree_bpe,
)
from vecframe.llm.samples import remainder
from vecframe.sources.tables import table
from vecframe.storage import WorkDir

# Permitted sequence lengths, in tokens.
SEQUENCE_TOKENS = (1024, 2048, 4096, 8192, 16384)
TOXIC_FROM, QUALITY_FROM = 0.5, 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_texts(docs: DataFrame, work: WorkDir) -> DataFrame:
    """Every document's parts, packed into token sequences of five permitted lengths."""
    counted = token_lengths.token_lengths(docs, _tokenizer("piece_bpe_32k.model"))
    return packing.pack(work.materialize(counted, "lengths"), SEQUENCE_TOKENS)  # written, as packing reads the lengths more than once


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token sequences made of all documents."""
    return pack_texts(table(spark, folder, "documents"), WorkDir(spark, "packing"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return prefix_tokens.count_tokens(table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 5) == 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_on_documents(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 5) == 0
    scored = quality.score_quality(docs, quality.fit_on_documents(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group and number of near-duplicates of every document."""
    return jaccard_join.near_texts(table(spark, folder, "documents"), WorkDir(spark, "near_texts"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return tree_bpe.token_digests(table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.93."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return metric_join.near_vectors(vectors, 0.93, WorkDir(spark, "near_vectors")).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds of those with a known one."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = language.identify_language(docs, language.fit_on_documents(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return phrases.mine_phrases(table(spark, folder, "documents"), WorkDir(spark, "phrases"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark's texts first."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10, WorkDir(spark, "resampling"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from four of five folds."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 5) == 1
    scored = lm_scoring.score_texts(docs, ~held_out, _tokenizer("piece_bpe_32k.model"), WorkDir(spark, "probabilities"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
