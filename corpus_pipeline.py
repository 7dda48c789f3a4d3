"""A training corpus from raw documents: drop poor and toxic texts, keep one of each group of near-duplicates, pack.

Every stage takes the documents that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.llm import jaccard_join, quality, toxicity
from vecframe.llm.queries import QUALITY_FROM, TOXIC_FROM, pack_texts
from vecframe.sources.tables import table
from vecframe.storage import WorkDir, broadcast_if_small


def _scored(docs: DataFrame, model: quality.QualityModel | toxicity.ToxicityModel, accepts: Callable[[float], bool]) -> DataFrame:
    """The rows whose own text has an accepted score, whatever their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([accepts(shared.value.score(t)) for t in b.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones among them.

    Null and empty texts get the score of a text without features and stay or go by it, all alike.
    """
    model = quality.fit_on_documents(docs, table(spark, sf_dir, "labels"))
    return _scored(docs, model, lambda score: score >= QUALITY_FROM)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; it learns from the labelled ones among them.

    Null and empty texts get the score of a text without words, which is that of an ordinary text.
    """
    model = toxicity.fit_on_documents(docs, table(spark, sf_dir, "labels"))
    return _scored(docs, model, lambda score: score < TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by a key of their own, written once, so null and repeated ids do no harm. The rejected keys are
    written too: while they are few enough to be sent to every task, the texts stay where they are.
    """
    work, key = WorkDir(spark, "near_texts"), "_row"
    while key in docs.columns:
        key += "_"
    rows = work.materialize(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    near = jaccard_join.near_texts(rows.select(F.col(key).alias("doc_id"), "text"), work)
    linked = near.filter("n_links > 0").select(F.col("doc_id").alias(key), "group_id").join(rows.select(key, "doc_id"), key)
    linked = work.materialize(linked, "linked")
    first = linked.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", key)).alias("first"))
    rejected = work.materialize(linked.join(first.select(f"first.{key}"), key, "left_anti").select(key), "rejected")
    return rows.join(broadcast_if_small(rejected), key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every part of the remaining documents to a training sequence, measured in tokens.

    Null and empty texts are one empty part.
    """
    return pack_texts(docs, WorkDir(spark, "packing"))


STAGES = [
    ("quality", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed parts."""
    work = WorkDir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.materialize(stage(spark, docs, sf_dir), name)
    return docs
