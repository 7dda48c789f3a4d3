"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A training text may have at most this many characters, so that `limit` bounds the sample's bytes too.
MAX_TRAINING_CHARS = 200_000


def remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: which fold a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, of_each: bool = False) -> tuple[list[str], list]:
    """About ``limit`` texts at most with their labels, in an order that does not depend on partitions.

    ``labels`` has ``doc_id`` and ``label``; rows with a null label and null or very long texts are
    left out. With ``of_each``, the limit holds for each label, so that rare ones are kept whole; there
    should be few labels then. Ids are sampled by hash before the texts are read, so the driver gets only the sample.
    """
    known = labels.select("doc_id", F.col(label).alias("_label")).dropna().dropDuplicates(["doc_id"])
    total = 0 if of_each else known.count()
    if of_each:
        sizes = known.groupBy("_label").agg(F.count("*").alias("_size"))
        place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
        known = known.join(F.broadcast(sizes), "_label").filter(place * F.col("_size") < limit).select("doc_id", "_label")
    elif total > limit:
        share = int(limit / total * (1 << 30))
        known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < share)
    rows = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull() & (F.length("text") <= MAX_TRAINING_CHARS))
        .join(F.broadcast(known), "doc_id")  # ids of the sample alone, so the texts aren't shuffled
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    return rows["text"].to_pylist(), rows["_label"].to_pylist()
