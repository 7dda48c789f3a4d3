"""Importance resampling: draw the documents that look most like a target collection.

Words fall into hashed buckets. How much more frequent a bucket is in the target than in the
corpus is its gain, and a document's weight is the sum of the gains of its words. Gumbel noise turns the highest scores
into a weighted draw without replacement.

Ranks come from a parallel sort by regular sampling: every task writes its rows as a sorted run, rows at
regular places of the runs give the splitters, each segment between two splitters is merged by one task, and the
counts of the segments before it make its ranks exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.llm.rows import add_columns
from vecframe.storage import WorkDir

BUCKETS = 10_000
# Remembered words of a task.
REMEMBERED = 500_000
# Rows that each segment of the sort gives to the sample of splitters.
SAMPLES = 64
# Lower-case letters, digits and everything beyond ASCII make up words; other characters stand between them.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class _Buckets(dict):
    """The bucket of each word seen so far."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        self[word] = found = crc32(word) % self.buckets
        return found


def features(text: bytes | None, buckets: _Buckets, longest: int = 1) -> tuple[int, np.ndarray]:
    """Number of words, and the buckets of all runs of 1 to ``longest`` words with repeats."""
    words = (text or b"").translate(_WORDS).split()
    if len(buckets) > REMEMBERED:
        buckets.clear()
    found = list(map(buckets.__getitem__, words))
    for size in range(2, longest + 1):
        found += [crc32(b" ".join(words[i : i + size])) % buckets.buckets for i in range(len(words) - size + 1)]
    return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; the result has ``buckets`` numbers, whatever the table's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for b in batches:
            for text in b.column(0).to_pylist():
                total += np.bincount(features(text, seen, longest)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    rows = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in rows.collect():
        found[r["bucket"]] = r["n"]
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, both smoothed by one."""
    s, t, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gain: np.ndarray, seed: int, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row's whole text; null texts have no words.

    The noise of a score depends on the seed and the id alone; a null id counts as an empty one.
    """

    def compute(texts: list[bytes | None]) -> list:
        seen = _Buckets(len(gain))
        found = [features(t, seen, longest) for t in texts]
        return [[n for n, _ in found], [len(f) for _, f in found], [int(gain[f].sum()) for _, f in found]]

    weighed = add_columns(docs.select("doc_id", F.col("text").cast("binary").alias("text")),
                          {"n_words": "long", "n_features": "long", "weight": "long"}, compute)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(place))).cast("long"))


def _order(score, doc_id, row) -> np.ndarray:
    """Keys that sort as the draw does: high scores first, then small ids, null ids last, then rows as written."""
    keys = np.empty(len(score), [("score", "i8"), ("absent", "i1"), ("doc_id", "i8"), ("row", "i8")])
    keys["score"], keys["row"] = -score.to_numpy(zero_copy_only=False), row.to_numpy(zero_copy_only=False)
    keys["absent"], keys["doc_id"] = doc_id.is_null().to_numpy(zero_copy_only=False), doc_id.fill_null(0).to_numpy(zero_copy_only=False)
    return keys


def rank_highest(scored: DataFrame, draws: int, work: WorkDir) -> DataFrame:
    """``scored`` with ``rank`` from 1 for its ``draws`` highest scores, null for others; of equal scores the smaller ``doc_id`` goes first."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_row")]
    runs = work.materialize(scored.withColumn("_row", F.monotonically_increasing_id()).sortWithinPartitions(*order), "runs")
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, runs.count() // (parts * SAMPLES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for b in batches:
            yield b.take(pa.array(np.arange(-seen % step, b.num_rows, step)))
            seen += b.num_rows

    keys = runs.select("score", "doc_id", "_row")
    found = keys.mapInArrow(sample, keys.schema).toArrow()  # about SAMPLES rows a segment
    found = np.sort(_order(*(found[c].combine_chunks() for c in found.column_names)))
    splitters = found[[len(found) * i // parts for i in range(1, parts)]] if len(found) else found

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            segment = np.searchsorted(splitters, _order(b["score"], b["doc_id"], b["_row"]), side="right")
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(segment.astype(np.int64))], names=[*b.schema.names, "_segment"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in [*runs.dtypes, ("_segment", "long")])
    dealt = work.materialize(runs.mapInArrow(deal, kinds), "segments")
    before, first = 0, []
    for r in dealt.groupBy("_segment").count().orderBy("_segment").collect():
        if before < draws:
            first.append((r["_segment"], before))
        before += r["count"]
    # One row for each segment that holds a drawn document.
    starts = F.broadcast(scored.sparkSession.createDataFrame(first, "_segment long, _before long"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    drawn = dealt.join(starts, "_segment").withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    rest = dealt.join(starts, "_segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*scored.columns, "rank").unionByName(rest.select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int, work: WorkDir, least_words: int = 20, seed: int = 2024, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``; undrawn ones have a null rank.

    Drawn are ``percent`` in a hundred of the documents with at least ``least_words`` words, rounded down. Repeated rows are documents of their own.
    """
    gain = gains(bucket_counts(docs, longest=longest), bucket_counts(target, longest=longest))
    scored = work.materialize(score_documents(docs, gain, seed, longest), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = rank_highest(scored.filter(long_enough), percent * scored.filter(long_enough).count() // 100, work)
    short = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
