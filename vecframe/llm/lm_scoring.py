"""How probable texts are to a language model learned from the same corpus, beside a plain word-count model.

The words of all training texts are counted across the cluster; these counts give every word its base
probability, and every subword its frequency. On top, a small attention model learns from all training texts and
scores every text in overlapping windows. It learns in rounds: in each, many tasks improve the same model on texts of
their own, and the mean of their models enters the next round.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.llm import attention
from vecframe.llm.words import Vocabulary, spans
from vecframe.storage import WorkDir

# Rounds of the fit, the steps that a task makes in each (more where the most tasks don't suffice), and the most tasks of a round.
ROUNDS, STEPS, TASKS = 8, 100, 128
# Tokens that a task learns from or scores at once.
STRETCH = 4_000_000
# The most frequent words, whose counts are sent to every task; the counts of all others are joined.
COMMON_WORDS = 250_000
# Words that a task remembers, the slots (as a power of two) for those met lately, and bytes of texts that it works on at once.
# Workers keep most of the memory that they once took, so these bound what the fit takes beside the JVM, too.
VOCABULARY, SLOTS, PORTION = 200_000, 18, 1_000_000
# Lower-case A-Z, and one space for every character that ends a word.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
# Stands for the end of a text among the words; no word is empty.
END = ""


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with about ``most`` bytes in a binary column, and the size of each of its values.

    A batch may hold many times as much, so its values should become Python objects slice by slice.
    """
    for b in batches:
        sizes = pc.binary_length(b.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        i = 0
        while i < len(sizes):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + most, side="right")))
            yield b.slice(i, j - i), sizes[i:j]
            i = j


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Rows with their lower-case texts in one string, a space after each, and where each text ends in it."""
    for rows, sizes in _slices(batches, "text", PORTION):
        text = b" ".join([t or b"" for t in rows.column("text").to_pylist()] + [b""])
        yield rows, text.translate(_LOWER), np.cumsum(sizes + 1)


def _numbers(seen: Vocabulary, text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of the texts in a row, and how many words each text has."""
    starts, stops = spans(text)
    numbers = np.concatenate([seen.numbers(text, starts[i : i + 100_000], stops[i : i + 100_000]) for i in range(0, max(1, len(starts)), 100_000)])
    return numbers, np.diff(np.searchsorted(starts, ends), prepend=0)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every word of the column ``text``; the empty word counts the texts, whose ends they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.words, pa.binary()).cast(pa.string()), pa.array(total[: len(seen.words)])], names=["word", "n"])

        seen, total = Vocabulary(SLOTS), np.zeros(1, np.int64)
        for rows, text, ends in _portions(batches):
            numbers, _ = _numbers(seen, text, ends)
            total = np.pad(total, (0, len(seen.words) - len(total))) + np.bincount(numbers, minlength=len(seen.words))
            total[0] += rows.num_rows
            if len(seen.words) > VOCABULARY:
                yield found()
                seen, total = Vocabulary(SLOTS), np.zeros(1, np.int64)
        yield found()

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0")


class FrequentWords:
    """Counts of frequent words, in a fraction of a dictionary's room: every worker holds them."""

    def __init__(self, words: pa.Array, counts: np.ndarray):
        keys = self._keys(words.to_pylist())
        order = np.argsort(keys, kind="stable")
        self.keys, self.words, self.counts = keys[order], words.take(pa.array(order)), counts[order]

    @staticmethod
    def _keys(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(crc32, words), np.uint32, len(words))

    def counts_of(self, words: list[bytes]) -> np.ndarray:
        """The count of each word, 0 for those not found: of frequent words with equal keys, only the first is."""
        if not len(self.keys):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.keys, self._keys(words)), len(self.keys) - 1)
        same = pc.equal(self.words.take(pa.array(at)), pa.array(words, pa.binary()))
        return np.where(same.to_numpy(zero_copy_only=False), self.counts[at], 0)


class Subwords:
    """Numbers subwords for the attention model: the most frequent ones by rank, all others as the last one."""

    def __init__(self, counts: np.ndarray):
        kept = attention.TOKENS - 2  # 0 is the end of a text
        order = np.argsort(-counts, kind="stable")
        self.number = np.full(len(counts), attention.TOKENS - 1, np.int16)
        self.number[order[:kept]] = np.arange(1, len(order[:kept]) + 1)
        rare = counts[order[kept:]] + 0.5
        # What a rare subword costs beyond the last number, by its share among the rare ones.
        self.extra = np.zeros(len(counts), np.float32)
        self.extra[order[kept:]] = np.log(rare / rare.sum())


def subword_counts(words: DataFrame, model: str) -> np.ndarray:
    """How often each subword occurs in the texts that ``words(word, n)`` counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        total = np.zeros(pieces.get_piece_size(), np.int64)
        for b in batches:
            found = pieces.encode(b[0].to_pylist(), num_threads=1)
            ids = np.fromiter((i for f in found for i in f), np.int64)
            np.add.at(total, ids, np.repeat(b[1].to_numpy(), [len(f) for f in found]))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    counts = np.zeros(_pieces(model).get_piece_size(), np.int64)
    for r in words.select("word", "n").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    return counts


class TokenStream:
    """Turns word numbers into the attention model's tokens; every word is split into subwords once."""

    def __init__(self, model: str, subwords: Subwords):
        self.pieces, self.subwords = _pieces(model), subwords
        # For each word: where its tokens begin, how many there are, and the extra cost of rare ones.
        self.start, self.size, self.extra = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.float32)
        self.flat = np.zeros(1 << 16, np.int16)

    def learn(self, words: list[bytes]) -> None:
        new = self.pieces.encode([w.decode("utf-8", "replace") for w in words[len(self.start) :]], num_threads=1)
        size = np.fromiter(map(len, new), np.int64, len(new))
        ids = np.fromiter((i for f in new for i in f), np.int64, int(size.sum()))
        begin = int(self.start[-1] + self.size[-1])
        while begin + len(ids) > len(self.flat):
            self.flat = np.append(self.flat, np.zeros_like(self.flat))
        self.flat[begin : begin + len(ids)] = self.subwords.number[ids]
        extra = np.bincount(np.repeat(np.arange(len(new)), size), self.subwords.extra[ids], minlength=len(new))
        self.start = np.append(self.start, begin + np.cumsum(size) - size)
        self.size, self.extra = np.append(self.size, size), np.append(self.extra, extra.astype(np.float32))

    def tokens(self, numbers: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts in a row, each with its end, and the number of tokens of each."""
        size = self.size[numbers]
        sums = np.append(0, np.cumsum(size))
        stop = np.cumsum(words)
        lengths = sums[stop] - sums[stop - words] + 1
        out = np.zeros(int(lengths.sum()), np.int16)
        text = np.repeat(np.arange(len(words)), words)
        place = np.arange(int(sums[-1])) - np.repeat(sums[:-1] - self.start[numbers], size)
        out[np.arange(int(sums[-1])) + np.repeat(text, size)] = self.flat[place]
        return out, lengths


def _texts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the tokens of their texts in a row and the number of tokens of each, about ``most`` tokens at once."""
    for rows, sizes in _slices(batches, "tokens", 2 * most):
        yield rows, np.frombuffer(b"".join(rows.column("tokens").to_pylist()), np.int16), sizes // 2


def _improve(texts: DataFrame, p: attention.Params, rate: float, tasks: int, passes: int) -> attention.Params:
    """The mean of the models that ``tasks`` tasks make of ``p``, each on its own part of the texts, by their tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, tokens, lengths = p, 0, [], []
        for _, t, size in _texts(batches, STRETCH):
            tokens.append(t)
            lengths.append(size)
            if sum(map(len, tokens)) >= STRETCH:
                own, n = attention.fit(own, np.concatenate(tokens), np.concatenate(lengths), rate, passes), n + sum(map(len, tokens))
                tokens, lengths = [], []
        if tokens:
            own = attention.fit(own, np.concatenate(tokens), np.concatenate(lengths), rate, passes)
            n += sum(map(len, tokens))
        if n:
            yield found(TaskContext.get().partitionId(), n, attention.flat(own) * np.float64(n))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for b in batches:
            for size, model in zip(b.column("n").to_pylist(), b.column("model").to_pylist()):
                n, total = n + size, total + np.frombuffer(model)
        if n:
            yield found(TaskContext.get().partitionId(), n, total)

    def found(part: int, n: int, model: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([n]), pa.array([model.tobytes()])], names=["part", "n", "model"])

    # The order of rows and sums is fixed, so equal tables give equal models.
    columns = "part int, n long, model binary"
    learned = texts.repartition(tasks, "doc_id").sortWithinPartitions("doc_id", "tokens").select("tokens").mapInArrow(learn, columns)
    sums = sorted(learned.repartition(min(tasks, 8), "part").sortWithinPartitions("part").mapInArrow(add, columns).collect())
    return attention.shaped(sum(np.frombuffer(r["model"]) for r in sums) / sum(r["n"] for r in sums)) if sums else p


def fit_on_texts(texts: DataFrame) -> attention.Params:
    """Fit the attention model on every row of ``texts(doc_id, tokens)``.

    Each text is learned from in one round. Where texts are too few for that, they take part in several, and several times.
    """
    total = (texts.agg(F.sum(F.octet_length("tokens").cast("long"))).first()[0] or 0) // 2
    fitted, enough = attention.start(), ROUNDS * STEPS * attention.STEP * attention.WINDOW
    rounds = min(ROUNDS, -(-enough // max(1, total)))
    tasks = min(TASKS, max(1, total * rounds // enough))
    passes = max(1, -(-enough // max(1, total * rounds)))
    first = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(ROUNDS))
    for i in range(ROUNDS):
        fitted = _improve(texts.filter(F.pmod(i - first, F.lit(ROUNDS)) < rounds), fitted, 0.02 * (1 - i / ROUNDS), tasks, passes)
    return fitted


def score_texts(docs: DataFrame, learn_from: Column, model: str, work: WorkDir) -> DataFrame:
    """Log10 probabilities of every row's whole text, learned from the rows for which ``learn_from`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``. A-Z are lower-cased, words stand between white
    space, and a text's tokens are its words and one end; null and empty texts have the end alone. ``n_known`` counts the tokens that
    occur in training texts. The base score adds half to each token's count; ``score`` is the attention model's for the text
    as subwords. ``model`` is the path of a SentencePiece model that all executors can read. Repeated rows are scored one by one.
    """
    known = work.materialize(count_words(docs.filter(learn_from)), "words")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (distinct + 1)
    subwords = Subwords(subword_counts(known.filter(F.col("word") != END), model))
    common = known.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    ends = known.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = docs.sparkSession.sparkContext.broadcast((FrequentWords(common["word"].cast(pa.binary()).combine_chunks(), common["n"].to_numpy()), subwords))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, subwords = shared.value
        seen, stream, base = Vocabulary(SLOTS), TokenStream(model, subwords), np.zeros(1)
        for rows, text, ends_at in _portions(batches):
            if len(seen.words) > VOCABULARY:
                seen, stream, base = Vocabulary(SLOTS), TokenStream(model, subwords), np.zeros(1)
            numbers, words = _numbers(seen, text, ends_at)
            stream.learn(seen.words)
            # The base score of common words; others wait for their counts.
            new = frequent.counts_of(seen.words[len(base) :])
            base = np.append(base, np.where(new > 0, np.log10((new + 0.5) / scale), np.nan))
            own = np.repeat(np.arange(len(words)), words)
            part, rare = base[numbers], np.isnan(base[numbers])
            tokens, lengths = stream.tokens(numbers, words)
            places = pa.array(np.append(0, 2 * np.cumsum(lengths)).astype(np.int32))
            at = np.append(0, np.cumsum(np.bincount(own[rare], minlength=len(words)))).astype(np.int32)
            waiting = pa.array(seen.words, pa.binary()).take(pa.array(numbers[rare])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                *(rows.column(c) for c in ("doc_id", "row", "learn")), pa.array(words + 1), pa.array(np.bincount(own[~rare], minlength=len(words)).astype(np.int64)),
                pa.array(np.bincount(own[~rare], part[~rare], minlength=len(words)).astype(np.float64)),
                pa.array(np.bincount(own, stream.extra[numbers], minlength=len(words)).astype(np.float64)),
                pa.Array.from_buffers(pa.binary(), len(words), [None, places.buffers()[1], pa.py_buffer(tokens)]), pa.ListArray.from_arrays(pa.array(at), waiting),
            ], names=["doc_id", "row", "learn", "n_tokens", "n_common", "common_score", "extra", "tokens", "waiting"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, lengths in _texts(batches, STRETCH // 8):
            found = np.add.reduceat(attention.log_probabilities(fitted, tokens, lengths), np.cumsum(lengths) - lengths, dtype=np.float64)
            kept = [c for c in rows.schema.names if c not in ("extra", "tokens")]
            found = pa.array((found + rows.column("extra").to_numpy()) / np.log(10))
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), found], names=[*kept, "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    id_type = dict(rows.dtypes)["doc_id"]
    columns = f"doc_id {id_type}, row long, n_tokens long, n_common long, common_score double"
    texts = work.materialize(rows.mapInArrow(
        read, columns.replace("row long", "row long, learn boolean") + ", extra double, tokens binary, waiting array<string>"), "texts")
    fitted = fit_on_texts(texts.filter("learn").select("doc_id", "tokens"))
    scored = work.materialize(texts.drop("learn", "waiting").mapInArrow(score, columns + ", score double"), "scored")
    waiting = texts.select("row", F.explode("waiting").alias("word"))
    count = F.coalesce("n", F.lit(0))
    joined = waiting.join(known, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10((count + 0.5) / scale)).alias("rare_score"))
    zero = F.lit(0)
    return scored.join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", zero) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + F.log10(F.lit((ends + 0.5) / scale))).alias("base_score"), "score")
