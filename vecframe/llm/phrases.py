"""Phrase mining: multi-word terms whose words stand together far more often than apart.

Tasks count phrases in burst tries: inner nodes branch on a word's number, leaves are hash tables of the
words that follow, and a leaf that has grown too large hands its heaviest words to leaves of their own. When a trie
exceeds its room, whole subtrees leave it as sorted runs. The runs of all tasks are dealt into ranges of
phrases, so that each range of prefixes is merged on its own and a frequent prefix is spread over several.

Phrases are counted from short to long. A longer phrase can only be frequent if all its parts are, which a bit table of
fixed size tells the tasks; it may let rare phrases through, never hold frequent ones back.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.llm.chars import mix
from vecframe.llm.words import Vocabulary, spans
from vecframe.storage import WorkDir

# Entries of a leaf before it bursts, and of all leaves before subtrees are spilled.
BURST, ROOM = 100_000, 400_000
# Known words of a task before it starts afresh, and bytes of text that are split into words at once.
VOCABULARY, PORTION = 400_000, 2_000_000
# Bits of the table of frequent phrases; 8 megabytes are sent to every task.
BITS = 1 << 26
UNKNOWN = "und"
# Lower-case A-Z, tabs as spaces, and line feeds for every character that ends a piece.
_SPLIT = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))


class BurstTrie:
    """Counts rows of word numbers. A row shorter than others ends in zeros."""

    def __init__(self, width: int, burst: int = BURST):
        self.width, self.burst = width, burst
        self.leaf: Counter[bytes] = Counter()
        self.children: dict[int, BurstTrie] = {}

    def add(self, rows: np.ndarray) -> None:
        if self.children and len(rows):
            heads = np.array(sorted(self.children))
            at = np.searchsorted(heads, rows[:, 0])
            at[at == len(heads)] = 0
            inside = heads[at] == rows[:, 0]
            for i in np.unique(at[inside]).tolist():
                self.children[int(heads[i])].add(rows[inside & (at == i), 1:])
            rows = rows[~inside]
        if self.width == 1:  # few distinct words among many
            rows, counts = np.unique(rows, return_counts=True)
            for key, n in zip(self._keys(rows), counts.tolist()):
                self.leaf[key] += n
        else:
            self.leaf.update(self._keys(rows))
        if len(self.leaf) > self.burst:
            self._burst()

    def _keys(self, rows: np.ndarray) -> list[bytes]:
        """Big-endian, so that the keys sort as the numbers do; NumPy drops zeros at the end and puts them back."""
        return np.ascontiguousarray(rows, ">u4").view(f"S{4 * self.width}").ravel().tolist()

    def _rows(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(list(self.leaf), f"S{4 * self.width}").view(">u4").reshape(-1, self.width)
        return keys.astype(np.int64), np.fromiter(self.leaf.values(), np.int64, len(self.leaf))

    def _burst(self) -> None:
        """Give every word that begins many of the leaf's entries a subtree; if there is none, let the leaf grow."""
        if self.width > 1:
            rows, counts = self._rows()
            heads, size = np.unique(rows[:, 0], return_counts=True)
            heavy = heads[size > self.burst // 16]
            for head in heavy.tolist():
                child, own = BurstTrie(self.width - 1, self.burst), rows[:, 0] == head
                child._put(rows[own, 1:], counts[own])
                self.children[head] = child
            light = ~np.isin(rows[:, 0], heavy)
            self.leaf = Counter()
            self._put(rows[light], counts[light])
        self.burst = max(self.burst, 2 * len(self.leaf))

    def _put(self, rows: np.ndarray, counts: np.ndarray) -> None:
        self.leaf.update(dict(zip(self._keys(rows), counts.tolist())))

    def __len__(self) -> int:
        return len(self.leaf) + sum(map(len, self.children.values()))

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All rows with their counts; the trie is empty afterwards."""
        parts = [self._rows()]
        for head, child in self.children.items():
            rows, counts = child.take()
            parts.append((np.column_stack([np.full(len(rows), head), rows]), counts))
        self.leaf, self.children = Counter(), {}
        return np.concatenate([r for r, _ in parts]), np.concatenate([c for _, c in parts])


def _hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of the parts' hashes: a language and the words of a phrase."""
    total = parts[0]
    for p in parts[1:]:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + p)
    return total % np.uint64(BITS)


def _hash(text: str) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64)


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """The bit table of ``frequent(lang, phrase)``; its size does not depend on the table's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.array([int(_hashes([_hash(lang), *map(_hash, phrase.split(" "))])[0])
                           for lang, phrase in zip(b[0].to_pylist(), b[1].to_pylist())], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], names=["at", "bit"])

    bits = np.zeros(BITS >> 6, np.int64)
    found = frequent.select("lang", "phrase").mapInArrow(run, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _phrases(ids: np.ndarray, piece: np.ndarray, hashes: np.ndarray, sizes: tuple[int, ...], part: int, bits: np.ndarray | None) -> Iterator[np.ndarray]:
    """Word numbers of all phrases of the given sizes within pieces whose parts of ``part`` words are all frequent.

    ``hashes`` has the language's hash and then one for each word number.
    """
    n = len(ids) - part + 1
    if n <= 0:
        return
    good = piece[:n] == piece[part - 1 :]
    if bits is not None:
        at = np.flatnonzero(good)
        place = _hashes([np.broadcast_to(hashes[0], at.shape), *(hashes[ids[at + k]] for k in range(part))]).astype(np.int64)
        good[at] = (bits[place >> 6] >> (place & 63)) & 1 == 1
    for size in sizes:
        first = good[: max(0, len(ids) - size + 1)].copy()
        first &= piece[: len(first)] == piece[len(ids) - len(first) :]
        for k in range(1, size - part + 1):
            first &= good[k : k + len(first)]
        at = np.flatnonzero(first)
        rows = np.zeros((len(at), max(sizes)), np.int64)
        for k in range(size):
            rows[:, k] = ids[at + k]
        yield rows


def count_runs(docs: DataFrame, sizes: tuple[int, ...], part: int = 1, bits: np.ndarray | None = None) -> DataFrame:
    """Sorted runs of ``lang``, ``phrase`` and ``n`` from every task; a phrase may stand in many runs.

    ``docs`` has ``lang`` and ``text``; a null language is ``und``, a null text empty. With ``bits``, phrases with a
    rare part of ``part`` words are left out.
    """
    table = None if bits is None else docs.sparkSession.sparkContext.broadcast(bits)  # BITS / 8 bytes
    width = max(sizes)

    def spill(trie: BurstTrie, lang: str, words: pa.Array) -> Iterator[pa.RecordBatch]:
        rows, counts = trie.take()
        columns = [pc.take(words, pa.array(rows[:, k])) for k in range(width)]
        phrase = columns[0]
        for k in range(1, width):
            phrase = pc.if_else(pa.array(rows[:, k] > 0), pc.binary_join_element_wise(phrase, columns[k], pa.scalar(b" ", pa.binary())), phrase)
        order = pc.array_sort_indices(phrase)
        for i in range(0, len(order), 100_000):
            own = order[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), phrase.take(own).cast(pa.string()), pa.array(counts).take(own)],
                                             names=["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, hashes, tries = Vocabulary(), np.zeros(1, np.uint64), defaultdict(lambda: BurstTrie(width))
        for lang, text in _portions(batches):
            text = text.translate(_SPLIT)
            starts, ends = spans(text, b" \n")
            ids = np.concatenate([seen.numbers(text, starts[i : i + 100_000], ends[i : i + 100_000]) for i in range(0, max(1, len(starts)), 100_000)])
            piece = np.cumsum(np.frombuffer(text, np.uint8) == 10)[starts]
            if table is not None:
                hashes = np.append(hashes, np.array([xxhash.xxh3_64_intdigest(w) for w in seen.words[len(hashes) :]], np.uint64))
                hashes[:1] = _hash(lang)
            for rows in _phrases(ids, piece, hashes, sizes, part, None if table is None else table.value):
                tries[lang].add(rows)
            words = None
            # Whole subtrees leave, the largest language first; a full vocabulary takes all of them along.
            while len(seen.words) > VOCABULARY or sum(map(len, tries.values())) > ROOM:
                words = pa.array(seen.words, pa.binary()) if words is None else words
                if not tries:
                    seen, hashes = Vocabulary(), np.zeros(1, np.uint64)
                    break
                name = max(tries, key=lambda k: len(tries[k]))
                yield from spill(tries.pop(name), name, words)
        for name, trie in tries.items():
            yield from spill(trie, name, pa.array(seen.words, pa.binary()))

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, phrase string, n long")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined by line feeds; a text is never cut."""
    held, size = defaultdict(list), Counter()
    for b in batches:
        for lang, text in zip(b[0].to_pylist(), b[1].to_pylist()):
            held[lang].append(text or b"")
            size[lang] += len(text or b"")
            if size[lang] > PORTION:
                del size[lang]
                yield lang, b"\n".join(held.pop(lang))
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def _merge(runs: DataFrame, least: int) -> DataFrame:
    """Total count of each phrase that occurs ``least`` times; a task merges one range of phrases."""
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def mine_phrases(docs: DataFrame, work: WorkDir, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language with ``rank``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of the language. Texts are cut
    into pieces at ``.,;:!?`` and line breaks, words stand between spaces and tabs, and A-Z are lower-cased. The score is
    two million times ``a / (l + r)``, rounded down. Phrases that occur fewer than ``least`` times, or ``covered`` in
    a hundred times within one longer phrase, are left out. Equal scores rank by ``a``, then by the phrase's bytes.
    """
    words = work.materialize(count_runs(docs, (1,)), "runs")
    total = work.materialize(words.groupBy("lang").agg(F.sum("n").alias("total")), "total")
    found = [work.materialize(_merge(words, least), "words")]
    work.discard(words)  # merged runs would otherwise fill the shared folder
    for part, sizes in ((1, (2,)), (2, tuple(range(3, longest + 1)))):
        if sizes and sizes[-1] <= longest:
            runs = work.materialize(count_runs(docs, sizes, part, _frequent_bits(found[-1])), "runs")
            found.append(work.materialize(_merge(runs, least), "phrases"))
            work.discard(runs)
    counted = found[0]
    for f in found[1:]:
        counted = counted.unionByName(f)
    size = F.size(F.split("phrase", " "))
    phrases = counted.withColumn("size", size).filter("size > 1").withColumnRenamed("n", "a")
    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    count = lambda side, name: counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = phrases.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inside = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").filter(
        F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {covered} * cast(a as decimal(20, 0))"))

    # The best of each share first, so that no task sorts a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    first = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
