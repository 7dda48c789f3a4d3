"""Phrases, resampling and language-model scores against versions that loop over the texts."""

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vecframe.llm import attention, lm_scoring, phrases, resampling
from vecframe.llm.words import Vocabulary, spans

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up rows with repeats, nulls, ties, one long text and a column whose name clashes with internal ones.
ROWS = [
    (1, "New York is big. New York, new york! A  b\tc", "en", 1), (1, "New York is big. New York, new york! A  b\tc", "en", 1), (2, None, "en", 2), (3, "", None, 3),
    (None, "of the end of the end\nof the end", None, 4), (5, "of the " * 900, "en", 5), (2**60 + 1, "Été Ünder der Brücke \x00 w w\x00 w", "de", 6),
    (7, "a b c d e a b c d e " * 3 + "x " * 30, "de", 7), (8, "ist der hund; ist der hund. ist der", "de", 8),
]
SCHEMA = "doc_id long, text string, lang string, n long"


def phrases_by_hand(rows, least, top, longest=4):
    count, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                count[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, c in count.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        kept = []
        for p, a in often.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 2000])
def test_phrases_equal_a_count_by_hand(spark, work, monkeypatch, top):
    monkeypatch.setattr(phrases, "PORTION", 60)
    monkeypatch.setattr(phrases, "ROOM", 9)
    found = phrases.mine_phrases(spark.createDataFrame(ROWS, SCHEMA), work, least=2, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(ROWS, 2, top)
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA), work).count() == 0


def test_a_burst_trie_counts_like_a_dictionary():
    rng = np.random.default_rng(1)
    trie, expected = phrases.BurstTrie(3, burst=20), Counter()
    for _ in range(20):
        rows = rng.integers(1, 300, (200, 3)) * [1, 1, 1]
        rows[:120, 0] = 256  # a heavy word whose last byte is zero
        rows[::7, 2] = 0
        trie.add(rows)
        expected.update(map(tuple, rows.tolist()))
    assert trie.children and len(trie) == len(expected)
    rows, counts = trie.take()
    assert dict(zip(map(tuple, rows.tolist()), counts.tolist())) == expected and not len(trie)


def test_words_are_told_apart_exactly():
    text = b"a a\0 a\0\0 abcdefgh abcdefgh\0 abcdefghijklmnop abcdefghijklmnoq abcdefghijklmno a \0"
    words, seen = text.split(b" "), Vocabulary()
    for _ in range(2):
        numbers = seen.numbers(text, *spans(text))
        assert [seen.words[i] for i in numbers] == words


def draw_by_hand(rows, target, percent, least):
    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = []
    for i, text, *_ in rows:
        found = buckets(text)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    drawn = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(drawn[: len(drawn) * percent // 100]):
        r[4] = rank + 1
    return sorted(map(str, map(tuple, out)))


@pytest.mark.parametrize(("percent", "least"), [(50, 3), (100, 0), (10, 3)])
def test_draws_equal_a_full_sort(spark, work, percent, least):
    rows = ROWS + [(100 + i, f"word{i % 7} the end of word{i % 3}", "en", i) for i in range(300)]
    target = ["The end of New York", None, "word1 word1"]
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent, work, least)
    assert sorted(map(str, map(tuple, found.collect()))) == draw_by_hand(rows, target, percent, least)


def test_drawing_from_nothing(spark, work):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty, 10, work).count() == 0


def test_slopes_agree_with_small_steps():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in attention.start().items()}
    last, earlier, target = rng.integers(0, attention.TOKENS, (3, 3, attention.WINDOW))
    real = rng.random(target.shape) < 0.8

    def loss():
        state = attention._attend(p, last, earlier)[0][real]
        z = np.maximum(state @ p["hidden"] + p["hidden_bias"], 0)
        z[:, 0] = 1
        y = target[real]
        own = attention._softmax(z @ p["classes"])[np.arange(len(y)), y // attention.MEMBERS]
        members = [attention._softmax(z[i : i + 1] @ p["members"][t // attention.MEMBERS])[0, t % attention.MEMBERS] for i, t in enumerate(y)]
        return -np.log(own * members).mean()

    for name, slope in attention._slopes(p, last, earlier, target, real).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        values = []
        for step in (1e-5, -2e-5):
            p[name][at] += step
            values.append(loss())
        p[name][at] += 1e-5
        assert slope[at] == pytest.approx((values[0] - values[1]) / 2e-5, rel=1e-4), name


def test_every_token_is_scored_once_and_sees_only_earlier_ones():
    rng = np.random.default_rng(2)
    lengths = np.array([1, 2, attention.WINDOW, attention.WINDOW + 1, 200, 1])
    tokens = rng.integers(1, attention.TOKENS, lengths.sum())
    p = attention.start()
    found = attention.log_probabilities(p, tokens, lengths)
    assert (found < 0).all()
    cut = lengths[:4].sum() + 100
    changed = tokens.copy()
    changed[cut] = 1 + tokens[cut] % (attention.TOKENS - 1)
    after = attention.log_probabilities(p, changed, lengths)
    assert np.allclose(found[:cut], after[:cut], atol=1e-5) and not np.allclose(found[cut:], after[cut:], atol=1e-5)
    # All outputs of one place add up to one.
    first = [attention.log_probabilities(p, np.array([t]), np.array([1]))[0] for t in range(attention.TOKENS)]
    assert np.exp(first).sum() == pytest.approx(1, abs=1e-4)


def peak_bytes(run):
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_batches_are_read_in_small_parts():
    batch = pa.RecordBatch.from_arrays([pa.array([b"Some words " * 100, None] * 15_000, pa.binary()), pa.array([bytes(1000)] * 30_000)], names=["text", "tokens"])
    read = []
    assert peak_bytes(lambda: read.extend((len(text), int(ends[-1]), rows.num_rows) for rows, text, ends in lm_scoring._portions(iter([batch])))) < 6 * lm_scoring.PORTION
    assert sum(r[0] for r in read) == sum(r[1] for r in read) == 15_000 * 1102 and sum(r[2] for r in read) == 30_000
    assert peak_bytes(lambda: read.extend(len(tokens) for _, tokens, _ in lm_scoring._texts(iter([batch]), 500_000))) < 6_000_000
    assert sum(read[-30:]) == 15_000_000


def test_inputs_of_the_fit_take_little_room():
    tokens, lengths = np.ones(1_000_000, np.int16), np.full(1000, 1000)
    assert peak_bytes(lambda: attention._inputs(tokens, lengths, 0)) < 10 * len(tokens)


def test_counts_of_frequent_words():
    # The first two words have the same crc32, so one of them may be missed, but none gets the count of the other.
    frequent = lm_scoring.FrequentWords(pa.array([b"plumless", b"buckeroo", b"", b"the"], pa.binary()), np.array([9, 8, 7, 6]))
    assert crc32(b"plumless") == crc32(b"buckeroo")
    assert frequent.counts_of([b"the", b"plumless", b"buckeroo", b"", b"thee", b"\xff"]).tolist() == [6, 9, 0, 7, 0, 0]
    assert frequent.counts_of([]).tolist() == []
    assert lm_scoring.FrequentWords(pa.array([], pa.binary()), np.array([], np.int64)).counts_of([b"a"]).tolist() == [0]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_base_scores_equal_counts_by_hand(spark, work, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 3)
    monkeypatch.setattr(attention, "fit", lambda tokens, lengths, steps: attention.start())
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lm_scoring.score_texts(spark.createDataFrame(ROWS, SCHEMA), F.col("n") != 7, model, work)
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(LOWER)), ""] for r in ROWS]
    count = Counter(w for r, own in zip(ROWS, words) if r[3] != 7 for w in own)
    scale = count.total() + 0.5 * (len(count) + 1)
    expected = [(r[0], len(w), sum(count[x] > 0 for x in w), count.total(), round(sum(math.log10((count[x] + 0.5) / scale) for x in w), 6)) for r, w in zip(ROWS, words)]
    got = found.collect()
    assert sorted(map(str, expected)) == sorted(str((*r[:4], round(r["base_score"], 6))) for r in got)
    assert all(r["score"] < 0 for r in got)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_the_model_learns_from_long_texts_too(spark, work):
    # Made-up texts: the words of the last one follow each other like this in one very long text only.
    rows = [(1, "river stone " * 20_000, True), *((i, f"the end of word{i} and of the day", True) for i in range(2, 9)), (9, "river stone " * 100, False)]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"), model, work)
    last = found.filter("doc_id = 9").first()
    assert last["score"] / last["n_tokens"] > -0.1
