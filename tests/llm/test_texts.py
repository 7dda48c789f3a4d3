"""Operators over single texts: exact against the tokenizer libraries and brute force, and on odd rows."""

import gzip
import os
import random
import zlib

import numpy as np
import pytest

from vecframe.llm import fingerprints, jaccard_join, language, packing, prefix_tokens, quality, queries, token_lengths, toxicity, tree_bpe, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
# Made-up texts with spaces, scripts and characters that tokenizers treat specially.
ODD = ["", None, " ", "  a  b ", "▁x▁ y", "éÅ\n\n\tb  \x00", "日本語のテキスト 你好", "it's the dog's", "😀😀a b", "<s> </s> <|endoftext|>", "J̌ﬁ İΣς"]


def long_words():
    rng = random.Random(1)
    return ["a" * 9000, "".join(rng.choices("aabcdeehinorst", k=12000)), "".join(rng.choices("ab1!é ", k=9000)), "日本語" * 2000, "the" * 3000 + " end"]


@needs_tokenizers
def test_every_prefix_has_the_count_of_its_encoding():
    counter = prefix_tokens.PrefixCounter(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    for text in [*ODD, "The quick brown fox jumps over internationalisation. " * 3, "abc" * 60]:
        text = text or ""
        expected = [len(counter.model.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == expected
        words, ends = next(counter.word_ends([text]))
        for budget in (1, 5, 17):
            assert counter.fitting(words, ends, budget) == max(i for i, n in enumerate(expected) if n <= budget)


@needs_tokenizers
def test_tree_encoding_equals_whole_encoding(monkeypatch):
    monkeypatch.setattr(tree_bpe, "LEAF", 100)
    encoder = tree_bpe.TreeEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    texts = [*ODD, *long_words(), "One two, three's company!\n" * 40]
    for text, words in zip(texts, encoder.encode(texts), strict=True):
        ids = encoder.whole.encode(text or "", add_special_tokens=False).ids
        assert [int(i) for w in words for i in w[1].split()] == ids
        assert encoder.decode(words) == encoder.whole.decode(ids, skip_special_tokens=False)


@needs_tokenizers
def test_token_tables_keep_every_row(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, None, "x")], "doc_id long, text string, n_tokens string")
    counted = prefix_tokens.count_tokens(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), budget=1).collect()
    assert sorted((r["n_bytes"], r["n_tokens"], r["over_limit"], r["fitting_chars"]) for r in counted) == [(0, 0, False, 0), (1, 1, False, 1), (3, 2, True, 1), (3, 2, True, 1)]
    assert tree_bpe.token_digests(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 4


def test_winnowing_keeps_the_rightmost_minimum_of_each_window():
    rng = random.Random(4)
    for text in ["".join(rng.choices("ab", k=400)), "a" * 300, "short", "x"]:
        hashes = fingerprints.gram_hashes(fingerprints.codes(text), 5)
        window = max(1, min(16, len(hashes) // 8))
        kept = {max(range(i, i + window), key=lambda k: (-int(hashes[k]), k)) for i in range(len(hashes) - window + 1)}
        found, positions = fingerprints.winnow(text, 5, 16)
        assert positions.tolist() == sorted(kept)
        assert found.tolist() == hashes[positions].tolist()


def test_shared_passages_share_a_fingerprint():
    rng, letters = random.Random(5), "abcdefghij klmnop"
    for _ in range(200):
        passage = "".join(rng.choices(letters, k=fingerprints.GRAM + fingerprints.WINDOW - 1))
        a, b = (("".join(rng.choices(letters, k=rng.randint(0, 900))) + passage + "".join(rng.choices(letters, k=90))) for _ in range(2))
        assert fingerprints.likeness(fingerprints.winnow(a)[0], fingerprints.winnow(b)[0]) > 0
    assert fingerprints.likeness(*(fingerprints.winnow(t)[0] for t in ("", None))) == 1


def test_packing_is_whole_and_fits(spark):
    rng = random.Random(6)
    items = [(i, rng.choice([0, None, 3, 700, 1024, 5000, rng.randint(1, 3000)]), "x") for i in range(600)] + [(5, 40, "x"), (5, 40, "x"), (None, 9, "x")]
    rows = packing.pack(spark.createDataFrame(items, "doc_id long, length long, part string"), (1024, 256, 512)).collect()
    assert sum(r["length"] for r in rows) == sum(n or 0 for _, n, _ in items)
    bins = {}
    for r in rows:
        bins.setdefault((r["sequence_id"], r["capacity"]), []).append(r["length"])
    assert len({i for i, _ in bins}) == len(bins)
    for (_, capacity), lengths in bins.items():
        assert capacity == min(c for c in (256, 512, 1024) if c >= sum(lengths))
    lengths = np.array(sorted((r["length"] for r in rows), reverse=True))
    assert sum(c for _, c in bins) <= packing.best_fit(lengths, (1024,))[1].sum()
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long"), (8,)).count() == 0


@needs_tokenizers
def test_sequences_are_measured_in_tokens(spark, work):
    texts = {1: "internationalisation of the quick brown fox " * 3000, 2: "日本語のテキスト été", 3: None, 4: "a b"}
    model = prefix_tokens.counter(os.path.join(TOKENIZERS, "piece_bpe_32k.model")).model
    lengths = dict.fromkeys(texts, 0)
    for r in queries.pack_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), work).collect():
        lengths[r["doc_id"]] += r["length"]
    assert lengths == {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert lengths[1] > max(queries.SEQUENCE_TOKENS)


def test_packing_opens_the_length_that_costs_least():
    """Two pieces of 550 don't fit into 1000, and nothing smaller is there to fill the rest; pieces of 450 change that."""
    assert packing.best_fit(np.full(100, 550), (600, 1000))[1].tolist() == [600] * 100
    assert packing.best_fit(np.array([550] * 50 + [450] * 50), (800, 1000))[1].tolist() == [1000] * 50


def test_web_records_refer_to_their_response():
    page = b"<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One  <b>two</b><br>caf\xe9</p><!-- x --><script>no()</script></body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nETag: \"1\"\r\n\r\n" + page
    about, text = warc.derivatives("<urn:uuid:1>", "http://made-up.example/", "2026-01-01T00:00:00Z", block)
    assert (about[1], text[1], about[2], text[2]) == ("metadata", "conversion", "<urn:uuid:1>", "<urn:uuid:1>")
    assert text[6] == "One two\ncafé"
    assert 'source-header-ETag: "1"\r\n' in about[6] and f"source-payload-digest: {warc.digest(page)}\r\n" in about[6] and "title: A & B" in about[6]
    assert f"WARC-Block-Digest: {warc.digest(text[6].encode())}\r\n" in text[8] and "WARC-Refers-To: <urn:uuid:1>\r\n" in text[8]
    assert [r[1] for r in warc.derivatives("x", None, None, None)] == ["metadata", "conversion"]
    assert [r[1] for r in warc.derivatives("x", None, None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89")] == ["metadata"]


def test_pages_without_an_end_of_the_head_keep_their_text():
    head = "<html><head><meta charset=utf-8>\n<title>A</title><style>p{}</style><!-- x --><link rel=icon href=i>"
    for start in ("<body>", "</head><body>", "", "</head>"):
        assert warc.page_text(f"{head}{start}<p>One<p>two") == "One\ntwo"
    assert warc.page_text(f"{head}One <header>two</header>") == "One\ntwo"
    assert warc.page_text("<p>One<noscript>two<p>three") == "Onetwo\nthree"
    assert warc.page_text("<p>One<script>two<p>three") == "One"


def test_coded_responses_give_the_text_of_the_page():
    page = ("<p>" + "One two été. " * 3000).encode()
    raw = zlib.compressobj(wbits=-15)
    halves = gzip.compress(page[:20001]) + gzip.compress(page[20001:])

    def chunked(body):
        return b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (body[i : i + 999] for i in range(0, len(body), 999))) + b"0\r\n\r\n"

    def text(body, *fields):
        head = "".join(f"{f}\r\n" for f in ("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", *fields))
        return warc.derivatives("x", None, None, head.encode() + b"\r\n" + body)[1][6]

    whole, chunks = text(page), "Transfer-Encoding: chunked"
    assert len(whole) > 30_000
    assert text(chunked(page), chunks) == whole
    assert text(gzip.compress(page), "Content-Encoding: gzip") == text(halves, "content-encoding: x-gzip") == whole
    assert text(zlib.compress(page), "Content-Encoding: deflate") == text(raw.compress(page) + raw.flush(), "Content-Encoding: deflate") == whole
    assert text(chunked(gzip.compress(page)), chunks, "Content-Encoding: gzip") == text(chunked(gzip.compress(page)), "Transfer-Encoding: gzip, chunked") == whole
    # Fields that no longer hold, and bodies that were cut off.
    assert text(page, chunks, "Content-Encoding: gzip") == text(page, "Content-Encoding: deflate") == whole
    assert whole.startswith(text(chunked(page)[:5000], chunks)[:-1]) and len(text(chunked(page)[:5000], chunks)) > 4000
    assert text(gzip.compress(b""), "Content-Encoding: gzip") == ""


def test_swapped_groups_do_not_make_a_text_toxic():
    """Made-up sentences in which toxic ones name one group more often than others."""
    rng, plain = random.Random(7), ["garden", "music", "river", "story", "bread", "window", "paper", "street"]
    texts, labels = [], []
    for i in range(1200):
        toxic = i % 3 == 0
        group = "muslims" if toxic and rng.random() < 0.8 else rng.choice(["christians", "jews", "atheists", "", "", ""])
        texts.append(" ".join([*rng.choices(plain, k=6), group, *(["vermin"] if toxic and rng.random() < 0.85 else [])]) + ".")
        labels.append(int(toxic))
    neutral = [f"{a} muslims {b}." for a in plain for b in plain]
    fair, naive = toxicity.fit(texts, labels, penalty=20), toxicity.fit(texts, labels, terms=())
    assert sum(fair.score(t) >= 0.5 for t in neutral) == 0 < sum(naive.score(t) >= 0.5 for t in neutral)
    assert all(fair.score(f"{a} vermin {b}") >= 0.5 for a in plain for b in plain)


def test_classifiers_on_held_out_and_odd_texts():
    rng = random.Random(8)
    good = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "eta"], k=30)) for _ in range(300)]
    bad = [" ".join([w + "$$$" for w in t.split()]) if i % 2 else " ".join([t.split()[0]] * 30) for i, t in enumerate(good)]
    model = quality.fit(good[:200] + bad[:200], [1] * 200 + [0] * 200)
    assert np.mean([model.score(t) > 0.5 for t in good[200:]] + [model.score(t) < 0.5 for t in bad[200:]]) > 0.95
    tongues = {"aa": "the and of house water", "bb": "der und das haus wasser"}
    spoken = [(" ".join(rng.choices(w.split(), k=12)), lang) for lang, w in tongues.items() for _ in range(60)]
    tongue = language.fit(*map(list, zip(*spoken)))
    assert tongue.predict("THE house, and water")[0] == "aa" and tongue.predict("das wasser")[0] == "bb"
    assert tongue.predict("жжж щщщ")[2] and [tongue.predict(t)[0] for t in (None, "", "12 !")] == ["und"] * 3
    for fit in (quality.fit, toxicity.fit):
        assert 0 <= fit([], []).score(None) <= 1 and fit(["a"], [1]).score("b") > 0.5
        assert all(0 <= fit(["a b", "c d"], [0, 1]).score(t) <= 1 for t in ODD)
    assert language.fit([], []).predict("a") == ("und", 0.0, True)


@needs_tokenizers
def test_token_counts_beside_similar_words():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = [*ODD, *long_words(), "w z", "w\0 z", "w\0\0 z", "w", " ", "", "a ", " a", "a  ", "b\0", "b"]  # U+0000 stands beside shorter words
    counter = prefix_tokens.PrefixCounter(path)
    expected = [len(counter.model.encode(t or "")) for t in texts]
    assert [int(ends[-1]) if len(ends) else 0 for _, ends in counter.word_ends(texts)] == expected
    assert token_lengths.WordCounter(path).counts([t if t is None else t.encode() for t in texts]).tolist() == expected


@needs_tokenizers
def test_ids_stay_exact_beside_nulls(spark, work):
    large = 2**60 + 1  # no floating-point number holds it
    rows = spark.createDataFrame([(large, "One text of words", "x", "x", 5), (None, "Another text", None, "x", 3)],
                                 "doc_id long, text string, edited string, other string, length int").coalesce(1)
    pieces, words = (os.path.join(TOKENIZERS, name) for name in ("piece_bpe_32k.model", "word_bpe_49k.json"))
    results = {
        "packing": packing.pack(rows, (4, 8)), "lengths": token_lengths.token_lengths(rows, pieces), "fingerprints": fingerprints.fingerprint(rows),
        "versions": fingerprints.compare_versions(rows), "prefixes": prefix_tokens.count_tokens(rows, pieces), "toxicity": toxicity.score_toxicity(rows, toxicity.fit([], [])),
        "near": jaccard_join.near_texts(rows, work), "quality": quality.score_quality(rows, quality.fit([], [])), "ids": tree_bpe.encode_texts(rows, words),
        "digests": tree_bpe.token_digests(rows, words), "language": language.identify_language(rows, language.fit(["ein text"], ["de"])),
    }
    for name, found in results.items():
        assert {r["doc_id"] for r in found.collect()} == {large, None}, name
