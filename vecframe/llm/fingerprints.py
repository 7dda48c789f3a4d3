"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of each window of consecutive hashes the smallest
is kept with its position; of equal ones the rightmost. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` characters therefore always share a fingerprint hash.
"""

from __future__ import annotations

import hashlib
import numpy as np
from pyspark.sql import DataFrame

from vecframe.llm.chars import codes, mix
from vecframe.llm.rows import add_columns

GRAM, WINDOW = 16, 32
_BASE = 0x9E3779B97F4A7C15


def gram_hashes(c: np.ndarray, size: int = GRAM) -> np.ndarray:
    """32-bit hashes of every ``size`` consecutive characters; a shorter text has one, an empty one none."""
    size = min(size, len(c))
    if not size:
        return np.empty(0, np.uint64)
    # Hashes of runs of 1, 2, 4, ... characters, put together as the binary digits of the size ask.
    power, run, total, done = 1, c.astype(np.uint64) + np.uint64(1), None, 0
    while power <= size:
        if size & power:
            n = len(c) - done - power + 1
            shift = np.uint64(pow(_BASE, power, 1 << 64))
            total = run[:n].copy() if total is None else total[:n] * shift + run[done : done + n]
            done += power
        if 2 * power <= size:
            run = run[:-power] * np.uint64(pow(_BASE, power, 1 << 64)) + run[power:]
        power *= 2
    return mix(total) >> np.uint64(32)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, in text order.

    Short texts get smaller windows, an eighth of their hashes, so that a few are
    kept; a smaller window only adds hashes, so the guarantee holds between texts of any length.
    """
    hashes = gram_hashes(codes(text), gram)
    window = max(1, min(window, len(hashes) // 8))
    last = np.uint64(0xFFFFFFFF)
    least = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    kept = least[np.append(True, least[1:] != least[:-1])] if len(least) else least
    return (kept >> np.uint64(32)).astype(np.uint32), (last - (kept & last)).astype(np.int64)


def as_text(hashes: np.ndarray) -> str:
    """The fingerprint as a string: eight hexadecimal digits a hash."""
    return hashes.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of both texts' distinct hashes that they have in common; 1 if both have none."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` of every row's whole text; null and empty texts have none."""

    def compute(texts: list[str | None]) -> list:
        found = [winnow(t) for t in texts]
        return [[h.astype(np.int64) for h, _ in found], [p for _, p in found]]

    return add_columns(docs.select("doc_id", "text"), {"hashes": "array<long>", "positions": "array<long>"}, compute)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited version, and how alike it is to that and to another text.

    ``docs`` has ``doc_id``, ``text``, ``edited`` and ``other``; null texts count as empty ones.
    ``edited_sha256`` is the digest of the whole edited text in UTF-8, to check which text was compared.
    """

    def compute(texts: list[str | None], edited: list[str | None], others: list[str | None]) -> list:
        seen, rows = {}, []  # the text that was compared as another one often comes next
        for text, changed, other in zip(texts, edited, others):
            own = seen[text] if text in seen else winnow(text)[0]
            after, beside = winnow(changed)[0], winnow(other)[0]
            seen = {other: beside}
            whole = hashlib.sha256((changed or "").encode()).hexdigest()
            rows.append((len(text or ""), whole, as_text(own), as_text(after), likeness(own, after), likeness(own, beside)))
        return list(zip(*rows))

    return add_columns(docs.select("doc_id", "text", "edited", "other"), {
        "n_chars": "long", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string", "near_edited": "double", "near_next": "double",
    }, compute)
