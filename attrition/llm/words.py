"""Hashes of all words of many texts at once, for the operators that compare word sequences."""

from __future__ import annotations

import numpy as np

FNV_START, FNV_PRIME = np.uint64(0xCBF29CE484222325), np.uint64(0x100000001B3)
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_CASE = np.arange(256, dtype="u1")
LOWER_CASE[ord("A"):ord("Z") + 1] += 32
# Stands for a missing document id: it counts as the largest.
UNNAMED = (1 << 63) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[str], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and where each text's words begin.

    Words are runs of anything but ASCII white space; ``fold_case`` lower-cases
    A to Z. The second array has one entry more than there are texts.
    """
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", "u1")
    if fold_case:
        data = LOWER_CASE[data]
    edges = np.flatnonzero(np.diff(WHITE_SPACE[data].view("i1"))) + 1
    begin, sizes = edges[::2], edges[1::2] - edges[::2]
    text_begin = np.cumsum([1] + [len(t) + 1 for t in encoded])
    # Longest words first, so that the words with a letter at each place are the first ones.
    order = np.argsort(-sizes, kind="stable")
    at, with_letter = begin[order], len(sizes) - np.cumsum(np.bincount(sizes))
    hashes = np.full(len(begin), FNV_START)
    for letter, n in enumerate(with_letter[:-1]):
        hashes[:n] = (hashes[:n] ^ data[at[:n] + letter]) * FNV_PRIME
    out = np.empty_like(hashes)
    out[order] = mix(hashes)
    return out, np.searchsorted(begin, text_begin)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``length`` consecutive words."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, "u8")
    for i in range(length):
        out = out * MIX_A + words[i:i + n]
    return mix(out)
