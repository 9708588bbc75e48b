"""Find stretches of words that repeat with a fixed period.

A run with period p that is n words long starts at some word i, and the texts from
i and from i + p on agree for exactly n - p words. Word i and word i + p then have
different left neighbours, or the run would begin earlier: they are a maximal pair.
Pairs come from the tree of common prefixes of all suffixes of a document, built
from its leaves up. A pair whose distance is a small part of its common length is
a run as it stands, without any further comparing of words.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.encoding import text_slices
from attrition.llm.words import hash_runs, hash_words, mix

REPEATS = 4     # periods that a run holds at least
RUN_WORDS = 6   # words that a run holds at least


def _repeated_prefixes(words: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``length`` words also start elsewhere in their document, and a key of those words."""
    keys = hash_runs(words, length)
    inside = doc[:len(keys)] == doc[len(doc) - len(keys):]
    at = np.flatnonzero(inside)
    keys = keys[inside] ^ mix(doc[at].astype("u8") + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) else order
    return at[found], keys[found]


def _sorted_suffixes(words: np.ndarray, end: np.ndarray, at: np.ndarray, keys: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at the places ``at``, and how many words each shares with the one before.

    ``keys`` stand for the first ``length`` words; suffixes that share fewer are not
    compared (0). ``end`` is where each suffix's document ends. The number of sorted
    words nearly doubles in each step: suffixes that agree so far are told apart by
    the place, further on, of suffixes that are sorted already.
    """
    def word(place, stop):
        return np.where(place < stop, words[np.minimum(place, len(words) - 1)], np.uint64(0))

    ahead = [word(at + k, end) for k in range(length, 2 * length)]
    order = np.lexsort([*ahead[::-1], keys])
    new = np.ones(len(at), bool)
    for column in (keys, *ahead):
        new[1:] &= column[order[1:]] == column[order[:-1]]
    new[1:] = ~new[1:]
    slot = np.full(len(words) + 1, -1)
    slot[at] = np.arange(len(at))
    rank = np.empty(len(at), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    depth, levels = 2 * length, []
    while True:
        levels.append((depth, rank.copy()))
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        part = order[tied]
        further = rank[slot[at[part] + depth - length]]
        by = np.lexsort((further, rank[part]))
        part, further = part[by], further[by]
        order[tied] = part
        new[tied[1:]] = (rank[part][1:] != rank[part][:-1]) | (further[1:] != further[:-1])
        rank[part] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        depth = 2 * depth - length
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(at), np.int64)
    common = np.zeros(len(a), np.int64)
    for depth, rank in reversed(levels):
        i, j = (slot[np.minimum(at[x] + common, len(words))] for x in (a, b))
        common += depth * ((i >= 0) & (j >= 0) & (rank[i] == rank[j]))
    for _ in range(2 * length - 1):
        i, j = at[a] + common, at[b] + common
        common += (np.maximum(i, j) < end[a]) & (word(i, end[a]) == word(j, end[b])) & (keys[a] == keys[b])
    shared[1:] = np.where(keys[a] == keys[b], common, 0)
    return order, shared


def _maximal_pairs(order: list[int], shared: list[int], at: list[int], left: list[int],
                   repeats: int) -> list[tuple[int, int, int]]:
    """(first place, common words, distance) of maximal pairs that lie close enough to be a run.

    ``left`` is the class of each suffix's left word. An interval of the tree keeps
    its suffixes by place. When two of its branches merge, the smaller one's
    suffixes look for their neighbours in the other: of the places that a run's
    first word could pair with, the nearest gives the smallest period.
    """
    found, open_intervals = [], []

    def merged(one: list[int], other: list[int], common: int) -> list[int]:
        big, small = (one, other) if len(one) >= len(other) else (other, one)
        reach = common // (repeats - 1)
        for i in small:
            near = bisect_left(big, i)
            for j in big[max(near - 1, 0):near + 1]:
                distance = abs(at[i] - at[j])
                if distance <= reach and left[i] != left[j]:
                    found.append((min(at[i], at[j]), common, distance))
        for i in small:
            insort(big, i)
        return big

    branch: list[int] = []
    for suffix, common in zip([*order, -1], [*shared, 0]):
        while open_intervals and open_intervals[-1][0] > common:
            depth, members = open_intervals.pop()
            branch = merged(members, branch, depth)
        if open_intervals and open_intervals[-1][0] == common:
            open_intervals[-1][1] = merged(open_intervals[-1][1], branch, common)
        elif common:
            open_intervals.append([common, branch])
        branch = [suffix]
    return found


def find_runs(words: np.ndarray, begin: np.ndarray, repeats: int = REPEATS,
              run_words: int = RUN_WORDS) -> tuple[np.ndarray, ...]:
    """Document, start, length and period of all runs, in this order.

    ``words`` are the word hashes of all documents, ``begin`` says where each
    document starts, with the end of the last one added.
    """
    # What the two words of a pair have in common at least, whatever the period.
    length = min(max(run_words, repeats * p) - p for p in range(1, run_words + 1))
    doc = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    at, keys = _repeated_prefixes(words, doc, length)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    order, shared = _sorted_suffixes(words, begin[doc[at] + 1], at, keys, length)
    # Documents have no word before the first: each gets a class of its own there.
    left = np.where(at == begin[doc[at]], np.uint64(0), words[at - 1])
    pairs = _maximal_pairs(order.tolist(), shared.tolist(), at.tolist(), left.tolist(), repeats)
    start, common, period = np.array(pairs, np.int64).reshape(-1, 3).T
    whole = common + period
    long_enough = whole >= run_words
    start, whole, period = start[long_enough], whole[long_enough], period[long_enough]
    by = np.lexsort((period, whole, start))
    start, whole, period = start[by], whole[by], period[by]
    # The same stretch also repeats with multiples of its period.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (whole[1:] != whole[:-1])
    start, whole, period = start[first], whole[first], period[first]
    by = np.lexsort((period, start))
    start, whole, period = start[by], whole[by], period[by]
    return doc[start], start - begin[doc[start]], whole, period


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, run_words: int = RUN_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of each text, and the text with every run cut to its first period.

    Words are what stands between ASCII white space. A run is a stretch of words in
    which words ``period`` apart are equal, for the smallest such period; it holds
    at least ``repeats`` periods and ``run_words`` words, and no neighbouring word
    fits. Returns the id, ``n_words``, ``runs`` (array of ``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed_text``, the remaining
    words joined by one space.

    Each row counts on its own, so repeated rows and null ids are fine. A null text
    has no words; a text without runs has an empty array. Other columns play no
    part. ``repeats`` is at least 2. A document is one task's work, and its cost
    grows little faster than its length.
    """
    if repeats < 2:
        raise ValueError("a run holds at least two periods")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches):
        for ids, texts in text_slices(batches):
            words, begin = hash_words(texts)
            doc, *runs = find_runs(words, begin, repeats, run_words)
            edges = np.searchsorted(doc, np.arange(len(texts) + 1))
            kept = []
            for text, a, b in zip(texts, edges[:-1], edges[1:]):
                left = text.encode().split()
                if a < b:
                    keep = np.ones(len(left), bool)
                    for start, length, period in zip(*(c[a:b].tolist() for c in runs)):
                        keep[start + period:start + length] = False
                    left = [left[i] for i in np.flatnonzero(keep)]
                kept.append(b" ".join(left))
            found = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(c) for c in runs], fields=list(run)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(np.diff(begin)), found, pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed_text"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(rows.schema["id"].dataType)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(find, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                  "collapsed_text string")
    return found.withColumnRenamed("id", id_col)
