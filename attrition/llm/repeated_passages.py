"""Remove passages that appeared earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.encoding import text_slices
from attrition.llm.words import UNNAMED, hash_runs, hash_words
from attrition.sources.tables import read_table

ROUTE_WORDS = 4            # a window goes where its lowest-hashed run of so many words sends it
BUCKETS_PER_PARTITION = 8  # evens out the partitions' load


def _starts_earlier(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks windows whose hash also stands at an earlier place; windows come in order of place."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earlier = np.zeros(len(hashes), bool)
    earlier[order] = (docs[first] != docs[order]) | (starts[first] != starts[order])
    return earlier


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values; none if there are fewer."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def _runs(docs: np.ndarray, starts: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Bounds of the stretches of windows that follow each other in one document."""
    cut = (np.diff(docs) != 0) | (np.diff(starts) != 1)
    for values in same:
        cut |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(cut) + 1, [len(docs)]]) if len(docs) else np.zeros(1, int)


def _repeats(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Stretches of windows that start earlier elsewhere: ``doc_id``, ``start``, ``windows``."""
    columns = ["bucket", "done", "docs", "starts", "sizes", "hashes"]

    def hash_windows(batches):
        """Judge windows among the documents at hand, and send the first of each kind on.

        So a passage that a third of all documents share leaves each slice once.
        Neighbouring windows mostly share their lowest run of words and travel
        together. Repeats found here ride along, spread by document.
        """
        for keys, texts in text_slices(batches):
            order = np.argsort(keys, kind="stable")
            ids = np.array(keys, np.int64)[order]
            words, begin = hash_words([texts[i] for i in order])
            hashes = hash_runs(words, window)
            doc = np.repeat(np.arange(len(ids)), np.diff(begin))[:len(hashes)]
            whole = np.arange(len(hashes)) + window <= begin[doc + 1]
            route = _sliding_minimum(hash_runs(words, ROUTE_WORDS), window - ROUTE_WORDS + 1)[whole]
            hashes, doc = hashes[whole], doc[whole]
            start = np.flatnonzero(whole) - begin[doc]
            later = _starts_earlier(hashes, ids[doc], start)
            for done in (False, True):
                own = later == done
                own_doc, own_start, own_route = doc[own], start[own], route[own]
                edges = _runs(own_doc, own_start, *([] if done else [own_route]))
                first, sizes = edges[:-1], np.diff(edges)
                if not len(first):
                    continue
                target = (own_doc[first] if done else own_route[first] % np.uint64(buckets)).astype(int) % buckets
                by_target = np.argsort(target, kind="stable")
                bounds = np.append(np.flatnonzero(np.diff(target[by_target], prepend=-1)), len(first))
                # Hashes in the order of their stretches.
                sent = sizes[by_target]
                shift = np.repeat(first[by_target] - np.cumsum(sent) + sent, sent)
                moved = hashes[own][np.arange(len(shift)) + shift]
                place = np.append(0, np.cumsum(sent))
                rows = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    at = first[by_target[a:b]]
                    rows.append((int(target[by_target[a]]), done, ids[own_doc[at]].tobytes(),
                                 own_start[at].astype("<i4").tobytes(), sizes[by_target[a:b]].astype("<i4").tobytes(),
                                 b"" if done else moved[place[a]:place[b]].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.bool_(), *[pa.binary()] * 4])], columns)

    def judge(table: pa.Table) -> pa.Table:
        """All windows of one bucket: each kind's first occurrence stays."""
        done = np.array(table["done"].to_pylist())

        def column(name, kind, which):
            return np.frombuffer(b"".join(v for v, d in zip(table[name].to_pylist(), done) if d == which), kind)

        docs, starts, sizes = (column(c, t, False) for c, t in (("docs", "<i8"), ("starts", "<i4"), ("sizes", "<i4")))
        order = np.lexsort((starts, docs))
        own = sizes[order]
        before = np.cumsum(own) - own
        place = np.repeat((np.cumsum(sizes) - sizes)[order] - before, own) + np.arange(own.sum())
        doc, start = np.repeat(docs[order], own), np.repeat(starts[order] - before, own) + np.arange(own.sum())
        later = _starts_earlier(column("hashes", "<u8", False)[place], doc, start)
        doc, start = doc[later], start[later]
        edges = _runs(doc, start)
        found = [(doc[edges[:-1]], column("docs", "<i8", True)), (start[edges[:-1]], column("starts", "<i4", True)),
                 (np.diff(edges), column("sizes", "<i4", True))]
        return pa.table({name: pa.array(np.concatenate(pair).astype("i8"))
                         for name, pair in zip(["doc_id", "start", "windows"], found)})

    sent = docs.mapInArrow(hash_windows, "bucket int, done boolean, docs binary, starts binary, sizes binary, hashes binary")
    return sent.groupBy("bucket").applyInArrow(judge, "doc_id long, start long, windows long")


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Texts without the words that repeat an earlier passage of ``window`` words.

    Every run of ``window`` words is hashed; a run whose words also start earlier
    (at a smaller id, or further up in the same document) is removed. Overlapping
    and touching runs merge into intervals. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``removed`` (array of first word and word after the last) and
    ``kept_text``, the remaining words joined by one space.

    Ids are integers. A null id counts as the largest. Null texts have no words.
    Rows repeated under one id are one document: they are judged alike and do not
    repeat each other. An empty table gives no rows.
    """
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(UNNAMED)).alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeats = (_repeats(keyed, window, buckets).groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "windows")).alias("repeats")))

    def cut(batches):
        for batch in batches:
            rows = []
            for key, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                n, removed = len(words), []
                for start, end in sorted((r["start"], r["start"] + r["windows"] + window - 1) for r in found or ()):
                    if removed and start <= removed[-1][1]:
                        removed[-1][1] = max(end, removed[-1][1])
                    else:
                        removed.append([start, end])
                for start, end in reversed(removed):
                    del words[start:end]
                rows.append((None if key == UNNAMED else key, n, n - len(words), removed, b" ".join(words).decode()))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return keyed.join(repeats, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, removed array<array<long>>, kept_text string")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
