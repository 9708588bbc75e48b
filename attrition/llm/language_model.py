"""Score texts with an n-gram model whose counts live in a log-frequency Bloom filter.

The filter does not store a count but its order of magnitude: an n-gram seen c
times is entered once for each level from 1 to 1 + floor(log2 c), and reading it
means asking for level after level until one is missing. It is cut into parts by
hash, each built by one task from all counts of its n-grams and sent to the
workers on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.encoding import text_slices
from attrition.llm.words import MIX_A, hash_words, mix
from attrition.session import cut_lineage
from attrition.sources.tables import read_table

PART_CHARS = 1 << 23     # characters of training text for each part of the filter
BITS = 10                # of the filter for each entry
PROBES = 5               # bits that an entry sets
STRENGTH = 10.0          # words that the shorter context's opinion counts for
SLICE_WORDS = 1_500_000  # words scored between two looks at a part

START, END = np.uint64(0x51A7), np.uint64(0xE0D)  # stand before and after the words of a text
LOW = np.uint64(32)


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each between START and END, and where each begins."""
    words, begin = hash_words(texts, fold_case=True)
    sizes = np.diff(begin) + 2
    start = np.append(0, np.cumsum(sizes))
    out = np.full(start[-1], END)
    out[start[:-1]] = START
    out[np.arange(len(words)) + 1 + 2 * np.repeat(np.arange(len(texts)), np.diff(begin))] = words
    return out, start


def _grams(words: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the two and of the three words that end at each place; 0 where the text has fewer."""
    two, three = np.zeros_like(words), np.zeros_like(words)
    two[1:] = mix(words[:-1] * MIX_A + words[1:])
    three[2:] = mix(two[1:-1] * MIX_A + words[2:])
    two[start[:-1]] = 0
    three[start[:-1]] = 0
    three[start[:-1] + 1] = 0
    return two, three


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> LOW) * np.uint64(parts) >> LOW).astype(np.int64)


def _within_part(grams: np.ndarray) -> np.ndarray:
    """The lower half of n-gram hashes, the upper one having chosen the part.

    A part's size is bounded, so at most one n-gram in a thousand shares this with
    another one there; the filter itself is wrong ten times as often.
    """
    return grams.astype("<u4")


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts


def _entries(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for each entry (n-gram, level), from which its bits follow."""
    g = mix(grams.astype("u8") + np.uint64(level * int(MIX_A) % (1 << 64)))
    return g, g >> LOW | np.uint64(1)


def _bit(g: np.ndarray, step: np.ndarray, probe: int, size: int) -> np.ndarray:
    """Where an entry sets the bit of this number in a filter of ``size`` bits."""
    return ((g + np.uint64(probe) * step & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> LOW).astype(np.int64)


def build_filter(grams: np.ndarray, counts: np.ndarray, bits: int = BITS) -> bytes:
    levels = np.frexp(counts.astype(float))[1]
    size = max(64, -(-int(levels.sum()) * bits // 8) * 8)
    flags = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        entries = _entries(grams[levels >= level], level)
        for probe in range(PROBES):
            flags[_bit(*entries, probe, size)] = True
    return np.packbits(flags).tobytes()


def read_levels(data: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The order of magnitude of each n-gram's count; 0 if it was not seen."""
    found, alive, level = np.zeros(len(grams), np.int8), np.arange(len(grams)), 0
    while len(alive):
        level += 1
        g, step = _entries(grams[alive], level)
        for probe in range(PROBES):
            at = _bit(g, step, probe, len(data) * 8)
            hit = data[at >> 3] >> (7 - (at & 7)).astype("u1") & 1 > 0
            # Most absent n-grams miss at once and are not looked up further.
            alive, g, step = alive[hit], g[hit], step[hit]
        found[alive] = level
    return found


@dataclass
class NgramModel:
    """Counts of a training corpus: the parts by number, and how many words there were."""

    parts: dict[int, Broadcast]
    n_parts: int
    tokens: int
    distinct: int

    def release(self) -> None:
        """Delete the workers' copies. Scores that are not written yet can't be computed any more."""
        for part in self.parts.values():
            part.destroy()


def _packed(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def gaps(keys: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, all lowest bytes first.

    Steps are small, so their highest bytes are zeros in a row, which a compressed shuffle hardly stores.
    """
    return np.diff(keys, prepend=keys.dtype.type(0)).view("u1").reshape(-1, keys.itemsize).T.tobytes()


def from_gaps(data: bytes, kind: str) -> np.ndarray:
    steps = np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy()
    return steps.view(kind).ravel().cumsum(dtype=kind)


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    return np.concatenate([from_gaps(data, kind) for data in column.to_pylist()])


def train(texts: DataFrame, text_col: str = "text", bits: int = BITS, part_chars: int = PART_CHARS) -> NgramModel:
    """Count all words, pairs and triples of words of ``texts`` and put them in the filter.

    Counts are added up within each slice of texts before they are shuffled by
    hash, so frequent n-grams make no hot group. The driver handles one part at a
    time; a part's size is bounded by ``part_chars``, whatever the size of the
    corpus, and the number of parts grows with it.
    """
    spark = texts.sparkSession
    rows = texts.select(F.lit(0).alias("id"), F.col(text_col).cast("string").alias("text"))
    chars = rows.agg(F.sum(F.length("text") + F.lit(1))).first()[0] or 0
    n_parts = max(1, -(-chars // part_chars))

    def count(batches):
        for _, texts in text_slices(batches):
            words, start = _sequences(texts)
            found = np.concatenate(_grams(words, start))
            columns = []
            for keys in (words, found[found > 0]):
                keys, counts = _sum_by_key(keys, np.ones(len(keys), np.int64))
                columns += [keys, counts.astype("<i4"), np.searchsorted(_part(keys, n_parts), np.arange(n_parts + 1))]
            words, word_counts, word_edges, grams, gram_counts, gram_edges = columns
            order = np.argsort(_part(grams, n_parts) << 32 | _within_part(grams).astype(np.int64))
            grams, gram_counts = _within_part(grams)[order], gram_counts[order]
            sent = [(p, gaps(words[a:b]), word_counts[a:b].tobytes(), gaps(grams[c:d]), gram_counts[c:d].tobytes())
                    for p, (a, b, c, d) in enumerate(zip(word_edges, word_edges[1:], gram_edges, gram_edges[1:])) if a < b or c < d]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*sent), [pa.int64(), *[pa.binary()] * 4])],
                ["part", "words", "word_counts", "grams", "gram_counts"])

    def build(table: pa.Table) -> pa.Table:
        words, word_counts = _sum_by_key(_unpacked(table["words"], "<u8"), _packed(table["word_counts"], "<i4"))
        grams, gram_counts = _sum_by_key(_unpacked(table["grams"], "<u4"), _packed(table["gram_counts"], "<i4"))
        real = words != START
        return pa.table({"part": table["part"][:1], "words": [words.tobytes()], "word_counts": [word_counts.astype("<i8").tobytes()],
                         "filter": [build_filter(grams, gram_counts, bits)],
                         "tokens": [int(word_counts[real].sum())], "distinct": [int(real.sum())]})

    counted = rows.mapInArrow(count, "part long, words binary, word_counts binary, grams binary, gram_counts binary")
    built = cut_lineage(counted.groupBy("part").applyInArrow(
        build, "part long, words binary, word_counts binary, filter binary, tokens long, distinct long"))
    model = NgramModel({}, n_parts, 0, 0)
    for row in built.toLocalIterator():
        model.parts[row.part] = spark.sparkContext.broadcast(
            (bytes(row["words"]), bytes(row.word_counts), bytes(row["filter"])))
        model.tokens += row.tokens
        model.distinct += row.distinct
    return model


def _use(part: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contents of a part. They are not kept: the next use reads the worker's local copy again."""
    words, counts, data = part.value
    vars(part).pop("_value", None)
    return np.frombuffer(words, "<u8"), np.frombuffer(counts, "<i8"), np.frombuffer(data, "u1")


def _look_up(model: NgramModel, words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts of words, and orders of magnitude of n-grams, part by part."""
    counts, levels, edges = np.zeros(len(words), np.int64), np.zeros(len(grams), np.int8), []
    for keys in (words, grams):
        part = _part(keys, model.n_parts).astype(np.uint16 if model.n_parts < 1 << 16 else np.int64)
        order = np.argsort(part, kind="stable")
        edges.append((order, np.searchsorted(part[order], np.arange(model.n_parts + 1))))
    (word_order, word_edges), (gram_order, gram_edges) = edges
    for number, part in model.parts.items():
        known, known_counts, data = _use(part)
        at = word_order[word_edges[number]:word_edges[number + 1]]
        if len(known):
            place = np.minimum(np.searchsorted(known, words[at]), len(known) - 1)
            counts[at] = np.where(known[place] == words[at], known_counts[place], 0)
        at = gram_order[gram_edges[number]:gram_edges[number + 1]]
        levels[at] = read_levels(data, _within_part(grams[at]))
    return counts, levels


def typical_count(levels: np.ndarray) -> np.ndarray:
    """Middle of the counts of an order of magnitude: 1, 2.5, 5.5, 11.5, and 0 for none."""
    return np.where(levels > 0, (3 * np.exp2(levels - 1.0) - 1) / 2, 0)


def _log_probabilities(model: NgramModel, words: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per place: the word's count, its log10 probability by counts alone, and by its context."""
    two, three = _grams(words, start)
    counts, levels = _look_up(model, words, np.concatenate([two, three]))
    pair, triple = typical_count(levels[:len(words)]), typical_count(levels[len(words):])
    pair[two == 0], triple[three == 0] = 0, 0
    base = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    before = np.append(0, counts[:-1])
    # No n-gram is more frequent than its parts, whatever the filter says.
    pair = np.minimum(pair, np.minimum(counts, before))
    short = (pair + STRENGTH * base) / (before + STRENGTH)
    pair_before = np.append(0, pair[:-1])
    triple = np.minimum(triple, np.minimum(pair, pair_before))
    return counts, np.log10(base), np.log10((triple + STRENGTH * short) / (pair_before + STRENGTH))


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each text is under the model.

    Returns the id, ``n_tokens`` (words and one end mark), ``n_known`` (those that
    training has seen), ``base_score`` (sum of log10 word probabilities by exact
    counts, smoothed by half a count) and ``score``, the log10 probability of the
    text. For that, each word is judged after the two words before it: the count of
    the triple is weighed against the opinion of the pair, and that against the
    word's own probability.

    Words are lower-cased (A to Z) and stand between ASCII white space. Each row
    counts on its own; a null text is an empty one and scores its end mark. A model
    trained on no text gives every word the probability 1.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def score(batches):
        waiting, size = [], 0
        for ids, texts in text_slices(batches):
            waiting.append((ids, *_sequences(texts)))
            size += len(waiting[-1][1])
            if size >= SLICE_WORDS:
                yield judged(waiting)
                waiting, size = [], 0
        if waiting:
            yield judged(waiting)

    def judged(waiting) -> pa.RecordBatch:
        ids, words, starts = zip(*waiting)
        begin = np.concatenate([[0], *[s[1:] + shift for s, shift in zip(starts, np.cumsum([0, *map(len, words)]))]])
        counts, base, full = _log_probabilities(model, np.concatenate(words), begin)
        for values in (counts, base, full):
            values[begin[:-1]] = 0
        sums = [np.add.reduceat(v, begin[:-1]) for v in ((counts > 0).astype(np.int64), base, full)]
        return pa.RecordBatch.from_arrays([pa.array([i for part in ids for i in part], id_type), pa.array(np.diff(begin) - 1),
                                           *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(rows.schema["id"].dataType)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double") \
        .withColumnRenamed("id", id_col)


def scored_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen a fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    scores = cut_lineage(score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score"))
    model.release()
    return scores
