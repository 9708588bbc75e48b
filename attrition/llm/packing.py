"""Pack token sequences of a fixed length with no padding to speak of."""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from attrition.llm.encoding import byte_level_encoder, text_slices, tokenizer_file
from attrition.sources.tables import read_table

BINS = 32          # length classes of a window
PATTERN_PARTS = 4  # pieces a planned window holds at most
POOL = 8_192       # document ends planned together


def fill_patterns(bins: int = BINS, parts: int = PATTERN_PARTS) -> np.ndarray:
    """One column per multiset of at most ``parts`` length classes that fills ``bins``."""
    found = [c for n in range(1, parts + 1)
             for c in itertools.combinations_with_replacement(range(1, bins + 1), n) if sum(c) == bins]
    table = np.zeros((bins + 1, len(found)))
    for j, combination in enumerate(found):
        for length in combination:
            table[length, j] += 1
    return table


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative x that minimises |patterns x - histogram|, by multiplicative updates."""
    x = np.full(patterns.shape[1], histogram.sum() / max(patterns.sum(), 1))
    target, gram = patterns.T @ histogram, patterns.T @ patterns
    for _ in range(rounds):
        x *= target / np.maximum(gram @ x, 1e-9)
    return x


class WindowPacker:
    """Packs the documents of one task; holds at most ``POOL`` document ends.

    A document's full windows become sequences as they come. Its end waits in a
    pool. For each full pool, the repeat counts of the fill patterns are solved
    against the histogram of lengths and rounded; ends left over are cut to
    close the gaps and to fill further windows.
    """

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.patterns = fill_patterns()
        self.pool: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.window
        for start in range(0, full, self.window):
            self._write([(doc_id, len(ids), start, ids[start:start + self.window])])
        if full < len(ids):
            self.pool.append((doc_id, len(ids), full, ids[full:].copy()))
        if len(self.pool) >= POOL:
            self.pack()

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def _plan(self) -> tuple[list[list[tuple]], deque]:
        """Windows by pattern, and the pieces that no pattern took."""
        by_class: list[list[tuple]] = [[] for _ in range(BINS + 1)]
        for piece in self.pool:
            by_class[-(-len(piece[3]) * BINS // self.window)].append(piece)
        repeats = solve_repeats(self.patterns, np.array([len(c) for c in by_class], float))
        windows = []
        for j in np.argsort(-repeats, kind="stable"):
            need = [(c, int(n)) for c, n in enumerate(self.patterns[:, j]) if n]
            for _ in range(min(round(repeats[j]), *(len(by_class[c]) // n for c, n in need))):
                windows.append([by_class[c].pop() for c, n in need for _ in range(n)])
        return windows, deque(itertools.chain.from_iterable(reversed(by_class)))

    def pack(self, last: bool = False) -> None:
        windows, rest = self._plan()
        spare = sum(len(p[3]) for p in rest)

        def take(size: int) -> Iterator[tuple]:
            nonlocal spare
            spare -= size
            while size:
                doc_id, doc_tokens, start, ids = rest.popleft()
                if len(ids) > size:
                    rest.appendleft((doc_id, doc_tokens, start + size, ids[size:]))
                yield doc_id, doc_tokens, start, ids[:size]
                size -= min(size, len(ids))

        while windows:
            pieces = windows.pop()
            gap = self.window - sum(len(p[3]) for p in pieces)
            if gap <= spare:
                self._write(pieces + list(take(gap)))
            else:  # not enough left to close the gap: this window's pieces close others
                rest.extend(pieces)
                spare += self.window - gap
        while spare >= self.window:
            self._write(list(take(self.window)))
        if last:  # what is left goes to sequences of power-of-two lengths, which need no padding
            while spare:
                self._write(list(take(1 << (spare.bit_length() - 1))))
        self.pool = list(rest)

    def taken(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 0, window: int = 1024) -> DataFrame:
    """Pieces of all documents, laid out in sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document,
    ``doc_tokens`` (end token included), ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` (little-endian unsigned 32-bit). Every sequence is
    full, apart from at most ten per task whose lengths are powers of two.

    Each task packs its own rows, so nothing is shuffled. A null text is an
    empty document (its end token only); repeated rows are packed once each; a
    null id stays null; an empty table gives no rows. Other columns are unused.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def pack(batches):
        encoder, end = byte_level_encoder(tokenizer), np.array([end_id], "<u4")
        packer = WindowPacker(window, TaskContext.get().partitionId() << 40)

        def table():
            columns = list(zip(*packer.taken())) or [[]] * 7
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for keys, texts in text_slices(batches):
            for key, ids in zip(keys, encoder.encode(texts)):
                packer.add(key, np.concatenate([np.frombuffer(ids, "<u4"), end]))
            yield table()
        packer.pack(last=True)
        yield table()

    id_type = to_arrow_type(schema[0].dataType)
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, schema)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
