"""Byte-pair encoding and decoding by batched merge rounds."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from attrition.llm.encoding import ChunkCache, text_slices, tokenizer_file
from attrition.sources.tables import read_table

NO_MERGE = np.iinfo(np.int64).max


class MergeTable:
    """The merges of a BPE vocabulary as sorted pair keys."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str = ""):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self._width = max(vocabulary.values(), default=0) + 1
        keys = np.array([vocabulary[a] * self._width + vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        # A last key that no pair has keeps every search inside the table.
        self._keys = np.append(keys[order], NO_MERGE)
        self._ranks, self._merged = np.append(order, NO_MERGE), np.append(merged[order], 0)
        single = {ord(t): i for t, i in vocabulary.items() if len(t) == 1}
        ending = {ord(t[0]): i for t, i in vocabulary.items() if t[1:] == suffix and t}
        self._inner, self._last = np.full((2, max([*single, *ending], default=0) + 1), -1, np.int64)
        self._inner[list(single)] = list(single.values())
        self._last[list(ending)] = list(ending.values())

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. All words are merged together, one round at a time:
        in every word, each place with its lowest-ranked pair becomes one symbol."""
        if not words:
            return []
        sizes = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ends = np.cumsum(sizes) - 1
        symbols = self._inner[points]
        symbols[ends] = self._last[points[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_words, done_symbols = [], []
        while len(word):
            pair = np.append(symbols[:-1] * self._width + symbols[1:], -1)
            pair[np.append(word[1:] != word[:-1], True)] = -1
            place = np.searchsorted(self._keys, pair)
            rank = np.where(self._keys[place] == pair, self._ranks[place], NO_MERGE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            finished = best == NO_MERGE
            done_words.append(word[finished])
            done_symbols.append(symbols[finished])
            at = np.flatnonzero((rank == best) & ~finished)
            # In a run such as "aaaa" the pairs overlap; every other one merges.
            run = np.append(True, np.diff(at) != 1)[:len(at)]
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self._merged[place[at]]
            keep = ~finished
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        symbols = symbols[np.argsort(word, kind="stable")]
        return np.split(symbols, np.cumsum(np.bincount(word, minlength=len(words)))[:-1])


class WordPieceBpe:
    """Encoder and decoder of a ``tokenizers`` file whose words end in a suffix.

    The file's own normaliser and splitter cut a text into words; the merges are
    done here. Special tokens written in a text keep their ids. No word spans a
    space, so each distinct chunk between spaces is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._merges = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self._special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")" if self._special else "(?!)()")
        names = {i: t for t, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}
        self._names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self._cache = ChunkCache(self._encode_chunks)

    def _words(self, chunk: str) -> list[str]:
        normal = self._tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal) if word]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words: dict[str, int] = {}
        parts = []  # of each chunk: special ids as they are, places of words as -1 - place
        for chunk in chunks:
            found = []
            for piece in self._cut.split(chunk) if "<" in chunk or "[" in chunk else (chunk,):
                if piece in self._special:
                    found.append(self._special[piece])
                elif piece:
                    found.extend(-1 - words.setdefault(w, len(words)) for w in self._words(piece))
            parts.append(found)
        ids = [i.astype("<u4").tobytes() for i in self._merges.encode(list(words))]
        return [b"".join(ids[-1 - p] if p < 0 else np.uint32(p).tobytes() for p in found) for found in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4") for ids in self._cache.encode([t.split(" ") for t in texts])]

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, as these files name no decoder of their own."""
        return " ".join(self._names[ids].tolist())


@functools.lru_cache(maxsize=2)
def word_piece_bpe(path: str) -> WordPieceBpe:
    return WordPieceBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``
    for each row, repeated ones too. A null or empty text has no ids and decodes
    to the empty text; null ids stay null; other columns are unused.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches):
        bpe = word_piece_bpe(tokenizer)
        for keys, texts in text_slices(batches):
            encoded = bpe.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, id_type), pa.array([i.tobytes() for i in encoded], pa.binary()),
                 pa.array([bpe.decode(i) for i in encoded], pa.string())], schema.names)

    id_type = to_arrow_type(schema[0].dataType)
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
