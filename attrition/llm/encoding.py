"""Fast whole-text encoding inside tasks, shared by packing, the token store and BPE.

Natural text repeats its words, so texts are cut at spaces into chunks and each
distinct chunk is encoded once per Python worker.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct chunks per generation of a worker's cache; two generations are held,
# which bounds the cache at roughly 200 MB.
CACHED_CHUNKS = 500_000
# How a byte-level vocabulary writes a space.
SPACE_MARK = "\u0120"
# A space between two other white-space characters.
SPACE_BETWEEN = re.compile(r" (?<=\s )(?=\s)")
# A letter and the punctuation mark after it, where a word always ends.
WORD_END = r"([A-Za-z\x{00c0}-\x{00d6}\x{00d8}-\x{00f6}\x{00f8}-\x{02af}\x{0400}-\x{0481}])([!-&(-/:-@\[-`{-~])"
# Bytes of text handled at once in a task.
SLICE_BYTES = 1_000_000


class ChunkCache:
    """Maps text chunks to their ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], limit: int = CACHED_CHUNKS):
        self._encode = encode_chunks
        self._limit = limit
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def find(self, distinct: Iterable[str]) -> dict[str, bytes]:
        """A table that holds the ids of the given chunks, among others."""
        if len(self._recent) > self._limit:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        unseen = []
        for chunk in distinct:
            if chunk not in recent:
                ids = older.get(chunk)
                if ids is None:
                    unseen.append(chunk)
                else:
                    recent[chunk] = ids
        recent.update(zip(unseen, self._encode(unseen)))
        return recent

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of each text, given as its list of chunks."""
        known = self.find(set().union(*texts))
        return [b"".join(map(known.__getitem__, chunks)) for chunks in texts]


class ByteLevelEncoder:
    """A byte-level ``tokenizers`` file, without special tokens added.

    A single space starts the token of the word after it, and no token spans a
    letter and a punctuation mark after it, so text can be cut before either.
    Runs of spaces and a space at the end are tokens of their own; texts that have
    them are encoded in one piece. So are texts with special tokens, and those with a
    space between other white space, if the vocabulary has tokens for that.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = ChunkCache(self._encode_chunks)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self._tokenizer.get_vocab_size()
        names = {i: t for t, i in self._tokenizer.get_vocab().items()}
        self._mixed_space = any(SPACE_MARK in t[1:] and set(t) != {SPACE_MARK} for t in names.values())
        # A byte-level token is written with one character for each of its bytes.
        self._bytes = np.array([len(names.get(i, "")) for i in range(max(names) + 1)])

    def _whole(self, text: str) -> bytes:
        return np.asarray(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode chunks as one text and cut its ids where the chunks begin.

        That needs chunks that start a word and have no white space at either end;
        the others are encoded on their own.
        """
        alone = [c[:1] != " " or c[-1:].isspace() or c[1:2].isspace() for c in chunks]
        together = [c for c, a in zip(chunks, alone) if not a]
        found = self._tokenizer.encode_batch_fast(["".join(together)], add_special_tokens=False)[0]
        ids = np.asarray(found.ids, "<u4")
        ends = np.cumsum([0, *self._bytes[ids]])
        begins = np.cumsum([0, *pc.binary_length(pa.array(together, pa.large_string())).to_numpy()])
        edges = np.searchsorted(ends, begins)
        if edges[-1] != len(ids) or (ends[edges] != begins).any():  # bytes that the vocabulary lacks
            return list(map(self._whole, chunks))
        data, edges = ids.tobytes(), (4 * edges).tolist()
        parts = iter([data[a:b] for a, b in zip(edges, edges[1:])])
        return [self._whole(c) if a else next(parts) for c, a in zip(chunks, alone)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit bytes."""
        whole = {i: self._whole(t) for i, t in enumerate(texts)
                 if "  " in t or "\0" in t or t.endswith(" ") or any(s in t for s in self._special)
                 or self._mixed_space and SPACE_BETWEEN.search(t)}
        marked = pc.replace_substring(
            pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string()), " ", "\0 ")
        cut = pc.split_pattern(pc.replace_substring_regex(marked, WORD_END, "\\1\0\\2"), "\0")
        chunks = cut.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        parts = list(map(self._cache.find(distinct).__getitem__, distinct))
        # Lay the ids of all chunks one after another, by their place among those of the distinct chunks.
        ids, sizes = np.frombuffer(b"".join(parts), "<u4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        places = chunks.indices.to_numpy()
        ends = np.cumsum(np.append(0, sizes[places]))
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        data = ids[np.repeat(shift, sizes[places]) + np.arange(ends[-1])].tobytes()
        edges = (4 * ends[cut.offsets.to_numpy()]).tolist()
        return [whole.get(i, data[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


@functools.lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per Python worker and file; its cache outlives the task."""
    return ByteLevelEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def text_slices(batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[list, list[str]]]:
    """Ids (column 0) and texts (column 1, null as empty) in slices of bounded size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        slices = np.cumsum(sizes, dtype="i8") // slice_bytes
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(slices)) + 1):
            if len(part):
                rows = batch.slice(int(part[0]), len(part))
                yield rows.column(0).to_pylist(), [t or "" for t in rows.column(1).to_pylist()]
