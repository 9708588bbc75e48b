"""Token ids of a corpus on disk, with constant-time access by document key.

A store is a Parquet folder of blocks that any Spark session can read. A block
holds consecutive documents: their raw ids back to back (``payload``, 2 bytes
per id when the vocabulary allows, else 4), the places where each one ends
(``ends``), and a minimal perfect hash from document key to document number
(``seeds``, ``slots``, ``fingerprints``). Blocks are numbered within a shard and
shards follow each other in ascending key order.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from attrition.llm.encoding import byte_level_encoder, text_slices, tokenizer_file
from attrition.session import scratch_path
from attrition.sources.tables import read_table

KEYS_PER_BUCKET = 4
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(keys: list, salt: int) -> np.ndarray:
    """Two unsigned 64-bit hashes of each key: one places it, one is its fingerprint."""
    digests = b"".join(blake2b(str(k).encode(), digest_size=16, salt=salt.to_bytes(4, "little")).digest() for k in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _slot(hashes: np.ndarray, seed: np.ndarray, n: int) -> np.ndarray:
    x = (hashes ^ (seed.astype("u8") * MIX)) * MIX
    return ((x ^ (x >> np.uint64(29))) * MIX >> np.uint64(32)) % np.uint64(n)


@dataclass
class PerfectHash:
    """Minimal perfect hash of distinct keys: hash to a bucket, shift by its seed.

    ``slots`` gives the number of the key at each slot, ``fingerprints`` tells
    absent keys apart (one in four billion passes).
    """

    seeds: np.ndarray
    slots: np.ndarray
    fingerprints: np.ndarray
    salt: int

    @classmethod
    def build(cls, keys: list) -> PerfectHash:
        for salt in range(256):
            if found := cls._place(_hashes(keys, salt), salt):
                return found
        raise ValueError("keys are not distinct")

    @classmethod
    def _place(cls, hashes: np.ndarray, salt: int) -> PerfectHash | None:
        n = len(hashes)
        seeds = np.zeros(-(-n // KEYS_PER_BUCKET), "<u4")
        slots = np.full(n, -1, "<i4")
        if n:
            bucket = (hashes[:, 0] >> np.uint64(40)) % np.uint64(len(seeds))
            order = np.argsort(bucket, kind="stable")
            members = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            for own in sorted(members, key=len, reverse=True):
                for base in range(0, 1 << 22, 256):  # large buckets first, while most slots are free
                    tried = np.arange(base, base + 256)
                    at = _slot(hashes[own, 0][None, :], tried[:, None], n).astype(int)
                    fits = (slots[at] < 0).all(1)
                    if len(own) > 1:
                        fits &= (np.diff(np.sort(at, 1), axis=1) > 0).all(1)
                    if fits.any():
                        hit = int(fits.argmax())
                        slots[at[hit]] = own
                        seeds[bucket[own[0]]] = tried[hit]
                        break
                else:
                    return None
        return cls(seeds, slots, hashes[slots, 1].astype("<u4"), salt)

    def find(self, keys: list) -> np.ndarray:
        """Number of each key, or -1 for keys that are not in the index."""
        if not len(self.slots) or not keys:
            return np.full(len(keys), -1)
        hashes = _hashes(keys, self.salt)
        seed = self.seeds[((hashes[:, 0] >> np.uint64(40)) % np.uint64(len(self.seeds))).astype(int)]
        slot = _slot(hashes[:, 0], seed, len(self.slots)).astype(int)
        return np.where(self.fingerprints[slot] == hashes[:, 1].astype("<u4"), self.slots[slot], -1)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2) -> None:
    """Encode all documents and write them to ``path`` in ascending order of their ids.

    Each document ends with ``end_id``. A null or empty text holds the end id
    alone. Rows repeated under one id lie side by side and are found together.
    Documents with a null id come first; no key finds them. An empty table
    gives an empty store. Each task holds about one block in memory.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("tokens_before", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("first_id", id_type), T.StructField("last_id", id_type),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("width", T.IntegerType()),
        T.StructField("payload", T.BinaryType()), T.StructField("ends", T.BinaryType()),
        T.StructField("salt", T.IntegerType()), T.StructField("seeds", T.BinaryType()),
        T.StructField("slots", T.BinaryType()), T.StructField("fingerprints", T.BinaryType()),
    ])
    types = [to_arrow_type(f.dataType) for f in schema]

    def write(batches):
        encoder, end = byte_level_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        before = 0
        for keys, texts in text_slices(batches):
            ids = [i + end for i in encoder.encode(texts)]
            ends = np.cumsum([len(i) // 4 for i in ids])
            first = {}
            for n, key in enumerate(keys):
                if key is not None:
                    first.setdefault(key, n)
            index = PerfectHash.build(list(first))
            slots = np.array(list(first.values()), "<i4")[index.slots]
            row = [TaskContext.get().partitionId(), before, int(ends[-1]), keys[0], keys[-1], keys, width,
                   np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes(), ends.astype("<i8").tobytes(),
                   index.salt, index.seeds.tobytes(), slots.tobytes(), index.fingerprints.tobytes()]
            before += int(ends[-1])
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], schema.names)

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string"))
               .repartitionByRange(shards, "key").sortWithinPartitions("key"))
    ordered.mapInArrow(write, schema).write.option("compression", "none").parquet(path)


class Block:
    """One block of a store, read back."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.doc_ids = row["doc_ids"]
        self.index = PerfectHash(np.frombuffer(row["seeds"], "<u4"), np.frombuffer(row["slots"], "<i4"),
                                 np.frombuffer(row["fingerprints"], "<u4"), row["salt"])

    def document(self, n: int) -> tuple[int, np.ndarray]:
        """Where document number ``n`` starts in the block, and its ids."""
        start = int(self.ends[n - 1]) if n else 0
        return start, self.ids[start:int(self.ends[n])]

    def numbers(self, keys: list) -> list[list[int]]:
        """Numbers of the documents stored under each key."""
        found = []
        for key, n in zip(keys, self.index.find(keys).tolist()):
            own = []
            while 0 <= n < len(self.doc_ids) and self.doc_ids[n] == key:
                own.append(n)
                n += 1
            found.append(own)
        return found


def read_token_store(spark: SparkSession, path: str, keys: list | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before), ``ids``.

    With ``keys``, only the documents under these keys, looked up through the
    index of the blocks whose key range can hold them. Ids are little-endian
    unsigned 32-bit.
    """
    blocks = spark.read.parquet(path)
    # One row per shard, and shards are as few as the partitions of one shuffle.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("shard", before.alias("shard_start"))
    if keys is not None:
        may_hold = F.lit(False)
        for key in keys:
            may_hold |= F.lit(key).between(F.col("first_id"), F.col("last_id")) | (
                F.col("first_id").isNull() & (F.lit(key) <= F.col("last_id")))
        blocks = blocks.filter(may_hold)
    id_type = blocks.schema["first_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("shard", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    types = [to_arrow_type(f.dataType) for f in schema]

    def read(batches):
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1).to_pylist()[0]
                block = Block(row)
                wanted = list(dict.fromkeys(k for k in (block.doc_ids if keys is None else keys) if k is not None))
                numbers = [i for own in block.numbers(wanted) for i in own]
                if keys is None:
                    numbers = [i for i, k in enumerate(block.doc_ids) if k is None] + numbers
                found = [block.document(i) for i in numbers]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.doc_ids[i] for i in numbers], types[0]),
                    pa.array([row["shard"]] * len(numbers), types[1]),
                    pa.array([row["tokens_before"] + start for start, _ in found], types[2]),
                    pa.array([ids.astype("<u4").tobytes() for _, ids in found], types[3])], schema.names)

    return (blocks.mapInArrow(read, schema).join(F.broadcast(totals), "shard")
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "ids"))


def stored_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token store of all documents, and list what its files hold."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
