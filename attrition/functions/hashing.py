"""Seeded hashes that give the same answer in every engine that has md5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int | str, col: Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:' || col`` with ``col`` as decimal text."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def hash_uniform(seed: int | str, *cols: Column) -> Column:
    """A value in [0, 1) drawn from the md5 of the seed and the given columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    top = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return top.cast("double") / F.lit(float(1 << 52))


def hash_bucket(hex_hash: Column, digits: int = 3) -> Column:
    """Integer bucket from the leading hex digits; monotone in the hash text."""
    return F.conv(F.substring(hex_hash, 1, digits), 16, 10).cast("int")
