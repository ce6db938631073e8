"""Deterministic fold assignment from a hash of seed and key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fold(key: Column, k: int, seed: int) -> Column:
    """Fold = first 8 hex digits of md5('<seed>:' + key), read unsigned, modulo k.

    It depends only on the key, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")
