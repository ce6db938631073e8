"""Tables joined by broadcast while they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT.limits.max_broadcast_bytes) -> DataFrame:
    """Mark a lookup or per-key table for broadcast when its size in bytes is bounded.

    Attaching per-locality values to listings with a shuffle join hashes
    every listing by locality, so one very large locality would land in a
    single task; broadcasting the small side keeps the listings where they
    are.  Above the bound the table is joined normally and Spark's adaptive
    skew-join splitting handles hot keys.  The size is that of the rows'
    values as text, and at least 16 bytes a value.
    """
    width = sum((F.greatest(F.lit(16), F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))) for c in df.columns), F.lit(0))
    size = df.agg(F.sum(width.cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
