"""Positions in a sort order without funnelling data through one task.

``Window.orderBy`` without a partition moves every row into a single task, and
``Window.partitionBy(key)`` puts a whole key group into one task, which breaks
down when one key holds a large share of the rows.  ``with_positions`` instead
range-partitions on (group, order) so even a hot group is split over many
tasks, numbers rows inside each range partition, and adds the row counts of
the earlier partitions of the same group.  Only a small table of per-partition
counts is shared between tasks.

The numbered rows are materialised (a reliable checkpoint) before the counts
are taken: the counts and the rows must describe the very same partitions,
and two separate evaluations of a range shuffle may be sampled or coalesced
differently.  A retried task then reads the stored partition, so positions
also survive lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOCAL_MASK = (1 << 33) - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    pos_col: str = "_pos",
    size_col: str = "_size",
    num_partitions: int | None = None,
) -> DataFrame:
    """Attach the 1-based position of each row within its group and the group size.

    Rows are ordered by ``order_by`` (columns may carry ``.asc()``/``.desc()``);
    equal sort keys get distinct, arbitrary positions, so pass a total order
    where positions must be reproducible.  Null group keys form their own group.
    """
    keys = [_as_col(c) for c in partition_by] + [_as_col(c) for c in order_by]
    ranged = (
        df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    )
    ranged = materialize(
        ranged.sortWithinPartitions(*keys)
        .withColumn("_rw_part", F.spark_partition_id())
        .withColumn("_rw_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    counts = ranged.groupBy("_rw_part", *partition_by).agg(
        F.count(F.lit(1)).alias("_rw_cnt"), F.min("_rw_local").alias("_rw_first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_rw_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("_rw_part").alias("_rw_part_c"),
        *[F.col(g).alias(f"_rw_g_{i}") for i, g in enumerate(partition_by)],
        "_rw_first",
        F.coalesce(F.sum("_rw_cnt").over(earlier), F.lit(0)).alias("_rw_offset"),
        F.sum("_rw_cnt").over(Window.partitionBy(*partition_by)).alias(size_col),
    )
    conds = [F.col("_rw_part") == F.col("_rw_part_c")] + [
        F.col(g).eqNullSafe(F.col(f"_rw_g_{i}")) for i, g in enumerate(partition_by)
    ]
    joined = ranged.join(counts, reduce(lambda a, b: a & b, conds), "inner")
    out = joined.withColumn(pos_col, F.col("_rw_offset") + F.col("_rw_local") - F.col("_rw_first") + 1)
    drop = ["_rw_part", "_rw_local", "_rw_part_c", "_rw_first", "_rw_offset"] + [
        f"_rw_g_{i}" for i in range(len(partition_by))
    ]
    return out.drop(*drop)


def dense_index(df: DataFrame, order_by: Sequence[Column | str], index_col: str) -> DataFrame:
    """Number rows 1..n in ``order_by`` order, with no gaps (a total order is expected)."""
    return with_positions(df, order_by, (), pos_col=index_col, size_col="_rw_n").drop("_rw_n")


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, out_col: str
) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``order_by`` order (a total order is expected).

    Partition totals of a range partitioning are prefix-summed in a small table
    and added to the running sums inside each partition.
    """
    keys = [_as_col(c) for c in order_by]
    ranged = materialize(df.repartitionByRange(*keys).withColumn("_rt_part", F.spark_partition_id()))
    within = Window.partitionBy("_rt_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_rt_local", F.sum(value_col).over(within))
    totals = ranged.groupBy(F.col("_rt_part").alias("_rt_part_c")).agg(F.sum(value_col).alias("_rt_tot"))
    prior = Window.orderBy("_rt_part_c").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_rt_part_c", F.coalesce(F.sum("_rt_tot").over(prior), F.lit(0)).alias("_rt_off"))
    out = ranged.join(F.broadcast(totals), F.col("_rt_part") == F.col("_rt_part_c"))
    return out.withColumn(out_col, F.col("_rt_off") + F.col("_rt_local")).drop(
        "_rt_part", "_rt_part_c", "_rt_local", "_rt_off"
    )
