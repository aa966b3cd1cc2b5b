"""Global order without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. Instead rows are
range-partitioned on the order, sorted within partitions, numbered locally with
``monotonically_increasing_id`` and shifted by the row counts of the preceding partitions (a
table with one row per partition). The numbered rows are checkpointed to the shared checkpoint
folder so that the assignment is pinned: re-evaluation cannot re-sample the range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from colonyframe.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its lower 33 bits


def global_positions(df: DataFrame, *order: Column, name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: 0-based position of each row in ``order`` (ties in scan order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS))
              .checkpoint(eager=True))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
                 - F.col("_n")).alias("_offset"))
    # one row per partition: small by construction, so broadcast it back
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def rank_by(df: DataFrame, value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over ``value`` (nulls last): 1 + the number of rows ordered strictly before.

    Ties share the smallest position of their value, taken with a grouped ``min`` (partial
    aggregation, so a value held by a third of the rows costs no more than any other); the
    positions themselves break ties by a row id so that such a value spans several ranges.
    """
    col = F.col(value)
    order = col.desc_nulls_last() if descending else col.asc_nulls_last()
    # Tied rows may take any positions among themselves, so a per-row tiebreak lets the range
    # partitioner split a value held by a large share of the rows over several tasks.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    placed = global_positions(tied, order, F.col("_tie").asc(), name="_p").drop("_tie")
    first = placed.groupBy(value).agg(F.min("_p").alias("_first"))
    return (placed.join(first, placed[value].eqNullSafe(first[value]))
            .drop(first[value])
            .withColumn(name, (F.col("_first") + 1).cast("bigint"))
            .drop("_p", "_first"))
