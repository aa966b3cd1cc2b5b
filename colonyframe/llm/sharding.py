"""Shards of equal byte size, cut from one global order of the documents.

Documents are ordered by a hash of their text, so equal texts lie side by side. Running byte totals
over that order (sums within each range partition, shifted by the totals of the partitions before it)
are cut at equal targets, so every shard is one contiguous stretch. Only ids, hashes and sizes move
between tasks, never texts.

Equal texts share a shard unless together they exceed half a shard; those few sets come first in the
order, where they meet the fewest cuts. A shard misses its target by at most half of the piece that
lies across each of its two cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from colonyframe.session import checkpoint_dir


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus one, a null text counting as empty; ``slot`` numbers a
    shard's rows from 0. Repeated rows and null ids are rows like any other; no rows give no shards.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"))
    same = ["digest", "text_crc32", "size"]

    target = sized.agg((F.sum("size") / shards).alias("target"))  # one row
    large = (sized.groupBy(same).agg(F.sum("size").alias("bytes")).join(F.broadcast(target))
             .where(F.col("bytes") > F.col("target") / 16)  # so at most 16 sets a shard
             .select(*same, F.lit(True).alias("large")))
    order = [F.col("small"), F.col("digest"), F.col("text_crc32"), F.col("doc_id"), F.col("tie")]
    ranged = (sized.join(F.broadcast(large), same, "left")
              .select("doc_id", *same, F.col("large").isNull().alias("small"),
                      F.monotonically_increasing_id().alias("tie"))
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn("part", F.spark_partition_id())
              .checkpoint())  # pins the ranges: a recomputed task would sample them anew

    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    parts = parts.select("part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                   for c in ("bytes", "rows")))
    within = Window.partitionBy("part").orderBy(*order)
    here = within.rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumns({"local": F.sum("size").over(here), "row": F.row_number().over(within)})
              .join(F.broadcast(parts), "part").join(F.broadcast(target))
              .withColumns({"begin": F.col("bytes_before") + F.col("local") - F.col("size"),
                            "position": F.col("rows_before") + F.col("row") - 1}))

    def shard_at(middle):
        return F.least(F.floor(middle / F.col("target")), F.lit(shards - 1)).cast("int")

    placed = placed.withColumn("cut", shard_at(F.col("begin") + F.col("size") / 2))
    across = (placed.groupBy(*same, "target")
              .agg(F.min("cut").alias("low"), F.max("cut").alias("high"),
                   F.min("begin").alias("begin"), F.sum("size").alias("bytes"))
              .where((F.col("low") < F.col("high")) & (F.col("bytes") <= F.col("target") / 2))
              .select(*same, shard_at(F.col("begin") + F.col("bytes") / 2).alias("whole")))  # one a cut
    cut = (placed.join(F.broadcast(across), same, "left")
           .withColumn("shard", F.coalesce("whole", "cut")))
    starts = cut.groupBy("shard").agg(F.min("position").alias("start"))  # a row per shard
    return cut.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot"))
