"""Groups of linked items, where only candidate pairs are known at first.

Candidates (a sparse set of edges) form clusters that hold every true link. Within a cluster all links are
then found exactly. A cluster of any size is compared in blocks of bounded size: first each block by
itself, dealt twice at random, which joins almost everything that belongs together; then whatever lies
outside the cluster's largest group is compared with every block.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colonyframe.session import ship_package, work_dir

#: The items of a block -> for each item the index of one item of its group, itself if alone.
Linker = Callable[[pa.Array], np.ndarray]


#: The folders that ``stored`` has made in this process.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back.

    That cuts the lineage like ``checkpoint()``, computes the rows once instead of twice, and tells the
    optimizer their size, so that small tables are broadcast.
    """
    path = work_dir(rows.sparkSession, "stored")
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables of ``stored`` once nothing that is still to be computed reads them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def spanning(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Joins ``count`` items into groups: each but the first of a group, and one it resembles.

    ``alike`` says which of several items resemble a given one.
    """
    left = np.arange(count)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = alike(at, left)
            for other in left[near]:
                yield int(at), int(other)
            reached += left[near].tolist()
            left = left[~near]


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) for every id in ``edges`` (``a``, ``b``), stored.

    Every round hangs each id's larger neighbours, then its smaller ones, on the smallest of all. Paths
    shorten by half a round or better, and edges never multiply. Edges with a null are ignored. The smallest
    neighbours are stored before each join, so that both sides are read from storage or shuffles and one id
    with very many neighbours can be split.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .distinct())
    mark = None
    while True:
        both = now.select(F.col("low").alias("x"), F.col("high").alias("y")).union(now.select("high", "low"))
        roots = stored(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("root")))
        hung = both.where("y > x").join(roots, "x").select(F.col("y").alias("high"), F.col("root").alias("low"))
        least = stored(hung.groupBy("high").agg(F.min("low").alias("root")))
        after = stored(hung.join(least, "high").where("low > root").select("low", "root")
                       .union(least.select("high", "root")).toDF("high", "low"))
        discard(now, roots, least)
        now = after
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == mark:
            break
        mark = seen
    found = stored(_of_stars(now.select(F.col("high").alias("a"), F.col("low").alias("b"))))
    discard(now)
    return found


def _of_stars(edges: DataFrame) -> DataFrame:
    """Components where each ``a`` occurs once and no ``b`` is an ``a``."""
    least = edges.groupBy("b").agg(F.least(F.min("a"), F.col("b")).alias("component"))
    return (edges.join(least, "b").select(F.col("a").alias("id"), "component")
            .union(least.select("b", "component")))


def _links(members: DataFrame, link: Linker, *block: str) -> DataFrame:
    """Edges ``a, b`` that join each group found in a block of ``members`` (``id``, ``item``)."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        root = link(table.column("item").chunk(0) if table.num_rows else table.column("item"))
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[joined], "b": ids[root[joined]]})

    return members.select(*block, "id", "item").groupBy(*block).applyInArrow(run, "a bigint, b bigint")


def link_clusters(members: DataFrame, link: Linker, capacity: int) -> DataFrame:
    """``id, component`` of all items with a link, stored. ``members``: ``cluster, id, size, item``.

    Blocks hold about ``capacity`` in the unit of ``size``. ``members`` is read several times, so it
    should be stored.
    """
    spark = members.sparkSession
    ship_package(spark)
    blocks = (members.groupBy("cluster").agg(F.ceil(F.sum("size") / capacity).alias("blocks")))
    members = members.join(blocks, "cluster")

    def dealt(rows: DataFrame, seed: int) -> DataFrame:
        return rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks")))

    edges = stored(_links(dealt(members, 0), link, "cluster", "block"))
    large = members.where("blocks > 1")
    if large.isEmpty():  # every cluster was compared as a whole
        found = stored(_of_stars(edges))
        discard(edges)
        return found
    more = stored(_links(dealt(large, 1), link, "cluster", "block"))
    near = components(edges.union(more))
    joined = large.join(near, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = (joined.groupBy("cluster", "component").count()
            .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    rest = joined.join(main, "cluster").where("component <> main").select(members.columns)
    parts = rest.groupBy("cluster").agg(F.ceil(F.sum("size") / capacity).alias("parts"))
    rest = (rest.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    against = (dealt(large, 0).join(parts, "cluster")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    columns = ["cluster", "block", "part", "id", "item"]
    pairs = rest.select(columns).union(against.select(columns)).dropDuplicates(["cluster", "block", "part", "id"])
    found = components(edges.union(more).union(_links(pairs, link, "cluster", "block", "part")))
    discard(edges, more, near)
    return found


#: Least and most bits of a sieve (4 and 32 MB), and bits for each id in between.
_SIEVE_BITS, _MOST_BITS, _BITS_PER_ID = 1 << 25, 1 << 28, 16


def sieve(ids: DataFrame, count: int = 0) -> np.ndarray:
    """A bitmap of the ``id`` column modulo its size, to drop most other rows before a shuffle. The size follows
    from the ``count`` of ids, if that is known, so that no larger share of the others passes among many."""
    size = min(max(_SIEVE_BITS, 1 << (_BITS_PER_ID * count - 1).bit_length()), _MOST_BITS) if count else _SIEVE_BITS
    place = F.pmod(F.col("id"), F.lit(size)) + 1
    parts = (ids.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros(size // 8, np.uint8)
    for p in parts:  # buckets count from 1 and hold 4096 bytes each
        bits[(p.bucket - 1) * 4096:p.bucket * 4096] = np.frombuffer(p.bits, np.uint8)
    return bits


def passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be in the sieve."""
    place = ids % (8 * len(bits))
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
