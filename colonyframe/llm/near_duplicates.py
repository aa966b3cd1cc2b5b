"""Groups documents that share most of their word shingles, by an LSH forest.

Every distinct set of shingles gets min-hash values, cut into several keys. Sorting all documents by one
key is one tree of the forest: documents with the longest common prefix lie next to each other. Where at
least ``PREFIX`` values agree, neighbours whose sketches look alike become candidates. Crowded regions are
walked in overlapping stretches of the sorted order, which compares documents at the depth at which the
region thins out. Candidates only form clusters; links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colonyframe.llm import groups, words
from colonyframe.session import ship_package

#: Words of a shingle.
SHINGLE = 5
#: Sorted orders, values in each key, and values that neighbours must share. A pair that shares 80 % of
#: its shingles agrees on the prefix in some tree with a probability of 0.99997.
TREES, DEPTH, PREFIX = 20, 5, 4
#: Candidates agree on this share of their sketches; real near-duplicates stay above it by 5 deviations.
ALIKE = 0.6
#: Neighbours compared at a time in a crowded region, and how many of them are carried on.
STRETCH, CARRIED = 2000, 200
#: Shingles held at a time when links are confirmed.
BLOCK_SHINGLES = 8_000_000

_FACTORS = words.mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = words.mix(np.arange(1001, TREES * DEPTH + 1001, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(block: words.Block, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text (of those ``wanted``, if given)."""
    split = words.words(block, words.NOT_SPACE)
    whole = words.runs(split.hashes, SHINGLE)
    rows = range(len(block.offsets) - 1) if wanted is None else wanted
    for i in rows:
        a, b = split.first[i], split.first[i + 1]
        if b - a >= SHINGLE:
            yield np.unique(whole[a:b - SHINGLE + 1])
        else:
            yield words.runs(split.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (_FACTORS[:, None] * short[k:k + 2048] + _SHIFTS[:, None]).min(axis=1), out=least)
    return least


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.blocks(batch.column(1)):
            size, key, hashes, bits = [], [], [], []
            for s in shingle_sets(block):
                size.append(len(s))
                key.append(words.mix(s).sum(dtype=np.uint64).tobytes() + words.mix(~s).sum(dtype=np.uint64).tobytes())
                least = _min_hashes(s)
                hashes.append(least.astype(">u4").tobytes())
                bits.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.row, len(size)), pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(hashes, pa.binary()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "key", "hashes", "bits"])


def _regions(hashes: Column) -> Column:
    """For each tree the hash of the values that neighbours must share."""
    return F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)),
                       lambda tree: F.xxhash64(tree, F.substring(hashes, tree * (4 * DEPTH) + 1, F.lit(4 * PREFIX))))


def _alike(bits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Joins rows with similar sketches: each row but the first of a group, and one it resembles."""
    return groups.spanning(len(bits), lambda at, others: (bits[others] == bits[at]).mean(axis=1) >= ALIKE)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate edges from rows (``tree, value, id, bits``) sorted by tree and value."""
    region = ids = bits = None
    for batch in batches:
        n = batch.num_rows
        value = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(n, DEPTH)[:, :PREFIX]
        new_region = np.column_stack([batch.column(0).to_numpy(), value]).astype(np.int64)
        new_bits = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(n, -1)
        new_ids = batch.column(2).to_numpy()
        if region is not None:  # what the last batch left open
            new_region, new_ids, new_bits = (np.concatenate(x) for x in
                                             ((region, new_region), (ids, new_ids), (bits, new_bits)))
        border = np.flatnonzero((new_region[1:] != new_region[:-1]).any(axis=1)) + 1
        starts, ends = np.r_[0, border], np.r_[border, len(new_ids)]
        edges = []
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            for k in range(a, max(a + 1, b - CARRIED), STRETCH - CARRIED):
                part = slice(k, min(b, k + STRETCH))
                edges += [(new_ids[part][x], new_ids[part][y]) for x, y in _alike(new_bits[part])]
        last = max(starts[-1], len(new_ids) - CARRIED)
        region, ids, bits = new_region[last:], new_ids[last:], new_bits[last:]
        a, b = zip(*edges, strict=True) if edges else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _linker(percent: int) -> groups.Linker:
    """Joins shingle sets whose intersection has at least ``percent`` of their union."""
    def link(items: pa.Array) -> np.ndarray:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in items]
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        postings = owner[np.argsort(shingle, kind="stable")]
        count = np.bincount(shingle)
        begin, first = np.cumsum(count) - count, np.cumsum(size) - size
        root, unseen = np.arange(len(sets)), np.ones(len(sets), bool)
        for i in range(len(sets)):
            reached = [i] if unseen[i] else []
            unseen[i] = False
            while reached:
                at = reached.pop()
                own = shingle[first[at]:first[at] + size[at]]
                own = own[count[own] > 1]
                n = count[own]
                place = np.repeat(begin[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                shared = np.bincount(postings[place], minlength=len(sets))
                linked = np.flatnonzero(unseen & (100 * shared >= percent * (size + size[at] - shared)))
                root[linked], unseen[linked] = i, False
                reached += linked.tolist()
        return root
    return link


def group_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if the distinct shingles they share are at least ``percent`` of those that either
    has. A shingle is five consecutive words (what white space separates, A-Z in lower case); a text with
    fewer words is one shingle. ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row that bears it. Texts without words, and rows without an id, stand alone. Rows that repeat an
    id with the same text belong together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketched = groups.stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _sketched, "doc_id bigint, n_shingles bigint, key binary, hashes binary, bits binary"))
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    full = sketched.where(~alone)
    sets = full.groupBy("key").agg(F.min("doc_id").alias("id"), F.first("hashes").alias("hashes"), F.first("bits").alias("bits"))
    # most sets are alone in most regions, where they have no neighbours; only the others are sorted
    crowded = groups.stored(full.select(F.xxhash64("key").alias("set"), F.explode(_regions(F.col("hashes"))).alias("id"))
                            .groupBy("id").agg(F.min("set").alias("least"), F.max("set").alias("most"))
                            .where("least < most").select("id"))
    inhabited = spark.sparkContext.broadcast(groups.sieve(crowded, crowded.count()))

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = batch.column(3).flatten().to_numpy().reshape(-1, TREES)
            row, tree = np.nonzero(groups.passes(inhabited.value, region))
            hashes = np.frombuffer(b"".join(batch.column(1).to_pylist()), f"S{4 * DEPTH}")
            value = [hashes[k:k + 1].tobytes() for k in row * TREES + tree]
            yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(value, pa.binary()),
                                              batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row))],
                                             ["tree", "value", "id", "bits"])

    forest = (sets.select("id", "hashes", "bits", _regions(F.col("hashes")))
              .mapInArrow(planted, "tree int, value binary, id bigint, bits binary")
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "tree", "value", "id")
              .sortWithinPartitions("tree", "value", "id"))
    clusters = groups.components(forest.mapInArrow(_neighbours, "a bigint, b bigint"))
    shared = spark.sparkContext.broadcast(groups.sieve(clusters))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            batch = batch.filter(pa.array(groups.passes(shared.value, batch.column(0).to_numpy())))
            for block in words.blocks(batch.column(1)):
                found = list(shingle_sets(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(found)), pa.array([len(s) for s in found], pa.int64()),
                     pa.array([s.tobytes() for s in found], pa.binary())], ["id", "size", "item"])

    members = groups.stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(full_sets, "id bigint, size bigint, item binary")
        .where("size > 0").join(clusters.withColumnRenamed("component", "cluster"), "id"))
    linked = groups.link_clusters(members, _linker(percent), BLOCK_SHINGLES)
    found = sets.select("key", "id").join(linked, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    placed = groups.stored(full.select("doc_id", "n_shingles", "key").join(found, "key").drop("key")
                           .union(sketched.where(alone).select("doc_id", "n_shingles", "doc_id")))
    groups.discard(sketched, crowded, clusters, members, linked)
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
