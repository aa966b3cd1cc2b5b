"""Exact nearest vectors by inner product, with a table of angles to many pivots to leave candidates out.

An inner product becomes an angle once every candidate gets one more coordinate that makes all of them
equally long. Angles obey the triangle inequality: from a query's and a candidate's angles to one pivot
follows the least angle between the two, and the largest such bound of all pivots caps their product. Each
task computes the angles of its candidates to the pivots once, puts candidates near the same pivot into
cells, and takes a query's cells by their bound until none can hold a better candidate than those found.
So nothing is left out that counts; how much work is saved depends on how clustered the vectors are.

Queries come in blocks of bounded size, broadcast one after the other; candidates never move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from colonyframe.llm import best
from colonyframe.session import ship_package

#: Numbers in a block of queries.
BLOCK_VALUES = 4_000_000
PIVOTS = 64
#: Vectors that pivots are chosen from. Which ones they are changes the work, never the result.
PIVOT_SAMPLE = 2048
#: Candidates in a cell.
_CELL = 256
#: Rows that wait for a place among the best.
_WAITING = 1 << 20

#: The 5 best candidates of every fiftieth vector, by the same scores.
NEAREST_VECTORS_SQL = """
WITH codes AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS code FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.code::DOUBLE[], c.code::DOUBLE[]) DESC, c.vec_id))::INT
         AS rank,
       c.vec_id, list_dot_product(q.code::DOUBLE[], c.code::DOUBLE[])::BIGINT AS score
FROM codes q JOIN codes c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0 QUALIFY rank <= 5
"""


def quantized(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for equally long vectors without nulls, one a row."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _angles(rows: np.ndarray, length: np.ndarray | float, pivots: np.ndarray) -> np.ndarray:
    """Angles between pivots and rows, with each row made up to ``length`` by a coordinate that pivots lack."""
    with np.errstate(invalid="ignore", divide="ignore"):
        cosine = (rows @ pivots.T) / length
    return np.arccos(np.clip(np.nan_to_num(cosine), -1, 1))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` directions from the sample, each as far as possible from those before."""
    norm = _norms(sample)
    rows = sample[norm > 0] / norm[norm > 0, None]
    chosen = rows[:1]
    nearest = np.full(len(rows), -np.inf)
    while 0 < len(chosen) < min(n, len(rows)):
        nearest = np.maximum(nearest, rows @ chosen[-1])
        chosen = np.vstack([chosen, rows[np.argmin(nearest)]])
    return chosen


def _products(queries: np.ndarray, candidates: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products as integers; beyond 64 bits they count as the largest there are."""
    if exact:  # doubles hold every sum
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(candidates).T, -2**63, 2**63 - 1).astype(np.int64)


def compare(queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, codes: np.ndarray, ids: np.ndarray,
            found: best.Best) -> int:
    """Offers ``found`` every candidate that may belong there; returns how many products that took."""
    norm, longest = _norms(queries), float(_norms(codes).max(initial=0))
    exact = float(norm.max(initial=0)) * longest < 2.0 ** 53
    theirs = _angles(codes, longest, pivots)
    if theirs.shape[1]:
        order = np.lexsort((theirs.min(axis=1), theirs.argmin(axis=1)))
        codes, ids, theirs = codes[order], ids[order], theirs[order]
    begin = np.arange(0, len(ids), _CELL)
    low, high = np.minimum.reduceat(theirs, begin), np.maximum.reduceat(theirs, begin)
    mine = _angles(queries, norm[:, None], pivots)
    apart = np.zeros((len(queries), len(begin)))  # least angle from a query to anything in a cell
    for p in range(len(pivots)):
        own = mine[:, p, None]
        np.maximum(apart, np.maximum(low[:, p] - own, own - high[:, p]), out=apart)
    # the margin is for rounding
    limit = norm[:, None] * longest * (np.cos(apart) + 1e-9) + 1
    by_limit = np.argsort(-limit, axis=1)
    waiting: list[tuple[np.ndarray, ...]] = []
    products = at = 0
    active = np.arange(len(queries))
    while len(active) and at < len(begin):
        upto = min(max(1, 2 * at), len(begin))
        cells = by_limit[active, at:upto]
        open_cells = limit[active[:, None], cells] >= found.last_score[active, None]
        row, cell = np.nonzero(open_cells)[0], cells[open_cells]
        by_cell = np.argsort(cell, kind="stable")
        for group in np.split(by_cell, np.flatnonzero(np.diff(cell[by_cell])) + 1) if len(cell) else []:
            asking, here = active[row[group]], slice(begin[cell[group[0]]], begin[cell[group[0]]] + _CELL)
            score = _products(queries[asking], codes[here], exact)
            products += score.size
            wanted = found.wanted(asking[:, None], score, ids[here]) & (query_ids[asking, None] != ids[here])
            i, j = np.nonzero(wanted)
            waiting.append((asking[i], score[i, j], ids[here][j]))
            if sum(len(w[0]) for w in waiting) > _WAITING:
                found.offer(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting = []
        if waiting:
            found.offer(*map(np.concatenate, zip(*waiting, strict=True)))
            waiting = []
        at = upto
        if at < len(begin):
            active = active[limit[active, by_limit[active, at]] >= found.last_score[active]]
    return products


def _blocks(rows: Iterable[Row], size: int) -> Iterator[list[Row]]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``queries`` the ``k`` rows of ``vectors`` with the
    highest inner product. Both have ``vec_id`` and ``embedding``, an array of numbers.

    Components are turned into ``floor(scale * x)`` first, so scores are integers and equal everywhere. Rows
    with the query's own id are no candidates for it. Equal scores are ordered by id, null ids last. Vectors
    that are null or empty, or hold a null, an infinity or a NaN, take no part. A shorter vector counts as
    filled up with zeros. Repeated rows are rows like any others; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
        return (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .where((F.size("embedding") > 0) & finite))

    candidates, asked = usable(vectors), usable(queries)
    width = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 1 for rows in (candidates, asked))
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    candidates, asked = (rows.withColumn("embedding", F.concat("embedding", zeros)) for rows in (candidates, asked))
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(np.array([r.embedding for r in sample]).reshape(len(sample), width), PIVOTS)

    def search(block: list[Row]) -> DataFrame:
        ids = np.array([best.NO_ID if r.vec_id is None else r.vec_id for r in block], np.int64)
        shared = spark.sparkContext.broadcast((ids, np.floor(scale * np.array([r.embedding for r in block]))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, codes = shared.value
            found = best.Best(len(codes), k)
            for batch in batches:
                if batch.num_rows:
                    compare(codes, query_ids, pivots, quantized(batch.column(1), scale), best.ids_of(batch.column(0)), found)
            yield found.rows()

        names = spark.createDataFrame([(i, r.vec_id) for i, r in enumerate(block)], "query int, query_id bigint")
        merged = best.merge(candidates.mapInArrow(run, best.SCHEMA), k)
        return merged.join(F.broadcast(names), "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")

    found = [search(block) for block in _blocks(asked.toLocalIterator(), max(1, BLOCK_VALUES // width))]
    return reduce(DataFrame.union, found or [spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")])
