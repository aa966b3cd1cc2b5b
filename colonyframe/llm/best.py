"""The best few rows for each of many queries, kept in bounded lists and merged across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups that one query's rows are merged in first, so that no task sorts the lists of all tasks.
_MERGE_PARTS = 64

SCHEMA = "query int, id bigint, score bigint"
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Stands for a null id, which comes last among equal scores.
NO_ID = _MOST


def ids_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


class Best:
    """At most ``k`` rows for each query: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int, above: int = _LEAST):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.last_score = np.full(queries, above)  # what a row has to beat
        self.last_id = np.full(queries, _LEAST)

    def wanted(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which rows would enter their query's list; the arguments are broadcast against each other."""
        last = self.last_score[query]
        return (score > last) | ((score == last) & (ids < self.last_id[query]))

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, query))  # ~ turns the order round without an overflow
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]
        full = place == self.k - 1
        self.last_score[query[full]], self.last_id[query[full]] = score[full], ids[full]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.query, pa.int32()), pa.array(self.id, mask=self.id == NO_ID), pa.array(self.score)],
            ["query", "id", "score"])


def merge(rows: DataFrame, k: int) -> DataFrame:
    """``query, id, score, rank``: the best ``k`` of all tasks' rows (``SCHEMA``)."""
    order = [F.desc("score"), F.asc_nulls_last("id")]
    part = F.pmod(F.xxhash64("id"), F.lit(_MERGE_PARTS))
    some = rows.withColumn("part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k).drop("part", "rank")
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(
        F.col("rank") <= k)
