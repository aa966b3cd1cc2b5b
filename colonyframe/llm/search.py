"""Ranks all documents for each of many short texts, with the search turned round.

The texts searched for are few and the documents many, so the inverted index is built over the former: for
each of their terms, the items that hold it. It is broadcast, and the documents stream through it once
without a shuffle. A document's term counts add up to its scores for all items at once, and every task keeps
a bounded list of the best documents for each item. Only those lists are merged.

Items come in blocks of bounded size, each with an index and a pass of its own, so their number has no limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from colonyframe.llm import best, words
from colonyframe.session import ship_package

#: Characters of the items that are indexed, broadcast and searched for at a time.
BLOCK_CHARS = 16_000_000
#: Scores, or additions to them, that are held at a time.
_CELLS = 1 << 22
_MAYBE_BITS = 20
#: Stand for two totals among the counts of terms.
_DOCUMENTS, _LENGTH = -1, -2

#: The 20 best documents of each benchmark item, by the same scores.
BENCHMARK_MATCHES_SQL = r"""
WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper, 'abcdefghijklmnopqrstuvwxyz' AS lower),
found AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, upper, lower),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents, letters),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, upper, lower),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark, letters),
lengths AS (SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // length))))::BIGINT AS score
  FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


class Index(NamedTuple):
    """For each term (by its place among the sorted hashes) the items that hold it, and how often."""

    terms: np.ndarray
    maybe: np.ndarray  # by the low bits of a hash: whether it may be a term
    begin: np.ndarray  # one more at the end
    item: np.ndarray
    times: np.ndarray
    items: int


def index_items(texts: list[str | None]) -> Index:
    hashes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in words.blocks(pa.array(texts, pa.large_string())):
        split = words.words(block, words.ALPHANUMERIC)
        hashes.append(split.hashes)
        items.append(block.row + np.repeat(np.arange(len(split.first) - 1), np.diff(split.first)))
    terms, place = np.unique(np.concatenate(hashes), return_inverse=True)
    held, times = np.unique(place * len(texts) + np.concatenate(items), return_counts=True)
    term, item = np.divmod(held, max(len(texts), 1))
    maybe = np.zeros(1 << _MAYBE_BITS, bool)
    maybe[terms & np.uint64(len(maybe) - 1)] = True
    return Index(terms, maybe, np.searchsorted(term, np.arange(len(terms) + 1)), item, times, len(texts))


def _counts(block: words.Block, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every known term, ordered by document; and all documents' lengths."""
    split = words.words(block, words.ALPHANUMERIC)
    position = np.flatnonzero(index.maybe[split.hashes & np.uint64(len(index.maybe) - 1)])
    hashes = split.hashes[position]
    term = np.minimum(np.searchsorted(index.terms, hashes), max(len(index.terms) - 1, 0))
    known = index.terms[term] == hashes if len(index.terms) else np.zeros(0, bool)
    doc = np.searchsorted(split.first, position[known], side="right") - 1
    held, count = np.unique(doc * len(index.terms) + term[known], return_counts=True)
    doc, term = np.divmod(held, max(len(index.terms), 1))
    return doc, term, count, np.diff(split.first)


def _count_documents(docs: DataFrame, index) -> dict[int, int]:
    """In how many documents each term of the index occurs, how many have terms at all, and their length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = index.value
        holding = np.zeros(len(listed.terms), np.int64)
        documents = length = 0
        for batch in batches:
            for block in words.blocks(batch.column(0)):
                _, term, _, lengths = _counts(block, listed)
                holding += np.bincount(term, minlength=len(holding))
                documents += np.count_nonzero(lengths)
                length += int(lengths.sum())
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([some, [_DOCUMENTS, _LENGTH]]),
                                          "n": np.concatenate([holding[some], [documents, length]])})

    counted = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))  # at most a row per term of the index


def _item_blocks(rows: Iterable[Row]) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in rows:
        n = len(row.text or "") + 1
        if block and size + n > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(row)
        size += n
    if block:
        yield block


def _search(docs: DataFrame, block: list[Row], k: int) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    index = sc.broadcast(index_items([r.text for r in block]))
    counted = _count_documents(docs, index)
    documents, length = counted.get(_DOCUMENTS, 0), counted.get(_LENGTH, 0)
    weight = sc.broadcast(np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counted.get(t, 0) + 1)))
                                    for t in range(len(index.value.terms))], np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, weights = index.value, weight.value
        found = best.Best(listed.items, k, above=0)
        for batch in batches:
            ids = best.ids_of(batch.column(0))
            for texts in words.blocks(batch.column(1)):
                _add_scores(texts, ids[texts.row:texts.row + len(texts.offsets) - 1], listed, weights, found)
        yield found.rows()

    def _add_scores(texts: words.Block, ids: np.ndarray, listed: Index, weights: np.ndarray, found: best.Best) -> None:
        doc, term, tf, lengths = _counts(texts, listed)
        norm = np.array([75 + 25 * n * documents // length if n else 0 for n in lengths.tolist()], np.int64)
        worth = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * norm[doc]))
        size = listed.begin[term + 1] - listed.begin[term]
        before = np.concatenate([[0], np.cumsum(size)])
        step = max(1, _CELLS // listed.items)
        for low in range(0, len(ids), step):
            high = min(low + step, len(ids))
            score = np.zeros((high - low) * listed.items, np.int64)
            at, stop = np.searchsorted(doc, [low, high])
            while at < stop:  # postings of some documents' terms at a time
                to = min(max(int(np.searchsorted(before, before[at] + _CELLS, side="right")) - 1, at + 1), stop)
                row = np.repeat(np.arange(at, to), size[at:to])
                posting = listed.begin[term[row]] + np.arange(before[at], before[to]) - before[row]
                np.add.at(score, (doc[row] - low) * listed.items + listed.item[posting], worth[row] * listed.times[posting])
                at = to
            score = score.reshape(high - low, listed.items)
            row, item = np.nonzero(found.wanted(np.arange(listed.items), score, ids[low:high, None]))
            found.offer(item, score[row, item], ids[low + row])

    merged = best.merge(docs.select("doc_id", "text").mapInArrow(run, best.SCHEMA), k)
    return merged.withColumnRenamed("id", "doc_id")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id``, ``text``) for every row of
    ``items`` (``item_id``, ``text``).

    A term is a run of letters, digits and non-ASCII characters, A-Z in lower case. Rare terms weigh more, a
    term's repeats in a document less and less, and long documents are marked down. Scores are integers, so
    they are equal however the documents are dealt. Equal scores are ordered by id, null ids last. Only
    documents with a score above 0 are listed; null and empty texts have no terms and match nothing.
    Repeated documents and items are ranked like any others; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = []
    asked = items.select("item_id", "text")
    for block in _item_blocks(asked.toLocalIterator()):
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)],
                                      f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found.append(_search(docs, block, k).join(F.broadcast(names), "query"))
    if not found:
        found = [asked.limit(0).selectExpr("item_id", "0 rank", "0L doc_id", "0L score")]
    return reduce(DataFrame.union, found).select("item_id", "rank", "doc_id", "score")
