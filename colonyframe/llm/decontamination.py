"""Finds benchmark passages inside training documents through a positional inverted index.

The index is partitioned by document: each task stores, for a block of its documents, where every word
of the benchmark occurs. All windows of the benchmark are looked up in every block, which takes one
broadcast of the benchmark and no shuffle. A lookup starts from the postings of the window's rarest word
in the block, shifts them to where the window would begin, and intersects them with the other words, the
rarer first. What is left are exact phrases, or proximity matches if words may be a little out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colonyframe.llm import words
from colonyframe.session import ship_package

#: Consecutive words that count as a copied passage; a shorter item counts as a whole.
WINDOW = 13
#: The benchmark is broadcast, so its texts may have at most so many characters in all.
MAX_BENCHMARK_CHARS = 200_000_000

SCHEMA = ("n_words bigint, n_hit bigint, passages array<struct<item_id: string, start: bigint, "
          "length: bigint, exact: boolean>>")
_FILTER_BITS = 20


class Windows(NamedTuple):
    """Windows of one length: the item each belongs to, and where it begins among the items' words, which are
    places in the vocabulary."""

    item: np.ndarray
    begin: np.ndarray
    terms: np.ndarray
    length: int


class Benchmark(NamedTuple):
    vocabulary: np.ndarray  # sorted word hashes
    maybe: np.ndarray  # by the low bits of a hash: whether the vocabulary may hold it
    windows: list[Windows]


def index_items(texts: list[str | None], window: int) -> Benchmark:
    """Vocabulary and windows of the benchmark's items. Windows that overlap share their words."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for block in words.blocks(pa.array(texts, pa.large_string())):
        split = words.words(block, words.ALPHANUMERIC)
        for i, (a, b) in enumerate(zip(split.first[:-1], split.first[1:], strict=True)):
            if n := min(window, b - a):
                found.setdefault(int(n), []).append((block.row + i, split.hashes[a:b]))
    vocabulary = np.unique(np.concatenate([w for v in found.values() for _, w in v] or [np.zeros(0, np.uint64)]))
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[vocabulary & np.uint64(len(maybe) - 1)] = True
    listed = []
    for n, items in found.items():
        size = np.array([len(w) for _, w in items])
        first = np.cumsum(size) - size
        begin = np.concatenate([np.arange(a, a + s - n + 1) for a, s in zip(first, size, strict=True)])
        terms = np.searchsorted(vocabulary, np.concatenate([w for _, w in items])).astype(np.int32)
        listed.append(Windows(np.repeat([i for i, _ in items], size - n + 1), begin, terms, n))
    return Benchmark(vocabulary, maybe, listed)


class Index:
    """Postings of the benchmark's words in the texts of one block."""

    def __init__(self, split: words.Words, benchmark: Benchmark):
        n = len(split.hashes)
        position = np.flatnonzero(benchmark.maybe[split.hashes & np.uint64(len(benchmark.maybe) - 1)])
        term = np.searchsorted(benchmark.vocabulary, split.hashes[position])
        term[term == len(benchmark.vocabulary)] = 0
        known = benchmark.vocabulary[term] == split.hashes[position] if len(position) else np.zeros(0, bool)
        position, term = position[known], term[known]
        self.first = split.first
        self.count = np.bincount(term, minlength=len(benchmark.vocabulary))
        self.begin = np.cumsum(self.count) - self.count
        self.postings = position[np.argsort(term, kind="stable")]
        self.at = np.full(n + 1, -1)  # the word at each position; the last stands for none
        self.at[position] = term

    def find(self, windows: Windows, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first position and exactness of every match within one text."""
        absent = np.concatenate([[0], np.cumsum(self.count[windows.terms] == 0)])
        there = np.flatnonzero(absent[windows.begin + windows.length] == absent[windows.begin])
        terms = windows.terms[windows.begin[there, None] + np.arange(windows.length)]
        counts = self.count[terms]
        rarity = np.argsort(counts, axis=1, kind="stable")
        rows = np.arange(len(there))
        size = counts[rows, rarity[:, 0]] if len(there) else np.zeros(0, np.int64)
        row = np.repeat(rows, size)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        start = self.postings[self.begin[terms[row, rarity[row, 0]]] + nth] - rarity[row, 0]
        text = np.searchsorted(self.first, start, side="right") - 1
        inside = (start >= 0) & (start + terms.shape[1] <= self.first[np.minimum(text + 1, len(self.first) - 1)])
        row, start, text = row[inside], start[inside], text[inside]
        exact = np.ones(len(row), bool)
        for k in range(1, terms.shape[1]):
            offset = rarity[row, k]
            wanted = terms[row, offset]
            in_place = self.at[start + offset] == wanted
            near = in_place.copy()
            for shift in [s for s in range(-slop, slop + 1) if s]:
                place = start + offset + shift
                same_text = (place >= self.first[text]) & (place < self.first[text + 1])
                near |= same_text & (self.at[np.where(same_text, place, -1)] == wanted)
            row, start, text, exact = row[near], start[near], text[near], (exact & in_place)[near]
        return windows.item[there[row]], start, exact


def _passages(item: np.ndarray, start: np.ndarray, end: np.ndarray, exact: np.ndarray,
              text: np.ndarray) -> list[np.ndarray]:
    """Joins windows of one item that follow each other word by word, ordered by text."""
    order = np.lexsort((start, exact, item, text))
    item, start, end, exact, text = (x[order] for x in (item, start, end, exact, text))
    fresh = np.ones(len(item), bool)
    fresh[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1])
                 | (start[1:] > start[:-1] + 1))
    begin = np.flatnonzero(fresh)
    return [item[begin], start[begin], np.maximum.reduceat(end, begin) if len(begin) else end, exact[begin], text[begin]]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Adds ``n_words, n_hit, passages`` to every row of ``docs`` (columns of these names are replaced).

    ``docs`` has a ``text``, ``benchmark`` has ``item_id`` and ``text``. A word is a run of letters, digits
    and non-ASCII characters, A-Z in lower case. ``n_hit`` counts the words inside any exact occurrence
    of ``window`` consecutive words of an item, or of a whole item that is shorter. ``passages`` lists
    where (in words) each item occurs; with ``slop``, also places where every word of a window lies within
    so many words of where it should (``exact`` is false). Null or empty texts have no words and match
    nothing, as do items without words; items may repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts of {MAX_BENCHMARK_CHARS}")
    rows = items.collect()
    ids = np.array([r.item_id for r in rows], object)
    shared = spark.sparkContext.broadcast((ids, index_items([r.text for r in rows], window)))
    kept = docs.drop("n_words", "n_hit", "passages")
    names = kept.columns

    def search(block: words.Block, item_ids: np.ndarray, listed: Benchmark) -> list[pa.Array]:
        split = words.words(block, words.ALPHANUMERIC)
        first = split.first
        index = Index(split, listed)
        found = [(*index.find(w, slop), w.length) for w in listed.windows]
        item = np.concatenate([f[0] for f in found] or [np.zeros(0, int)])
        start = np.concatenate([f[1] for f in found] or [np.zeros(0, int)])
        exact = np.concatenate([f[2] for f in found] or [np.zeros(0, bool)])
        end = start + np.concatenate([np.full(len(f[0]), f[3]) for f in found] or [np.zeros(0, int)])
        change = np.zeros(len(split.hashes) + 1, np.int64)
        np.add.at(change, start[exact], 1)
        np.add.at(change, end[exact], -1)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
        text = np.searchsorted(first, start, side="right") - 1
        item, start, end, exact, text = _passages(item, start, end, exact, text)
        passages = pa.StructArray.from_arrays(
            [pa.array(item_ids[item], pa.string()), pa.array(start - first[text]), pa.array(end - start), pa.array(exact)],
            ["item_id", "start", "length", "exact"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))).astype(np.int32)), passages)
        return [pa.array(np.diff(first)), pa.array(hit[first[1:]] - hit[first[:-1]]), lists]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, listed = shared.value
        for batch in batches:
            for block in words.blocks(batch.column(names.index("text"))):
                columns = search(block, item_ids, listed)
                part = batch.slice(block.row, len(block.offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*names, "n_words", "n_hit", "passages"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, {SCHEMA}")


def contaminated(one_in: int = 20) -> Column:
    """Whether a document's hit words are at least one in so many (and not none)."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
