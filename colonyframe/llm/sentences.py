"""Removes passages that repeat across documents, by sliding spans of consecutive sentences.

From every sentence, the shortest run of sentences with enough words is hashed, once going forward and once
going back; so every sentence of a repeated passage lies in a run that repeats too. Hashes are joined over the
whole corpus, and what a run covers is removed wherever it is not the first of its kind.

A longer passage counts even if it begins and ends inside sentences. Every window of so many words has an anchor,
the least hash of the shorter runs in it. Windows whose anchor occurs twice are hashed and joined as well, unless they
hold a run of whole sentences, which then goes by itself. So no window is left whole in a later copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colonyframe.llm import groups, repeats, words
from colonyframe.session import ship_package

#: Words that a run of sentences has at least.
RUN_WORDS = 30
#: Words of a repeated passage that goes wherever it begins and ends.
WINDOW_WORDS = 51
_STOPS = np.isin(np.arange(256), list(b".!?"))


def sentence_runs(block: words.Block, least: int = RUN_WORDS) -> tuple[np.ndarray, ...]:
    """Text, hash, first and past-last byte of each run of sentences in a block.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, at a line's end or at the text's. Runs
    compare by their words alone: case of A-Z and white space do not matter.
    """
    split = words.words(block, words.NOT_SPACE)
    n = len(split.hashes)
    if not n:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    lines = np.concatenate([[0], np.cumsum(block.data == 10)])
    stops = _STOPS[block.data[split.end - 1]]
    stops[split.first[1:][split.first[1:] > split.first[:-1]] - 1] = True
    breaks = np.append(lines[split.start[1:]] > lines[split.end[:-1]], True)
    found = []
    for closes in (stops, stops | breaks):  # copies can have their lines broken elsewhere
        end = np.flatnonzero(closes) + 1  # in words
        begin = np.concatenate([[0], end[:-1]])
        text = np.searchsorted(split.first, begin, side="right") - 1
        each = np.arange(len(end))
        last = np.searchsorted(end, begin + least)
        first = np.searchsorted(begin, end - least, side="right") - 1
        pairs = np.concatenate([np.column_stack([each, last])[last < len(end)], np.column_stack([first, each])[first >= 0]])
        pairs = pairs[text[pairs[:, 0]] == text[pairs[:, 1]]]
        found.append(begin[pairs[:, 0]] * (n + 1) + end[pairs[:, 1]])
    a, b = np.divmod(np.unique(np.concatenate(found)), n + 1)
    return np.searchsorted(split.first, a, side="right") - 1, words.stretches(split.hashes, a, b), split.start[a], split.end[b - 1]


def word_windows(block: words.Block, length: int = WINDOW_WORDS, least: int = RUN_WORDS) -> tuple[words.Words, np.ndarray, ...]:
    """Words of a block; text, first word and anchor of each window of ``length`` words that holds no run of
    whole sentences with ``least`` words.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs.
    """
    split = words.words(block, words.NOT_SPACE)
    anchor = words.runs(split.hashes, (length + 1) // 2)
    span, width = length - (length + 1) // 2 + 1, 1
    while width < span:  # the least of ``width`` runs, then of up to twice as many
        step = min(width, span - width)
        anchor = np.minimum(anchor[:-step], anchor[step:])
        width += step
    at = np.arange(len(anchor))
    text = np.searchsorted(split.first, at, side="right") - 1
    inside = at + length <= split.first[text + 1]
    stops = np.concatenate([[-1], np.flatnonzero(_STOPS[block.data[split.end - 1]]), [len(split.hashes)]])
    first, last = stops[np.searchsorted(stops, at)], stops[np.searchsorted(stops, at + length) - 1]
    inside &= last - first < least
    return split, text[inside], at[inside], anchor[inside].view(np.int64)


def remove_repeated_passages(docs: DataFrame, least: int = RUN_WORDS, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without later copies of passages, and ``n_cut``.

    A passage is a run of sentences with at least ``least`` words, or any ``length`` words or more. Its first copy, by ``doc_id`` and place,
    stays. ``n_cut`` is the number of UTF-8 bytes removed. Null, empty and short texts stay as they are; a
    text that only repeats others becomes empty; rows that repeat an id and its text count as one.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(2)):
                _, text, at, anchor = word_windows(block, length, least)
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                began = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
                new |= at - began > length // 2  # so far apart, equal anchors are in different places
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new])], ["id"])

    twice = repeats.keyed(docs).mapInArrow(anchors, "id bigint").groupBy("id").count().where("count > 1")
    shared = spark.sparkContext.broadcast(groups.sieve(twice))
    schema = "`group` bigint, doc_id bigint, digest bigint, start bigint, `end` bigint"

    def runs(chosen=None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in words.blocks(batch.column(2)):
                    text, value, start, end = sentence_runs(block, least)
                    split, within, at, anchor = word_windows(block, length, least)
                    known = groups.passes(shared.value, anchor)
                    within, at = within[known], at[known]
                    text, start, end = (np.concatenate(x) for x in (
                        (text, within), (start, split.start[at]), (end, split.end[at + length - 1])))
                    value = np.concatenate([value.astype(np.uint64), words.stretches(split.hashes, at, at + length)]).view(np.int64)
                    if chosen:
                        known = groups.passes(chosen.value, value)
                        text, value, start, end = text[known], value[known], start[known], end[known]
                    row = pa.array(text + block.row)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(value), batch.column(0).take(row), batch.column(1).take(row),
                         pa.array(start - block.offsets[text]), pa.array(end - block.offsets[text])],
                        ["group", "doc_id", "digest", "start", "end"])
        return repeats.keyed(docs).mapInArrow(run, schema)

    repeated = groups.stored(repeats.first_of_repeated(runs()))
    chosen = spark.sparkContext.broadcast(groups.sieve(repeated.withColumnRenamed("group", "id")))
    return repeats.cut_out(docs, repeats.later_copies(runs(chosen), repeated))
