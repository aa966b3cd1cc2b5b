"""Draws documents that look like a target: importance resampling over hashed word n-grams.

Each n-gram falls into one of a fixed number of buckets. A bucket is worth the logarithm of how much more
common it is in the target texts than in the corpus, a document the sum over its n-grams. Adding Gumbel noise
that depends on the id alone and keeping the highest sums draws documents without replacement, in proportion
to their importance.

A document is scanned once for its running checksum over lower-case words with one space between them. The
checksum of any n-gram, and so its bucket, follows from the running values at its ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colonyframe.llm import checksums, words
from colonyframe.llm.groups import stored
from colonyframe.operators.ordering import global_positions
from colonyframe.session import ship_package

BUCKETS = 10_000
#: Documents with fewer words are scored but never drawn.
LEAST_WORDS = 20


def _joined(block: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words with one space after each; where they begin and end; the first word of each text."""
    split = words.words(block, words.ALPHANUMERIC)
    length = split.end - split.start
    end = np.cumsum(length + 1) - 1
    spaced = np.full(int(length.sum()) + len(length), 32, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[end] = False
    spaced[letters] = words.LOWER[block.data[words.ALPHANUMERIC[block.data]]]
    return spaced, end - length, end, split.first


def buckets(block: words.Block, shortest: int, longest: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of ``shortest`` to ``longest`` words, and each text's number of words."""
    spaced, start, end, first = _joined(block)
    states = checksums.running(spaced)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []
    for n in range(shortest, longest + 1):
        begin = np.arange(max(0, len(start) - n + 1))
        begin = begin[text[begin] == text[begin + n - 1]]
        found.append((text[begin], checksums.crc32(states, start[begin], end[begin + n - 1]) % np.uint32(n_buckets)))
    return *(np.concatenate(part) for part in zip(*found, strict=True)), np.diff(first)


def _bucket_counts(texts: DataFrame, shortest: int, longest: int, n_buckets: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for block in words.blocks(batch.column(0)):
                counts += np.bincount(buckets(block, shortest, longest, n_buckets)[1], minlength=n_buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[some]})

    total = np.zeros(n_buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        total[row[0]] = row[1]  # at most a row per bucket
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket is worth, in thousandths; one is added to all counts, so that none is zero."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 1, longest: int = 1,
             n_buckets: int = BUCKETS, seed: int = 2024, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id``, ``text``).

    ``target`` has a ``text``. A word is a run of letters, digits and non-ASCII characters, A-Z in lower case;
    ``n_features`` counts all runs of ``shortest`` to ``longest`` words, repeats included. ``weight`` is the
    document's importance and ``score`` adds the noise, both in thousandths. The given ``percent`` (rounded
    down) of the documents with ``least_words`` words are drawn and ranked from 1, equal scores by id; the
    ``rank`` of all others is null. Null and empty texts have no words and a weight of 0. Repeated rows draw
    the same noise, and are ranked side by side; a null id counts as the text "null" for it. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    gain = sc.broadcast(gains(_bucket_counts(docs, shortest, longest, n_buckets),
                              _bucket_counts(target, shortest, longest, n_buckets)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                text, bucket, length = buckets(block, shortest, longest, n_buckets)
                total = np.zeros(len(length), np.int64)
                np.add.at(total, text, gain.value[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(length)), pa.array(length),
                     pa.array(np.bincount(text, minlength=len(length))), pa.array(total)],
                    ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    placed = global_positions(scored.where(able), F.desc("score"), F.asc_nulls_last("doc_id"), name="place")
    ranked = placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    return (ranked.select("doc_id", "n_features", "weight", "score", "rank")
            .union(scored.where(~able).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("bigint"))))
