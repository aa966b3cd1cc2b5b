"""Scores documents for quality by the votes of their nearest labelled neighbours.

A text's features say how it is written rather than what about: the frequencies of three successive kinds of
character, and how far words repeat. Latent-semantic analysis of labelled texts turns them into short vectors.
The labelled vectors are broadcast; every document is compared with all of them, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colonyframe.llm import words
from colonyframe.session import ship_package

#: At most so many labelled documents vote.
MAX_LABELLED = 4000
#: Length of the latent vectors, and neighbours that vote.
DIMENSIONS, NEIGHBOURS = 48, 25

#: Kinds of character; each byte has the first that lists it, or the last kind.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "'\"-()")
_KIND = np.full(256, len(_KINDS) + 1, np.int64)
_KIND[128:] = len(_KINDS)
for _i, _listed in enumerate(_KINDS):
    _KIND[list(_listed.encode())] = _i
_N = len(_KINDS) + 2


def features(block: words.Block) -> np.ndarray:
    """One row a text: roots of the shares of all runs of three kinds, then two measures of repetition."""
    kind = _KIND[block.data]
    runs = kind[:-2] * _N * _N + kind[1:-1] * _N + kind[2:] if len(kind) > 2 else kind[:0]
    split = words.words(block, words.NOT_SPACE)
    out = np.zeros((len(block.offsets) - 1, _N ** 3 + 4), np.float32)
    for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
        if b - a > 2:
            out[i, :-4] = np.sqrt(np.bincount(runs[a:b - 2], minlength=_N ** 3) / (b - a - 2))
        own = split.hashes[split.first[i]:split.first[i + 1]]
        if len(own) > 1:
            again = (own[1:] == own[:-1]).mean()
            pairs = own[1:] * np.uint64(3) + own[:-1]
            fresh = len(np.unique(pairs)) / len(pairs)
            out[i, -4:] = np.sqrt([again, 1 - again, 1 - fresh, fresh])
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def score(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``score``, 0 to 1: how likely the text has label 1 (a column of that name is replaced).

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has ``doc_id`` and ``label`` (0 or 1; null is left
    out). If more than ``MAX_LABELLED`` are labelled, a hash of the id chooses. Null texts and those under three bytes score as
    the labelled average, and every text scores 0.5 if nothing is labelled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labelled.where("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                found = features(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(found)), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["label", "features"])

    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.col("label").cast("double"), "text").mapInArrow(described, "label double, features binary")
             .collect())
    known.sort(key=lambda r: (r.features, r.label))  # equal votes however the documents are dealt
    names = [c for c in docs.columns if c != "score"]
    if not known:
        return docs.select(*names, F.lit(0.5).alias("score"))
    label = np.array([r.label for r in known])
    matrix = np.frombuffer(b"".join(r.features for r in known), np.float32).reshape(len(known), -1)
    weight = 1 / np.maximum(matrix.std(axis=0), 0.01)  # rare kinds of run count as much as common ones
    matrix = matrix * weight
    _, axes = np.linalg.eigh(matrix.T @ matrix)
    axes = (axes[:, ::-1][:, :DIMENSIONS] * weight[:, None]).astype(np.float32)
    voters = _unit((matrix / weight) @ axes)
    shared = spark.sparkContext.broadcast((axes, voters, label))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, voters, label = shared.value
        for batch in batches:
            for block in words.blocks(batch.column(names.index("text"))):
                for k in range(0, len(block.offsets) - 1, 512):
                    part = block.offsets[k:k + 513]
                    cut = words.Block(0, block.data[part[0]:part[-1]], part - part[0])
                    cosine = _unit(features(cut) @ axes) @ voters.T
                    n = min(NEIGHBOURS, len(label))
                    near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
                    weight = np.exp(20 * (np.take_along_axis(cosine, near, 1) - 1))
                    value = (weight * label[near]).sum(axis=1) / weight.sum(axis=1)
                    value[np.diff(part) < 3] = label.mean()
                    rows = batch.slice(block.row + k, len(part) - 1)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.clip(value, 0, 1), pa.float64())], [*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return docs.select(*names).mapInArrow(vote, f"{schema}, score double")
