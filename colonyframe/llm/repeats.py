"""Finding stretches of text that occur more than once in a corpus, and cutting out all but the first.

A stretch is a row ``doc_id, digest, start, end`` (bytes of the UTF-8 text) with a ``group`` that its copies
share. ``digest`` tells texts apart that bear the same id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("doc_id", "digest")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, text`` of every document."""
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text")


def first_of_repeated(stretches: DataFrame, *before: str) -> DataFrame:
    """``group, first`` for each group with several stretches; the first has the smallest id and start, or
    the smallest value of a column that comes ``before`` them."""
    place = F.struct(*before, *KEY, "start", "end")
    return (stretches.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .where(~F.col("first").eqNullSafe(F.col("last"))).select("group", "first"))


def later_copies(stretches: DataFrame, repeated: DataFrame, unit: str | None = None) -> DataFrame:
    """The stretches of repeated groups other than their first, without what they have in common with it.

    Texts with the ``unit`` of the first keep theirs.
    """
    same = F.struct(*KEY).eqNullSafe(F.struct(*(F.col(f"first.{k}") for k in KEY)))
    joined = stretches.join(repeated, "group")
    if unit:
        joined = joined.where(same | ~F.col(unit).eqNullSafe(F.col(f"first.{unit}")))
    return (joined
            .select(*KEY, F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start"), "end")
            .where("start < end"))


def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    texts, cuts = [], []
    for whole, listed in zip(text, spans, strict=True):
        if listed is None:
            texts.append(whole)
            cuts.append(0)
            continue
        data = np.frombuffer(whole.encode(), np.uint8)
        gone = np.zeros(len(data) + 1, np.int64)
        for span in listed:
            gone[span["start"]] += 1
            gone[span["end"]] -= 1
        stays = np.cumsum(gone[:-1]) == 0
        texts.append(data[stays].tobytes().decode())
        cuts.append(len(data) - int(stays.sum()))
    return pd.DataFrame({"text": texts, "cut": cuts})


def cut_out(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with the given stretches removed from ``text``, and ``n_cut``, the bytes removed."""
    spans = copies.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # the columns of documents may have any names, so they stay in one struct
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("text").alias("own_digest"))
    joined = own.join(spans, F.col("row.doc_id").cast("bigint").eqNullSafe(spans.doc_id)
                      & (own.own_digest == spans.digest), "left").select("row", "spans")
    done = joined.select("row", F.pandas_udf(_cut, "struct<text: string, cut: bigint>")("row.text", "spans").alias("done"))
    return done.select(*(F.col("done.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c != "n_cut"),
                       F.col("done.cut").alias("n_cut"))
