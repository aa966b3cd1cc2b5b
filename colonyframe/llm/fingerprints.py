"""Fingerprints of texts from closed syncmers of their words.

A run of three words is an anchor if the least of its words' hashes stands first or last. That depends on the
run alone, not on what surrounds it, so two texts choose the same anchors wherever they agree. The fingerprint
is the least hashes of all anchors. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hashes in a fingerprint; likeness is exact for texts with fewer anchors and within a few percent beyond.
HASHES = 128
#: Rows that are put in order together, and the most such stretches there are.
_STRETCH_ROWS, _STRETCHES = 4000, 50_000
_LEAST = -(1 << 63)


def with_anchors(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds ``name``: the least ``HASHES`` hashes of the text's closed syncmers, in order.

    Words are what spaces and line ends separate. A text of one or two words is an anchor itself; a null or
    empty one has none.
    """
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r", "   "), " "), lambda w: w != "")
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.hash(w)))
    h = F.col("_words")

    def anchor(i: Column) -> Column:
        a, b, c = F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)
        return F.when((b >= a) | (b >= c), F.hash(a, b, c))

    runs = F.transform(F.sequence(F.lit(0), F.size(h) - 3), anchor)
    found = F.when(F.size(h) >= 3, F.array_compact(runs)).when(F.size(h) > 0, F.array(F.hash(h))).otherwise(
        F.array().cast("array<int>"))
    return hashed.withColumn(name, F.slice(F.sort_array(F.array_distinct(found)), 1, HASHES)).drop("_words")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors among those of either text (1 for two texts without any)."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, HASHES)
    common = F.size(F.array_intersect(F.array_intersect(least, a), b))
    return F.when(F.size(least) == 0, 1.0).otherwise(common / F.size(least))


def as_text(anchors: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(anchors, lambda x: F.lpad(F.hex(x.cast("bigint") + (1 << 31)), 8, "0")), "")


def _place(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are less than ``value``, by binary search."""
    steps = len(bounds).bit_length()
    padded = F.lit(bounds + [(1 << 63) - 1] * ((1 << steps) - len(bounds))).cast("array<bigint>")
    return F.aggregate(F.lit([1 << s for s in reversed(range(steps))] or [0]).cast("array<int>"), F.lit(0), lambda found, step: F.when(
        F.get(padded, found + step - 1) < value, found + step).otherwise(found))


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Adds ``next_<column>``: the values of the next row by descending ``doc_id``; after the last, the first.

    Ids drawn by hash cut the order into stretches. The row that opens a stretch is also sent to the one
    before it, so every row meets its successor with one shuffle. Null ids come last.
    """
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LEAST))
    ids = docs.select(order.alias("id"))
    rows, most = ids.agg(F.count("*"), F.max("id")).first()
    thin = max(_STRETCH_ROWS, rows // _STRETCHES)
    bounds = sorted(r.id for r in ids.where(F.pmod(F.xxhash64("id"), F.lit(thin)) == 0).distinct().collect())
    stretch = _place(bounds, F.col("_order"))
    opens = F.array_compact(F.array(
        F.struct(stretch.alias("at"), F.lit(0).alias("guest")),
        F.when(F.get(F.lit(bounds or [_LEAST]).cast("array<bigint>"), stretch) == F.col("_order"),
               F.struct((stretch + 1).alias("at"), F.lit(1).alias("guest"))) if bounds else F.lit(None),
        F.when(F.col("_order") == F.lit(most), F.struct(F.lit(0).alias("at"), F.lit(2).alias("guest")))))
    sent = docs.withColumn("_order", order).withColumn("_sent", F.explode(opens))
    after = Window.partitionBy("_sent.at").orderBy("_sent.guest", F.desc("_order"), *columns)
    return (sent.withColumns({f"next_{c}": F.lead(c).over(after) for c in columns})
            .where("_sent.guest = 0").drop("_sent", "_order"))
