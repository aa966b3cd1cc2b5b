"""Removes lines that repeat across a corpus, exactly or give or take a few edits.

Near copies are found by a segment-partition join: a line cut into one segment more than there may be
edits keeps at least one of them whole. Every line is indexed by its segments, and looked up by those of its
substrings that could be a segment of a line of equal or slightly smaller length. Lines that meet in the index
and have nearly the same letters form clusters, in which a banded bit-parallel edit distance decides. There, a line goes only if it is itself near
one that stays; lines that many small steps lead to are different lines.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colonyframe.llm import groups, repeats, words
from colonyframe.session import ship_package

#: Edits (of UTF-8 bytes) between copies of a line, and bytes below which lines are left alone.
EDITS, SHORTEST = 2, 20
#: Bytes of lines compared at a time within a cluster.
_BLOCK_BYTES = 8_000_000
#: Letters told apart when lines meet in the index, and lines of one key up to which their letters are compared.
_LETTERS, _MEETING = 32, 5000


def split_lines(block: words.Block, shortest: int = SHORTEST) -> tuple[np.ndarray, ...]:
    """Text, first byte, past-last byte and hash of each line that is long enough, without its line end."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(breaks + 1, block.offsets[:-1])
    start = start[start < len(block.data)]
    end = np.r_[start[1:], len(block.data)][:len(start)]
    end = end - (block.data[end - 1] == 10)
    long = end - start >= shortest
    start, end = start[long], end[long]
    text = np.searchsorted(block.offsets, start, side="right") - 1
    return text, start, end, words.stretches(words.byte_values(block.data), start, end)


def _segment(length: np.ndarray, i: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and length of segment ``i`` of lines of the given lengths; the last ones are the longer."""
    size, more = np.divmod(length, edits + 1)
    even = edits + 1 - more
    return i * size + np.maximum(0, i - even), size + (i >= even)


def segment_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and key of every index entry and lookup; two lines within ``edits`` share a key."""
    length = end - start
    line, a, b, salt = [], [], [], []
    for i in range(edits + 1):
        for shorter in range(edits + 1):
            place, size = _segment(length - shorter, i, edits)
            # edits before the segment move it by at most i, those after it by at most the rest
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                inside = np.flatnonzero((place + shift >= 0) & (place + shift + size <= length))
                line.append(inside)
                a.append((start + place + shift)[inside])
                b.append((start + place + shift + size)[inside])
                salt.append((length[inside] - shorter) * (edits + 1) + i)
    line, a, b, salt = (np.concatenate(x) for x in (line, a, b, salt))
    return line, words.mix(words.stretches(words.byte_values(data), a, b) + words.mix(salt.astype(np.uint64)))


def within(a: bytes, b: bytes | np.ndarray, edits: int) -> bool | np.ndarray:
    """Whether ``a`` becomes ``b`` by at most ``edits`` insertions, deletions or replacements of bytes.

    ``b`` can be an array with a column for each of many lines of one length; then there is an answer for each.
    Bit d of ``reach[e]``: after some bytes of ``b``, ``a`` can be d - edits bytes ahead at e edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False if isinstance(b, bytes) else np.zeros(b.shape[1], bool)
    full = (1 << (2 * edits + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << edits & full for e in range(edits + 1)]
    for i, byte in enumerate(b):
        low = i - edits
        same = sum((a[low + d] == byte) << d for d in range(2 * edits + 1) if 0 <= low + d < len(a))
        before = 0  # the last row of edits, before and after this byte
        after = 0
        alive = 0
        for e in range(edits + 1):
            old = reach[e]
            after = (old & same) | before | before >> 1 | after << 1 & full
            before, reach[e] = old, after
            alive = alive | after
        if not (alive if isinstance(b, bytes) else alive.any()):
            return alive > 0
    return (reach[edits] >> (len(a) - len(b) + edits) & 1) > 0


def _letter_counts(lines: list[bytes]) -> np.ndarray:
    """How often each line has each byte modulo 64, and its length."""
    counts = [np.bincount(np.frombuffer(x, np.uint8) & 63, minlength=64) for x in lines]
    return np.column_stack([np.array(counts, np.int32), [len(x) for x in lines]])


def _letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """How often (modulo 256) each line has each byte modulo 32, as 32 bytes."""
    length = end - start
    line = np.repeat(np.arange(len(start)), length)
    place = np.arange(len(line)) + np.repeat(start - (np.cumsum(length) - length), length)
    counts = np.bincount(line * _LETTERS + data[place] % _LETTERS, minlength=len(start) * _LETTERS)
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(_LETTERS), len(start), [None, pa.py_buffer(counts.astype(np.uint8).tobytes())]).cast(pa.binary())


def _similar(edits: int, most: int = _MEETING) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges ``a, b`` from rows (``id, line, letters``) sorted by ``id``: they join all lines of an id that may be
    within ``edits`` of each other. An edit changes at most two letter counts.

    Where more than ``most`` lines have one id, all of them are joined, so that no more are held at a time.
    """
    def near(letters: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.abs((letters - other).view(np.int8).astype(np.int16)).sum(axis=-1) <= 2 * edits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, line, letters = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, _LETTERS), np.uint8)
        crowd = None  # the last id with too many lines, and one of them
        for batch in itertools.chain(batches, [None]):
            a, b = [], []
            if batch is not None:  # after what the last batch left open
                new = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, _LETTERS)
                key, line, letters = (np.concatenate(x) for x in (
                    (key, batch.column(0).to_numpy()), (line, batch.column(1).to_numpy()), (letters, new)))
                one = np.r_[True, (key[1:] != key[:-1]) | (line[1:] != line[:-1])][:len(key)]
                key, line, letters = key[one], line[one], letters[one]
            if crowd:
                more = np.searchsorted(key, crowd[0], side="right")
                a.append(np.full(more, crowd[1]))
                b.append(line[:more])
                key, line, letters = key[more:], line[more:], letters[more:]
            border = np.flatnonzero(key[1:] != key[:-1]) + 1
            starts, ends = np.r_[0, border], np.r_[border, len(key)]
            rest = len(key) if batch is None or ends[-1] - starts[-1] > most else starts[-1]
            starts, ends = starts[ends <= rest], ends[ends <= rest]
            two = starts[ends - starts == 2]
            two = two[near(letters[two], letters[two + 1])]
            a.append(line[two])
            b.append(line[two + 1])
            several = ends - starts > 2
            for i, j in zip(starts[several], ends[several], strict=True):
                if j - i > most:
                    crowd = key[i], line[i]
                    a.append(np.full(j - i, line[i]))
                    b.append(line[i:j])
                else:
                    own = letters[i:j]
                    pairs = list(groups.spanning(j - i, lambda at, others, own=own: near(own[others], own[at])))
                    a.append(line[[i + x for x, _ in pairs]] if pairs else line[:0])
                    b.append(line[[i + y for _, y in pairs]] if pairs else line[:0])
            key, line, letters = key[rest:], line[rest:], letters[rest:]
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def _near_leaders(edits: int) -> Callable[[pa.Table], pa.Table]:
    """For lines within ``edits`` of a leader that stays: their ``id``, and the leader's as ``component``.

    Leaders come first in the order of the lines; one stays unless it is near an earlier one that does. An edit
    changes at most two letter counts, which rules out most pairs.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, leads = table.column("id").to_numpy(), table.column("leads").to_numpy()
        lines = table.column("item").to_pylist()
        left = np.lexsort([table.column(c).to_numpy() for c in ("start", "digest", "doc_id")])
        component = ids.copy()
        counts = _letter_counts(lines)
        while len(left) > 1 and leads[left[0]]:
            at, left = left[0], left[1:]
            length = np.flatnonzero(np.abs(counts[left, 64] - counts[at, 64]) <= edits)
            close = length[np.abs(counts[left[length], :64] - counts[at, :64]).sum(axis=1) <= 2 * edits]
            near = []
            for size in np.unique(counts[left[close], 64]):
                alike = close[counts[left[close], 64] == size]
                if len(alike) < 8:
                    near += [k for k in alike if within(lines[at], lines[left[k]], edits)]
                else:
                    data = np.frombuffer(b"".join(lines[k] for k in left[alike]), np.uint8)
                    near += alike[within(lines[at], data.reshape(-1, size).T, edits)].tolist()
            component[left[near]] = ids[at]
            left = np.delete(left, near)
        gone = component != ids
        return pa.table({"id": ids[gone], "component": component[gone]})
    return run


def near_kept(members: DataFrame, edits: int = EDITS, capacity: int = _BLOCK_BYTES) -> DataFrame:
    """``id, component`` of each line that goes: ``component`` is a line that stays, within ``edits`` of it.

    ``members`` (``cluster, id, size, item, doc_id, digest, start``) are distinct lines with their first places.
    In this order, a line stays unless it is near an earlier one that does. Clusters of more than about
    ``capacity`` bytes take several rounds: the first lines are settled, then all others are compared with
    those that stay, in blocks. ``members`` is read several times, so it should be stored.
    """
    halves = F.percentile_approx("doc_id", [0.5 ** k for k in range(40)], 100_000)
    schema, columns = "id bigint, component bigint", ["id", "item", "doc_id", "digest", "start", "leads"]
    found = None
    while True:
        sizes = groups.stored(members.groupBy("cluster").agg(F.sum("size").alias("total"), halves.alias("halves")).select(
            "cluster", F.ceil(F.col("total") / capacity).alias("blocks"),
            F.when(F.col("total") > capacity, F.get("halves", F.ceil(F.log2(F.col("total") / capacity)).cast("int"))).alias("last")))
        placed = members.join(sizes, "cluster").withColumn("leads", F.col("last").isNull() | (F.col("doc_id") <= F.col("last")))
        leaders = placed.where("leads")
        near = groups.stored(leaders.select("cluster", *columns).groupBy("cluster").applyInArrow(_near_leaders(edits), schema))
        found = found.union(near) if found else near
        if sizes.where("last is not null").isEmpty():
            return found
        stay = (leaders.where("last is not null").join(near, "id", "left_anti")
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))))
        others = placed.where("not leads").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        near = groups.stored(stay.select("cluster", "block", *columns).union(others.select("cluster", "block", *columns))
                             .groupBy("cluster", "block").applyInArrow(_near_leaders(edits), schema))
        found = found.union(near)
        members = groups.stored(others.join(near, "id", "left_anti").select(members.columns))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST,
                          together: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without later copies of lines, and ``n_cut``.

    By ``doc_id`` and place, a line goes if an earlier one that stays is within ``edits`` of it; lines under
    ``shortest`` bytes always stay. ``n_cut`` is the number of UTF-8 bytes removed. Null and empty texts stay;
    rows that repeat an id and its text count as one.

    Documents with the same value in the column ``together`` (a bigint, such as the id of their first) are
    copies of each other and lose no lines to one another, only to documents with a smaller value. So they
    stay copies, for document-level deduplication.
    """
    spark = docs.sparkSession
    ship_package(spark)
    unit = ["unit"] if together else []
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text",
                        F.col(together or "doc_id").cast("bigint").alias("unit"))

    def per_block(rows: Callable[[words.Block, pa.RecordBatch], dict], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in words.blocks(batch.column(2)):
                    yield pa.RecordBatch.from_pydict(rows(block, batch))
        return texts.mapInArrow(run, schema)

    def occurrences(block: words.Block, batch: pa.RecordBatch) -> dict:
        text, start, end, value = split_lines(block, shortest)
        row, begin = pa.array(text + block.row), block.offsets[text]
        after = np.minimum(end + 1, block.offsets[text + 1])  # its line end goes with it
        return {"group": value.view(np.int64), "unit": batch.column(3).take(row), "doc_id": batch.column(0).take(row),
                "digest": batch.column(1).take(row), "start": start - begin, "end": after - begin}

    def keys(chosen=None):
        def rows(block: words.Block, _: pa.RecordBatch) -> dict:
            _, start, end, value = split_lines(block, shortest)
            value, one = np.unique(value, return_index=True)
            line, key = segment_keys(block.data, start[one], end[one], edits)
            key = key.view(np.int64)
            if not chosen:
                return {"id": key, "line": value.view(np.int64)[line]}
            known = groups.passes(chosen.value, key)
            line, key = line[known], key[known]
            met, row = np.unique(line, return_inverse=True)
            letters = _letters(block.data, start[one][met], end[one][met])
            return {"id": key, "line": value.view(np.int64)[line], "letters": letters.take(pa.array(row))}
        return rows

    shared = groups.stored(per_block(keys(), "id bigint, line bigint").groupBy("id")
                           .agg(F.min("line").alias("least"), F.max("line").alias("most"))
                           .where("least < most").select("id"))
    chosen = spark.sparkContext.broadcast(groups.sieve(shared, shared.count()))
    met = (per_block(keys(chosen), "id bigint, line bigint, letters binary")
           .repartition("id").sortWithinPartitions("id", "line"))
    clusters = groups.components(met.mapInArrow(_similar(edits), "a bigint, b bigint"))
    groups.discard(shared)
    listed = spark.sparkContext.broadcast(groups.sieve(clusters))

    def lines(block: words.Block, batch: pa.RecordBatch) -> dict:
        text, start, end, value = split_lines(block, shortest)
        value = value.view(np.int64)
        known = groups.passes(listed.value, value)
        text, start, end, value = text[known], start[known], end[known], value[known]
        doc_id = batch.column(3).fill_null(-(1 << 63)).to_numpy()[text + block.row]  # null comes first
        digest, place = batch.column(1).to_numpy()[text + block.row], start - block.offsets[text]
        order = np.lexsort((place, digest, doc_id))
        value, first = np.unique(value[order], return_index=True)
        one = order[first]
        data = block.data.tobytes()
        return {"id": value, "size": (end - start)[one], "doc_id": doc_id[one], "digest": digest[one], "start": place[one],
                "item": pa.array([data[a:b] for a, b in zip(start[one], end[one], strict=True)], pa.binary())}

    place = F.struct("doc_id", "digest", "start")
    members = groups.stored(
        per_block(lines, "id bigint, size bigint, doc_id bigint, digest bigint, start bigint, item binary")
        .join(clusters.withColumnRenamed("component", "cluster"), "id")
        .groupBy("id").agg(F.first("cluster").alias("cluster"), F.first("size").alias("size"), F.first("item").alias("item"),
                           F.min(place).alias("place"))
        .select("cluster", "id", "size", "item", "place.*"))
    near = near_kept(members, edits)
    found = per_block(occurrences, "`group` bigint, unit bigint, doc_id bigint, digest bigint, start bigint, `end` bigint")
    grouped = groups.stored(found.join(near.withColumnRenamed("id", "group"), "group", "left")
                            .withColumn("group", F.coalesce("component", "group")).drop("component"))
    # stored, so that the join reads both sides from shuffles and can split a line that is very common
    first = groups.stored(repeats.first_of_repeated(grouped, *unit))
    copies = groups.stored(repeats.later_copies(grouped, first, *unit))
    groups.discard(clusters, members, grouped, first)
    return repeats.cut_out(docs, copies)
