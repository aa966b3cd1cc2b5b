"""Packs tokenized documents into training sequences of several lengths.

A document's ids, closed by a separator, fill whole windows of the longest length first. The rest is
routed to the shortest tier that holds it. Tiers are packed from the longest down: what is missing in a
window comes from the largest shorter rests that fit, and at last from a rest that is cut. Windows
are thus full, whatever the mix of lengths. Sequences of a task are numbered from long to short, so
that cutting them into steps of equal token counts never splits one.

Each task packs its own documents in blocks of bounded size; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from colonyframe.llm.tokens import BytePairIds
from colonyframe.session import ship_package

#: Context lengths, longest first; each is a power of two.
TIERS = (1024, 512, 256)
#: Tokens of one training step.
STEP_TOKENS = 8192
#: A task packs documents of about so many tokens at a time.
BLOCK_TOKENS = 4_000_000

SCHEMA = ("sequence_id bigint, step_id bigint, length int, ids binary, pieces array<struct<"
          "doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>")


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


def pack(lengths: Iterable[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Sequences of pieces for documents of the given token counts, longest sequences first.

    Every sequence has the length of a tier, but for the last tokens, which make shorter powers of two.
    """
    longest = tiers[0]
    sequences: list[list[Piece]] = []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
    present = 0  # bit n: there are rests of n tokens

    def put(doc: int, start: int, length: int) -> None:
        nonlocal present
        waiting[length].append((doc, start))
        present |= 1 << length

    def take(length: int) -> Piece:
        nonlocal present
        doc, start = waiting[length].pop()
        if not waiting[length]:
            present &= ~(1 << length)
        return Piece(doc, start, length)

    for doc, n in enumerate(lengths):
        whole = n - n % longest
        sequences += [[Piece(doc, start, longest)] for start in range(0, whole, longest)]
        if n > whole:
            put(doc, whole, n - whole)
    while present:
        window = [take(present.bit_length() - 1)]
        size = min(t for t in tiers if t >= window[0].length)
        gap = size - window[0].length
        while gap and present:
            fitting = present & ((1 << (gap + 1)) - 1)
            if fitting:
                piece = take(fitting.bit_length() - 1)
            else:
                doc, start, length = take((present & -present).bit_length() - 1)  # the shortest there is
                put(doc, start + gap, length - gap)
                piece = Piece(doc, start, gap)
            window.append(piece)
            gap -= piece.length
        sequences += [window] if not gap else _powers_of_two(window)
    return sorted(sequences, key=lambda s: -sum(p.length for p in s))


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """Cuts a window into sequences whose lengths are powers of two, longest first."""
    left, cut = list(reversed(window)), []
    while left:
        room = 1 << (sum(p.length for p in left).bit_length() - 1)
        cut.append([])
        while room:
            doc, start, length = left.pop()
            if length > room:
                left.append(Piece(doc, start + room, length - room))
                length = room
            cut[-1].append(Piece(doc, start, length))
            room -= length
    return cut


def _sequences(doc_ids: list, tokens: list[bytes], task: int, begun: int, step: int) -> pa.RecordBatch:
    """One row a sequence, numbered from ``begun`` within the task."""
    packed = pack([len(t) // 4 for t in tokens])
    flat = [piece for sequence in packed for piece in sequence]
    doc, start, length = (np.array(x, np.int64) for x in zip(*flat, strict=True))
    first = np.cumsum([0, *map(len, packed)])
    before = np.cumsum(length) - length
    size = np.add.reduceat(length, first[:-1])
    total = np.array([len(t) // 4 for t in tokens], np.int64)
    pieces = pa.StructArray.from_arrays(
        [pa.array([doc_ids[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
         pa.array(before - np.repeat(before[first[:-1]], np.diff(first))), pa.array(total[doc])],
        ["doc_id", "start", "length", "offset", "doc_tokens"])
    ids = [b"".join([tokens[p.doc][4 * p.start:4 * (p.start + p.length)] for p in s]) for s in packed]
    steps = (np.cumsum(size) - size) // STEP_TOKENS + step
    number = np.arange(len(packed)) + begun
    return pa.RecordBatch.from_arrays(
        [pa.array((task << 33) + number), pa.array((task << 33) + steps), pa.array(size.astype(np.int32)),
         pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pieces)],
        ["sequence_id", "step_id", "length", "ids", "pieces"])


def pack_documents(docs: DataFrame, tokenizer_file: str, separator: int = 0) -> DataFrame:
    """Full training sequences of all ``docs`` (``doc_id``, ``text``); see ``SCHEMA``.

    ``ids`` holds little-endian unsigned 32-bit ids. ``pieces`` says which ids of which document lie
    where. A null or empty text is its separator alone; repeated rows are packed as often as they
    occur; a null ``doc_id`` stays null. No documents give no sequences.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairIds(tokenizer_file)
        end = np.array([separator], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        doc_ids, tokens, held, begun, step = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal begun, step, held
            out = _sequences(doc_ids, tokens, task, begun, step)
            begun += len(out)
            step = out.column(1)[-1].as_py() - (task << 33) + 1
            doc_ids.clear(), tokens.clear()
            held = 0
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens.append(tokenizer.ids(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                held += len(tokens[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield flush()
        if tokens:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
