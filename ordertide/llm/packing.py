"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; whole sequences stand alone, and all
other pieces are packed.  Each task packs the documents it reads, in groups of a
bounded size, so no text or token moves between tasks: best fit first, then a
local search that empties sequences by exchanges, the least filled first.  An exchange moves
tokens from a sequence into gaps of fuller ones (one or two documents moved, or
exchanged for one), so the sum of squared fills rises with every step.  The
search ends at the lower bound, or when no sequence has an exchange left.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, NullType, StructField, StructType

from ordertide.llm.tokens import encoder
from ordertide.llm.words import bounded_slices, owners

# Text per task, and the ids and other columns that a task holds before it packs them.
TASK_TEXT_BYTES = 32 << 20
GROUP_BYTES = 64 << 20
WRITTEN_BYTES = 8 << 20
_PIECE_FIELDS = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()),
                 StructField("ids", BinaryType()), StructField("sequence_id", LongType()), StructField("offset", LongType())]


def _best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin per item: longest first, each into the fullest bin that still takes it."""
    bins = np.zeros(len(sizes), dtype=np.int64)
    open_bins: list[tuple[int, int]] = []
    opened = 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        at = bisect.bisect_left(open_bins, (size, -1))
        if at < len(open_bins):
            free, number = open_bins.pop(at)
        else:
            free, number, opened = capacity, opened, opened + 1
        bins[item] = number
        if free > size:
            bisect.insort(open_bins, (free - size, number))
    return bins


def _exchange(sizes: np.ndarray, bins: np.ndarray, free: np.ndarray, donor: int, capacity: int) -> bool:
    """Move as many tokens as one step can from bin ``donor`` to a fuller one; False if no step is left."""
    takes = (free > 0) & (free < capacity) & (free <= free[donor])
    takes[donor] = False
    # What may come back: one item of a fuller bin, or nothing (-1).
    items, gaps = np.flatnonzero(takes[bins]), np.flatnonzero(takes)
    back = np.concatenate([np.full(len(gaps), -1), items])
    target = np.concatenate([gaps, bins[items]])
    size = np.where(back < 0, 0, sizes[back])
    room = free[target] + size
    order = np.argsort(room, kind="stable")
    back, target, size, room = back[order], target[order], size[order], room[order]
    least = np.minimum.accumulate(size[::-1])[::-1]
    # Two items of each size stand for all single items and pairs.
    own = np.flatnonzero(bins == donor)
    own = own[np.argsort(sizes[own], kind="stable")]
    own = own[np.concatenate([[True, True], sizes[own[2:]] != sizes[own[:-2]]])[:len(own)]]
    first, second = np.triu_indices(len(own), 1)
    given = np.concatenate([sizes[own], sizes[own[first]] + sizes[own[second]]])
    at = np.searchsorted(room, given)
    gain = np.where(at < len(room), given - np.append(least, 0)[at], 0)
    step = int(np.argmax(gain))
    if gain[step] <= 0:
        return False
    chosen = at[step] + int(np.argmin(size[at[step]:]))
    pair = step - len(own)
    bins[own[step] if pair < 0 else own[[first[pair], second[pair]]]] = target[chosen]
    if back[chosen] >= 0:
        bins[back[chosen]] = donor
    free[donor] += gain[step]
    free[target[chosen]] -= gain[step]
    return True


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin numbers for items of the given sizes (1 to ``capacity``), in as few bins as the search reaches."""
    sizes = np.asarray(sizes, dtype=np.int64)
    bins = _best_fit(sizes, capacity)
    free = capacity - np.bincount(bins, weights=sizes).astype(np.int64)
    least = math.ceil(int(sizes.sum()) / capacity)
    moved = True
    while moved and (free < capacity).sum() > least:
        # The least filled bins give first; steps of the others make larger gaps for them.
        moved = False
        for donor in np.argsort(-free, kind="stable"):
            if 0 < free[donor] < capacity and _exchange(sizes, bins, free, int(donor), capacity):
                moved = True
                if free[donor] == capacity and (free < capacity).sum() <= least:
                    break
    return bins


def _placed(rows: pa.Table, ids: np.ndarray, lengths: np.ndarray, capacity: int, first: int) -> tuple[pa.Table, int]:
    """The pieces of one group of documents with their places; sequences are numbered from ``first``."""
    cuts = -(-lengths // capacity)
    row = owners(cuts)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    size = np.minimum(capacity, lengths[row] - piece * capacity)
    bins = pack(size, capacity)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(size[order]) - size[order]
    begins = np.flatnonzero(np.diff(bins[order], prepend=-1))
    offset = np.empty(len(bins), dtype=np.int64)
    offset[order] = before - np.repeat(before[begins], np.diff([*begins, len(bins)]))
    ends = 4 * np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
    pieces = rows.take(pa.array(row))
    for name, values in (("piece", pa.array(piece, pa.int32())), ("start", pa.array(piece * capacity)), ("length", pa.array(size)),
                         ("ids", held), ("sequence_id", pa.array(first + bins)), ("offset", pa.array(offset))):
        pieces = pieces.append_column(name, values)
    return pieces, first + int(bins.max(initial=-1)) + 1


def pack_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   words_apart: bool = False, text: str = "text") -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    Each piece keeps its document's columns but the text, with ``piece`` (from 0),
    ``start`` (its document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset``.  A null text counts as empty
    and consists of the end id.  Repeated rows are packed as often as they occur.
    Columns of ``docs`` with the names of new columns are replaced.
    """
    docs = docs.drop("piece", "start", "length", "ids", "sequence_id", "offset")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    kept = docs.drop(text).columns
    # Small partitions are read together, since each task may leave one sequence part empty.
    read = docs.select(*kept, F.col(text).alias("text")).coalesce(max(1, math.ceil(total / TASK_TEXT_BYTES)))

    def place(batches):
        encode, first = encoder(tokenizer_path, end_id, words_apart).encode_array, TaskContext.get().partitionId() << 32
        rows, found, held = [], [], 0

        def packed():
            pieces, after = _placed(pa.Table.from_batches(rows), *map(np.concatenate, zip(*found)), capacity, first)
            step = max(1, len(pieces) * WRITTEN_BYTES // max(held, 1))
            for at in range(0, len(pieces), step):
                some = pieces.slice(at, step)
                yield from some.set_column(some.schema.get_field_index("ids"), "ids", some["ids"].cast(pa.binary())).combine_chunks().to_batches()
            return after

        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            others = pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.nulls(len(texts))], names=[*batch.schema.names[:-1], "text"])
            for part in bounded_slices(texts):
                rows.append(others.slice(part.start, part.stop - part.start))
                found.append(encode(texts[part]))
                held += rows[-1].nbytes + found[-1][0].nbytes
                if held >= GROUP_BYTES:
                    first = yield from packed()
                    rows, found, held = [], [], 0
        if rows:
            yield from packed()

    placed = StructType([*read.schema.fields[:-1], StructField("text", NullType()), *_PIECE_FIELDS])
    return read.mapInArrow(place, placed).drop("text")
