"""Packing of whole documents into as few training sequences as possible.

How many sequences are needed depends only on how many documents have which length, and there are no
more lengths than a sequence has tokens. So the packing is found for those counts, which stay small
however many documents there are, as patterns of lengths that are each used many times:

1. A set of up to three lengths that is at least as good a home for its longest member as any other
   set is fixed for good, and the counts shrink. Lengths that fill a sequence exactly are such a set.
2. What remains goes, longest first, to the fullest sequence with enough room.

Then every document, numbered among those of its length, looks up its place in the patterns.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.packing import END_OF_DOCUMENT, TOKENIZER, tokenise
from sparkfolio.session import new_output_dir

#: ``(sequences, lengths)``: so many sequences hold documents of these lengths, each given as ``(length, times)``.
Pattern = tuple[int, list[tuple[int, int]]]
PIECES = "doc_id long, piece int, start long, length long, token_ids binary, task int, nth long"


def _partners(size: int, left: dict[int, int], sizes: list[int], capacity: int) -> list[int] | None:
    """The sizes to put with ``size`` that no other choice beats; None where no choice is surely best.

    ``sizes`` are those in ``left``, ascending; one of ``size`` itself is in use already.
    """
    room = capacity - size
    count = lambda s: left[s] - (s == size)
    fitting = [s for s in sizes[: bisect_right(sizes, room)][-2:] if count(s)]
    if not fitting:
        return []
    largest = fitting[-1]
    smallest: list[int] = []
    for s in sizes[:4]:
        smallest += [s] * min(3, count(s))
    if largest == room or sum(smallest[:2]) > room or len(smallest) < 2:
        return [largest]
    if len(smallest) > 2 and sum(smallest[:3]) <= room:
        return None
    usable = [s for s in sizes[: bisect_right(sizes, room)] if count(s)]
    best, low, high = (0, 0, 0), 0, len(usable) - 1
    while low <= high:
        a, b = usable[high], usable[low]
        if a + b > room or (low == high and count(a) < 2):
            high -= 1
        else:
            best = max(best, (a + b, a, b))
            low += 1
    both, a, b = best
    if largest >= both:
        return [largest]
    between: list[int] = []
    for s in usable[bisect_right(usable, b) :]:
        between += [s] * min(2, count(s) - (s == a))
        if len(between) >= 2:
            break
    return [a, b] if a == largest and (len(between) < 2 or sum(between[:2]) > room) else None


def reduce_counts(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix all sets that are surely best, take them out of ``left`` (documents by length) and return them."""
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        sizes = sorted(left)
        for size in reversed(sizes.copy()):
            while left.get(size) and (partners := _partners(size, left, sizes, capacity)) is not None:
                members = Counter([size, *partners])
                times = min(left[s] // k for s, k in members.items())
                fixed.append((times, list(members.items())))
                for s, k in members.items():
                    left[s] -= times * k
                    if not left[s]:
                        del left[s], sizes[bisect_left(sizes, s)]
                changed = True
    return fixed


def best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Put each length, longest first, where it leaves least room; equal sequences are handled together."""
    open_: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    number = 0
    done: list[Pattern] = []

    def keep(room: int, sequences: int, lengths: list[tuple[int, int]]) -> None:
        nonlocal number
        if room and sequences:
            number += 1
            insort(open_, (room, number, sequences, lengths))
        elif sequences:
            done.append((sequences, lengths))

    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = bisect_left(open_, (size,))
            room, _, sequences, lengths = open_.pop(at) if at < len(open_) else (capacity, 0, n, [])
            each = room // size
            full = min(sequences, n // each)
            keep(room - each * size, full, [*lengths, (size, each)])
            n -= full * each
            sequences -= full
            if sequences and n:
                keep(room - n * size, 1, [*lengths, (size, n)])
                n, sequences = 0, sequences - 1
            if lengths:
                keep(room, sequences, lengths)
    return done + [(sequences, lengths) for _, _, sequences, lengths in open_]


def find_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every document exactly once, given how many there are of each length up to ``capacity``."""
    left = {size: n for size, n in counts.items() if n}
    fixed = reduce_counts(left, capacity)
    return fixed + best_fit(left, capacity)


def _slots(patterns: list[Pattern]) -> np.ndarray:
    """Where documents of a length go, as rows ``(length, first, times, sequence, offset)`` sorted by length and first.

    From document number ``first`` of its length on, each sequence from ``sequence`` on takes ``times`` of them.
    """
    rows, taken, sequence = [], Counter(), 0
    for sequences, lengths in patterns:
        offset = 0
        for size, times in lengths:
            rows.append((size, taken[size], times, sequence, offset))
            taken[size] += times * sequences
            offset += times * size
        sequence += sequences
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _cut(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    task, met, rows = TaskContext.get().partitionId(), Counter(), []
    held = 0

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 7
        rows.clear()
        fields = [field.split() for field in PIECES.split(", ")]
        kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])

    for doc_id, tokens in tokenise(batches, path, end_id):
        for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
            part = tokens[4 * start : 4 * (start + capacity)]
            length = len(part) // 4
            rows.append((doc_id, piece, start, length, part, task, met[length]))
            met[length] += 1
            held += length
        if held > 1 << 20:
            yield flush()
            held = 0
    yield flush()


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of ``docs(doc_id, text, ...)``, those of longer documents in pieces of ``capacity``.

    Each document ends with ``end_id``; null and blank texts are that one token, rows that repeat stay.
    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(partial(_cut, path=tokenizer, capacity=capacity, end_id=end_id), PIECES)


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces(length, task, nth, ...)`` with ``sequence_id`` and ``offset`` instead of ``task`` and ``nth``.

    ``pieces`` is read twice and must number its rows alike each time, as a written table does.
    Sequences count from 0. A task's counts by length move to where that length is summed up; the
    driver gets one number for each length.
    """
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    slots = _slots(find_patterns(dict(counts.groupBy("length").agg(F.sum("n")).collect()), capacity))
    size, first, times, sequence, offset = slots.T
    keys = (size << 44) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + number.to_numpy(), side="right") - 1
        sequences, place = np.divmod(number.to_numpy() - first[at], times[at])
        return pd.DataFrame({"sequence_id": sequence[at] + sequences, "offset": offset[at] + place * size[at]})

    placed = pieces.join(before, ["length", "task"]).withColumn("_at", place("length", F.col("_before") + F.col("nth")))
    return placed.select(*(c for c in pieces.columns if c not in ("task", "nth")), "_at.sequence_id", "_at.offset")


def pack_whole_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pieces of all documents with ``token_ids`` and their places in as few sequences of ``capacity`` tokens as can be found.

    Only documents longer than a sequence are cut. The pieces are written to the session's shared folder first.
    """
    target = new_output_dir(docs.sparkSession, "pieces")
    cut_documents(docs, tokenizer, capacity).write.parquet(target)
    return place_pieces(docs.sparkSession.read.parquet(target), capacity)


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in sequences of 4096 tokens, with a checksum of its tokens."""
    pieces = cut_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    target = new_output_dir(spark, "pieces")
    pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids").write.parquet(target)
    placed = place_pieces(spark.read.parquet(target))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
