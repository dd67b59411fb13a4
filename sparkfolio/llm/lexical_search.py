"""The documents that share most with each item of a query set, by weighted term matches.

The search runs in reverse: the items, which are few, are indexed by term and go to every task, and
the documents stream past. A document's term counts meet the items that hold those terms, and every
item keeps a heap of its best documents so far. Tasks return their heaps, which are then merged, so
no document is moved. Large query sets are searched in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.text_blocks import LOWER, text_blocks

#: Items and bytes of their texts that are searched in one pass over the documents.
BLOCK_ITEMS = 2_000
BLOCK_BYTES = 4 << 20

#: Terms are runs of ASCII letters, digits and all bytes of other characters; the rest becomes a space.
_TERM_BYTES = LOWER.copy()
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class Index:
    """The items of a block by term: those of term ``t`` are ``item[first[t] : first[t + 1]]``, with how often each has it."""

    terms: dict[bytes, int]
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def split_terms(data: np.ndarray, offsets: np.ndarray) -> list[list[bytes]]:
    """The terms of each text, A-Z lower-cased, in their order."""
    raw, cuts = _TERM_BYTES[data].tobytes(), offsets.tolist()
    return [raw[a:b].split() for a, b in zip(cuts, cuts[1:])]


def build_index(texts: list[str | None]) -> Index:
    postings: dict[bytes, list[tuple[int, int]]] = {}
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), 1 << 62):
        for number, terms in enumerate(split_terms(data, offsets)):
            for term, times in Counter(terms).items():
                postings.setdefault(term, []).append((number, times))
    flat = np.array(list(chain.from_iterable(postings.values())), dtype=np.int64).reshape(-1, 2)
    first = np.cumsum([0, *map(len, postings.values())])
    return Index({term: t for t, term in enumerate(postings)}, first, flat[:, 0], flat[:, 1])


def _matches(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[tuple[list, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """For a few documents at a time: ids, numbers of terms, and the known terms as ``(document, term, times)``."""
    for batch in batches:
        for row, stop, data, offsets in text_blocks(batch.column("text"), 1 << 21):
            split = split_terms(data, offsets)
            lengths = [len(t) for t in split]
            known = np.fromiter(map(terms.get, chain.from_iterable(split), repeat(-1)), dtype=np.int64, count=sum(lengths))
            pairs = np.repeat(np.arange(len(split)), lengths) * len(terms) + known
            pairs, times = np.unique(pairs[known >= 0], return_counts=True)
            document, term = np.divmod(pairs, max(1, len(terms)))
            yield batch.column("doc_id").slice(row, stop - row).to_pylist(), lengths, document, term, times


def _statistics(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Documents that hold each known term; as term -1 those that hold any term, as term -2 all terms with repeats."""
    terms = index.value.terms
    holding, documents, length = np.zeros(len(terms), dtype=np.int64), 0, 0
    for _, lengths, _, term, _ in _matches(batches, terms):
        holding += np.bincount(term, minlength=len(terms))
        documents += sum(n > 0 for n in lengths)
        length += sum(lengths)
    seen = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *seen.tolist()]), pa.array([documents, length, *holding[seen].tolist()])], names=["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], index: Broadcast, weights: np.ndarray, documents: int, length: int, top: int) -> Iterator[pa.RecordBatch]:
    """This task's ``top`` documents of each item."""
    index = index.value
    items = int(index.item.max(initial=-1)) + 1
    heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
    last = np.iinfo(np.int64).min  # a missing id comes after all others
    lowest = np.full((2, items), [[0], [last]], dtype=np.int64)
    for ids, lengths, document, term, times in _matches(batches, index.terms):
        damping = np.array([25 + 75 * n * documents // length if n else 25 for n in lengths], dtype=np.int64)
        gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[document]))
        holders = index.first[term + 1] - index.first[term]
        at = np.arange(holders.sum()) + np.repeat(index.first[term] - np.cumsum(holders) + holders, holders)
        scores = np.zeros(len(ids) * items, dtype=np.int64)
        np.add.at(scores, np.repeat(document, holders) * items + index.item[at], np.repeat(gain, holders) * index.times[at])
        scores = scores.reshape(len(ids), items)
        order = np.array([last if i is None else -i for i in ids], dtype=np.int64)
        better = (scores > lowest[0]) | ((scores == lowest[0]) & (scores > 0) & (order[:, None] > lowest[1]))
        for row, item in zip(*(x.tolist() for x in np.nonzero(better))):
            heap, entry = heaps[item], (int(scores[row, item]), int(order[row]))
            if len(heap) < top:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == top:
                lowest[:, item] = heap[0]
    found = [(item, None if order == last else -order, score) for item, heap in enumerate(heaps) for score, order in heap]
    columns = zip(*found) if found else [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text, ...)`` for each of ``items(item_id, text, ...)``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, a sum over the item's terms,
    repeats included: rare terms weigh more, and so do terms that are frequent in a short document.
    Only scores above 0 count; of equal ones the smaller ``doc_id`` comes first, a missing one last.
    Null and empty texts match nothing. Documents that repeat are ranked each; an item that repeats is
    searched once, and items that share an id but not their text are ranked apart. Other columns don't matter.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = build_index([r.text for r in rows])
        shared = spark.sparkContext.broadcast(index)
        totals = dict(docs.mapInArrow(partial(_statistics, index=shared), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents, length = totals.get(-1, 0), totals.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(index.terms))], dtype=np.int64)
        best = docs.mapInArrow(partial(_best, index=shared, weights=weights, documents=documents, length=length, top=top), "item long, doc_id long, score long")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "item long, item_id long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        merged = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(merged.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to see which ones may give its answer away."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
