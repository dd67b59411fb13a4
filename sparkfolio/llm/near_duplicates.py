"""Similarity join of documents on word shingles, with parity sketches.

A document is the set of its word shingles. Every shingle falls into one of ``m`` segments by its
hash, and a segment's sketch is the XOR of the hashes in it. One differing shingle changes one
segment, so the number of differing segments never exceeds the symmetric difference of two sets.
Documents are compared within size bands, where the similarity bounds that difference by ``d``:
with more than ``d`` segments at least one must agree, so joining on equal segments finds every
pair. A segment that agrees only because it is empty on both sides proves nothing; sets with so
many empty segments that this could hide a pair are split again with another seed.

Documents that share a segment meet under the smallest of them. First only their bit sketches meet,
in which every shingle flips one bit: the Hamming distance is also at most the symmetric difference,
so documents without a possible partner go. The texts of the rest are compared exactly, and only a
spanning forest of the links leaves the task. Large groups are divided into pairs of bounded blocks,
so that no task holds a whole one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.components import connected_components
from sparkfolio.llm.text_blocks import mix, shingle_sets, text_blocks
from sparkfolio.session import reliable_checkpoint

#: Shingles and documents of one block of a group; a task compares two blocks at a time.
BLOCK_SHINGLES = 1 << 21
BLOCK_DOCUMENTS = 1 << 12
#: Candidates are broadcast to the texts up to this many rows (about 40 bytes each), else both are shuffled.
BROADCAST_ROWS = 500_000
#: Sets whose segments a task remembers having sent, so that exact copies are sent once.
REMEMBERED_SETS = 1 << 18
SPLITS = 4
#: Bits of a segment's key. Zero bytes compress well, and segments that only share a key are told apart by their texts.
KEY_BITS = 48


def _set_ids(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set: equal sets have equal ids."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    size = np.diff(begin).astype(np.uint64)
    return mix((sums[begin[1:]] - sums[begin[:-1]]) ^ mix(size)).view(np.int64)


def _sketches(shingles: np.ndarray, begin: np.ndarray) -> list[np.ndarray]:
    """The bit sketch of each set, as words: at least two bits for every shingle, a power of two in all."""
    sizes = np.diff(begin)
    words = 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(words)])
    out = np.zeros(base[-1], dtype=np.uint64)
    bit = shingles & (np.repeat(words, sizes) * 64 - 1).astype(np.uint64)
    np.bitwise_xor.at(out, np.repeat(base[:-1], sizes) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return np.split(out, base[1:-1])


def _same_width(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches side by side, folded to the shortest: a shorter sketch is the XOR of a longer one's parts."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches])


def _may_link(sketches: np.ndarray, sizes: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Which sets can be similar enough to set ``i`` by their sketches."""
    apart = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= (100 - percent) * (sizes + sizes[i])


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column("text")):
            shingles, begin = shingle_sets(data, offsets, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(begin)), pa.array(_set_ids(shingles, begin)), pa.array([s.tobytes() for s in _sketches(shingles, begin)], pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "sketch"],
            )


def _segments(band: int, percent: int) -> tuple[int, int]:
    """For pairs whose smaller set lies in ``band``: the largest symmetric difference of a link, and the segments used."""
    step = math.log(100 / percent) + 1e-9
    most = math.floor((100 - percent) / 100 * math.exp((band + 2) * step) + 1e-6)
    return most, most + 1 + most // 40


def _segment_keys(shingles: np.ndarray, begin: np.ndarray, bands: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the non-empty segments of every set, ``KEY_BITS`` long, and the row each belongs to."""
    keys, rows = [], []
    for shift in (0, -1):
        plans = [_segments(int(b), percent) for b in bands + shift]
        most, parts = (np.array([p[i] for p in plans], dtype=np.int64) for i in (0, 1))
        todo = np.flatnonzero(begin[1:] > begin[:-1])
        for split in range(SPLITS):
            if not len(todo):
                break
            sizes = (begin[1:] - begin[:-1])[todo]
            own = shingles if len(todo) == len(begin) - 1 else np.concatenate([shingles[begin[i] : begin[i + 1]] for i in todo])
            base = np.concatenate([[0], np.cumsum(parts[todo])])
            spread = mix(own + np.uint64(split + 1)) >> np.uint64(32)
            segment = np.repeat(base[:-1], sizes) + ((spread * np.repeat(parts[todo], sizes).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            segment = segment[order]
            at = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            parity = np.bitwise_xor.reduceat(mix(own[order]), at)
            segment = segment[at]
            row = np.searchsorted(base, segment, side="right") - 1
            empty = parts[todo] - np.bincount(row, minlength=len(todo))
            place = (segment - base[row]).astype(np.uint64) * np.uint64(64) + np.uint64(split)
            group = (bands[todo][row] + shift + 1).astype(np.uint64)
            keys.append(mix(parity ^ mix(place * np.uint64(4096) + group)))
            rows.append(todo[row])
            again = empty >= parts[todo] - most[todo]
            if split == SPLITS - 1 and again.any():  # practically only for tiny sets: their empty segments count too
                hollow = np.setdiff1d(np.flatnonzero(np.repeat(again, parts[todo])), segment)
                row = np.searchsorted(base, hollow, side="right") - 1
                place = (hollow - base[row]).astype(np.uint64) * np.uint64(64) + np.uint64(SPLITS)
                keys.append(mix(place * np.uint64(4096) + (bands[todo][row] + shift + 1).astype(np.uint64)))
                rows.append(todo[row])
            todo = todo[again]
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(keys) >> np.uint64(64 - KEY_BITS), np.concatenate(rows)


def _send_segments(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    step = math.log(100 / percent) + 1e-9
    sent: set[int] = set()
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            shingles, begin = shingle_sets(data, offsets, width)
            ids, sizes = _set_ids(shingles, begin), np.diff(begin)
            fresh = np.zeros(len(ids), dtype=bool)
            for i in np.flatnonzero(sizes):
                if ids[i] not in sent:
                    if len(sent) >= REMEMBERED_SETS:
                        sent.clear()
                    sent.add(ids[i])
                    fresh[i] = True
            new = np.flatnonzero(fresh)
            if not len(new):
                continue
            shingles = shingles[np.repeat(fresh, sizes)]
            begin = np.concatenate([[0], np.cumsum(sizes[new])])
            bands = np.floor(np.log(sizes[new]) / step).astype(np.int64)
            keys, rows = _segment_keys(shingles, begin, bands, percent)
            for k in range(0, len(keys), 1 << 17):
                part = slice(k, k + (1 << 17))
                yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(ids[new][rows[part]])], names=["segment", "set_id"])


def _spanning_links(sets: list[np.ndarray], sketches: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the graph that links sets of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    sketches = _same_width(sketches)
    left, links = np.arange(len(sets)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            linked = np.zeros(len(left), dtype=bool)
            for at in np.flatnonzero(_may_link(sketches, sizes, i, percent)[left]):
                other = sets[left[at]]
                shared = len(other) + sizes[i] - len(np.union1d(other, sets[i]))
                linked[at] = 100 * shared >= percent * (len(other) + sizes[i] - shared)
            links += [(i, int(j)) for j in left[linked]]
            reached += [int(j) for j in left[linked]]
            left = left[~linked]
    return links


def _with_partner(group: pa.Table, percent: int) -> pa.Table:
    """The documents of a group that another one may be similar to."""
    sizes = group.column("n").to_numpy()
    sketches = _same_width([np.frombuffer(s, dtype=np.uint64) for s in group.column("sketch").to_pylist()])
    paired = np.zeros(len(sizes), dtype=bool)
    for i in range(len(sizes)):
        if not paired[i]:
            near = _may_link(sketches, sizes, i, percent)
            near[i] = False
            paired |= near
            paired[i] = near.any()
    return group.select(["lead", "one", "two", "doc_id"]).filter(pa.array(paired))


def _compare(group: pa.Table, width: int, percent: int) -> pa.Table:
    sets, sketches = [], []
    for _, _, data, offsets in text_blocks(group.column("text")):
        shingles, begin = shingle_sets(data, offsets, width)
        sets += [shingles[begin[i] : begin[i + 1]] for i in range(len(offsets) - 1)]
        sketches += _sketches(shingles, begin)  # block by block, as this takes several times the memory of the sets
    ids = group.column("doc_id").to_numpy()
    links = _spanning_links(sets, sketches, percent)
    return pa.table({"u": pa.array([ids[i] for i, _ in links], pa.int64()), "v": pa.array([ids[j] for _, j in links], pa.int64())})


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    Two documents link when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reached by
    links. A text shorter than ``width`` words is one shingle. Null and blank texts have no
    shingles and link with nothing. A row without ``doc_id`` has a null component. Rows that
    repeat a ``doc_id`` are one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = reliable_checkpoint(docs.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, set_id long, sketch binary"))
    named = sets.where("doc_id is not null and n_shingles > 0")
    owners = named.groupBy("set_id").agg(F.min("doc_id").alias("owner"), F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))

    segments = docs.where("doc_id is not null").mapInArrow(partial(_send_segments, width=width, percent=percent), "segment long, set_id long")
    least = F.first("set_id").over(Window.partitionBy("segment").orderBy("set_id"))
    met = segments.withColumn("lead", least).where("lead <> set_id").select("lead", "set_id").distinct()
    met = reliable_checkpoint(met.join(owners, "set_id").select("lead", "owner", "n", "sketch"))
    leads = met.select("lead").distinct().join(owners, met.lead == owners.set_id).select("lead", "owner", "n", "sketch")
    members = met.union(leads)
    share = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    blocks = members.groupBy("lead").agg(F.ceil(share).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("owner"), F.col("blocks")).cast("int")
    members = (
        members.join(blocks, "lead")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("lead", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), F.col("owner").alias("doc_id"), "n", "sketch")
    )

    def with_partner(group: pa.Table) -> pa.Table:
        return _with_partner(group, percent)

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, width, percent)

    members = members.groupBy("lead", "one", "two").applyInArrow(with_partner, "lead long, one int, two int, doc_id long")
    members = reliable_checkpoint(members)
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    links = docs.join(members, "doc_id").groupBy("lead", "one", "two").applyInArrow(compare, "u long, v long")
    copies = named.join(owners, "set_id").select(F.col("doc_id").alias("u"), F.col("owner").alias("v"))
    classes = connected_components(links.union(copies))
    found = sets.join(classes, sets.doc_id == classes.node, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents the one with the smallest id stays.

    Documents without links, words or ``doc_id`` all stay; rows that repeat a ``doc_id`` become one.
    """
    classes = reliable_checkpoint(similar_documents(docs, width, percent).select("doc_id", "component_id"))
    leave = classes.where("component_id <> doc_id").select(F.col("doc_id").alias("_leaving")).distinct()
    if leave.count() <= BROADCAST_ROWS:
        leave = F.broadcast(leave)
    kept = docs.join(leave, docs.doc_id == leave._leaving, "left_anti")
    if classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept  # nothing repeats, so the texts need not be shuffled
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
