"""Exact duplicates through content-defined chunks.

A rolling hash over the last 32 bytes decides where a text is cut, so equal passages are cut alike
wherever they stand. Each text becomes a recipe: the ordered identifiers of its chunks. Texts are
equal when their recipes are, so only recipes are shuffled and a long text is read once, where it
lies. Identifiers are prefixes of the chunks' SHA-256 digests, verified over the whole table: when
two different chunks share a prefix, longer prefixes are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text_blocks import LOWER, text_blocks
from sparkfolio.session import reliable_checkpoint

WINDOW = 32
#: A cut falls where these bits of the rolling hash are zero, every 4,096 bytes on average.
CUT_MASK = np.uint32(0xFFF00000)
LONGEST_CHUNK = 1 << 16
#: Bytes of an identifier; the next length is used when the one before confuses two chunks.
ID_BYTES = (8, 16, 32)

#: A group with more than one in this many rows is joined by broadcast, not in one task; there are always fewer such groups.
LARGE_GROUPS = 1000
#: Ids of dropped rows are broadcast to the texts up to this many (8 bytes each), else both are shuffled.
BROADCAST_ROWS = 500_000

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a chunk ends inside a text, judged by its own last ``WINDOW`` bytes only."""
    rolling = _GEAR[data]
    span = 1
    while span < WINDOW:
        longer = rolling.copy()
        longer[span:] += rolling[:-span] << np.uint32(span)
        rolling, span = longer, 2 * span
    at = np.flatnonzero((rolling & CUT_MASK) == 0) + 1
    start = offsets[np.searchsorted(offsets, at - 1, side="right") - 1]
    return at[at - start >= WINDOW]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column("text")):
            data = LOWER[data]
            cuts, raw = _cuts(data, offsets), data.tobytes()
            whole, chunks = [], []
            for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                whole.append(hashlib.sha256(raw[lo:hi]).hexdigest())
                inner = cuts[np.searchsorted(cuts, lo, side="right") : np.searchsorted(cuts, hi)].tolist()
                edges = [lo]
                for cut in [*inner, hi]:
                    edges += [*range(edges[-1] + LONGEST_CHUNK, cut, LONGEST_CHUNK), cut]
                chunks.append([hashlib.sha256(raw[a:b]).digest() for a, b in zip(edges, edges[1:]) if b > a])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, end - row), pa.array(whole, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
                names=["doc_id", "text_sha256", "chunks"],
            )


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: which document stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns
    ``doc_id``, ``keep_id`` (the largest ``doc_id`` with that text; null only if all are),
    ``group_size``, ``kept``, ``text_sha256`` of the lower-cased text and ``n_chunks``. Rows that
    repeat both text and the largest ``doc_id`` are all marked ``kept``. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    recipes = reliable_checkpoint(docs.mapInArrow(_recipes, "doc_id long, text_sha256 string, chunks array<binary>"))
    chunks = recipes.select(F.explode("chunks").alias("chunk"))
    for size in ID_BYTES:
        ids = chunks.groupBy(F.substring("chunk", 1, size).alias("id")).agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
        if size == ID_BYTES[-1] or ids.where("a <> b").isEmpty():
            break
    named = recipes.withColumn("recipe", F.transform("chunks", lambda c: F.substring(c, 1, size)))
    groups = named.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = reliable_checkpoint(groups)
    rows = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUPS > rows))  # fewer than LARGE_GROUPS rows
    found = named.join(large, "recipe").unionByName(named.join(large, "recipe", "left_anti").join(groups, "recipe"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", F.size("chunks").alias("n_chunks")
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest ``doc_id``."""
    found = reliable_checkpoint(equal_texts(docs).select("doc_id", "kept", "text_sha256"))
    if found.groupBy("doc_id").count().where("count > 1").isEmpty():  # an id names one row, so the texts need not be hashed again
        leave = found.where("not kept").select(F.col("doc_id").alias("_leaving"))
        if leave.count() <= BROADCAST_ROWS:
            leave = F.broadcast(leave)
        return docs.join(leave, docs.doc_id.eqNullSafe(leave._leaving), "left_anti")
    stay = found.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    marked = docs.withColumn("_text_sha", F.sha2(lowered.cast("binary"), 256))
    kept = marked.join(stay, marked.doc_id.eqNullSafe(stay._id) & (marked._text_sha == stay._sha), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_sha"]).drop("_text_sha")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return equal_texts(spark.read.parquet(f"{folder}/documents.parquet"))
