"""Phrases whose words occur together far more often than their parts would suggest.

Most phrases of a large corpus are rare, so exact counts are only made for those that can be frequent:

1. Hashes of all phrases are summed up in every task and dealt to partitions. Each partition merges
   its sums into a Misra-Gries summary: with more counters than the partition's occurrences divided
   by the least count, no phrase that reaches that count can be lost.
2. The surviving hashes become a filter of fixed size. A second pass over the texts counts the
   phrases that pass it exactly, by their words. Every task meets most of them, so it sends them as
   sorted, compressed lists instead of one row each.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.text_blocks import LOWER, text_blocks, word_hashes
from sparkfolio.session import new_output_dir

#: Occurrences that one partition summarises, about.
PARTITION_MASS = 1 << 22
#: Bits of the filter, as a power of two: 64 MB. More phrases let more rare ones through, to be counted in vain.
FILTER_POWER = 29
#: Hashes that a task sorts at once, and different phrases that it counts before it passes them on.
SORTED_AT_ONCE = 1 << 22
COUNTED_AT_ONCE = 400_000
#: A phrase goes when a longer one around it has at least this percentage of its occurrences.
CONTAINED_PERCENT = 50

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_FACTORS = np.random.default_rng(20240911).integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a block in lower case with one space after each; where each begins there, its piece, and its text."""
    text = np.insert(LOWER[data], offsets[1:], 10)
    kind = _KIND[text]
    inside = np.concatenate([[False], kind == _WORD])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    piece = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]
    number = np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), starts)
    text[stops] = 32
    keep = inside[1:]
    keep[stops] = True
    return text[keep], np.concatenate([[0], np.cumsum(stops - starts + 1)]), piece, number


def _phrases(batch: pa.RecordBatch, longest: int, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], list[str]]]:
    """By blocks of texts: words, their begins, the language number of each, ``(places, hashes)`` of the phrases of each length, and languages."""
    column = batch.column("lang")
    names = column.unique().to_pylist()
    language = pc.index_in(column, pa.array(names, pa.string())).to_numpy()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], dtype=np.uint64)
    for row, stop, data, offsets in text_blocks(batch.column("text"), limit):
        words, begins, piece, number = _words(data, offsets)
        if not len(piece):
            continue
        spoken = language[row:stop][number]
        hashes, _ = word_hashes(words, np.array([0, len(words)]))
        total, found = salts[spoken], []
        for n in range(min(longest, len(hashes))):
            total = total[: len(hashes) - n] + hashes[n:] * _FACTORS[n]
            places = np.flatnonzero(piece[n:] == piece[: len(piece) - n])
            found.append((places, total[places]))
        yield words, begins, spoken, found, names


def _write_numbers(ascending: np.ndarray) -> bytes:
    """Steps between numbers, all their first bytes before all second ones, which compresses well."""
    return np.diff(ascending, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _read_numbers(raw: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(raw, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def _summarise(batches: Iterator[pa.RecordBatch], longest: int, bits: int, part_bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct phrase hashes of the task's texts and their counts, by partition."""
    kind, rest = (np.uint32 if bits <= 32 else np.uint64), bits - part_bits
    waiting: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys = np.sort(np.concatenate([*waiting, np.empty(0, dtype=kind)]))
        waiting.clear()
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0))
        keys, counts = keys[ends].astype(np.int64), np.diff(ends, prepend=-1)
        cuts = np.searchsorted(keys, np.arange((1 << part_bits) + 1) << rest)
        rows = [(p, _write_numbers(keys[a:b] - (p << rest)), _write_numbers(np.cumsum(counts[a:b]))) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        part, keys, counts = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], names=["part", "keys", "counts"])

    for batch in batches:
        for *_, found, _ in _phrases(batch, longest, 1 << 21):
            waiting += [(hashes >> np.uint64(64 - bits)).astype(kind) for _, hashes in found]
            if sum(map(len, waiting)) >= SORTED_AT_ONCE:
                yield flush()
    yield flush()


def frequent_keys(summaries: list[tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """Keys that may occur ``least`` times in all, from ``(keys, counts)`` summaries; none that does is missing.

    Whenever there are more keys than counters, all counts are lowered until enough of them reach 0. What a
    key has lost that way stays below the occurrences divided by the counters, and so below ``least``.
    """
    counters = sum(int(counts.sum()) for _, counts in summaries) // least + 1
    keys, counts, lost = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for number, summary in enumerate(summaries, 1):
        waiting.append(summary)
        if sum(len(k) for k, _ in waiting) < counters and number < len(summaries):
            continue
        both = np.concatenate([keys, *(k for k, _ in waiting)])
        order = np.argsort(both, kind="stable")
        both, all_counts = both[order], np.concatenate([counts, *(c for _, c in waiting)])[order]
        first = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
        keys, counts = both[first], np.add.reduceat(all_counts, first) if len(first) else all_counts
        waiting.clear()
        if len(counts) > counters:
            less = int(np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1])
            lost += less
            keys, counts = keys[counts > less], counts[counts > less] - less
    return keys[counts + lost >= least]


def _survivors(table: pa.Table, least: int, rest: int, slice_bits: int) -> pa.Table:
    """One partition's slice of the filter: a bit for each group of hashes, set if one of them may be frequent."""
    summaries = [(_read_numbers(k), np.diff(_read_numbers(c), prepend=0)) for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist())]
    bits = np.zeros(1 << slice_bits, dtype=bool)
    bits[frequent_keys(summaries, least) >> (rest - slice_bits)] = True
    return pa.table({"part": pa.array([table["part"][0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _count(batches: Iterator[pa.RecordBatch], longest: int, passing: Broadcast, power: int, part_bits: int) -> Iterator[pa.RecordBatch]:
    """Exact counts of the phrases that pass the filter as lists by language and partition; partition -1 counts all words of a language."""
    filter_, tables, held, spoken_words = passing.value, [], 0, Counter()

    def merged() -> pa.Table:
        table = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        tables.clear()
        return pa.table({"lang": table["lang"], "phrase": table["phrase"], "n": table["n_sum"]})

    for batch in batches:
        for words, begins, spoken, found, names in _phrases(batch, longest, 1 << 21):
            for n, (places, hashes) in enumerate(found, 1):
                at = hashes >> np.uint64(64 - power)
                places = places[(filter_[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1]
                for k, name in enumerate(names):
                    own = places[spoken[places] == k]
                    lengths = begins[own + n] - 1 - begins[own]
                    ends = np.concatenate([[0], np.cumsum(lengths)])
                    source = np.arange(ends[-1]) + np.repeat(begins[own] - ends[:-1], lengths)
                    phrases = pa.LargeStringArray.from_buffers(len(own), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words[source]))
                    seen = phrases.value_counts()
                    held += len(seen)
                    tables.append(pa.table({"lang": pa.repeat(name, len(seen)), "phrase": seen.field("values"), "n": seen.field("counts")}))
            spoken_words.update(dict(zip(names, np.bincount(spoken, minlength=len(names)).tolist())))
            if held > 2 * COUNTED_AT_ONCE:
                tables.append(merged())
                held = len(tables[0])
                if held > COUNTED_AT_ONCE:
                    yield _lists(tables.pop(), part_bits)
                    held = 0
    if tables:
        yield _lists(merged(), part_bits)
    yield _list_rows([(name, -1, b"", np.array([n])) for name, n in spoken_words.items()])


def _lists(counted: pa.Table, part_bits: int) -> pa.RecordBatch:
    """``counted(lang, phrase, n)`` as one row for each language and partition; a phrase's words decide its partition."""
    rows = []
    for name in counted["lang"].unique().to_pylist():
        own = counted.filter(pc.equal(counted["lang"], name)).sort_by("phrase")
        lines = pc.binary_join_element_wise(own["phrase"], *pa.array(["", "\n"], pa.large_string())).combine_chunks()
        data, ends = _text_buffers(lines)
        hashes, bounds = word_hashes(data, ends)
        part = (np.add.reduceat(hashes, bounds[:-1]) >> np.uint64(64 - part_bits)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        data, ends = _text_buffers(lines.take(pa.array(order)))
        counts, cuts = own["n"].to_numpy()[order], np.searchsorted(part[order], np.arange((1 << part_bits) + 1))
        rows += [(name, p, data[ends[a] : ends[b] - 1].tobytes(), counts[a:b]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return _list_rows(rows)


def _text_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins, with the end of the last."""
    _, ends, data = texts.buffers()
    return np.frombuffer(data, dtype=np.uint8), np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]


def _list_rows(rows: list[tuple[str, int, bytes, np.ndarray]]) -> pa.RecordBatch:
    lang, part, phrases, counts = zip(*rows) if rows else ([], [], [], [])
    packed = [pa.array([zlib.compress(p, 3) for p in phrases], pa.binary()), pa.array([_write_numbers(np.cumsum(c)) for c in counts], pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(part, pa.int32()), *packed], names=["lang", "part", "phrases", "counts"])


def _frequent(lists: pa.Table, least: int) -> pa.Table:
    """Phrases of one language and partition that all lists together count ``least`` times, or its words under a null phrase."""
    text = b"\n".join(map(zlib.decompress, lists["phrases"].to_pylist()))
    phrases = pc.split_pattern(pa.array([text], pa.large_binary()).cast(pa.large_string()), "\n").flatten()
    counts = np.concatenate([np.diff(_read_numbers(c), prepend=0) for c in lists["counts"].to_pylist()])
    total = pa.table({"phrase": phrases, "n": counts}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
    words = lists["part"][0].as_py() < 0
    total = total if words else total.filter(pc.greater_equal(total["n_sum"], least))
    phrase = pa.nulls(len(total), pa.string()) if words else total["phrase"].cast(pa.string())
    return pa.table({"lang": pa.repeat(lists["lang"][0], len(total)), "phrase": phrase, "n": total["n_sum"]})


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """``(lang, phrase, n)``: every phrase of up to ``longest`` words with ``least`` or more occurrences in its language.

    A phrase lies within one piece of a text between line ends and the signs ``.,;:!?``; its words, A-Z
    lower-cased, are joined by single spaces. The null phrase counts all words of a language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    part_bits = min(FILTER_POWER - 3, max(3, math.ceil(math.log2(size / PARTITION_MASS))))
    bits = min(part_bits + 31, max(part_bits + 8, math.ceil(math.log2(size)) + 2))
    power = min(FILTER_POWER, bits)
    summaries = docs.mapInArrow(partial(_summarise, longest=longest, bits=bits, part_bits=part_bits), "part int, keys binary, counts binary")

    def survivors(table: pa.Table) -> pa.Table:
        return _survivors(table, least, bits - part_bits, power - part_bits)

    slices = summaries.groupBy("part").applyInArrow(survivors, "part int, bits binary")
    filter_ = np.zeros(1 << (power - 3), dtype=np.uint8)
    width = len(filter_) >> part_bits
    for part, raw in slices.collect():
        filter_[part * width : (part + 1) * width] = np.frombuffer(raw, dtype=np.uint8)
    passing = spark.sparkContext.broadcast(filter_)
    counting = partial(_count, longest=longest, passing=passing, power=power, part_bits=max(3, part_bits - 3))
    lists = docs.mapInArrow(counting, "lang string, part int, phrases binary, counts binary")

    def frequent(table: pa.Table) -> pa.Table:
        return _frequent(table, least)

    return lists.groupBy("lang", "part").applyInArrow(frequent, "lang string, phrase string, n long")


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language of ``docs(lang, text, ...)``.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences, are
    likeliest to have met by chance: its score is the lowest ``1,000,000 * a * a / (l * r)``, rounded down
    (of equal cuts the first). Phrases that mostly occur within a longer one are left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``;
    of equal scores the more frequent phrase comes first, then the alphabet decides. A null language is
    ``und``; null and empty texts have no phrases; texts that repeat count each time.
    """
    target = new_output_dir(docs.sparkSession, "phrases")
    frequent_phrases(docs, least, longest).write.parquet(target)
    counts = docs.sparkSession.read.schema("lang string, phrase string, n long").parquet(target)
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    candidates = known.withColumn("w", words).where(F.size("w") > 1).withColumnRenamed("n", "a")
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000BD * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(F.size("w") > 2).select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("k"))
    inner = inner.select("lang", "a", "w", "k", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("k") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("k")).alias("phrase")).agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < CONTAINED_PERCENT * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    spoken = counts.where("phrase is null").select("lang", "n")
    return best.join(spoken, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
