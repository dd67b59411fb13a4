"""Language model that sums over all subword segmentations of a text.

The pieces come from an existing subword vocabulary; their ranks give first weights, which
expectation-maximisation over the distinct training words refines (each counts once, as the pieces
have to spell words that were not seen before). A word's probability is the sum over every way to
build it from pieces, by a forward recursion in log space. A whole word seen in training is one more
piece of its lattice, weighted by its own count. A text's probability is the product over its words
and the end of the text.

Words differ between kinds of texts, such as languages. Where training texts name their kind, each has
word weights of its own, and a text's probability is the sum over all kinds: scoring needs no names.

Counts cover all words of the training texts. The most frequent words' scores travel to the tasks
that read the texts; all other words are joined to theirs, so the vocabulary may have any size.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkfolio.llm.text_blocks import LOWER, text_blocks
from sparkfolio.session import reliable_checkpoint

VOCABULARY = "piece_bpe_32k.model"
#: At most so many words' scores are held by every task that reads texts; the rest are joined.
FREQUENT_WORDS = 200_000
LONGEST_PIECE = 12
#: Later rounds gain less than a hundredth of the first one's.
ROUNDS = 2
#: Distinct words that a counting task holds before it sends their counts on.
HELD_WORDS = 300_000
#: The most frequent kinds of texts have word weights of their own; all others share one more set.
KINDS = 7
#: Share of a kind's word weights that comes from all texts.
COMMON = 0.1
_WORD_START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LN10 = float(np.log(10))


@dataclass
class Pieces:
    """Pieces by the hash of their characters, with log probabilities; the last one stands for a single byte."""

    hashes: np.ndarray
    log_p: np.ndarray

    def __post_init__(self) -> None:
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece, or -1."""
        out = np.full(len(hashes), -1, dtype=np.int32)
        maybe = np.flatnonzero(self.present[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == hashes[maybe], at, -1)
        return out


def read_pieces(path: str) -> Pieces:
    """The lower-case pieces of a vocabulary file, weighted by rank."""
    model = SentencePieceProcessor(model_file=path)
    ranks = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or len(piece) > LONGEST_PIECE:
            continue
        if _WORD_START not in piece[1:] and piece == piece.encode().lower().decode():
            ranks[piece] = -model.get_score(i)
    names = sorted(ranks)
    hashes = np.zeros(len(names), dtype=np.uint64)
    for i, name in enumerate(names):
        h = 0
        for c in name:
            h = ((h + ord(c) + 1) * int(_FACTOR)) & (2**64 - 1)
        hashes[i] = h
    order = np.argsort(hashes)
    weight = 1 / (10 + np.array([ranks[n] for n in names])[order])
    weight = np.append(weight, 0.01 * weight.sum())
    return Pieces(hashes[order], np.log(weight / weight.sum()))


def _lattice(chars: np.ndarray, pieces: Pieces, counts: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
    """Log probability of words of one length, by the forward recursion; adds expected piece counts when asked."""
    n, length = chars.shape
    bytes_ = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
    forward = np.full((length + 1, n), -np.inf)
    forward[0] = 0
    arcs = []
    for start in range(length):
        rolling = np.zeros(n, dtype=np.uint64)
        for end in range(start, min(length, start + LONGEST_PIECE)):
            rolling = (rolling + chars[:, end].astype(np.uint64) + np.uint64(1)) * _FACTOR
            found = pieces.find(rolling)
            if end == start:
                rows, piece, times = np.arange(n), np.where(found < 0, len(pieces.hashes), found), np.where(found < 0, bytes_[:, end], 1)
            else:
                rows = np.flatnonzero(found >= 0)
                piece, times = found[rows], 1
            if len(rows):
                weight = pieces.log_p[piece] * times
                forward[end + 1, rows] = np.logaddexp(forward[end + 1, rows], forward[start, rows] + weight)
                if expected is not None:
                    arcs.append((start, end + 1, rows, piece, times, weight))
    if expected is not None:
        backward = np.full((length + 1, n), -np.inf)
        backward[length] = 0
        for start, end, rows, piece, times, weight in reversed(arcs):
            after = weight + backward[end, rows]
            backward[start, rows] = np.logaddexp(backward[start, rows], after)
            share = np.exp(forward[start, rows] + after - forward[length, rows]) * counts[rows] * times
            expected += np.bincount(piece, share, minlength=len(expected))
    return forward[length]


def score_words(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
    """Natural log of each word's probability over all its segmentations."""
    out = np.empty(len(words))
    by_length: dict[int, list[int]] = defaultdict(list)
    spelled = [_WORD_START + w.decode("utf-8", "replace") for w in words]
    for i, word in enumerate(spelled):
        by_length[len(word)].append(i)
    for length, rows in by_length.items():
        step = max(1, 100_000 // length)
        for k in range(0, len(rows), step):
            part = np.array(rows[k : k + step])
            chars = np.frombuffer("".join(spelled[i] for i in part).encode("utf-32-le", "replace"), dtype="<u4").reshape(len(part), length)
            out[part] = _lattice(chars, pieces, None if counts is None else counts[part], expected)
    return out


def _words(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[bytes]]:
    raw = LOWER[data].tobytes()
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield raw[lo:hi].split()


def _count(batches: Iterator[pa.RecordBatch], kinds: int) -> Iterator[pa.RecordBatch]:
    """Word counts by kind of text; words of texts that train nothing have kind -1."""
    seen = {kind: Counter() for kind in range(-1, kinds)}

    def flush() -> Iterator[pa.RecordBatch]:
        for kind, counts in seen.items():
            words, n = list(counts), list(counts.values())
            for k in range(0, len(words), 1 << 16):
                part = pa.array(words[k : k + (1 << 16)], pa.binary())
                yield pa.RecordBatch.from_arrays([part, pa.array(np.full(len(part), kind, dtype=np.int32)), pa.array(n[k : k + (1 << 16)])], names=["word", "kind", "count"])
            counts.clear()

    for batch in batches:
        kind = batch.column("kind").to_pylist()
        for row, _, data, offsets in text_blocks(batch.column("text")):
            for i, words in enumerate(_words(data, offsets), row):
                seen[kind[i]].update(words)
            if sum(map(len, seen.values())) > HELD_WORDS:
                yield from flush()
    yield from flush()


def _expect(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    expected = np.zeros(len(pieces.log_p))
    for batch in batches:
        score_words(batch.column("word").to_pylist(), pieces, np.ones(len(batch)), expected)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(expected))), pa.array(expected)], names=["piece", "expected"])


def _score(batches: Iterator[pa.RecordBatch], pieces: Pieces, totals: list[int], distinct: int, once: int) -> Iterator[pa.RecordBatch]:
    """Base score of every word, and its lattice score in each kind of text; unseen words share the weight that words seen once have."""
    total = max(1, sum(totals))
    fresh = (once + 1) / (total + 2)
    for batch in batches:
        words, counts = batch.column("word"), batch.column("count").to_numpy()
        base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
        spelled = np.log(fresh) + score_words(words.to_pylist(), pieces)
        scores = []
        for kind, own in enumerate(totals):
            share = COMMON if own else 1.0
            whole = share * counts / total + (1 - share) * batch.column(f"count_{kind}").to_numpy() / max(1, own)
            with np.errstate(divide="ignore"):
                scores.append(pa.array(np.logaddexp(spelled, np.log1p(-fresh) + np.log(whole)) / _LN10))
        yield pa.RecordBatch.from_arrays([words, batch.column("count"), pa.array(base), *scores], names=["word", "count", "base", *_score_names(totals)])


def _score_names(kinds: list[int]) -> list[str]:
    return [f"score_{kind}" for kind in range(len(kinds))]


def _read_texts(batches: Iterator[pa.RecordBatch], frequent: object, names: list[str]) -> Iterator[pa.RecordBatch]:
    """For each text one row with the sums over frequent words, and one for every other word in it.

    The first has a key of its own in place of a word: it starts with a space, as no word does.
    """
    place, values = frequent.value
    number = TaskContext.get().partitionId() << 36
    names = ["row", "doc_id", "learn", "word", "times", *names]
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text")):
            sums, lengths, rows, others, times = [], [], [], [], []
            for row, words in enumerate(_words(data, offsets), number):
                at = np.fromiter(map(place.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                sums.append(values[at[at >= 0]].sum(axis=0))
                lengths.append(len(words))
                rest = Counter(compress(words, (at < 0).tolist()))
                rows += [row] * len(rest)
                others += rest
                times += rest.values()
            texts = range(number, number + len(lengths))
            number = texts.stop
            found = [batch.column(c).slice(first, end - first) for c in ("doc_id", "learn")]
            keys = pa.array([b" %d" % row for row in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.int64()), *found, keys, pa.array(lengths, pa.int64()), *map(pa.array, np.array(sums).T)], names=names)
            nothing = [pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.bool_())]
            no_sums = [pa.nulls(len(rows), pa.float64())] * values.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *nothing, pa.array(others, pa.binary()), pa.array(times, pa.int64()), *no_sums], names=names)


def _frequent_from(table: DataFrame) -> float:
    """The least count, in steps of a twelfth of a doubling, that no more than ``FREQUENT_WORDS`` words reach."""
    steps = table.where("count > 0").groupBy(F.floor(12 * F.log2("count")).alias("step")).count().collect()
    words, least = 0, float("inf")
    for step, n in sorted(steps, reverse=True):
        words += n
        if words > FREQUENT_WORDS:
            break
        least = 2 ** (step / 12) - 1e-9
    return least


def _numbered_kinds(docs: DataFrame, kind: str | None) -> tuple[Column, list[int]]:
    """The number of each text's kind, and how many training texts each number has."""
    if kind is None:
        return F.lit(0), [docs.where("learn").count()]
    name = F.coalesce(F.col(kind).cast("string"), F.lit(""))
    sizes = docs.where("learn").groupBy(name.alias("name")).count()
    common = sizes.orderBy(F.desc("count"), "name").limit(KINDS).collect()
    number = F.lit(len(common))
    for i, row in enumerate(common):
        number = F.when(name == row["name"], i).otherwise(number)
    every = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    own = [row["count"] for row in common]
    return number, [*own, every - sum(own)]


def score_texts(docs: DataFrame, vocabulary: str, kind: str | None = None) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text, learn, ...)``, learned from the rows marked ``learn``.

    ``kind`` may name a column with the kind of each training text, such as its language; it is not
    read from the texts that are only scored. Returns ``doc_id``, ``learn``, ``n_tokens`` (words and
    the end), ``n_known`` (those in the training texts), ``train_tokens``, ``base_score`` (smoothed
    word counts alone) and ``score``. Null texts count as empty, a null ``learn`` as false, a null kind
    as an empty name; rows that repeat are scored each. With nothing to learn from, the scores rest on
    the vocabulary's own weights. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("learn", F.coalesce("learn", F.lit(False)))
    number, texts = _numbered_kinds(docs, kind)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "learn", F.when(F.col("learn"), number).otherwise(-1).cast("int").alias("kind")
    )
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(f"count_{k}") for k in range(len(texts))]
    counted = docs.select("text", "kind").mapInArrow(partial(_count, kinds=len(texts)), "word binary, kind int, count long")
    counts = reliable_checkpoint(counted.groupBy("word").agg(F.sum(F.when(F.col("kind") >= 0, F.col("count")).otherwise(0)).alias("count"), *by_kind))
    ends = sum(texts)
    sums = [F.coalesce(F.sum(f"count_{k}"), F.lit(0)) for k in range(len(texts))]
    *words, distinct, once = counts.agg(*sums, F.count_if(F.col("count") > 0), F.count_if(F.col("count") == 1)).first()
    totals = [n + m for n, m in zip(words, texts)]
    total, distinct = sum(totals), distinct + (ends > 0)

    pieces = read_pieces(vocabulary)
    for _ in range(ROUNDS if sum(words) else 0):
        shares = counts.where("count > 0").select("word").mapInArrow(partial(_expect, pieces=pieces), "piece long, expected double").groupBy("piece").agg(F.sum("expected"))
        expected = np.exp(pieces.log_p)
        for piece, n in shares.collect():
            expected[piece] += n
        pieces = Pieces(pieces.hashes, np.log(expected / expected.sum()))

    scores = _score_names(totals)
    doubles = ", ".join(f"{name} double" for name in ["base", *scores])
    table = reliable_checkpoint(counts.mapInArrow(partial(_score, pieces=pieces, totals=totals, distinct=distinct, once=once), f"word binary, count long, {doubles}"))
    frequent = table.where(F.col("count") >= _frequent_from(table)).toPandas()
    held = spark.sparkContext.broadcast(({bytes(w): i for i, w in enumerate(frequent["word"])}, np.column_stack([frequent["count"] > 0, frequent[["base", *scores]]]).astype(float)))
    read = docs.select("doc_id", "text", "learn").mapInArrow(
        partial(_read_texts, frequent=held, names=["known", "base", *scores]), f"row long, doc_id long, learn boolean, word binary, times long, known double, {doubles}"
    )
    named = table.select(F.col("word").alias("_word"), (F.col("count") > 0).cast("long").alias("_known"), *(F.col(c).alias(f"_{c}") for c in ["base", *scores]))
    joined = read.join(named, F.col("word") == F.col("_word"), "left")
    add = lambda column: F.sum(F.coalesce(column, F.col("times") * F.col(f"_{column}"), F.lit(0.0))).alias(column)
    base_end = float(np.log10((ends + 0.5) / (max(1, total) + 0.5 * (distinct + 1))))
    end = float(np.log10((ends + 0.5) / (max(1, total) + 1)))
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("learn").alias("learn"), F.max(F.when(F.col("known").isNotNull(), F.col("times"))).alias("n"), *map(add, ["known", "base", *scores])
    )
    prior = [float(np.log10((n + 0.5) / (ends + 0.5 * len(texts)))) for n in texts]
    terms = F.array(*(F.col(name) + p for name, p in zip(scores, prior)))
    best = F.array_max(terms)
    score = best + F.log10(F.aggregate(terms, F.lit(0.0), lambda s, t: s + F.pow(F.lit(10.0), t - best)))
    return summed.select(
        "doc_id", "learn", (F.col("n") + 1).alias("n_tokens"), (F.col("known").cast("long") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + base_end).alias("base_score"), (score + end).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by the checksum of their ids, is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    scored = score_texts(docs.withColumn("learn", fold != 1), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), kind="lang")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
