"""Document quality as a ranking learned from preference pairs.

From labelled documents, pairs of a good and a poor one are drawn. A Bradley-Terry model gives each
document a strength, linear in features of its text, so that the better of a pair is the stronger
one: logistic loss on the difference of their features. The strength at the quantile that matches
the labelled share of poor documents becomes the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text_blocks import shingle_sets, text_blocks, word_hashes
from sparkfolio.operators.profile import exact_percentiles
from sparkfolio.session import reliable_checkpoint

#: Pairs are drawn within groups of about so many documents of the more frequent label.
LABELLED_DOCUMENTS = 10_000
#: Where the other label is rare, its documents join several groups, so that each has about so many.
RARER_DOCUMENTS = 100
PAIRS_PER_DOCUMENT = 8
THRESHOLD = 0.7

_CLASSES = np.zeros(256, dtype=np.int64)  # 0: other
_CLASSES[65:91] = 1
_CLASSES[97:123] = 2
_CLASSES[48:58] = 3
_CLASSES[[9, 11, 12, 13, 32]] = 4
_CLASSES[10] = 5
_CLASSES[[33, 63]] = 6
_CLASSES[[ord(c) for c in "#$%&*+<=>@[\\]^_`{|}~/"]] = 7
_CLASSES[[ord(c) for c in ".,;:'\"()-"]] = 8
_CLASSES[128:] = 9
N_FEATURES = 18


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of character classes, repetition at several distances, and lengths; one row per text."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    share = np.bincount(text * 10 + _CLASSES[data], minlength=10 * n).reshape(n, 10) / np.maximum(size, 1)[:, None]
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(n), count)
    out = [share[:, k] for k in (0, 3, 5, 6, 7, 8, 9)]
    out.append(share[:, 1] / np.maximum(share[:, 1] + share[:, 2], 1e-9))
    for back in (1, 2, 3):
        same = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back]) if len(words) > back else np.empty(0, dtype=bool)
        out.append(np.bincount(owner[back:][same], minlength=n) / np.maximum(count, 1))
    for width in (1, 3):
        _, begin = shingle_sets(data, offsets, width)
        out.append(1 - np.diff(begin) / np.maximum(count - width + 1, 1).clip(min=1))
    out.append(np.log1p(count))
    out.append(np.log1p(size / np.maximum(count, 1)))
    out.append((count == 0).astype(float))
    features = np.column_stack(out)
    return np.column_stack([features, np.sqrt(features[:, 4]), np.sqrt(features[:, 12].clip(0))])


@dataclass
class Ranking:
    """Feature centres and scales, weights, and the strength at the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -6, 6) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, and ``THRESHOLD`` at the threshold."""
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold + shift, -40, 40)))


def _apart(rows: np.ndarray, model: Ranking) -> np.ndarray:
    """Scaled differences of the good and poor documents of one group, whose ``rows`` are labels and features."""
    scaled = np.clip((rows[:, 1:] - model.centre) / model.scale, -6, 6)
    good, poor = np.flatnonzero(rows[:, 0] == 1), np.flatnonzero(rows[:, 0] == 0)
    if not len(good) or not len(poor):
        return np.empty((0, N_FEATURES))
    rng = np.random.default_rng(0)
    n = PAIRS_PER_DOCUMENT * max(len(good), len(poor))
    return scaled[np.resize(rng.permutation(good), n)] - scaled[np.resize(rng.permutation(poor), n)]


def _slopes(batches: Iterator[pa.RecordBatch], model: Ranking) -> Iterator[pa.RecordBatch]:
    """First and second derivatives of the pairs' log-likelihood, summed over each group."""
    for batch in batches:
        for group in batch.column("rows"):
            apart = _apart(group.values.flatten().to_numpy().reshape(-1, N_FEATURES + 1), model)
            lost = 1 / (1 + np.exp(apart @ model.weights))
            bend = (apart * (lost * (1 - lost))[:, None]).T @ apart
            sums = np.concatenate([apart.T @ lost, bend.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], names=["sums"])


def rank_pairs(groups: DataFrame, model: Ranking, penalty: float = 1.0) -> None:
    """Fit the weights of ``model`` so that documents labelled 1 beat those labelled 0; each step is one pass over all groups."""
    for _ in range(30):
        sums = np.sum([row["sums"] for row in groups.mapInArrow(partial(_slopes, model=model), "sums array<double>").collect()], axis=0)
        slope = sums[:N_FEATURES] - penalty * model.weights
        bend = sums[N_FEATURES:].reshape(N_FEATURES, N_FEATURES) + penalty * np.eye(N_FEATURES)
        step = np.linalg.solve(bend, slope)
        model.weights += step
        if np.abs(step).max() < 1e-6:
            break


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column("text")):
            flat = text_features(data, offsets).ravel()
            rows = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, N_FEATURES), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), rows], names=["doc_id", "features"])


def _strengths(batches: Iterator[pa.RecordBatch], model: Ranking) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = batch.column("features").flatten().to_numpy().reshape(-1, N_FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(model.strength(features))], names=["strength"])


def _judge(batches: Iterator[pa.RecordBatch], model: Ranking) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch.column("text")):
            score = pa.array(model.score(text_features(data, offsets)))
            yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns), score], names=[*batch.schema.names, "_quality_score"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from ``labels(doc_id, quality)`` and the texts of those documents.

    Only labels 0 and 1 count, and all documents with one are used. The threshold follows the share of poor
    ones. Rows that repeat a ``doc_id`` in either table count as often as they match. With one label only,
    all documents are equally strong.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    rows = reliable_checkpoint(texts.mapInArrow(_measure, f"doc_id {kind}, features array<double>").join(labels, "doc_id"))
    numbers = [F.col("features")[k] for k in range(N_FEATURES)]
    moments = [f(x) for f in (F.avg, F.stddev_pop) for x in numbers]
    good, poor, *moments = rows.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0), *moments).first()
    if not good or not poor:
        return Ranking(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), np.inf if poor else -np.inf)
    model = Ranking(np.array(moments[:N_FEATURES]), np.array(moments[N_FEATURES:]) + 1e-6, np.zeros(N_FEATURES))
    n_groups = math.ceil(max(good, poor) / LABELLED_DOCUMENTS)
    copies = min(n_groups, math.ceil(n_groups * RARER_DOCUMENTS / min(good, poor)))
    turns = F.when(F.col("quality") == int(good < poor), copies).otherwise(1)
    place = F.xxhash64("doc_id")
    dealt = rows.select(F.explode(F.sequence(F.lit(1), turns)).alias("turn"), place.alias("place"), F.concat(F.array(F.col("quality").cast("double")), "features").alias("row"))
    dealt = dealt.groupBy(F.pmod(F.col("place") % n_groups + F.col("turn"), F.lit(n_groups)).alias("group"))
    groups = dealt.agg(F.sort_array(F.collect_list(F.struct("place", "row"))).alias("rows")).select(F.col("rows.row").alias("rows"))
    rank_pairs(reliable_checkpoint(groups), model)
    strengths = rows.select("features").mapInArrow(partial(_strengths, model=model), "strength double")
    model.threshold = exact_percentiles(strengths, ["strength"], [poor / (good + poor)]).first()["value"]
    return model


def add_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """``docs(text, ...)`` with ``_quality_score`` from 0 to 1 beside all its columns; null texts are scored as empty."""
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_judge, model=model), f"{schema}, _quality_score double")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below ``THRESHOLD``."""
    return add_quality(docs, learn_quality(docs, labels)).where(F.col("_quality_score") >= THRESHOLD).drop("_quality_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter, chosen by the checksum of their ids, is held out from learning."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold != 2)
    scored = add_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", (fold == 2).alias("held_out"), F.col("_quality_score").alias("score"), (F.col("_quality_score") >= THRESHOLD).cast("int").alias("predicted"))
