"""Support-vector classifiers, linear or with a radial kernel, fitted for many settings at once.

The kernel exp(-g d^2) of two rows at distance d is the expected product of cosines of random
projections. A linear classifier over enough such cosines therefore separates what the kernel does,
and trains on any number of rows without their pairwise distances.

A fit bounds the hinge loss from above by a parabola for each row, which touches it at the row's
present margin, and moves to the least point of their sum. That never raises the loss. One pass over
the rows gathers the normal equations of every cost and fold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import reliable_checkpoint

ROWS_PER_PARTITION = 20_000  # at least, as each partition sends one set of equations in every pass
PARTITIONS_PER_CORE = 2  # at most, so that what a pass sends doesn't grow with the rows
NEAREST = 1e-3  # least distance from the hinge's corner that a parabola is made for


def kernel_width(df: DataFrame, features: Sequence[str]) -> float:
    """1 / (number of features * variance of all their values); 1 / number of features where nothing varies."""
    values = df.select(F.explode(F.array(*[F.col(f).cast("double") for f in features])).alias("value"))
    variance = values.agg(F.var_pop("value")).first()[0]
    return 1.0 / (len(features) * (variance or 1.0))


def fourier_map(n_features: int, width: float, size: int = 256, seed: int = 7) -> Callable[[np.ndarray], np.ndarray]:
    """Function from rows to ``size`` values each, whose inner products approximate exp(-width * distance^2)."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(scale=np.sqrt(2 * width), size=(n_features, size))
    shifts = rng.uniform(0, 2 * np.pi, size)
    return lambda rows: np.sqrt(2 / size) * np.cos(rows @ directions + shifts)


def partition_count(rows: int, cores: int) -> int:
    """How many tasks sum up the normal equations of ``rows`` rows."""
    return min(rows // ROWS_PER_PARTITION + 1, PARTITIONS_PER_CORE * cores)


def _pass(rows: DataFrame, expand: Callable, weights: np.ndarray, folds: int) -> np.ndarray:
    """For each setting: normal matrix, right side, hinge loss of its training rows, and rows of its own fold judged right."""
    settings, size = weights.shape

    def gather(batches):
        total = np.zeros((settings, size * size + size + 2))
        for batch in batches:
            sign, fold = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            if not len(sign):
                continue
            x = expand(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(sign), -1))
            x = np.hstack([x, np.ones((len(x), 1))])
            short = 1 - sign[:, None] * (x @ weights.T)
            for i in range(settings):
                learn = fold != i % folds
                miss, part = short[learn, i], x[learn]
                apart = np.maximum(np.abs(miss), NEAREST)
                weighted = part / (2 * apart[:, None])
                total[i, : size * size] += (weighted.T @ part).ravel()
                total[i, size * size : -2] += weighted.T @ (sign[learn] * (1 + apart))
                total[i, -2] += np.maximum(miss, 0).sum()
                total[i, -1] += (short[~learn, i] < 1).sum()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sent = rows.mapInArrow(gather, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
    return sent.treeReduce(np.add).reshape(settings, -1)


def search_support_vectors(
    train: DataFrame, features: Sequence[str], label: str, costs: Sequence[float], folds: int = 5, tolerance: float = 1e-4, max_rounds: int = 100
) -> list[tuple]:
    """``(kernel, cost, mean accuracy over the folds)`` for linear and radial classifiers at each cost.

    ``train`` holds numeric features, a 0/1 ``label`` and ``fold`` from 0 on; rows with a null in any of
    them are left out. A fold without rows has accuracy 0.
    """
    train = train.select(*features, label, "fold").dropna()
    values = F.array(*[F.col(f).cast("double") for f in features])
    rows = reliable_checkpoint(train.select(values.alias("values"), (F.col(label) * 2.0 - 1).alias("sign"), F.col("fold").cast("int")))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    rows = rows.coalesce(partition_count(sum(sizes.values()), rows.sparkSession.sparkContext.defaultParallelism))
    kernels = {"linear": (lambda block: block, len(features))}
    radial = fourier_map(len(features), kernel_width(train, features))
    kernels["rbf"] = (radial, radial(np.zeros((1, len(features)))).shape[1])

    found = []
    for kernel, (expand, size) in kernels.items():
        cost = np.repeat(np.asarray(costs, float), folds)
        weights = np.zeros((len(cost), size + 1))
        penalty = np.diag([1.0] * size + [1e-9])  # the intercept is free
        before = np.full(len(cost), np.inf)
        for _ in range(max_rounds):
            sums = _pass(rows, expand, weights, folds)
            loss = (weights[:, :-1] ** 2).sum(axis=1) / 2 + cost * sums[:, -2]
            if np.all(before - loss <= tolerance * loss):
                break
            before = loss
            for i, c in enumerate(cost):
                normal = sums[i, : (size + 1) ** 2].reshape(size + 1, size + 1)
                weights[i] = np.linalg.solve(penalty + c * normal, c * sums[i, (size + 1) ** 2 : -2])
        right = sums[:, -1].reshape(len(costs), folds) / [max(sizes.get(f, 0), 1) for f in range(folds)]
        found += [(kernel, float(c), float(a)) for c, a in zip(costs, right.mean(axis=1))]
    return found
