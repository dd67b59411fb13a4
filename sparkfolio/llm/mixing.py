"""Temperature mixing of sources, realised as permutations of document blocks.

A source's weight is its share of all tokens raised to an exponent between 0 (all alike) and 1 (as
they are). Bisection finds the most even weights that neither pass a target entropy nor repeat a
source more often than allowed. Every source's documents fall into up to ``BLOCKS`` blocks. Each
pass over a source takes its blocks in a new order; the last pass ends with the block at which the
source's token budget is spent. Only counts per block are ordered or sent to the driver's side of a
join, never documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import reliable_checkpoint

#: Blocks of a source; its budget is met to within half a block.
BLOCKS = 1024
#: The plan of blocks is broadcast up to this many rows (about 50 bytes each), else joined by shuffling.
BROADCAST_ROWS = 200_000
HALVINGS_PER_JOB = 4
JOBS = 8


def token_count(text: Column) -> Column:
    """White-space separated words, and one for the end of the document; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def find_exponent(totals: DataFrame, entropy: float, repeats: float) -> tuple[float, float]:
    """The exponent for ``totals(tokens)``, one row a source, and the sum of ``tokens`` to that power.

    ``entropy`` is a share of the largest possible one. ``repeats`` limits how often the smallest
    source is passed over while the largest is passed over once.
    """
    n, low, high = totals.agg(F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not n:
        return 1.0, 0.0
    most = entropy * math.log(n)

    def fits(exponent: float, powers: float, logs: float) -> bool:
        return math.log(powers) - exponent * logs / powers <= most + 1e-12 and (high / low) ** (1 - exponent) <= repeats + 1e-12

    even, plain, powers = 0.0, 1.0, None
    for _ in range(JOBS):
        step = (plain - even) / 2**HALVINGS_PER_JOB
        tried = [even + k * step for k in range(2**HALVINGS_PER_JOB + 1)]
        power = lambda e: F.pow(F.col("tokens"), F.lit(e))
        sums = totals.agg(*(F.sum(power(e)) for e in tried), *(F.sum(power(e) * F.log("tokens")) for e in tried)).first()
        low_, high_ = 0, len(tried) - 1  # the exponent 1 always stands, also where the plain shares are more even than asked
        if fits(tried[0], sums[0], sums[len(tried)]):
            return tried[0], sums[0]
        while high_ - low_ > 1:
            middle = (low_ + high_) // 2
            low_, high_ = (low_, middle) if fits(tried[middle], sums[middle], sums[len(tried) + middle]) else (middle, high_)
        even, plain, powers = tried[low_], tried[high_], sums[high_]
    return plain, powers


def mix_sources(docs: DataFrame, entropy: float = 0.95, repeats: float = 2.0, budget: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)`` drawn to the mixed weights, once for each pass.

    Beside all columns of ``docs`` come ``_tokens``, ``_weight`` of the source, ``_pass`` (from 0) and
    ``_position``, the share of its source's budget that comes before the row's block: ordering by it
    gives the mixture. Without ``budget`` (in tokens) the largest source is passed over exactly once,
    so every row is drawn. A null source is a source of its own; empty texts are one token; repeated
    rows are drawn each.
    """
    block = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    rows = docs.withColumns({"_tokens": token_count(F.col("text")), "_block": block})
    blocks = reliable_checkpoint(rows.groupBy(F.col("source").alias("_source"), "_block").agg(F.sum("_tokens").alias("size")))
    totals = blocks.groupBy("_source").agg(F.sum("size").alias("tokens"))
    exponent, powers = find_exponent(totals, entropy, repeats)
    if budget is None:
        budget = powers * (totals.agg(F.max("tokens")).first()[0] or 1) ** (1 - exponent)
    weights = totals.withColumn("_weight", F.pow("tokens", F.lit(exponent)) / F.lit(powers or 1.0))
    weights = weights.withColumn("passes", F.round(F.col("_weight") * budget / F.col("tokens"), 9)).withColumnRenamed("_source", "of")

    order = Window.partitionBy("_source", "_pass").orderBy(F.xxhash64("_block", "_pass", F.lit(seed)), "_block")
    before = F.sum("size").over(order) - F.col("size")
    plan = (
        blocks.join(weights, F.col("_source").eqNullSafe(F.col("of")))
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))))
        .withColumn("before", before)
        .where((F.col("before") + F.col("size") / 2 <= (F.col("passes") - F.col("_pass")) * F.col("tokens")) | (F.col("_pass") + 1 <= F.col("passes")))
        .select("_source", F.col("_block").alias("_drawn"), "_weight", "_pass", ((F.col("_pass") * F.col("tokens") + F.col("before")) / (F.col("passes") * F.col("tokens"))).alias("_position"))
    )
    plan = reliable_checkpoint(plan)
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    drawn = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_drawn")))
    return drawn.drop("_source", "_drawn", "_block")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the mixture draws, in which pass and where."""
    drawn = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return drawn.select("doc_id", "source", F.col("_tokens").alias("n_tokens"), F.col("_weight").alias("weight"), F.col("_pass").alias("pass"), F.col("_position").alias("position"))
