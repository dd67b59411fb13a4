"""Samples of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same ones for the same seed and rows.

    Rows are drawn in order of a seeded hash. Counts of the hashes by their length in bits give a
    threshold that at least ``n`` rows and few others stay below, so the table is read twice but not
    shuffled. Repeated rows are drawn as often as they occur, at most.
    """
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]), 1)
    lengths = df.groupBy(F.length(F.bin(number)).alias("bits")).count().orderBy("bits").collect()
    reached, bits = 0, 63
    for row in lengths:
        reached += row["count"]
        if reached >= n:
            bits = row["bits"]
            break
    return df.where(F.length(F.bin(number)) <= bits).orderBy(number).limit(n)
