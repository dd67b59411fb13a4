"""Feature engineering: encodings, indicator columns, scaling and binning.

Fitted state (category levels, means, bounds) is small and is collected once; applying it is a
narrow projection. Scalers follow the population-deviation and constant-column conventions the
jobs rely on, which differ from MLlib's own scalers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions.stats import chi2_pvalue

# A category domain small enough to be held as levels.
MAX_LEVELS = 10_000


def one_hot_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted non-null levels of each column (one aggregate for all columns).

    Their number is estimated first, so no column with far too many values is gathered.
    """
    estimate = df.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in cols]).first()
    for c in cols:
        if estimate[c] > 2 * MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in cols]).first()
    levels = {c: list(row[c] or []) for c in cols}
    for c, vals in levels.items():
        if len(vals) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
    return levels


def indicator_names(levels: dict[str, list], drop_first: bool = True) -> dict[str, tuple[str, object]]:
    """Name of each indicator column, with the column and level that it stands for.

    A name is ``{col}_{level}`` with characters other than letters, digits and '_' replaced by '_'.
    Where an earlier level has that name already, the next free number is added.
    """
    names: dict[str, tuple[str, object]] = {}
    for c, values in levels.items():
        for value in values[1:] if drop_first else values:
            plain = name = re.sub(r"[^0-9A-Za-z_]", "_", f"{c}_{value}")
            number = 2
            while name in names:
                name, number = f"{plain}_{number}", number + 1
            names[name] = (c, value)
    return names


def one_hot(df: DataFrame, levels: dict[str, list], drop_first: bool = True) -> DataFrame:
    """Replace each column by 0/1 indicators, named by :func:`indicator_names`; NULL gives all zeros."""
    indicators = {n: F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for n, (c, v) in indicator_names(levels, drop_first).items()}
    return df.select(*[c for c in df.columns if c not in levels], *[i.alias(n) for n, i in indicators.items()])


def binary_flag(df: DataFrame, cols: Sequence[str], true_value: str = "yes") -> DataFrame:
    """1 where the value equals ``true_value``, else 0 (NULL included)."""
    return df.withColumns({c: F.col(c).eqNullSafe(F.lit(true_value)).cast("int") for c in cols})


def label_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes 0..k-1 in ascending text order of each column's distinct non-null values."""
    levels = one_hot_levels(df, cols)
    out = df
    for c, vals in levels.items():
        mapping = F.create_map(*[x for i, v in enumerate(vals) for x in (F.lit(v), F.lit(i))])
        out = out.withColumn(c, F.try_element_at(mapping, F.col(c)).cast("int"))
    return out


def map_encode(df: DataFrame, mapping: dict[str, dict], strict: bool = True) -> DataFrame:
    """Explicit codes per column; with ``strict`` an unmapped non-null value fails the job."""
    out = df
    for c, codes in mapping.items():
        m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
        coded = F.try_element_at(m, F.col(c))
        if strict:
            coded = F.when(
                F.col(c).isNotNull() & coded.isNull(),
                F.raise_error(F.concat(F.lit(f"unmapped value in {c}: "), F.col(c))),
            ).otherwise(coded)
        out = out.withColumn(c, coded.cast("int"))
    return out


def standard_scale_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / population std; a constant column becomes 0."""
    return df.withColumns(
        {c: ((F.col(c) - F.lit(m)) / F.lit(s)) if s else F.lit(0.0) for c, (m, s) in params.items()}
    )


def min_max_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def min_max_scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - min) / (max - min); a constant column becomes 0."""
    return df.withColumns(
        {
            c: ((F.col(c) - F.lit(lo)) / F.lit(hi - lo)) if hi is not None and lo is not None and hi != lo else F.lit(0.0)
            for c, (lo, hi) in params.items()
        }
    )


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Right-closed equal-width edges with the lowest edge lowered by 0.1% of the range."""
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    edges[0] = lo - 0.001 * (hi - lo)
    return edges


def bin_by_edges(value, edges: Sequence[float], right: bool = True) -> F.Column:
    """Index of the bin (edges[b], edges[b+1]] holding the value (left-closed when not ``right``)."""
    expr = None
    for b in range(len(edges) - 1):
        lo, hi = F.lit(edges[b]), F.lit(edges[b + 1])
        cond = (value > lo) & (value <= hi) if right else (value >= lo) & (value < hi)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr


def chi2_select(df: DataFrame, features: Sequence[str], label: str, alpha: float = 0.05) -> DataFrame:
    """Score non-negative features by chi-square of class-wise sums against class share times total.

    One aggregate gives each feature's sum per class; the statistic, its p-value (classes - 1
    degrees of freedom) and ``selected = round(p, 3) < alpha`` follow on that small result.
    """
    sums = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"), *[F.sum(F.col(f).cast("double")).alias(f) for f in features])
    long = sums.unpivot([label, "__n"], list(features), "feature", "obs")
    per = long.groupBy("feature").agg(
        F.collect_list(F.struct(F.col("__n").cast("double").alias("n"), F.col("obs").alias("o"))).alias("cls"),
        F.sum("obs").alias("total"),
        F.sum("__n").cast("double").alias("rows"),
    )
    stat = F.aggregate(
        "cls", F.lit(0.0),
        lambda acc, x: acc + (x["o"] - x["n"] / F.col("rows") * F.col("total")) ** 2 / (x["n"] / F.col("rows") * F.col("total")),
    )
    scored = per.select("feature", F.when(F.col("total") != 0, stat).alias("chi2"), (F.size("cls") - 1).alias("dof"))
    scored = scored.withColumn("p_value", chi2_pvalue(F.col("chi2"), F.col("dof").cast("double")))
    return scored.select(
        "feature", "chi2", "p_value", F.coalesce(F.round("p_value", 3) < alpha, F.lit(False)).alias("selected")
    )
