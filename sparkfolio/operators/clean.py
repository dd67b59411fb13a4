"""Cleaning: imputation, IQR fences (at once or column by column) and outlier nulling.

Fences and fill values are statistics of a whole column, computed by one aggregate and folded
into the following filter as literals, so applying them is a narrow filter on the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sparkfolio.operators.profile import exact_percentiles


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float]]:
    """[Q1 - k IQR, Q3 + k IQR] per column, quartiles linearly interpolated, NULLs ignored."""
    rows = exact_percentiles(df, cols, [0.25, 0.75]).collect()
    q = {}
    for r in rows:
        q.setdefault(r["column"], {})[r["i"]] = r["value"]
    fences = {}
    for c in cols:
        if c in q and q[c].get(0) is not None:
            q1, q3 = q[c][0], q[c][1]
            fences[c] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return fences


def within(c: str, fence: tuple[float, float]) -> F.Column:
    """True when the value lies inside the fence, or is NULL."""
    lo, hi = fence
    return F.col(c).isNull() | F.col(c).between(F.lit(lo), F.lit(hi))


def iqr_filter(df: DataFrame, cols: Sequence[str], k: float = 1.5, fit_on: DataFrame | None = None) -> DataFrame:
    """Drop rows with any column outside its fences; all fences come from one snapshot."""
    fences = iqr_fences(fit_on if fit_on is not None else df, cols, k)
    cond = F.lit(True)
    for c, f in fences.items():
        cond = cond & within(c, f)
    return df.where(cond)


def iqr_filter_sequential(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Column by column, recompute the fences on the rows left so far and drop rows outside."""
    out = df
    for c in cols:
        fences = iqr_fences(out, [c], k)
        if c in fences:
            out = out.where(within(c, fences[c]))
    return out


def iqr_nullify(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Set values outside the fences to NULL and keep the rows."""
    fences = iqr_fences(df, [col], k)
    if col not in fences:
        return df
    lo, hi = fences[col]
    return df.withColumn(col, F.when(F.col(col).between(F.lit(lo), F.lit(hi)), F.col(col)))


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value per column; ties go to the smallest value."""
    row = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    modes = mode_values(df, cols)
    return df.fillna({c: v for c, v in modes.items() if v is not None})


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with the column mean (unrounded); integer columns become doubles."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(row[c])) for c in cols})


def columns_of_type(df: DataFrame, *kinds: type[DataType]) -> list[str]:
    """Names of the columns whose type is one of ``kinds`` or derived from it, in table order."""
    return [field.name for field in df.schema if isinstance(field.dataType, kinds)]
