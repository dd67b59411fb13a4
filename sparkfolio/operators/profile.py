"""Profiling: overviews, null and duplicate reports, summary statistics, frequencies and shapes.

Reports are long-format DataFrames. Every statistic of a table is computed in as few passes as
possible: one aggregate for all columns instead of one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.session import reliable_checkpoint


def long_values(df: DataFrame, cols: Sequence[str], value_type: str = "double", ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (``column``, ``value``) rows, NULL values kept."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), "column", "value")


def exact_percentiles(df: DataFrame, cols: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """Linearly interpolated percentiles (position (n - 1) p) of each column, NULLs ignored.

    Selection by rank, without gathering a column's values in one place: values are counted per
    (column, value) with map-side combining, the distinct values are range-partitioned in value
    order and given running counts (per-partition totals, then offsets), and every distinct value
    emits only the target ranks it covers. The final aggregate holds two values per percentile.
    Returns (``column``, ``i``, ``p``, ``value``) with ``i`` the index of ``p`` in ``ps``.
    """
    spark = df.sparkSession
    counted = (
        long_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = counted.repartitionByRange(n_parts, "column", "value").withColumn("__pid", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    totals = ranged.groupBy("__pid", "column").agg(F.sum("freq").alias("__tot")).collect()
    sizes: dict[str, int] = {}
    offsets = []
    for r in sorted(totals, key=lambda r: (r["column"], r["__pid"])):
        offsets.append((r["__pid"], r["column"], sizes.get(r["column"], 0)))
        sizes[r["column"]] = sizes.get(r["column"], 0) + int(r["__tot"])
    off_df = spark.createDataFrame(offsets or [(0, "", 0)], "__pid int, column string, __off long")
    inside = Window.partitionBy("__pid", "column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = ranged.join(F.broadcast(off_df), ["__pid", "column"], "left").select(
        "column", "value", (F.sum("freq").over(inside) + F.coalesce("__off", F.lit(0))).alias("__after"), "freq",
    ).withColumn("__before", F.col("__after") - F.col("freq"))
    targets, fracs = {}, []
    for c, n in sizes.items():
        entries = []
        for i, p in enumerate(ps):
            pos = (n - 1) * float(p)
            lo = math.floor(pos)
            entries.append((i, lo, min(lo + 1, n - 1), pos - lo))
        targets[c] = entries
        fracs += [(c, i, float(p), frac) for i, p, (_, _, _, frac) in zip(range(len(ps)), ps, entries)]
    if not targets:
        return spark.createDataFrame([], "column string, i int, value double, p double")
    tmap = F.create_map(*[
        x for c, entries in targets.items()
        for x in (F.lit(c), F.array(*[F.struct(F.lit(i).alias("i"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                                      for i, lo, hi, _ in entries]))
    ])
    def hit(r):
        return (r >= F.col("__before")) & (r < F.col("__after"))

    picked = cum.select(
        "column", "value", F.explode(F.filter(F.element_at(tmap, F.col("column")), lambda t: hit(t["lo"]) | hit(t["hi"]))).alias("t"),
        "__before", "__after",
    ).select(
        "column", F.col("t.i").alias("i"),
        F.when(hit(F.col("t.lo")), F.col("value")).alias("v_lo"),
        F.when(hit(F.col("t.hi")), F.col("value")).alias("v_hi"),
    )
    ends = picked.groupBy("column", "i").agg(F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"))
    frac_df = spark.createDataFrame(fracs, "column string, i int, p double, frac double")
    return ends.join(F.broadcast(frac_df), ["column", "i"]).select(
        "column", F.col("i").cast("int").alias("i"),
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"), "p",
    )


def percentile_table(df: DataFrame, cols: Sequence[str], ps: Sequence[float], labels: Sequence) -> DataFrame:
    """One row per percentile label with one column per input column."""
    long = exact_percentiles(df, cols, ps)
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("i") + 1)
    return (
        long.withColumn("p", label_of)
        .groupBy("p")
        .pivot("column", list(cols))
        .agg(F.first("value"))
        .select("p", *cols)
    )


def approx_percentile_table(
    df: DataFrame, cols: Sequence[str], ps: Sequence[float], labels: Sequence, accuracy: int = 10_000
) -> DataFrame:
    """One-pass approximate percentiles: rank error at most n / ``accuracy``; values are real."""
    arr = F.array(*[F.lit(float(p)) for p in ps])
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(c) for c in cols])
    zipped = F.arrays_zip(F.array(*[F.lit(x) for x in labels]).alias("p"), *[F.col(c).alias(c) for c in cols])
    return row.select(F.explode(zipped).alias("z")).select(
        F.col("z.p").alias("p"), *[F.col(f"z.{c}").alias(c) for c in cols]
    )


def table_overview(df: DataFrame, table: str) -> DataFrame:
    """Per column: table, column, 1-based position, type as read, row count and non-null count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(cols)])
    meta = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                     F.lit(df.schema[c].dataType.simpleString()).alias("type"), F.col(f"nn{i}").alias("non_null"))
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.col("__rows").alias("rows"), F.explode(meta).alias("m")).select(
        F.lit(table).alias("table"),
        F.col("m.column").alias("column"),
        F.col("m.position").cast("int").alias("position"),
        F.col("m.type").alias("type"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("m.non_null").cast("bigint").alias("non_null"),
    )


def null_report(df: DataFrame, table: str) -> DataFrame:
    """Null count and percent of the same table's rows per column, ranked by nulls descending."""
    ov = table_overview(df, table)
    nulls = ov.withColumn("nulls", F.col("rows") - F.col("non_null"))
    w = Window.partitionBy("table").orderBy(F.col("nulls").desc(), F.col("position"))
    return nulls.select(
        "table",
        "column",
        "nulls",
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(100.0 * F.col("nulls") / F.col("rows")).alias("percent"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def duplicate_summary(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal to NULLs), surplus rows and whether any repeat."""
    distinct = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return distinct.agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    ).select(
        F.lit(table).alias("table"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus"),
        ((F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")) > 0).alias("has_duplicates"),
    )


def duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Each repeated row (or key) once, with its occurrences and surplus = occurrences - 1."""
    keys = list(subset or df.columns)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .withColumn("surplus", F.col("occurrences") - 1)
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max per column, NULLs ignored."""
    long = long_values(df, cols).where(F.col("value").isNotNull())
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_percentiles(df, cols, [0.25, 0.5, 0.75]).groupBy("column").pivot("i", [0, 1, 2]).agg(F.first("value"))
    qs = qs.select("column", F.col("0").alias("q25"), F.col("1").alias("q50"), F.col("2").alias("q75"))
    return basic.join(qs, "column", "left").select(
        "column", F.col("count").cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest) and its count."""
    counted = (
        long_values(df, cols, "string")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )


def shape_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (the usual sample estimators) per column."""
    long = long_values(df, cols).where(F.col("value").isNotNull())
    agg = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.stddev_pop("value").alias("sd"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
    )
    n = F.col("n").cast("double")
    varies = F.col("sd") > 0
    skew = F.when(varies & (n > 2), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(varies & (n > 3), ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select("column", F.col("n").cast("bigint").alias("n"), skew.alias("skewness"), kurt.alias("kurtosis"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value of ``col``; shares sum to 1."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return counts.select(col, F.col("count").cast("bigint").alias("count"), (F.col("count") / total).alias("share"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's values with their counts, NULL being one value."""
    return long_values(df, cols, "string").groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def corr_pairs(df: DataFrame, cols: Sequence[str], ordered: bool = False, diagonal: bool = False) -> DataFrame:
    """Pearson correlation per column pair over rows where both values are present.

    All pairs come from one aggregate of co-moments; a constant column or fewer than two rows
    gives NULL instead of an error. Returns (``var1``, ``var2``, ``n``, ``corr``).
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + (0 if diagonal else 1):]]
    exprs = []
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        exprs += [
            F.regr_count(y, x).alias(f"n{k}"),
            F.regr_sxy(y, x).alias(f"sxy{k}"),
            F.regr_sxx(y, x).alias(f"sxx{k}"),
            F.regr_syy(y, x).alias(f"syy{k}"),
        ]
    row = df.agg(*exprs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}"))
        corr = F.when((F.col(f"n{k}") >= 2) & (denom > 0), F.col(f"sxy{k}") / denom)
        structs.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), F.col(f"n{k}").cast("bigint").alias("n"), corr.alias("corr")))
        if ordered and a != b:
            structs.append(F.struct(F.lit(b).alias("var1"), F.lit(a).alias("var2"), F.col(f"n{k}").cast("bigint").alias("n"), corr.alias("corr")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def equal_width_histogram(values: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width counts from each group's min to max; left-closed, the maximum in the last bin.

    Empty bins are included; when all values are equal, bin 0 holds them. Returns
    (*by, ``bin``, ``low``, ``high``, ``count``). The bounds table has one row per group and is
    joined on the group keys.
    """
    by = list(by)
    keys = by or ["__all"]
    if not by:
        values = values.withColumn("__all", F.lit(0))
    bounds = values.groupBy(*keys).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    spine = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).select(
        *keys,
        "bin",
        (F.col("__lo") + F.col("bin") * width).alias("low"),
        F.when(F.col("bin") == bins - 1, F.col("__hi")).otherwise(F.col("__lo") + (F.col("bin") + 1) * width).alias("high"),
    )
    # dividing last keeps a value that lies on a bin's edge in that bin
    raw_bin = F.floor((F.col(value) - F.col("__lo")) * bins / (F.col("__hi") - F.col("__lo")))
    binned = values.where(F.col(value).isNotNull()).join(bounds, keys, "inner").select(
        *keys,
        F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    return spine.join(counts, [*keys, "bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"), "low", "high", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
