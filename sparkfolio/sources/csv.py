"""Delimited text readers and writers with declared schemas and a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = ",", required: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Headerless delimited lines parsed with given names and types.

    Returns (well-formed rows, quarantine of raw lines). A line is malformed when a field does not
    parse as its type, fields are missing or extra, or a required field is empty.
    """
    struct = StructType.fromDDL(schema)
    names = [f.name for f in struct.fields]
    required = names if required is None else required
    lines = spark.read.text(path)
    parsed = lines.select(
        "value",
        F.from_csv("value", schema, {"sep": sep, "mode": "PERMISSIVE"}).alias("r"),
        F.size(F.split("value", sep)).alias("__fields"),
    )
    ok = F.col("__fields") == len(names)
    for c in required:
        ok = ok & F.col(f"r.{c}").isNotNull()
    good = parsed.where(ok).select(*[F.col(f"r.{c}").alias(c) for c in names])
    bad = parsed.where(~ok).select(F.col("value").alias("raw_line"))
    return good, bad


#: Stands for an empty field while it is parsed, so that it can be told from a pair of quotes.
MISSING = "\x00missing\x00"


def read_headed_csv(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Rows of comma-separated files that each begin with a header line, columns matched by name in each file.

    Fields may hold separators, doubled quotes and line breaks when quoted. An empty field is null, a
    pair of quotes an empty text. Types are those of ``schema``; a value that isn't one fails the job.
    Since a quoted text may go on over lines, one task reads one file: deliver large tables as many files.
    """
    fields = StructType.fromDDL(schema).fields
    names = [f.name for f in fields]
    raw = ", ".join(f"`{k}` string" for k in range(len(names)))
    options = {"sep": sep, "encoding": encoding, "quote": '"', "escape": '"', "multiLine": True, "mode": "FAILFAST", "nullValue": MISSING}
    values = F.array(*(F.col(str(k)) for k in range(len(names)))).alias("values")
    lines = spark.read.schema(raw).options(**options).csv(path).select(values, F.col("_metadata.file_path").alias("file"))
    is_header = F.array_sort("values") == F.array(*(F.lit(n) for n in sorted(names)))
    headers = lines.where(is_header).groupBy("file").agg(F.first("values").alias("header"))
    rows = lines.where(~F.coalesce(is_header, F.lit(False))).join(headers, "file")
    return rows.select(*(F.get("values", F.array_position("header", f.name).cast("int") - 1).cast(f.dataType).alias(f.name) for f in fields))


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    df.write.option("header", header).csv(path)
