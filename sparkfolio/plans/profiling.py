"""Data-quality reports over every raw input table: overview, nulls and repeated rows.

Each table is profiled by one aggregate (all column counts at once); the per-table results are
unioned into one long report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.operators.profile import duplicate_summary, null_report as null_report_of, table_overview as overview_of
from sparkfolio.sources.tables import RAW_TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: position, type as read, row count and non-null count."""
    return _union([overview_of(read_table(spark, root, t), t) for t in RAW_TABLES])


def null_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: nulls, percent of that table's rows, and rank by nulls."""
    return _union([null_report_of(read_table(spark, root, t), t) for t in RAW_TABLES])


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, distinct rows, surplus repeats and whether any row repeats."""
    return _union([duplicate_summary(read_table(spark, root, t), t) for t in RAW_TABLES])


_DUCK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double",
               "TIMESTAMP": "timestamp_ntz", "FLOAT": "float"}


def _overview_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS "table", c.column_name AS "column", c.ordinal_position::INT AS position,
       CASE c.data_type {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in _DUCK_TYPES.items())} ELSE lower(c.data_type) END AS type,
       (SELECT count(*) FROM {table})::BIGINT AS rows, nn.non_null::BIGINT AS non_null
FROM information_schema.columns c
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME col VALUE non_null) nn
  ON nn.col = c.column_name
WHERE c.table_name = '{table}'"""


TABLE_OVERVIEW_SQL = "\nUNION ALL".join(_overview_sql(t) for t in RAW_TABLES)

NULL_REPORT_SQL = f"""
WITH o AS ({TABLE_OVERVIEW_SQL})
SELECT "table", "column", (rows - non_null)::BIGINT AS nulls,
       CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * (rows - non_null) / rows END AS percent,
       row_number() OVER (PARTITION BY "table" ORDER BY rows - non_null DESC, position)::INT AS rank
FROM o
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS "table", (SELECT count(*) FROM {t})::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS surplus,
       (SELECT count(*) FROM {t}) > (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS has_duplicates"""
    for t in RAW_TABLES
)
