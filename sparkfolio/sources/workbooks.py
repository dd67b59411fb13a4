"""Bulk ingest of spreadsheet workbooks (Office Open XML) into typed tables.

Each workbook is one row of a ``binaryFile`` scan; a pandas function parses its first sheet (zip
archive, shared strings, sheet XML) inside the task, so many workbooks are read in parallel and
no workbook passes through the driver. Cells arrive as text and are cast by Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def snake_case(name: str) -> str:
    """'Billing Amount (Rs.)' -> 'billing_amount_rs'; ' Zone' -> 'zone'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text cells (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                val = None if v is None else v.text
                if kind == "s" and val is not None:
                    val = shared[int(val)]
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def typed_cell(name: str, kind: DataType) -> F.Column:
    """A text cell as ``kind``; spreadsheets may store whole numbers with a fraction or exponent (115.0, 1.15E2)."""
    text = F.col(f"`{name}`")
    if not isinstance(kind, IntegralType):
        return text.cast(kind)
    number = text.try_cast("double")
    return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number.cast(kind)), text.cast(kind))


def read_workbooks(spark: SparkSession, pattern: str, schema: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Every workbook matching ``pattern``, first sheet, header row renamed to snake case.

    ``headers`` maps display names to column names where snake case alone does not give the
    schema's names. Returns one row per data row across all workbooks, cast to ``schema``.
    """
    struct = StructType.fromDDL(schema)
    names = [f.name for f in struct.fields]
    mapping = {k.strip(): v for k, v in (headers or {}).items()}
    text_schema = ", ".join(f"`{n}` string" for n in names)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [mapping.get((h or "").strip(), snake_case(h or "")) for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                data = {n: [r[pos[n]] if n in pos and pos[n] < len(r) else None for r in rows[1:]] for n in names}
                yield pd.DataFrame(data, columns=names)

    files = spark.read.format("binaryFile").load(pattern).select("content")
    text = files.mapInPandas(parse, text_schema)
    return text.select(*[typed_cell(f.name, f.dataType).alias(f.name) for f in struct.fields])
