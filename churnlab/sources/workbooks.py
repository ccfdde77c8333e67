"""Bulk ingest of spreadsheet workbooks (first sheet, header in row 1).

Each workbook is one ``binaryFile`` row; the files are decoded on the
executors with the standard library (zip + XML), one task per file, and the
cells come back as text.  Typing to the target schema is done afterwards by
Spark with ``try_cast``, so a value that does not parse becomes NULL instead
of failing the load.  Nothing passes through the driver.
"""

from __future__ import annotations

import io
import logging
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.sources import storage

log = logging.getLogger(__name__)

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """Plain text or rich-text runs; phonetic guides are not part of the cell's text."""
    return "".join(t.text or "" for t in [*el.findall(f"{NS}t"), *el.findall(f"{NS}r/{NS}t")])


def first_sheet_name(zf: zipfile.ZipFile) -> str:
    """Path of the first worksheet, following the workbook's relationships."""
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find(f"{NS}sheets/{NS}sheet")
        rid = sheet.get(f"{REL_NS}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else posixpath.normpath(posixpath.join("xl", target))
                if path in names:
                    return path
    except KeyError:
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    if not sheets:
        raise ValueError("workbook has no worksheet")
    return sheets[0]


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (None for empty cells)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{NS}si"):
            shared.append(_text(si))
    rows = []
    with zf.open(first_sheet_name(zf)) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{NS}row":
                continue
            cells = {}
            at = -1
            for c in el.iter(f"{NS}c"):
                # a cell without a reference follows the one before it
                at = column_index(c.get("r")) if c.get("r") else at + 1
                kind = c.get("t")
                inline = c.find(f"{NS}is")
                if kind == "inlineStr" and inline is not None:
                    val = _text(inline)
                else:
                    v = c.find(f"{NS}v")
                    if v is None:
                        continue
                    val = shared[int(v.text)] if kind == "s" else v.text
                cells[at] = val
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
            el.clear()
    return rows


def _decode(batches, columns: list, file_col: str):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = read_first_sheet(bytes(content))
            if not rows:
                continue
            header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
            pos = {h: i for i, h in enumerate(header) if h}
            out = {c: [(r[pos[c]] if c in pos and pos[c] < len(r) else None) for r in rows[1:]] for c in columns}
            out[file_col] = [posixpath.basename(path)] * (len(rows) - 1)
            yield pd.DataFrame(out, columns=columns + [file_col])


def _typed(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        # ISO text, or an Excel serial day number
        serial = col.try_cast("double")
        from_serial = F.timestamp_micros(F.round((serial - F.lit(25569.0)) * F.lit(86400e6)).cast("bigint"))
        parsed = F.coalesce(col.try_cast("timestamp_ntz"), from_serial.cast("timestamp_ntz"))
        return parsed.cast(dtype.simpleString())
    return col.try_cast(dtype)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType,
                   file_col: str = "source_file", pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook in a folder as one typed table; the file name goes in ``file_col``.

    A missing folder is an error, and so is a file that cannot be decoded (the
    task fails), never an empty result.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"workbook folder not found: {folder}")
    columns = [f.name for f in schema.fields if f.name != file_col]
    # executors need only the standard library and pandas: the decoder travels with the task
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns + [file_col]])
    cells = files.select("path", "content").mapInPandas(
        lambda it: _decode(it, columns, file_col), text_schema)
    return cells.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def load_workbooks(spark: SparkSession, folder: str, schema: T.StructType, stage: str) -> DataFrame:
    """Decode a folder of workbooks once into a stage table, log its size and return it."""
    read_workbooks(spark, folder, schema).write.mode("overwrite").parquet(stage)
    loaded = spark.read.parquet(stage)
    log_shape(loaded)
    return loaded


def log_shape(df: DataFrame) -> tuple[int, int]:
    """Row and column counts of a loaded table, logged."""
    n = df.count()
    log.info("loaded %d rows and %d columns", n, len(df.columns))
    return n, len(df.columns)
