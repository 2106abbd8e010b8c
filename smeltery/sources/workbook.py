"""Decoding of ``.xlsx``/``.xlsm`` workbooks into typed cells.

Files are read with Spark's ``binaryFile`` source; each row carries one whole
workbook (a zip archive is not splittable), and ``mapInPandas`` decodes it on
an executor with the standard library's zip and XML readers: shared and
inline strings, cached formula results, date styles and the 1900/1904 date
systems. Blank cells produce no row; a file that cannot be decoded gives one
row of the kind ``unreadable`` with the error as its text.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = ("workbook string, workbook_mtime timestamp_ntz, sheet string, sheet_idx int, row int, col int, "
                "kind string, text string, num double, ts timestamp_ntz")
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_TOKENS = re.compile(r"[dmyhs]", re.I)


def _col_number(ref: str) -> tuple[int, int]:
    m = re.match(r"([A-Z]+)(\d+)", ref)
    letters, digits = m.group(1), m.group(2)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return int(digits), n


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", ""))
        custom[int(nf.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def decode_workbook(name: str, mtime, content: bytes) -> list[tuple]:
    """Typed cells of every sheet of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    epoch = datetime(1904, 1, 1) if pr is not None and pr.get("date1904") in ("1", "true") else datetime(1899, 12, 30)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
    dates = _date_styles(z)
    out = []
    for idx, sh in enumerate(wb.findall("m:sheets/m:sheet", NS), start=1):
        target = targets[sh.get(f"{{{NS['r']}}}id")].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(z.read(path))
        for c in root.iter(f"{{{NS['m']}}}c"):
            row, col = _col_number(c.get("r"))
            t = c.get("t", "n")
            v = c.find("m:v", NS)
            val = v.text if v is not None else None
            if t == "inlineStr":
                is_ = c.find("m:is", NS)
                txt = "".join(x.text or "" for x in is_.iter(f"{{{NS['m']}}}t")) if is_ is not None else None
                out.append((name, mtime, sh.get("name"), idx, row, col, "text", txt, None, None))
                continue
            if val is None:
                continue
            if t == "s":
                out.append((name, mtime, sh.get("name"), idx, row, col, "text", shared[int(val)], None, None))
            elif t in ("str",):
                out.append((name, mtime, sh.get("name"), idx, row, col, "text", val, None, None))
            elif t == "b":
                out.append((name, mtime, sh.get("name"), idx, row, col, "bool", val, None, None))
            elif t == "e":
                out.append((name, mtime, sh.get("name"), idx, row, col, "error", val, None, None))
            else:
                num = float(val)
                if int(c.get("s", "0")) in dates:
                    ts = epoch + timedelta(days=num)
                    out.append((name, mtime, sh.get("name"), idx, row, col, "datetime", None, None, ts))
                else:
                    out.append((name, mtime, sh.get("name"), idx, row, col, "number", None, num, None))
    return out


def _decode_batches(batches):
    cols = ["workbook", "workbook_mtime", "sheet", "sheet_idx", "row", "col", "kind", "text", "num", "ts"]
    for pdf in batches:
        for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
            name, saved = path.rsplit("/", 1)[-1], pd.Timestamp(mtime).to_pydatetime()
            try:
                rows = decode_workbook(name, saved, content)
            except (zipfile.BadZipFile, KeyError, ValueError, IndexError, ET.ParseError) as exc:
                rows = [(name, saved, None, None, None, None, "unreadable", f"{type(exc).__name__}: {exc}", None, None)]
            yield pd.DataFrame(rows, columns=cols).astype({"sheet_idx": "Int32", "row": "Int32", "col": "Int32"})


def workbook_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The ``.xlsx``/``.xlsm`` files at ``paths`` (files, folders or globs)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xXmM]")
            .option("recursiveFileLookup", "true").load(paths))


def decoded(files: DataFrame) -> DataFrame:
    """Typed cells of workbook files."""
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                        "content").mapInPandas(_decode_batches, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Typed cells of the ``.xlsx``/``.xlsm`` files at ``paths``."""
    return decoded(workbook_files(spark, paths))
