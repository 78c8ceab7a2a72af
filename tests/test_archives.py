"""Archive unpacking and CSV parsing against a plain-Python reading of the same zips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import struct
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from support import data_dir

from pricefold.operators import cleaning
from pricefold.plans import pipelines

FIELDS = ["name_original", "name", "type", "color", "location", "date", "unit",
          "maximum", "minimum", "average"]


def brute_lines(path: str, content: bytes):
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if info.filename.endswith("/") or not info.filename.lower().endswith(".csv"):
                continue
            text = zf.read(info).decode("utf-8")
            if text.startswith("﻿"):
                text = text[1:]
            parts = re.split(r"\r?\n", text)
            if text.endswith("\n"):
                parts = parts[:-1]
            for i, line in enumerate(parts, start=1):
                if i > 1 and line != "":
                    out.append((path, info.filename, i, line))
    return out


def _price(text):
    if text is None or text == "":
        return None
    if text == "NaN":
        return float("nan")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def _date(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def brute_parse(line: str):
    fields = next(csv.reader([line]))
    fields = (fields + [None] * 10)[:10]
    fields = [None if f == "" else f for f in fields]
    typed = dict(zip(FIELDS, fields))
    typed["date"] = _date(typed["date"])
    for c in ("maximum", "minimum", "average"):
        typed[c] = _price(typed[c])
    return tuple(typed[c] for c in FIELDS)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _archive_table(spark, scale):
    folder = data_dir() / scale
    return spark.read.parquet(str(folder / "quote_archives.parquet"))


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


# Made-up price boards with the dirt real boards carry.
BOARD_A = (
    "﻿Label,Commodity,Variety,Colour,Place,Day,Unit,High,Low,Mean\r\n"
    "Tomato Big(Hill),Tomato,Big,,Hill,2023-1-5,Kg,40,30,35\r\n"
    "\r\n"
    '"Bean, ""French""",Bean,,,Hill,2023/01/05,Kg,Rs 40,"1,250",NaN\r\n'
    "Okra,Okra\r\n"
    "Onion Dry,Onion,Dry,,,1/5/2023,Kg,50,44,47,extra,fields\r\n"
).encode("utf-8")
BOARD_B = "name_original,name\nCarrot,Carrot,,,Local,2023-02-30,Kg,1,2,3\n\n".encode("utf-8")


def test_archive_master_ignores_archive_order(spark):
    table = _archive_table(spark, "sf0.01")
    rows = pipelines.parse_archives(table).select(*FIELDS)
    shuffled = pipelines.parse_archives(table.orderBy(F.rand(7)).repartition(3)).select(*FIELDS)
    a, b = cleaning.master_table(rows), cleaning.master_table(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
