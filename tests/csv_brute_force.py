"""Brute-force reading of landing files with Python's csv module, to test the
distributed reader against."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

from rxlake.schemas import SOURCE_NAMES

NULL_TOKENS = {"", "NULL", "null"}


def files_text(con) -> dict[str, str]:
    listed = {p for (p,) in con.execute("SELECT path FROM rx_landing_files").fetchall()}
    lines = defaultdict(list)
    for path, number, line in con.execute(
        "SELECT file_path, line_number, line FROM rx_landing_lines ORDER BY file_path, line_number"
    ).fetchall():
        lines[path].append(line)
    out = {}
    for path in listed:
        if not path.lower().endswith(".csv"):
            continue
        if path not in lines:
            continue
        text = [re.sub("\r$", "", x) for x in lines[path]]
        text[0] = text[0].lstrip("﻿")
        out[path] = "\n".join(text)
    return out


def parsed_records(con) -> list[tuple]:
    rows = []
    for path, text in files_text(con).items():
        m = re.match(r"^landing/year=([0-9]+)/", path)
        year = int(m.group(1)) if m else None
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
        for i, fields in enumerate(reader):
            if i == 0:
                continue
            fields = (fields + [None] * 22)[:22]
            fields = [None if f is None or f in NULL_TOKENS else f for f in fields]
            rows.append((path, i, year, *fields))
    return rows


COLUMNS = ["file_path", "record_number", "report_year", *SOURCE_NAMES]


COUNT_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
AMOUNT_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
COUNTS = {"tot_clms", "tot_day_suply", "tot_benes", "ge65_tot_clms", "ge65_tot_day_suply", "ge65_tot_benes"}
AMOUNTS = {"tot_30day_fills", "tot_drug_cst", "ge65_tot_30day_fills", "ge65_tot_drug_cst"}


def type_value(name, text):
    """(value, ok) for one field, by the loader's conversion rules."""
    import decimal
    import math

    if text is None:
        return None, True
    if name in COUNTS:
        if not COUNT_RE.match(text):
            return None, False
        v = int(decimal.Decimal(text).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
        return (v, True) if -(2 ** 63) <= v < 2 ** 63 else (None, False)
    if name in AMOUNTS:
        if not AMOUNT_RE.match(text):
            return None, False
        v = float(text)
        return (v, True) if math.isfinite(v) else (None, False)
    return text, True


def typed_records(con):
    """(accepted rows with file_path and record_number, rejects)."""
    good, bad = [], []
    for rec in parsed_records(con):
        path, number, year, fields = rec[0], rec[1], rec[2], rec[3:]
        values, failing = [], []
        for name, text in zip(SOURCE_NAMES, fields):
            v, ok = type_value(name, text)
            values.append(v)
            if not ok:
                failing.append(name)
        if failing:
            bad.append((path, number, year, tuple(failing), fields[SOURCE_NAMES.index("tot_clms")],
                        fields[SOURCE_NAMES.index("tot_drug_cst")]))
        else:
            good.append((path, number, year, *values))
    return good, bad
