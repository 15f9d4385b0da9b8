"""Plain-Python versions of the parsing rules, used to check the Spark plans.

They work row by row on collected test tables, which is only sensible for the
small tables the tests use.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

SCRIPT = re.compile(r"<!--.*?-->|<script\b[^>]*>(.*?)</script\s*>", re.S | re.I)
SUMMARY = re.compile(r"et\.rsStat\.primaryData\s*=\s*(\[.*?\]);")
SERIES = re.compile(r"et\.rsStat\.tooltipData\s*=\s*(\[[\s\S]*?\]);")
JSDATE = re.compile(r"new Date\((\d+),(\d+),(\d+)\)")


def is_ok(row) -> bool:
    return row["status"] is not None and 200 <= row["status"] <= 299 and bool(row["body"])


def ok_pages(rows):
    seen = {}
    for r in rows:
        if is_ok(r) and r["fetch_id"] not in seen:
            seen[r["fetch_id"]] = r
    return list(seen.values())


def stem_train(path: str) -> str:
    stem = path.rsplit("/", 1)[-1]
    if stem.endswith(".html"):
        stem = stem[: -len(".html")]
    return stem.rsplit("_", 1)[-1]


def scripts(html: str) -> list[str]:
    return [m.group(1) for m in SCRIPT.finditer(html) if m.group(1)]


def first_with(bodies, marker):
    for b in bodies:
        if marker in b:
            return b
    return None


def payloads(html: str):
    bodies = scripts(html)
    s = first_with(bodies, "primaryData")
    t = first_with(bodies, "tooltipData")
    sm = SUMMARY.search(s) if s is not None else None
    tm = SERIES.search(t) if t is not None else None
    return (sm.group(1) if sm else None), (tm.group(1) if tm else None)


def js_to_json(text: str) -> str:
    """Rewrite single-quoted strings as JSON strings; everything else is kept."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "'\"":
            j, buf = i + 1, []
            while j < n and text[j] != c:
                if text[j] == "\\" and j + 1 < n:
                    buf.append(text[j : j + 2])
                    j += 2
                    continue
                buf.append(text[j])
                j += 1
            inner = "".join(buf)
            if c == "'":
                inner = inner.replace('"', '\\"').replace("\\'", "'")
            out.append('"' + inner + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def decode(payload: str | None, dates: bool = False):
    if payload is None:
        return None
    text = payload
    if dates:
        text = JSDATE.sub(lambda m: f"'js-date:{m.group(1)},{m.group(2)},{m.group(3)}'", text)
    try:
        value = json.loads(js_to_json(text))
    except ValueError:
        return None
    if not isinstance(value, list) or any(r is not None and not isinstance(r, list) for r in value):
        return None
    return value


def cell_text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer() and not math.isinf(v):
        return None if math.isnan(v) else repr(v)
    return str(v)


def number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return f if math.isfinite(f) else None
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(v), re.ASCII):
        return None
    f = float(v)
    return f if math.isfinite(f) else None


def js_date(v):
    m = re.fullmatch(r"js-date:(\d+),(\d+),(\d+)", v) if isinstance(v, str) else None
    if not m:
        return None
    y, mo, d = (int(x) for x in m.groups())
    try:
        return dt.date(y, mo + 1, d)
    except ValueError:
        return None


def label(h):
    return str(h["label"]) if isinstance(h, dict) and h.get("label") is not None else None


def series_rows(table):
    """(row_seq, date, stations, delays) of valid rows of a decoded series."""
    if not table:
        return []
    stations = [label(h) for h in (table[0] or [])[1:]]
    out = []
    for seq, row in enumerate(table[1:]):
        if row is None:
            continue
        date = js_date(row[0]) if row else None
        if date is None or len(row) - 1 > len(stations):
            continue
        cells = list(row[1:]) + [None] * (len(stations) - (len(row) - 1))
        out.append((seq, date, stations, [number(c) for c in cells]))
    return out


def delay_long(page_rows):
    out = []
    for p in ok_pages(page_rows):
        _, series = payloads(p["body"])
        for seq, date, stations, delays in series_rows(decode(series, dates=True)):
            for i, (st, d) in enumerate(zip(stations, delays)):
                out.append((p["fetch_id"], stem_train(p["path"]), date, i, st, d))
    return out


def chosen_pages(page_rows):
    best = {}
    for p in ok_pages(page_rows):
        t = stem_train(p["path"])
        if t not in best or p["path"] < best[t]["path"]:
            best[t] = p
    return best


def summary_rows(table):
    if not table or table[0] is None:
        return []
    header = [cell_text(h) for h in table[0]]
    if "Stations" not in header or len(set(header)) != len(header) or None in header:
        return []
    st, n = header.index("Stations"), len(header)
    out = []
    for seq, row in enumerate(table[1:]):
        if row is None:
            continue
        if len(row) > n:
            continue
        cells = [cell_text(c) for c in row] + [None] * (n - len(row))
        metrics = {header[i]: cells[i] for i in range(n) if i not in (st, n - 1)}
        out.append((seq, cells[st], metrics, number(cells[n - 1])))
    return out
