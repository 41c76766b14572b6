"""A plain-Python reading of landed files, line by line, used to check the Spark parse.

It follows the same written rules independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from cabwork.schemas import SERVICE_COLUMNS

NULLS = {"", "NA", "N/A"}
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INT = re.compile(r"[+-]?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def parse(text, dtype):
    """(ok, value)."""
    if text is None:
        return True, None
    if dtype == "string":
        return True, text
    if dtype == "bigint":
        if not DEC.fullmatch(text):
            return False, None
        try:
            v = int(Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            return False, None
        return (-(2 ** 63) <= v < 2 ** 63), v
    if dtype == "double":
        return (True, float(text)) if DEC.fullmatch(text) else (False, None)
    if dtype == "timestamp_ntz":
        if not TS.fullmatch(text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    raise ValueError(dtype)


def files(rows):
    """{path: sorted [(line_no, line)]}."""
    out = {}
    for path, no, line in rows:
        out.setdefault(path, []).append((no, line))
    for v in out.values():
        v.sort()
    return out


def service_of(path):
    m = re.match(r"landing/([^/]+)/", path)
    return m.group(1) if m else None


def year_month(path):
    m = re.search(r"_([0-9]{4})-([0-9]{2})", path.rsplit("/", 1)[-1])
    return (int(m.group(1)), int(m.group(2))) if m else (None, None)


def refusal(path, lines, check_month=True):
    service = service_of(path)
    if not path.endswith(".csv"):
        return "not_csv"
    _, month = year_month(path)
    if check_month and (month is None or not 1 <= month <= 12):
        return "bad_month"
    head = dict(lines).get(1)
    cols = [c for c, _ in SERVICE_COLUMNS.get(service, [])]
    names = [unquote(f) for f in split(strip_cr(head))] if head is not None else None
    if not cols or names is None or len(names) != len(cols) or sorted(names) != sorted(cols):
        return "bad_header"
    return None


def parse_file(path, lines):
    """[(line_no, reason, column, {col: value})] for the data lines of an accepted file."""
    service = service_of(path)
    types = dict(SERVICE_COLUMNS[service])
    header = [unquote(f) for f in split(strip_cr(dict(lines)[1]))]
    out = []
    for no, line in lines:
        if no == 1:
            continue
        fields = split(strip_cr(line))
        if len(fields) != len(header):
            out.append((no, "field_count", None, None))
            continue
        values, bad = {}, None
        for name, raw in zip(header, fields):
            text = unquote(raw)
            text = None if text in NULLS else text
            ok, v = parse(text, types[name])
            if not ok and bad is None:
                bad = name
            values[name] = v
        out.append((no, "bad_value" if bad else None, bad, values))
    return out
