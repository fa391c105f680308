"""Plain-Python statement of the line rules, used as a brute-force check.

This is written as a character-by-character state machine, independently of the
regular expressions the library runs on Spark, so agreement between the two is
evidence that both follow the rules.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def raw_fields(line: str) -> list[str]:
    """Split at commas outside quotes, keeping each field's text untouched."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        c = line[i]
        if not quoted:
            if c == ",":
                fields.append("".join(cur))
                cur = []
            else:
                if c == '"':
                    quoted = True
                cur.append(c)
            i += 1
            continue
        nxt = line[i + 1] if i + 1 < len(line) else ""
        if c == "\\" and nxt in ('"', "\\"):
            cur.append(c + nxt)
            i += 2
        elif c == '"' and nxt == '"':
            cur.append(c + nxt)
            i += 2
        else:
            if c == '"':
                quoted = False
            cur.append(c)
            i += 1
    fields.append("".join(cur))
    return fields


def _wholly_quoted_content(field: str) -> str | None:
    """Unescaped content when the field is one quoted stretch, else None."""
    if not field.startswith('"'):
        return None
    out, i = [], 1
    while i < len(field):
        c = field[i]
        nxt = field[i + 1] if i + 1 < len(field) else ""
        if c == "\\":
            if nxt in ('"', "\\"):
                out.append(nxt)
                i += 2
            else:
                i += 1
        elif c == '"':
            if nxt == '"':
                out.append('"')
                i += 2
            elif i == len(field) - 1:
                return "".join(out)
            else:
                return None
        else:
            out.append(c)
            i += 1
    return "".join(out)


def split_line(line: str) -> list[str]:
    """The fields of a line, unescaped by the extract's rules."""
    result = []
    for raw in raw_fields(line):
        content = _wholly_quoted_content(raw)
        result.append(content if content is not None else raw.replace("\\", ""))
    return result


def strict_int(text: str | None) -> int | None:
    if text is None:
        return None
    body = text[1:] if text[:1] in ("+", "-") else text
    if not body or any(ch not in "0123456789" for ch in body):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def _number(text: str, pos: int) -> tuple[int | None, int]:
    """Blanks, optional minus, digits, from pos; returns (value, new pos)."""
    while pos < len(text) and text[pos] in " \t":
        pos += 1
    start = pos
    if pos < len(text) and text[pos] == "-":
        pos += 1
    digits = pos
    while pos < len(text) and text[pos] in "0123456789":
        pos += 1
    if pos == digits:
        return None, pos
    return int(text[start:pos]), pos


def lenient_timestamp(text: str | None) -> dt.datetime | None:
    """Day-first ``D/M/Y H:M`` with rollover; later text ignored."""
    if text is None:
        return None
    parts, pos = [], 0
    for sep in ("/", "/", " ", ":", None):
        value, pos = _number(text, pos)
        if value is None or not INT_MIN <= value <= INT_MAX:
            return None
        parts.append(value)
        if sep is not None:
            if pos >= len(text) or text[pos] != sep:
                return None
            pos += 1
    day, month, year, hour, minute = parts
    months = year * 12 + (month - 1)
    try:
        start = dt.datetime(months // 12, months % 12 + 1, 1)
        return start + dt.timedelta(days=day - 1, hours=hour, minutes=minute)
    except (ValueError, OverflowError):
        return None


def is_dropped(line: str | None) -> bool:
    return line is None or line == "" or line.startswith("Rental")


def type_journey(line: str) -> dict | None:
    """The nine typed fields of a valid journey line, or None when invalid."""
    f = split_line(line)
    if len(f) < 9:
        return None
    row = {
        "rental_id": f[0],
        "duration": strict_int(f[1]),
        "bike_id": strict_int(f[2]),
        "end_ts": lenient_timestamp(f[3]),
        "end_station_id": strict_int(f[4]),
        "end_station_name": f[5],
        "start_ts": lenient_timestamp(f[6]),
        "start_station_id": strict_int(f[7]),
        "start_station_name": f[8],
    }
    if any(row[k] is None for k in ("duration", "bike_id", "end_ts", "end_station_id", "start_ts", "start_station_id")):
        return None
    return row


def reject_reason(line: str) -> str | None:
    f = split_line(line)
    if len(f) < 9:
        return "too_few_fields"
    checks = [
        ("bad_duration", strict_int(f[1])),
        ("bad_bike_id", strict_int(f[2])),
        ("bad_end_date", lenient_timestamp(f[3])),
        ("bad_end_station_id", strict_int(f[4])),
        ("bad_start_date", lenient_timestamp(f[6])),
        ("bad_start_station_id", strict_int(f[7])),
    ]
    for reason, value in checks:
        if value is None:
            return reason
    return None


DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def type_station(line: str) -> tuple[dict | None, str | None]:
    """(typed station, None) or (None, problem) for one station line."""
    f = split_line(line)
    if len(f) < 4:
        return None, "too_few_fields"
    pieces = f[0].split("_")
    station_id = strict_int(pieces[1]) if len(pieces) > 1 else None
    if station_id is None:
        return None, "bad_id"
    if not (DECIMAL.fullmatch(f[2]) and DECIMAL.fullmatch(f[3])):
        return None, "bad_coordinate"
    return {"station_id": station_id, "station_name": f[1], "lat": float(f[2]), "lon": float(f[3])}, None


def timestamp_text(ts: dt.datetime) -> str:
    return f"{ts.day:02d}/{ts.month:02d}/{ts.year:04d} {ts.hour:02d}:{ts.minute:02d}"


def java_double(x: float) -> str:
    """A double as Java prints it: shortest digits, E notation outside [1e-3, 1e7)."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text else text + ".0"
    d = Decimal(repr(x))
    sign, digits, _ = d.as_tuple()
    significant = "".join(map(str, digits)).rstrip("0") or "0"
    mantissa = significant[0] + "." + (significant[1:] or "0")
    return ("-" if sign else "") + mantissa + "E" + str(d.adjusted())
