"""Plain-Python statements of the curation rules, used to check the Spark jobs.

They run on the driver over small test tables only, row by row, exactly as the rules read.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NULL_TOKENS = {"", "\\N", "NULL"}
MEMBER_FIELDS = (
    "member_id", "first_name", "last_name", "email", "tier", "home_airport", "joined_on", "miles_balance", "updated_at",
)


def split_csv_line(line: str) -> list[str]:
    """Fields by the stage format: quotes open a field that ends at the next lone quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            j = line.find(",", i)
            if j == -1:
                return fields
            i = j + 1
        else:
            j = line.find(",", i)
            if j == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def member_record(line: str) -> tuple[int, list[str | None]]:
    raw = split_csv_line(line)
    values = [raw[k] if k < len(raw) else None for k in range(9)]
    return len(raw), [None if v is None or v in NULL_TOKENS else v for v in values]


def lenient_int(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return value if -(2**31) <= value <= 2**31 - 1 else None


def iso_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def utc_seconds(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def current_members(rows) -> dict[int, dict]:
    """rows: (file_name, line_no, landed_at, line) of data lines."""
    best: dict[int, tuple] = {}
    for file_name, line_no, landed_at, line in rows:
        _, f = member_record(line)
        rid = (f[0] or "").strip(" ")
        if not re.fullmatch(r"[0-9]+", rid):
            continue
        ts = utc_seconds(f[8])
        if ts is None:
            continue
        key = (ts, landed_at, file_name, line_no)
        mid = int(rid)
        if mid not in best or key > best[mid][0]:
            best[mid] = (key, f)
    out = {}
    for mid, (key, f) in best.items():
        def tr(v):
            return None if v is None else v.strip(" ")
        out[mid] = {
            "member_id": mid,
            "first_name": tr(f[1]),
            "last_name": tr(f[2]),
            "email": None if f[3] is None else f[3].strip(" ").lower(),
            "tier": None if f[4] is None else f[4].strip(" ").lower(),
            "home_airport": None if f[5] is None else f[5].strip(" ").upper(),
            "joined_on": iso_date(f[6]),
            "miles_balance": lenient_int(f[7]),
            "updated_at": key[0],
        }
    return out


ISO_INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})")


def parse_object(line: str):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def instant(text) -> dt.datetime | None:
    if not isinstance(text, str) or not ISO_INSTANT.fullmatch(text):
        return None
    t = text.replace("Z", "+00:00")
    if re.search(r"[+-][0-9]{4}$", t):
        t = t[:-2] + ":" + t[-2:]
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def reject_reason(line: str) -> str | None:
    obj = parse_object(line)
    if obj is None:
        return "malformed"
    ref = obj.get("booking_ref")
    if not isinstance(ref, str) or ref.strip(" ") == "":
        return "missing_key"
    if instant(obj.get("event_ts")) is None:
        return "bad_timestamp"
    return None


def _text(obj, *path, case=None):
    cur = obj
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return None
        cur = cur[p]
    if cur is None or isinstance(cur, (dict, list)):
        return None
    if isinstance(cur, bool):
        cur = "true" if cur else "false"
    t = str(cur).strip(" ")
    return t.upper() if case == "upper" else t.lower() if case == "lower" else t


def booking_event(line: str) -> tuple:
    obj = parse_object(line)
    cid = obj.get("customer_id")
    customer = None
    if isinstance(cid, int) and not isinstance(cid, bool) and cid > 0:
        customer = cid
    elif isinstance(cid, str) and re.fullmatch(r"[0-9]+", cid) and int(cid) > 0:
        customer = int(cid)
    flight = obj.get("flight") if isinstance(obj.get("flight"), dict) else {}
    number = flight.get("number")
    if isinstance(number, bool):
        number = None
    elif isinstance(number, str):
        number = int(number) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", number) else None
    elif isinstance(number, float):
        number = int(number)
    date = flight.get("date")
    fdate = None
    if isinstance(date, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        try:
            fdate = dt.date.fromisoformat(date)
        except ValueError:
            fdate = None
    fare = obj.get("fare") if isinstance(obj.get("fare"), dict) else {}
    amount = fare.get("amount")
    amt = None
    if isinstance(amount, (int, float)) and not isinstance(amount, bool):
        amt = Decimal(repr(amount)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    elif isinstance(amount, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", amount.strip(" ")):
        try:
            amt = Decimal(amount.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            amt = None
    if amt is not None and amt < 0:
        amt = None
    currency = _text(obj, "fare", "currency", case="upper")
    channel = _text(obj, "channel", case="lower")
    pax = obj.get("passengers")
    return (
        _text(obj, "booking_ref", case="upper"),
        _text(obj, "event_type", case="lower"),
        instant(obj.get("event_ts")),
        customer,
        _text(obj, "flight", "carrier", case="upper"),
        number,
        fdate,
        _text(obj, "flight", "origin", case="upper"),
        _text(obj, "flight", "dest", case="upper"),
        amt,
        currency or None,
        channel or None,
        len(pax) if isinstance(pax, list) else None,
    )
