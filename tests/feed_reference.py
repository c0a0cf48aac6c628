"""Plain-Python statement of the feed validation rules, record by record.

Used only by the tests, to check the Spark parser against an independent
implementation on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["txn_id", "timestamp", "account_from", "account_to", "amount", "currency", "country", "channel", "flagged"]
TEXT = {"txn_id", "account_from", "account_to", "currency", "country", "channel"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$")
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
MISSING = object()


def parse_timestamp(s):
    if not isinstance(s, str):
        return None
    m = ISO.fullmatch(s)
    if not m:
        return None
    date, hh, mm, ss, frac, zone = m.groups()
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        micros = int((frac or "0")[:6].ljust(6, "0"))
        t = dt.datetime(y, mo, d, int(hh), int(mm), int(ss or 0), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def parse_amount(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        raw = Decimal(str(v)) if isinstance(v, int) else None
        if raw is None:
            return None
    elif isinstance(v, Decimal):
        raw = v
    elif isinstance(v, str) and NUM.fullmatch(v):
        raw = Decimal(v)
    else:
        return None
    try:
        cents = raw.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return cents if abs(cents) <= Decimal("9999999999999999.99") else None


def parse_flagged(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, int) and v in (0, 1):
        return v == 1
    return None


def typed(obj):
    out = {}
    for f in FIELDS:
        v = obj.get(f, MISSING)
        if v is MISSING or v is None:
            out[f] = None
        elif f in TEXT:
            out[f] = v if isinstance(v, str) else None
        elif f == "timestamp":
            out[f] = parse_timestamp(v)
        elif f == "amount":
            out[f] = parse_amount(v)
        else:
            out[f] = parse_flagged(v)
    return out


def conform(payload):
    """(reason, field, typed values) of one payload."""
    try:
        obj = json.loads(payload, parse_float=Decimal)
    except (ValueError, TypeError):
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None
    for f in FIELDS:
        if f not in obj:
            return "missing", f, None
    for f in FIELDS:
        if obj[f] is None:
            return "null", f, None
    vals = typed(obj)
    for f in FIELDS:
        if vals[f] is None or (f == "txn_id" and vals[f] == ""):
            return "bad_value", f, vals
    return None, None, vals
