"""A slow, independent model of the order-feed rules, used to check the Spark jobs.

It reads payloads with a small hand-written JSON reader (single quotes and
NaN accepted, as the producers send them) and computes expected results with
plain Python and pandas, row by row.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

ORDER_FIELDS = [
    "order_id", "order_timestamp", "customer_id", "product_id", "category",
    "quantity", "unit_price", "discount", "tax", "shipping_cost", "total_amount",
    "payment_type", "payment_status", "city", "country", "loyalty_tier", "order_status",
]
MONEY = {"unit_price", "discount", "tax", "shipping_cost", "total_amount"}
FACT_FIELDS = [
    "order_id", "customer_id", "product_id", "order_timestamp", "city", "country",
    "payment_type", "payment_status", "quantity", "unit_price", "discount", "tax",
    "shipping_cost", "total_amount", "order_status",
]


class Malformed(Exception):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise Malformed("end")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for word, val in (("true", True), ("false", False), ("null", None), ("NaN", math.nan),
                          ("Infinity", math.inf), ("-Infinity", -math.inf)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        m = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?").match(self.s, self.i)
        if not m or m.end() == self.i:
            raise Malformed("value")
        self.i = m.end()
        if m.group(2) or m.group(3):
            return float(m.group(0))
        return int(m.group(0))

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Malformed("string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                e = self.s[self.i + 1:self.i + 2]
                if e == "u":
                    code = int(self.s[self.i + 2:self.i + 6], 16)
                    self.i += 6
                    if 0xD800 <= code < 0xDC00 and self.s.startswith("\\u", self.i):
                        low = int(self.s[self.i + 2:self.i + 6], 16)
                        if 0xDC00 <= low < 0xE000:
                            code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                            self.i += 6
                    out.append(chr(code))
                    continue
                mapping = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n",
                           "r": "\r", "t": "\t"}
                if e not in mapping:
                    raise Malformed("escape")
                out.append(mapping[e])
                self.i += 2
                continue
            out.append(c)
            self.i += 1

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.s[self.i:self.i + 1] == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            if self.s[self.i:self.i + 1] not in ("\"", "'"):
                raise Malformed("key")
            k = self.string()
            self.ws()
            if self.s[self.i:self.i + 1] != ":":
                raise Malformed("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.s[self.i:self.i + 1]
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise Malformed("comma")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.s[self.i:self.i + 1] == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.s[self.i:self.i + 1]
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise Malformed("comma")


def read_json(text):
    """Parse one JSON value (single quotes and NaN allowed); raise Malformed otherwise."""
    if text is None:
        raise Malformed("null")
    r = _Reader(text)
    try:
        v = r.value()
    except (ValueError, IndexError) as exc:
        raise Malformed(str(exc)) from exc
    r.ws()
    if r.i != len(text):
        raise Malformed("trailing")
    return v


def typed_field(name, value):
    """A JSON value typed into an order field, or None when it does not fit."""
    if value is None:
        return None
    if name in MONEY:
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if name == "quantity":
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        return value if -2**31 <= value < 2**31 else None
    return value if isinstance(value, str) else None


def parse_object(text):
    """The 17 typed fields of a payload, all None when it is not one JSON object."""
    try:
        obj = read_json(text)
    except Malformed:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in ORDER_FIELDS}, None
    return {f: typed_field(f, obj.get(f)) for f in ORDER_FIELDS}, obj


def decode(value):
    if value is None:
        return None, False
    b = bytes(value)
    try:
        return b.decode("utf-8"), True
    except UnicodeDecodeError:
        return b.decode("utf-8", "replace"), False


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|([+-])(\d{2}):?(\d{2}))?\Z")


def read_time(text):
    """ISO-8601 text -> naive UTC datetime, or None."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    try:
        frac = int((m.group(8) or "0").ljust(6, "0"))
        dt = datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                      int(m.group(5)), int(m.group(6)), frac)
    except ValueError:
        return None
    if m.group(10):
        off = timedelta(hours=int(m.group(11)), minutes=int(m.group(12)))
        dt = dt - off if m.group(10) == "+" else dt + off
    return dt


def is_complete(order):
    for f in ORDER_FIELDS:
        v = order[f]
        if v is None:
            return False
        if f in MONEY and math.isnan(v):
            return False
    return True


def classify(messages):
    """messages: list of dicts with topic_partition, topic_offset, broker_ts, value.

    Returns (lenient rows, reject rows) following the lenient rules.
    """
    lenient, rejects = [], []
    for m in messages:
        text, ok = decode(m["value"])
        order, obj = parse_object(text)
        base = {"topic_partition": m["topic_partition"], "topic_offset": m["topic_offset"],
                "broker_ts": m["broker_ts"], "payload": text}
        if m["value"] is None:
            reason = "null_payload"
        elif not ok:
            reason = "invalid_utf8"
        elif obj is None:
            reason = "malformed"
        elif not isinstance(obj.get("order_id"), str):
            reason = "missing_order_id"
        else:
            reason = None
        if reason is None:
            row = dict(order)
            for f in MONEY:
                if row[f] is not None and math.isnan(row[f]):
                    row[f] = None
            row["event_time"] = read_time(row["order_timestamp"])
            row.update(base)
            lenient.append(row)
        else:
            rejects.append({**base, "reason": reason})
    return lenient, rejects


def clean(messages):
    out = []
    for m in messages:
        text, _ = decode(m["value"])
        order, _ = parse_object(text)
        if is_complete(order):
            out.append({**order, "_key": (m["broker_ts"], m["topic_partition"], m["topic_offset"])})
    return out


def to_utc_naive(ts):
    if ts is None:
        return None
    if getattr(ts, "tzinfo", None) is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts
