"""Plain-Python statements of the decoding and ingest rules, used to check the Spark jobs.

Row-at-a-time and single-process on purpose: these are the slow, obvious versions the
distributed jobs are compared with on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["OrderID", "CustomerID", "RestaurantID", "DriverID", "OrderDate", "DeliveryTime",
          "OrderValue", "DeliveryFee", "TipAmount", "OrderStatus"]
_NUMBER_TEXT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_EPOCH = dt.datetime(1970, 1, 1)


def _int(v, bits):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _money(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        text = repr(v) if isinstance(v, float) else str(v)
    elif isinstance(v, str) and _NUMBER_TEXT.match(v):
        text = v
    else:
        return None
    try:
        d = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) <= Decimal("999999.99") else None


def _time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return _EPOCH + dt.timedelta(seconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def decode(data: bytes) -> tuple[dict, bool]:
    """(fields, corrupt) for one payload."""
    text = data.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}, True
    out = {
        "OrderID": _int(obj.get("OrderID"), 64),
        "CustomerID": _int(obj.get("CustomerID"), 64),
        "RestaurantID": _int(obj.get("RestaurantID"), 64),
        "DriverID": _int(obj.get("DriverID"), 64),
        "OrderDate": _time(obj.get("OrderDate")),
        "DeliveryTime": _int(obj.get("DeliveryTime"), 32),
        "OrderValue": _money(obj.get("OrderValue")),
        "DeliveryFee": _money(obj.get("DeliveryFee")),
        "TipAmount": _money(obj.get("TipAmount")),
        "OrderStatus": obj.get("OrderStatus") if isinstance(obj.get("OrderStatus"), str) else None,
    }
    corrupt = any(obj.get(f) is not None and out[f] is None for f in FIELDS)
    return out, corrupt


def first_arrival(records: list[dict]) -> dict:
    """OrderID -> fields of its first-arriving record."""
    best = {}
    for r in sorted(records, key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"])):
        fields, _ = decode(r["data"])
        if fields["OrderID"] is not None and fields["OrderID"] not in best:
            best[fields["OrderID"]] = fields
    return best


def ingest(records: list[dict], slice_seconds: int = 5, lateness_seconds: int = 600) -> list[dict]:
    """Fact rows emitted by the ingest rules (first arrival per key, late rows dropped)."""
    ordered = sorted(records, key=lambda r: (r["arrival_ts"], r["shard"], r["sequence"]))
    if not ordered:
        return []
    origin = ordered[0]["arrival_ts"]
    step = dt.timedelta(seconds=slice_seconds)
    slices: list[list[dict]] = []
    last = None
    for r in ordered:
        s = (r["arrival_ts"] - origin) // step
        if s != last:
            slices.append([])
            last = s
        slices[-1].append(r)
    seen = set()
    emitted = []
    maxima = []
    for b, rows in enumerate(slices):
        decoded = [decode(r["data"])[0] for r in rows]
        if b >= 2:
            known = [m for m in maxima[: b - 1] if m is not None]
            top = max(known) if known else None
        else:
            top = None
        wm = None
        if top is not None:
            wm = top.replace(microsecond=top.microsecond // 1000 * 1000) - dt.timedelta(seconds=lateness_seconds)
        times = [d["OrderDate"] for d in decoded if d["OrderDate"] is not None]
        maxima.append(max(times) if times else None)
        for d in decoded:
            if wm is not None and d["OrderDate"] is not None and d["OrderDate"] <= wm:
                continue
            if d["OrderID"] in seen:
                continue
            seen.add(d["OrderID"])
            emitted.append(dict(d, batch=b))
    return emitted
