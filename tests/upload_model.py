"""Plain-Python statements of header detection, funnel counts, snapshots and the import
rules, walked file by file and line by line; the upload tests compare the Spark jobs
with them on the whole upload table."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from shoplens.contracts import (
    BUSINESS_KEYS,
    DATE_COLUMNS,
    IMPORT_CHANNEL_ALIASES,
    INTEGER_COLUMNS,
    INTEGER_LIMITS,
    MONEY_COLUMNS,
    SNAPSHOT_ALIASES,
    TABLES,
    TEXT_LIMITS,
)

SEP = re.compile(r"[\s_-]+")
FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%f",
           "%Y-%m-%d", "%Y/%m/%d %H:%M:%S", "%Y/%m/%d %H:%M", "%Y/%m/%d")


def files_of(rows):
    """upload_id -> (file_hash, {line_no: cells}) with copies of a line removed."""
    files: dict = {}
    for r in rows:
        entry = files.setdefault(r["upload_id"], (r["file_hash"], {}))
        entry[1].setdefault(r["line_no"], list(r["cells"]))
    return files


def detect(header):
    norm = [SEP.sub("", c).lower() for c in header]
    candidates = []
    for table, contract in TABLES.items():
        index = defaultdict(set)
        for field in contract.fields:
            for alias in contract.names_of(field):
                index[SEP.sub("", alias).lower()].add(field)
        mapping, ambiguous = {}, False
        for pos, n in enumerate(norm, 1):
            fields = index.get(n, set())
            if len(fields) == 1:
                mapping[pos] = next(iter(fields))
            elif len(fields) > 1:
                ambiguous = True
        if not ambiguous and set(contract.required) <= set(mapping.values()):
            candidates.append((table, mapping))
    snapshot = all(any(c in SNAPSHOT_ALIASES[f] for c in header) for f in ("title", "price", "sale_count"))
    if not candidates:
        return None, "no_matching_table", 0, snapshot, {}
    best = max(len(m) for _, m in candidates)
    winners = [(t, m) for t, m in candidates if len(m) == best]
    if len(winners) > 1:
        return None, "ambiguous_table", 0, snapshot, {}
    return winners[0][0], None, best, snapshot, winners[0][1]


def number(text):
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, ValueError):
        return None
    return d if d.is_finite() else None


def parse_time(text):
    for f in FORMATS:
        try:
            return datetime.strptime(text, f)
        except ValueError:
            pass
    return None


def funnel_counts(files):
    first = {}
    for uid, (h, _) in sorted(files.items()):
        first.setdefault(h, uid)
    stages = ("home_page", "listing_page", "product_page", "payment_page", "confirmation_page")
    total, reached = 0, dict.fromkeys(stages, 0)
    for uid, (h, lines) in files.items():
        if first[h] != uid or 1 not in lines:
            continue
        table, _, _, _, mapping = detect(lines[1])
        if table != "behavior_funnel":
            continue
        pos = {}
        for p, f in sorted(mapping.items()):
            pos.setdefault(f, p)
        for line_no, cells in lines.items():
            if line_no < 2:
                continue
            total += 1
            for s in stages:
                cell = cells[pos[s] - 1] if s in pos and pos[s] <= len(cells) else ""
                try:
                    if float(cell.strip()) > 0:
                        reached[s] += 1
                except ValueError:
                    pass
    return total, reached


def validate_line(table, values, as_of=date(2026, 7, 1)):
    """(typed values, reasons) of one line; values maps field -> text or None (absent)."""
    contract = TABLES[table]
    typed, reasons = {}, []
    for field in contract.fields:
        if field not in values:
            continue
        text = (values[field] or "").strip()
        blank = text == ""
        if field in contract.required and blank:
            reasons.append((field, "required_blank"))
        if field in DATE_COLUMNS:
            t = parse_time(text) if not blank else None
            if not blank and t is None:
                reasons.append((field, "invalid_datetime"))
            if field == "order_time" and t is not None and t.date() > as_of:
                reasons.append((field, "future_order_time"))
            typed[field] = t
        elif field in MONEY_COLUMNS:
            d = number(text) if not blank else None
            if not blank and d is None:
                reasons.append((field, "invalid_decimal"))
                typed[field] = None
            elif d is not None and (d <= 0 or d > Decimal("9999999999999999.99")):
                reasons.append((field, "decimal_out_of_range"))
                typed[field] = None
            else:
                typed[field] = d.quantize(Decimal("0.01"), ROUND_HALF_UP) if d is not None else None
        elif field == "age":
            d = number(text) if not blank else None
            typed[field] = int(d) if d is not None and d == d.to_integral_value() and 1 <= d <= 100 else None
        elif field in INTEGER_COLUMNS:
            d = number(text) if not blank else None
            low, high = INTEGER_LIMITS[field]
            if not blank and (d is None or d != d.to_integral_value()):
                reasons.append((field, "invalid_integer"))
            elif d is not None and not low <= d <= high:
                reasons.append((field, "integer_out_of_range"))
            typed[field] = int(d) if d is not None and d == d.to_integral_value() and low <= d <= high else None
        else:
            if len(text) > TEXT_LIMITS.get(field, 64):
                reasons.append((field, "text_too_long"))
            typed[field] = text or None
    return typed, reasons


def import_orders(files, states, committed_ids):
    """Written order lines: (upload_id, line_no, order_id, user_id, order_time, channel, status, amount)."""
    accepted_ids, written = set(committed_ids), []
    for uid in sorted(files):
        if states[uid] != "new":
            continue
        h, lines = files[uid]
        table, _, _, snapshot, mapping = detect(lines.get(1, []))
        fields = list(mapping.values())
        if table != "order_info" or snapshot or len(fields) != len(set(fields)):
            continue
        kept, seen = [], set()
        for line_no in sorted(lines):
            if line_no < 2:
                continue
            cells = lines[line_no]
            values = {f: (cells[p - 1] if p <= len(cells) else "") for p, f in mapping.items()}
            typed, reasons = validate_line("order_info", values)
            if reasons or typed["order_id"] in seen:
                continue
            seen.add(typed["order_id"])
            channel = IMPORT_CHANNEL_ALIASES.get((typed.get("channel") or "").strip().lower(), "未知")
            kept.append((uid, line_no, typed["order_id"], typed["user_id"], typed["order_time"], channel,
                         typed.get("order_status"), typed.get("order_amount")))
        if any(k[2] in accepted_ids for k in kept):
            continue
        accepted_ids |= {k[2] for k in kept}
        written += kept
    return written


def business_key(table):
    return BUSINESS_KEYS[table]
