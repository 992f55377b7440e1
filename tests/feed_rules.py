"""A plain-Python statement of the delivered-file rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

from ledgerline.sources.schemas import BRONZE, FEED_TABLES, declared_length

INT_RANGES = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


def feed_of(file_name: str) -> str | None:
    base = file_name.rsplit("/", 1)[-1]
    m = re.fullmatch(r"(.+?)(_[0-9]{8})?\.csv", base)
    return m.group(1) if m else None


def parse_line(table: str, line: str):
    """(typed values, None) for an accepted line, (None, reason) for a rejected one."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None, "empty line"
    fields = line.split(",")
    schema = BRONZE[table]
    if len(fields) != len(schema.fields):
        return None, "field count"
    values = []
    for raw, f in zip(fields, schema.fields):
        if raw == "":
            values.append(None)
            continue
        kind = f.dataType.simpleString()
        if kind in INT_RANGES:
            if not re.fullmatch(r"-?[0-9]+", raw):
                return None, "integer"
            lo, hi = INT_RANGES[kind]
            if not lo <= int(raw) <= hi:
                return None, "overflow"
            values.append(int(raw))
        elif kind == "date":
            try:
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                    raise ValueError(raw)
                values.append(dt.date.fromisoformat(raw))
            except ValueError:
                return None, "date"
        else:
            if len(raw) > declared_length(f.name):
                return None, "length"
            values.append(raw)
    return tuple(values), None


def parse_feed(rows):
    """rows: (file_name, received_at, line_no, line). Returns accepted by table and rejected keys."""
    first = {}
    for file_name, received_at, _, _ in rows:
        if file_name not in first or received_at < first[file_name]:
            first[file_name] = received_at
    accepted = {t: [] for t in BRONZE}
    rejected = set()
    for file_name, received_at, line_no, line in rows:
        table = FEED_TABLES.get(feed_of(file_name))
        if table is None or received_at != first[file_name] or line_no == 1:
            continue
        values, reason = parse_line(table, line)
        if reason:
            rejected.add((file_name, line_no))
        else:
            accepted[table].append(values)
    return accepted, rejected
