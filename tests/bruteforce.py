"""Brute-force implementations, row by row in plain Python.

They follow the rules literally (loops in arrival order, explicit
breadth-first search) and share no code with the library, so agreement
between the two is evidence for both.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

EVENT_TYPES = {"USER_CREATED", "ORDER_PLACED", "PAYMENT_PROCESSED", "PRODUCT_VIEWED"}
CHECK_TYPES = {"ROW_COUNT_ANOMALY", "NULL_RATE", "VALUE_DISTRIBUTION", "SCHEMA_DRIFT", "MISSING_PARTITION"}
STATUSES = {"PASSED", "FAILED", "WARNING"}
SEVERITIES = {"CRITICAL", "HIGH", "MEDIUM", "LOW"}
INCIDENT_STATUSES = {"OPEN", "INVESTIGATING", "RESOLVED", "FALSE_POSITIVE"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")
UTC = dt.timezone.utc


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _no_constants(name):
    raise ValueError(name)


def strict_json(text):
    """Parse strict JSON (no NaN/Infinity); None when unreadable."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None


def lenient_json(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(UTC).replace(tzinfo=None)


def epoch(value):
    micros = (Decimal(str(value)) * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(micros))


def naive(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def arrival(m):
    return (naive(m["arrived_at"]), m["topic_partition"], m["msg_offset"])


# ---------------------------------------------------------------- events

def parse_event(value):
    """(parsed, fields) for one message value."""
    doc = strict_json(value)
    if not isinstance(doc, dict):
        return False, None
    et = doc.get("event_type")
    if et is not None and (not isinstance(et, str) or et not in EVENT_TYPES):
        return False, None
    ts = doc.get("timestamp")
    when = None
    if ts is not None:
        if isinstance(ts, bool):
            return False, None
        if isinstance(ts, (int, float)):
            when = epoch(ts)
        elif isinstance(ts, str):
            when = iso(ts)
            if when is None:
                return False, None
        else:
            return False, None
    props = doc.get("properties")
    if props is not None and not isinstance(props, dict):
        return False, None
    eid = doc.get("event_id")
    if isinstance(eid, (dict, list)):
        eid = None
    elif eid is not None and not isinstance(eid, str):
        eid = json.dumps(eid)
    return True, {
        "event_id": eid,
        "event_type": et,
        "event_time": when,
        "user_id": doc.get("user_id"),
        "schema_version": doc.get("schema_version"),
        "properties": props,
    }


def event_outcomes(messages: list[dict], event_log: list[dict]) -> list[dict]:
    """Each message with its parse, validity and ingestion outcome."""
    stored_keys = {e["message_key"] for e in event_log if e["message_key"] is not None}
    stored_ids = {e["event_id"] for e in event_log}
    claimed, inserted_ids = set(), set()
    out = []
    for m in sorted(messages, key=arrival):
        parsed, f = parse_event(m["msg_value"])
        valid = parsed and f["event_id"] is not None and f["event_time"] is not None
        key = m["msg_key"]
        dropped = key is not None and (key in stored_keys or key in claimed)
        if valid and key is not None:
            claimed.add(key)
        if dropped:
            outcome = "dropped"
        elif not valid:
            outcome = "dead"
        elif f["event_id"] in stored_ids or f["event_id"] in inserted_ids:
            outcome = "skipped"
        else:
            outcome = "inserted"
            inserted_ids.add(f["event_id"])
        out.append({**m, "parsed": parsed, "fields": f, "valid": valid, "dropped": dropped, "outcome": outcome})
    return out


# ---------------------------------------------------------------- checks

def decode_checks(messages: list[dict]) -> list[dict]:
    out = []
    for m in messages:
        doc = lenient_json(m["msg_value"])
        if not isinstance(doc, dict):
            continue
        if doc.get("check_type") not in CHECK_TYPES or doc.get("status") not in STATUSES:
            continue
        details = doc.get("details")
        out.append(
            {
                "topic_partition": m["topic_partition"],
                "msg_offset": m["msg_offset"],
                "arrived_at": naive(m["arrived_at"]),
                "check_id": doc.get("check_id"),
                "table_name": doc.get("table_name"),
                "check_type": doc["check_type"],
                "status": doc["status"],
                "check_time": iso(doc.get("timestamp")),
                "details": details,
                "threshold": doc.get("threshold"),
                "actual_value": doc.get("actual_value"),
            }
        )
    return out


def group_failures(checks: list[dict], size: int = 3) -> list[dict]:
    per_key = defaultdict(list)
    for c in sorted(checks, key=arrival):
        if c["status"] == "FAILED":
            per_key[(c["table_name"], c["check_type"])].append(c)
    groups = []
    for (table, ctype), items in per_key.items():
        for g in range(len(items) // size):
            chunk = items[g * size:(g + 1) * size]
            groups.append({"table_name": table, "check_type": ctype, "group_no": g + 1, "checks": chunk})
    return groups


def classification(ctype):
    return {
        "ROW_COUNT_ANOMALY": "DATA_INGESTION_FAILURE",
        "NULL_RATE": "DATA_QUALITY_DEGRADATION",
        "SCHEMA_DRIFT": "SCHEMA_COMPATIBILITY_ISSUE",
        "MISSING_PARTITION": "BATCH_JOB_FAILURE",
    }.get(ctype, "UNKNOWN_DATA_ISSUE")


def severity(checks):
    def over(v):
        return isinstance(v, (int, float)) and not math.isnan(v) and v > 50

    return "CRITICAL" if any(over(c["actual_value"]) for c in checks) else "HIGH"


def components(checks):
    names = {c["table_name"] for c in checks if c["table_name"] is not None}
    names |= {c["check_type"] for c in checks if c["check_type"] is not None}
    return sorted(names)


# ---------------------------------------------------------------- incidents

def decode_incidents(messages: list[dict]) -> list[dict]:
    out = []
    for m in messages:
        doc = lenient_json(m["msg_value"])
        if not isinstance(doc, dict) or doc.get("incident_id") is None:
            continue
        if doc.get("severity") is not None and doc["severity"] not in SEVERITIES:
            continue
        if doc.get("status") is not None and doc["status"] not in INCIDENT_STATUSES:
            continue
        times = {}
        bad = False
        for f in ("detected_at", "resolved_at"):
            v = doc.get(f)
            times[f] = None if v is None else iso(v)
            bad = bad or (v is not None and times[f] is None)
        if bad:
            continue
        out.append({**m, "doc": doc, **times})
    return out


def joined(items, sep):
    return None if items is None else sep.join(items)


def store_incidents(store: list[dict], decoded: list[dict]) -> dict[str, dict]:
    table = {r["incident_id"]: dict(r) for r in store}
    for m in sorted(decoded, key=arrival):
        d = m["doc"]
        iid = d["incident_id"]
        row = table.get(iid)
        if row is None:
            row = {"incident_id": iid, "detected_at": m["detected_at"], "resolution_notes": None}
            table[iid] = row
        row.update(
            severity=d.get("severity"),
            status=d.get("status"),
            resolved_at=m["resolved_at"],
            classification=d.get("classification"),
            root_cause_explanation=d.get("root_cause_explanation"),
            affected_components=joined(d.get("affected_components"), ","),
            recommended_remediations=joined(d.get("recommended_remediations"), ";"),
            metadata=json.dumps(d["metadata"]) if d.get("metadata") is not None else "{}",
        )
    return table


# ---------------------------------------------------------------- model replies

WS = "".join(chr(i) for i in range(0x21))


def reply_text(body):
    doc = strict_json(body)
    if not isinstance(doc, dict):
        return None
    try:
        v = doc["choices"][0]["message"]["content"]
        if isinstance(v, str):
            return v
    except (KeyError, IndexError, TypeError):
        pass
    try:
        v = doc["content"][0]["text"]
        if isinstance(v, str):
            return v
    except (KeyError, IndexError, TypeError):
        pass
    return None


def clean_label(text):
    t = text.strip(WS)
    if t[:1] in ("'", '"'):
        t = t[1:]
    if t[-1:] in ("'", '"'):
        t = t[:-1]
    if t.startswith("Category:"):
        t = t[len("Category:"):].lstrip(WS)
    return t.strip(WS).upper()


def parse_steps(text):
    kept = []
    for line in text.split("\n"):
        s = line.strip(WS)
        s = re.sub(r"^[0-9]+[.)][\x00-\x20]*", "", s)
        s = re.sub(r"^[-*][\x00-\x20]*", "", s)
        s = s.strip(WS)
        if len(s) > 10:
            kept.append(s)
    return kept or [text]


# ---------------------------------------------------------------- lineage

def flow(edges: list[dict]):
    """Adjacency of data flow between (type, name) nodes."""
    adj = defaultdict(set)
    for e in edges:
        if e["src_label"] != "Job" or e["dst_label"] != "Table":
            continue
        if e["rel"] == "READS_FROM":
            adj[("Table", e["dst_name"])].add(("Job", e["src_name"]))
        elif e["rel"] == "WRITES_TO":
            adj[("Job", e["src_name"])].add(("Table", e["dst_name"]))
    return adj


def bfs(adj, start):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for nxt in adj.get(node, ()):
            if nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    del dist[start]
    return dist


def flow_tables(edges):
    return {
        e["dst_name"]
        for e in edges
        if e["src_label"] == "Job" and e["dst_label"] == "Table" and e["rel"] in ("READS_FROM", "WRITES_TO")
    }


def shortest_cycle(adj, table):
    start = ("Table", table)
    best = None
    dist = {start: 0}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for nxt in adj.get(node, ()):
            if nxt == start:
                cand = dist[node] + 1
                best = cand if best is None else min(best, cand)
            elif nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    return best
