"""Outages against a walk through the checks in order."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

import bruteforce as ref
from datasets import data_root
from vigil.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outages_match_a_walk_in_order(spark, folder):
    d = os.path.join(data_root(), folder)
    seen, open_now, found = set(), {}, defaultdict(list)
    failures = 0
    for c in sorted(ref.decode_checks(ref.rows(d, "check_messages")), key=ref.arrival):
        if c["check_id"] is not None:
            if c["check_id"] in seen:
                continue
            seen.add(c["check_id"])
        key = (c["table_name"], c["check_type"])
        if c["status"] == "FAILED":
            failures += 1
            if key not in open_now:
                open_now[key] = [c["arrived_at"], None, 0, None]
                found[key].append(open_now[key])
            outage = open_now[key]
            outage[2] += 1
            value = c["actual_value"]
            if value is not None and not math.isnan(value):
                outage[3] = value if outage[3] is None else max(outage[3], value)
        elif c["status"] == "PASSED" and key in open_now:
            open_now.pop(key)[1] = c["arrived_at"]
    expected = {(*key, number): tuple(o) for key, rows in found.items() for number, o in enumerate(rows, 1)}
    rows = jobs.quality_outages(spark, d).collect()
    got = {(r.table_name, r.check_type, r.outage_no): (
        ref.naive(r.started_at), r.ended_at and ref.naive(r.ended_at), r.failed_count, r.worst_value) for r in rows}
    assert got == expected
    assert sum(r.failed_count for r in rows) == failures > 0
