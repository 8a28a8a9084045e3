"""Lineage walks against a plain breadth-first search."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import bruteforce as ref
from datasets import data_root
from vigil.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(data_root(), request.param)
    edges = ref.rows(d, "lineage_edges")
    return d, edges, ref.flow(edges)


def test_impact_analysis(spark, case):
    d, _, adj = case
    expected = {n: dist for n, dist in ref.bfs(adj, ("Table", "raw_events")).items()}
    got = {(r.node_type, r.node_name): r.distance for r in jobs.impact_analysis(spark, d).collect()}
    assert got == expected


def test_impact_closure(spark, case):
    d, edges, adj = case
    expected = {}
    for t in ref.flow_tables(edges):
        for n, dist in ref.bfs(adj, ("Table", t)).items():
            expected[(t, *n)] = dist
    got = {(r.source_table, r.node_type, r.node_name): r.distance for r in jobs.impact_closure(spark, d).collect()}
    assert got == expected


def test_affected_tables_multi_hop(spark, case):
    d, edges, _ = case
    writers, readers = defaultdict(set), defaultdict(set)
    for e in edges:
        if e["src_label"] == "Job" and e["dst_label"] == "Table":
            if e["rel"] == "WRITES_TO":
                writers[e["dst_name"]].add(e["src_name"])
            elif e["rel"] == "READS_FROM":
                readers[e["src_name"]].add(e["dst_name"])
    up = {t: {u for j in js for u in readers[j]} for t, js in writers.items()}
    up_adj = {("T", t): {("T", u) for u in us} for t, us in up.items()}
    expected = {}
    for t in writers:
        for (_, u), hops in ref.bfs(up_adj, ("T", t)).items():
            expected[(t, u)] = 2 * hops
    got = {(r.table_name, r.affected_table): r.depth for r in jobs.affected_tables_multi_hop(spark, d).collect()}
    assert got == expected


def test_lineage_cycle_members(spark, case):
    d, edges, adj = case
    expected = {}
    for t in ref.flow_tables(edges):
        c = ref.shortest_cycle(adj, t)
        if c is not None:
            expected[t] = c
    got = {r.table_name: r.cycle_length for r in jobs.lineage_cycle_members(spark, d).collect()}
    assert got == expected


def test_incident_blast_radius(spark, case):
    d, edges, adj = case
    checks = {"ROW_COUNT_ANOMALY", "NULL_RATE", "VALUE_DISTRIBUTION", "SCHEMA_DRIFT", "MISSING_PARTITION"}
    expected = {}
    for inc in ref.rows(d, "incident_store"):
        if inc["status"] != "OPEN":
            continue
        parts = (inc["affected_components"] or "").split(",") if inc["affected_components"] is not None else []
        own = {p for p in parts if p and p not in checks}
        reached = set()
        for t in own:
            reached |= set(ref.bfs(adj, ("Table", t)))
        reached -= {("Table", t) for t in own}
        expected[inc["incident_id"]] = (
            sum(1 for n in reached if n[0] == "Table"),
            sum(1 for n in reached if n[0] == "Job"),
        )
    got = {
        r.incident_id: (r.downstream_tables, r.downstream_jobs)
        for r in jobs.incident_blast_radius(spark, d).collect()
    }
    assert got == expected


def test_refresh_lineage_graph_is_idempotent(spark, case):
    d, edges, _ = case
    got = {tuple(r) for r in jobs.refresh_lineage_graph(spark, d).collect()}
    expected = {(e["src_label"], e["src_name"], e["rel"], e["dst_label"], e["dst_name"]) for e in edges}
    assert got == expected


def test_incident_origins(spark, case):
    d, edges, _ = case
    against = defaultdict(set)  # from a table to the jobs that write it, from a job to the tables it reads
    for e in edges:
        if e["src_label"] == "Job" and e["dst_label"] == "Table":
            job, table = ("Job", e["src_name"]), ("Table", e["dst_name"])
            if e["rel"] == "WRITES_TO":
                against[table].add(job)
            elif e["rel"] == "READS_FROM":
                against[job].add(table)
    opened = [i for i in ref.rows(d, "incident_store") if i["status"] == "OPEN"]
    for i in opened:
        i["tables"] = {t for t in (i["affected_components"] or "").split(",") if t and t not in ref.CHECK_TYPES}
        i["at"] = None if i["detected_at"] is None else ref.naive(i["detected_at"])
    failed = {}
    for i in opened:
        for t in i["tables"] if i["at"] else ():
            failed[t] = min(failed.get(t, i["at"]), i["at"])
    above = {t: {n: x for (kind, n), x in ref.bfs(against, ("Table", t)).items() if kind == "Table"}
             for t in set().union(*(i["tables"] for i in opened))}
    expected = {}
    for i in opened:
        depth = {}
        for t in i["tables"]:
            for name, steps in above[t].items():
                if name not in i["tables"]:
                    depth[name] = min(steps, depth.get(name, steps))
        suspects = sorted((failed[n], x, n.encode()) for n, x in depth.items() if i["at"] and n in failed and failed[n] < i["at"])
        at, steps, name = suspects[0] if suspects else (None, None, None)
        expected[i["incident_id"]] = (len(suspects), name and name.decode(), at, steps)
    got = {r.incident_id: (r.suspect_count, r.origin_table, r.origin_detected_at and ref.naive(r.origin_detected_at), r.depth)
           for r in jobs.incident_origins(spark, d).collect()}
    assert got == expected
    assert any(count for count, *_ in expected.values())
