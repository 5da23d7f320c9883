"""Roots of unfinished work equal those found by walking each chain."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from voxqueue import schemas
from voxqueue.plans.blockers import unfinished_roots
from voxqueue.sources.tables import read_table


def walked(masters):
    known = {m["id"]: m for m in masters}
    unfinished = {k: m for k, m in known.items() if m["current_state"] != "COMPLETE"}
    loops, reached = set(), defaultdict(dict)
    for start in unfinished:
        way = [start]
        while (pre := unfinished[way[-1]]["pre_job_id"]) in unfinished and pre not in way:
            way.append(pre)
        root = way[-1]
        if pre in way:
            root = min(way[way.index(pre):])
            loops.add(root)
        reached[root][start] = way.index(root)
    out = set()
    for root, nodes in reached.items():
        m = known[root]
        cause = ("LOOP" if root in loops else
                 "MISSING" if m["pre_job_id"] is not None and m["pre_job_id"] not in known else "OPEN")
        out.add((root, m["process_code"], m["current_state"], cause, len(nodes) - 1, max(nodes.values())))
    return out


def test_chains_loops_and_missing_predecessors(spark):
    links = {k: k - 1 for k in range(2, 20)}  # a long chain behind 1
    links |= {1: None, 30: 31, 31: 32, 32: 30, 33: 32, 34: 33, 35: 34}  # a loop, and a chain into it
    links |= {40: 40, 41: 40, 50: 999, 51: 50, 60: 61, 61: None, 62: 60, 70: 71, 71: 70}
    states = {61: "COMPLETE", 51: None, 10: "complete"}
    rows = [{"id": k, "pre_job_id": pre, "process_code": "STT", "current_state": states.get(k, "WAIT")}
            for k, pre in links.items()]
    table = spark.createDataFrame(rows, "id long, pre_job_id long, process_code string, current_state string")
    found = {tuple(x) for x in unfinished_roots(table).collect()}
    assert found == walked(rows)
    assert (30, "STT", "WAIT", "LOOP", 5, 4) in found
    assert unfinished_roots(table.limit(0)).count() == 0


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_stored_masters(spark, snapshot):
    source = os.path.join(os.environ["TEST_DATA_DIR"], snapshot)
    if not os.path.isdir(source):
        pytest.skip(f"no snapshot {snapshot}")
    masters = read_table(spark, source, "job_masters")
    assert set(masters.columns) == set(schemas.JOB_MASTERS.fieldNames())
    rows = [x.asDict() for x in masters.collect()]
    found = unfinished_roots(masters).collect()
    assert {tuple(x) for x in found} == walked(rows)
    assert len(found) + sum(x["waiting"] for x in found) == sum(x["current_state"] != "COMPLETE" for x in rows)
