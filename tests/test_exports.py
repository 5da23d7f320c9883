"""Exports hold all that they promise: texts in order, and every change of a pass."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from voxqueue import schemas
from voxqueue.plans import passes, recording
from voxqueue.plans.common import tables
from voxqueue.sources.store import TableStore, source_paths


def _by_key(table, name):
    rows = [x.asDict() for x in table.distinct().collect()]
    return {"/".join(str(x[k]) for k in schemas.KEYS[name]): x for x in rows}


def _read(value):
    return str(value) if hasattr(value, "isoformat") else value


def test_changes_turn_the_old_tables_into_the_new_ones(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    res = passes.run_pass(spark, source_paths(source), store, "one")
    new, old = store.load("one"), tables(spark, source)
    changes = recording.changes(old, res.outcomes, new, res.ts).collect()
    assert len({(x["table_name"], x["row_key"]) for x in changes}) == len(changes) > 0
    for name in schemas.MUTABLE_TABLES:
        rows = _by_key(old.get(name), name)
        for x in changes:
            if x["table_name"] == name:
                assert (x["op"] == "update") == (x["row_key"] in rows)
                key = dict(zip(schemas.KEYS[name], map(int, x["row_key"].split("/")), strict=False)) if x["op"] == "insert" else {}
                rows[x["row_key"]] = rows.get(x["row_key"], {}) | key | json.loads(x["new_values"])
        want = _by_key(new.get(name), name)
        assert {k: {c: _read(v) for c, v in x.items()} for k, x in rows.items()} == {
            k: {c: _read(v) for c, v in x.items()} for k, x in want.items()}


def test_a_version_is_not_made_twice_from_different_inputs(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.claim("v", inputs={"a": "x"})
    store.claim("v", inputs={"a": "x"})
    with pytest.raises(ValueError, match="was made from"):
        store.claim("v", inputs={"a": "y"})
