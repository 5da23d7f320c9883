"""Whole passes and their writers agree with plain statements of the rules.

The expected tables are built from the brute-force outcomes
(tests/brute.py) with Python loops, and the roll-up ones with the
reference SQL run over the versions the pass wrote. Resumed and repeated
passes are checked against single uninterrupted passes.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.brute import Snapshot, outcomes
from tests.compare import _norm
from voxqueue import schemas
from voxqueue.plans import passes, recording, rollups
from voxqueue.sources import store as store_module
from voxqueue.sources.store import TableStore, load_paths, source_paths
from voxqueue.sources.tables import read_parts

TS = datetime(2024, 8, 1)


def _sources():
    root = os.environ["TEST_DATA_DIR"]
    return [p for p in (os.path.join(root, "sf0.01"), os.path.join(root, "odd"))
            if os.path.isdir(p)]


def _glob(path: str) -> str:
    return path if path.endswith(".parquet") else f"{path}/*.parquet"


def _con(paths: dict[str, str | list[str]]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, path in paths.items():
        if isinstance(path, list):
            con.register(f"{name}_parts", load_paths(SparkSession.getActiveSession(), paths).get(name).toArrow())
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_parts")
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_glob(path)}')")
    return con


def _rows(con, name: str) -> list[dict]:
    rel = con.sql(f"SELECT * FROM {name}")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _count(paths: dict[str, str], name: str) -> int:
    return _con(paths).sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]


def _multiset(rows, cols) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def _store() -> TableStore:
    spark = SparkSession.getActiveSession()
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module", params=_sources(), ids=os.path.basename)
def passed(request, spark):
    source = request.param
    snap = Snapshot(source)
    want = outcomes(snap)
    res = passes.run_pass(spark, source_paths(source), _store(), "pass-0001")
    return source, snap, want, res


def expected_results(old: list[dict], want: dict) -> Counter:
    out = Counter()
    for r in old:
        if (r["job_master_id"], r["job_sub_id"]) not in want:
            out[(r["job_master_id"], r["job_sub_id"], _norm(r["value"]),
                 _norm(r["updated_datetime"]))] += 1
    for key, w in want.items():
        out[key + (_norm(w["value"]), TS.isoformat())] += 1
    return out


def _results_of(rows: list[dict], want: dict) -> Counter:
    out = Counter()
    for r in rows:
        key = (r["job_master_id"], r["job_sub_id"])
        value = r["value"]
        if key in want and want[key]["out_state"] == "COMPLETE":
            value = json.dumps(json.loads(value), ensure_ascii=False)
        out[key + (_norm(value), _norm(r["updated_datetime"]))] += 1
    return out


def test_pass_results(passed):
    source, _, want, res = passed
    old = _rows(_con(source_paths(source)), "job_sub_results")
    got = _results_of(_rows(_con(res.paths), "job_sub_results"), want)
    assert got == expected_results(old, want)


def test_pass_job_states(passed):
    source, _, want, res = passed
    cols = schemas.SCHEMAS["job_subs"].fieldNames()
    old = _rows(_con(source_paths(source)), "job_subs")
    expect = []
    for r in old:
        w = want.get((r["job_master_id"], r["id"]))
        if w is not None:
            r = dict(r, state=w["out_state"], updated_datetime=TS)
        expect.append(r)
    assert _multiset(_rows(_con(res.paths), "job_subs"), cols) == _multiset(expect, cols)


def test_pass_master_states(passed):
    source, _, want, res = passed
    cols = schemas.SCHEMAS["job_masters"].fieldNames()
    per_master: dict[int, list[str]] = {}
    for (mid, _), w in want.items():
        per_master.setdefault(mid, []).append(w["out_state"])
    expect = []
    for r in _rows(_con(source_paths(source)), "job_masters"):
        got = per_master.get(r["id"])
        if got is not None:
            r = dict(r, current_state="FAIL" if "FAIL" in got else "COMPLETE",
                     updated_datetime=TS)
        expect.append(r)
    assert _multiset(_rows(_con(res.paths), "job_masters"), cols) == _multiset(expect, cols)


def expected_history(old: list[dict], want: dict, subs: dict) -> list[dict]:
    top: dict[tuple, int] = {}
    for h in old:
        key = (h["job_master_id"], h["job_sub_id"])
        top[key] = max(top.get(key, 0), h["id"])
    new = []
    for key, w in want.items():
        n = top.get(key, 0)
        user = subs[key]["user_id"]
        final_reject = subs[key]["reject_state"] if w["out_state"] == "COMPLETE" else "0"
        new.append(dict(id=n + 1, job_master_id=key[0], job_sub_id=key[1], user_id=user,
                        process_code="STT", state="PROGRESS", reject_state="0"))
        new.append(dict(id=n + 2, job_master_id=key[0], job_sub_id=key[1], user_id=user,
                        process_code="STT", state=w["out_state"], reject_state=final_reject))
    return new


def test_pass_history(passed):
    source, _, want, res = passed
    cols = schemas.SCHEMAS["job_sub_histories"].fieldNames()
    con = _con(source_paths(source))
    old = _rows(con, "job_sub_histories")
    subs = {(r["job_master_id"], r["id"]): r for r in _rows(con, "job_subs")}
    expect = old + expected_history(old, want, subs)
    got = _rows(_con(res.paths), "job_sub_histories")
    assert _multiset(got, cols) == _multiset(expect, cols)


@pytest.mark.parametrize("name,sql", [
    ("segments", rollups.MARK_COMPLETE_SEGMENTS_SQL),
    ("sections", rollups.MARK_COMPLETE_SECTIONS_SQL),
    ("section_users", rollups.MARK_COMPLETE_ASSIGNEES_SQL),
])
def test_pass_rolls_up_over_updated_jobs(passed, name, sql):
    source, _, _, res = passed
    mixed = dict(source_paths(source))
    mixed["job_masters"] = res.paths["job_masters"]
    mixed["job_subs"] = res.paths["job_subs"]
    con = _con(mixed)
    rel = con.sql(sql)
    expect = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    cols = schemas.SCHEMAS[name].fieldNames()
    assert _multiset(_rows(_con(res.paths), name), cols) == _multiset(expect, cols)


def test_pass_report(spark, passed):
    source, _, _, res = passed
    report = {r["table_name"]: (r["row_count"], r["changed_rows"])
              for r in res.report(spark).collect()}
    assert sorted(report) == sorted(schemas.TABLE_NAMES)
    old_con, new_con = _con(source_paths(source)), _con(res.paths)
    for name in schemas.TABLE_NAMES:
        cols = schemas.SCHEMAS[name].fieldNames()
        old = _multiset(_rows(old_con, name), cols)
        new_rows = _rows(new_con, name)
        new = _multiset(new_rows, cols)
        changed = sum(c for row, c in new.items() if row not in old)
        assert report[name] == (len(new_rows), changed), name
    for name in ("projects", "audio_store", "recognitions"):
        assert report[name][1] == 0


def test_pass_summary(spark, passed):
    _, _, want, res = passed
    row = res.summary.collect()[0].asDict()
    reasons = Counter(w["reason"] for w in want.values())
    assert row["jobs_read"] == len(want)
    assert row["complete"] == reasons[None]
    assert row["failed"] == len(want) - reasons[None]
    for reason in ("BAD_MANIFEST", "BAD_LANGUAGE", "NO_CLIP_LIST", "AUDIO_MISSING",
                   "RECOGNIZER_ERROR"):
        assert row[reason.lower()] == reasons[reason]
    assert row["empty_results"] == sum(1 for w in want.values() if w["items"] == [])
    assert row["no_work"] is (len(want) == 0)


def _tables_of(paths: dict[str, str]) -> dict[str, Counter]:
    con = _con(paths)
    return {n: _multiset(_rows(con, n), schemas.SCHEMAS[n].fieldNames())
            for n in schemas.TABLE_NAMES}


@pytest.mark.parametrize("stop_after", [1, 3, 6, 9])
def test_resumed_pass_equals_single_pass(spark, passed, stop_after):
    source, _, _, res = passed
    store = _store()

    class Stop:
        seen = 0

        def __call__(self, step):
            Stop.seen += 1
            if Stop.seen >= stop_after:
                raise passes.PassInterrupted(step)

    with pytest.raises(passes.PassInterrupted):
        passes.run_pass(spark, source_paths(source), store, "pass-0001", on_step=Stop())
    assert store.published("pass-0001") is None
    resumed = passes.run_pass(spark, source_paths(source), store, "pass-0001")
    assert _tables_of(resumed.paths) == _tables_of(res.paths)


def test_repeated_passes_retry_failures_only(spark, passed):
    source, _, want, _ = passed
    results = passes.repeat_passes(spark, source_paths(source), _store(), 3)
    failed_before = {k for k, w in want.items() if w["out_state"] == "FAIL"}
    first = {(r["job_master_id"], r["job_sub_id"]) for r in results[0].outcomes.collect()}
    assert first == set(want)
    for prev, res in zip(results, results[1:]):
        got = {(r["job_master_id"], r["job_sub_id"]): r["state"]
               for r in res.outcomes.collect()}
        assert set(got) == failed_before
        assert set(got.values()) <= {"FAIL"}
        grown = _count(res.paths, "job_sub_histories") - _count(prev.paths, "job_sub_histories")
        assert grown == 2 * len(failed_before)
    report = recording.repeat_passes(spark, source).collect()
    assert sorted({r["pass"] for r in report}) == [1, 2, 3]


def test_fail_jobs(spark, passed):
    source, _, _, _ = passed
    con = _con(source_paths(source))
    top: dict[tuple, int] = {}
    for h in _rows(con, "job_sub_histories"):
        key = (h["job_master_id"], h["job_sub_id"])
        top[key] = max(top.get(key, 0), h["id"])
    expect = Counter()
    for s in _rows(con, "job_subs"):
        if s["process_code"] == "STT" and s["state"] == "PROGRESS":
            key = (s["job_master_id"], s["id"])
            expect[(key[0], key[1], top.get(key, 0) + 1, s["user_id"], "STT", "FAIL", "0")] += 1
    got = Counter(tuple(r) for r in recording.fail_jobs(spark, source).collect())
    assert got == expect


def test_write_tables_reads_back_what_the_pass_wrote(spark, passed):
    source, _, _, res = passed
    got = {r["table_name"]: (r["row_count"], r["distinct_rows"])
           for r in recording.write_tables(spark, source).collect()}
    for name, rows in _tables_of(res.paths).items():
        assert got[name] == (sum(rows.values()), len(rows)), name


def test_a_pass_writes_what_it_changes(spark, passed):
    """Parts of a version hold the rows of the processed jobs only, also after many passes."""
    source, _, want, res = passed
    rows = {name: spark.read.parquet(res.paths[name][-1]).count() for name in ("job_subs", "job_sub_results", "job_sub_histories")}
    assert rows == {"job_subs": len(want), "job_sub_results": len(want), "job_sub_histories": 2 * len(want)}
    assert res.paths["job_sub_histories"][0] == source_paths(source)["job_sub_histories"]


def test_updates_replace_rows_and_many_parts_become_one(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_PARTS", 4)
    store, name = _store(), "segments"
    schema = schemas.SCHEMAS[name]
    spark.createDataFrame([(1, 1, 1, k, "STT", "WAIT", None) for k in range(5)], schema).write.parquet(f"{store.root}/first")
    location, want = f"{store.root}/first", {k: "WAIT" for k in range(5)}
    for k in range(6):
        changed = {k % 3: f"S{k}", 5 + k: "NEW"}
        want |= changed
        part = spark.createDataFrame([(1, 1, 1, x, "STT", state, None) for x, state in changed.items()], schema)
        location = store.add_part(f"v{k}", name, location, part, updates=True)
        assert {x.id: x.current_state for x in read_parts(spark, location, name).collect()} == want
        store.publish(f"v{k}", {name: location})
        assert store.published(f"v{k}") == {name: location}
    assert len(location) == 3


def test_a_report_counts_all_tables_in_one_query(spark):
    """Each part of a table is compared with the version before; the audit trail is only counted."""
    store, ts, before = _store(), passes.PASS_TIME, datetime(2024, 1, 1)
    rows = {"job_sub_results": [(1, 1, "a", before), (2, 1, "b", ts), (3, 1, "c", before)],
            "job_sub_histories": [(1, 1, 1, 7, "STT", "PROGRESS", "0")]}
    inputs = {name: f"{store.root}/first/{name}" for name in schemas.TABLE_NAMES}
    for name, path in inputs.items():
        spark.createDataFrame(rows.get(name, []), schemas.SCHEMAS[name]).write.parquet(path)
    # The row of job 2 stays as it was.
    results = spark.createDataFrame([(1, 1, "x", ts), (2, 1, "b", ts), (4, 1, "new", ts)], schemas.JOB_SUB_RESULTS)
    audit = spark.createDataFrame([(k, 1, 1, 7, "STT", "FAIL", "0") for k in (2, 3)], schemas.JOB_SUB_HISTORIES)
    paths = inputs | {
        "job_sub_results": store.add_part("v1", "job_sub_results", inputs["job_sub_results"], results, updates=True),
        "job_sub_histories": store.add_part("v1", "job_sub_histories", inputs["job_sub_histories"], audit, updates=False)}
    outcomes = spark.createDataFrame([(1, 1)], "job_master_id long, job_sub_id long")

    def queries() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
        return spark._jsparkSession.sharedState().statusStore().executionsCount()

    ran = queries()
    report = passes.PassResult("v1", inputs, paths, outcomes, outcomes, ts).report(spark)
    assert queries() - ran == 1
    got = {r["table_name"]: (r["row_count"], r["changed_rows"]) for r in report.collect()}
    assert got == dict.fromkeys(schemas.TABLE_NAMES, (0, 0)) | {"job_sub_results": (4, 2), "job_sub_histories": (3, 2)}
