"""Audits and capacity reports that plain SQL cannot state agree with
plain-Python loops over the same rows (tests/brute.py rules for manifests),
exactly, or within the stated error for sketches."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.brute import Snapshot, clip_path, outcomes, parse_manifest, quote_names
from voxqueue.plans import audits, reports

TS = datetime(2024, 8, 1)


def _sources():
    root = os.environ["TEST_DATA_DIR"]
    return [p for p in (os.path.join(root, "sf0.01"), os.path.join(root, "odd"))
            if os.path.isdir(p)]


@pytest.fixture(scope="module", params=_sources(), ids=os.path.basename)
def case(request):
    snap = Snapshot(request.param)
    return request.param, snap, outcomes(snap)


def _rows(source, name):
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def _good_lists(snap):
    """(job key, clip list) of every stored value that is a usable manifest
    with a clip list."""
    for r in snap.results:
        bad, m = parse_manifest(r["value"])
        if not bad and m.get("audioResultBySegment") is not None:
            yield (r["job_master_id"], r["job_sub_id"]), m["audioResultBySegment"]


def _as_dict(df, key_cols):
    out = {}
    for r in df.collect():
        d = r.asDict()
        key = tuple(d.pop(k) for k in key_cols)
        assert key not in out
        out[key] = d
    return out


def test_repeated_clips(spark, case):
    source, snap, _ = case
    want = {}
    for key, clips in _good_lists(snap):
        seen = defaultdict(list)
        for pos, clip in enumerate(clips):
            p = clip_path(clip)
            if p is not None:
                seen[p].append(pos)
        for p, where in seen.items():
            if len(where) > 1:
                want[key + (p,)] = {"occurrences": len(where), "first_pos": where[0]}
    got = _as_dict(audits.repeated_clips(spark, source),
                   ["job_master_id", "job_sub_id", "path"])
    assert got == want


def test_missing_audio(spark, case):
    source, snap, _ = case
    refs, masters = Counter(), defaultdict(set)
    for key, clips in _good_lists(snap):
        for clip in clips:
            p = clip_path(clip)
            if p is not None and not snap.stored(p):
                refs[p] += 1
                masters[p].add(key[0])
    want = {(p,): {"refs": n, "masters": len(masters[p]), "stored_null": p in snap.audio}
            for p, n in refs.items()}
    assert _as_dict(audits.missing_audio(spark, source), ["path"]) == want


def test_manifest_validation(spark, case):
    source, snap, _ = case
    inputs = {m["pre_job_id"] for m in _rows(source, "job_masters")
              if m["process_code"] == "STT" and m["pre_job_id"] is not None}
    want = {}
    for r in snap.results:
        if r["job_master_id"] not in inputs:
            continue
        key = (r["job_master_id"], r["job_sub_id"])
        bad, m = parse_manifest(r["value"])
        if bad:
            want[key] = {"problem": "BAD_MANIFEST", "clip_pos": None}
            continue
        clips = m.get("audioResultBySegment")
        if clips is None:
            want[key] = {"problem": "NO_CLIP_LIST", "clip_pos": None}
            continue
        no_ref = [i for i, c in enumerate(clips) if clip_path(c) is None]
        not_stored = [i for i, c in enumerate(clips)
                      if clip_path(c) is not None and not snap.stored(clip_path(c))]
        if no_ref:
            want[key] = {"problem": "NO_AUDIO_REF", "clip_pos": no_ref[0]}
        elif not_stored:
            want[key] = {"problem": "NOT_STORED", "clip_pos": not_stored[0]}
    got = _as_dict(audits.manifest_validation(spark, source), ["job_master_id", "job_sub_id"])
    assert got == want


def _json_shape(value):
    text = value.lstrip()
    if not text or text[0] not in "{[":
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(quote_names(text))
    except ValueError:
        return None
    return "object" if isinstance(obj, dict) else "array" if isinstance(obj, list) else None


def test_result_shapes(spark, case):
    source, snap, _ = case
    shapes = defaultdict(list)
    for r in snap.results:
        v = r["value"]
        shape = ("null" if v is None else "error" if v == "ERROR"
                 else _json_shape(v) or "other")
        shapes[shape].append(r["job_master_id"])
    want = {(s,): {"n_rows": len(ids), "masters": len(set(ids))} for s, ids in shapes.items()}
    assert _as_dict(audits.result_shapes(spark, source), ["shape"]) == want


def test_stored_transcripts(spark, case):
    source, snap, _ = case
    done = {(s["job_master_id"], s["id"]) for s in _rows(source, "job_subs")
            if s["process_code"] == "STT" and s["state"] == "COMPLETE"}
    want = {}
    for r in snap.results:
        key = (r["job_master_id"], r["job_sub_id"])
        if key not in done or r["value"] is None or _json_shape(r["value"]) != "array":
            continue
        items, _ = json.JSONDecoder().raw_decode(quote_names(r["value"].lstrip()))
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            idx = item.get("index")
            if isinstance(idx, str) and idx.lstrip("+-").isdigit():
                idx = int(idx)
            idx = idx if isinstance(idx, int) and not isinstance(idx, bool) else None
            want[key + (pos,)] = {"clip_index": idx, "stt_text": item.get("sttText")}
    got = _as_dict(audits.stored_transcripts(spark, source),
                   ["job_master_id", "job_sub_id", "pos"])
    assert got == want


def test_clip_counts(spark, case):
    source, _, want = case
    counts = Counter(w["clip_count"] for w in want.values() if not w["bad"] and w["has_list"])
    got = _as_dict(reports.clip_counts(spark, source), ["clip_count"])
    assert got == {(c,): {"jobs": n} for c, n in counts.items()}


def test_failure_reasons(spark, case):
    source, _, want = case
    groups = defaultdict(list)
    for key, w in want.items():
        if w["reason"] is not None:
            groups[(w["project_id"], w["reason"])].append(key[0])
    got = _as_dict(reports.failure_reasons(spark, source), ["project_id", "reason"])
    assert got == {k: {"jobs": len(v), "masters": len(set(v))} for k, v in groups.items()}


def test_audio_bytes_by_project(spark, case):
    source, snap, want = case
    per = defaultdict(lambda: {"clips": 0, "bytes": 0, "missing_clips": 0, "jobs": set()})
    for key, w in want.items():
        if w["bad"] or not w["has_list"]:
            continue
        for clip in w["manifest"]["audioResultBySegment"]:
            p = clip_path(clip)
            row = per[w["project_id"]]
            row["clips"] += 1
            row["jobs"].add(key)
            if snap.stored(p):
                row["bytes"] += len(snap.audio[p])
            else:
                row["missing_clips"] += 1
    expect = {(k,): dict(v, jobs=len(v["jobs"])) for k, v in per.items()}
    assert _as_dict(reports.audio_bytes_by_project(spark, source), ["project_id"]) == expect


def test_pass_clip_demand(spark, case):
    source, _, want = case
    checked = [w for w in want.values() if not w["bad"] and w["lang"] and w["has_list"]]
    clips = [c for w in checked for c in w["clips"]]
    fetchable = sum(1 for c in clips if not c["missing"])
    row = reports.pass_clip_demand(spark, source).collect()
    assert [tuple(r) for r in row] == [(len(want), len(checked), len(clips), fetchable,
                                        fetchable)]


def _within(got, values, q, slack=0.01):
    """``got`` is one of ``values`` at a rank within slack * n (plus one for
    rounding) of q * n."""
    xs = sorted(values)
    n = len(xs)
    ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, got, rel_tol=1e-9, abs_tol=1e-9)]
    assert ranks, f"{got} is not one of the values"
    assert min(abs(r - q * n) for r in ranks) <= slack * n + 1


def test_clip_count_quantiles(spark, case):
    source, snap, _ = case
    xs = [len(clips) for _, clips in _good_lists(snap)]
    row = reports.clip_count_quantiles(spark, source).collect()[0]
    assert row["manifests"] == len(xs) and row["max_clips"] == max(xs)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        _within(row[name], xs, q)


def test_distinct_audio_paths(spark, case):
    source, snap, _ = case
    project = {m["id"]: m["project_id"] for m in _rows(source, "job_masters")}
    manifests, paths = Counter(), defaultdict(set)
    for key, clips in _good_lists(snap):
        if key[0] not in project:
            continue
        p_id = project[key[0]]
        manifests[p_id] += 1
        paths[p_id].update(p for p in map(clip_path, clips) if p is not None)
    got = _as_dict(reports.distinct_audio_paths(spark, source), ["project_id"])
    assert set(got) == {(p,) for p in manifests}
    for (p_id,), row in got.items():
        assert row["manifests"] == manifests[p_id]
        exact = len(paths[p_id])
        assert abs(row["paths"] - exact) <= 0.05 * exact


def test_completion_latency_quantiles(spark, case):
    source, _, _ = case
    lat = defaultdict(list)
    for s in _rows(source, "job_subs"):
        c, u = s["created_datetime"], s["updated_datetime"]
        if (s["process_code"] == "STT" and s["state"] == "COMPLETE" and c and u and u >= c):
            lat[s["project_id"]].append((u - c).total_seconds())
    got = _as_dict(reports.completion_latency_quantiles(spark, source), ["project_id"])
    assert set(got) == {(p,) for p in lat}
    for (p,), row in got.items():
        assert row["jobs"] == len(lat[p])
        _within(row["p50"], lat[p], 0.5)
        _within(row["p95"], lat[p], 0.95)


def test_backlog_age_quantiles(spark, case):
    source, _, _ = case
    ages, pending, retries = defaultdict(list), Counter(), Counter()
    for s in _rows(source, "job_subs"):
        if s["process_code"] != "STT" or s["state"] not in ("WAIT", "FAIL"):
            continue
        pending[s["project_id"]] += 1
        retries[s["project_id"]] += s["state"] == "FAIL"
        if s["created_datetime"] is not None:
            ages[s["project_id"]].append((TS - s["created_datetime"]).total_seconds() / 3600)
    got = _as_dict(reports.backlog_age_quantiles(spark, source), ["project_id"])
    assert set(got) == {(p,) for p in pending}
    for (p,), row in got.items():
        assert (row["pending"], row["retries"]) == (pending[p], retries[p])
        if ages[p]:
            assert math.isclose(row["max_age"], max(ages[p]), rel_tol=1e-9)
            _within(row["p50"], ages[p], 0.5)
            _within(row["p90"], ages[p], 0.9)
        else:
            assert row["p50"] is None and row["max_age"] is None


def test_clip_index_order(spark, case):
    source, snap, _ = case
    want = {}
    for key, clips in _good_lists(snap):
        idx = [int(c["index"]) if isinstance(c, dict) and c.get("index") is not None else 0
               for c in clips]
        back = [i for i in range(1, len(idx)) if idx[i] < idx[i - 1]]
        repeated = len(idx) - len(set(idx))
        if back or repeated:
            want[key] = {"clips": len(idx), "backward_steps": len(back),
                         "first_backward_pos": back[0] if back else None,
                         "repeated_indexes": repeated}
    assert want, "the snapshot has manifests out of order"
    got = _as_dict(audits.clip_index_order(spark, source), ["job_master_id", "job_sub_id"])
    assert got == want
