"""The transcription jobs agree with a plain-Python statement of the rules
(tests/brute.py), job by job and clip by clip, over the sf0.01 snapshot and
the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.brute import Snapshot, clip_index, clip_path, outcomes, reply_text
from voxqueue.functions import manifest
from voxqueue.plans import transcription


def _sources():
    root = os.environ["TEST_DATA_DIR"]
    return [p for p in (os.path.join(root, "sf0.01"), os.path.join(root, "odd"))
            if os.path.isdir(p)]


@pytest.fixture(scope="module", params=_sources(), ids=os.path.basename)
def case(request):
    snap = Snapshot(request.param)
    return request.param, snap, outcomes(snap)


def _by_key(rows, key_len=2):
    out = {}
    for r in rows:
        key = tuple(r[:key_len])
        assert key not in out, f"key {key} twice"
        out[key] = tuple(r[key_len:])
    return out


def test_parse_manifests(spark, case):
    source, _, want = case
    got = _by_key(transcription.parse_manifests(spark, source).select(
        "job_master_id", "job_sub_id", "bad_manifest", "has_clip_list", "clip_count").collect())
    assert set(got) == set(want)
    for key, (bad, has_list, count) in got.items():
        w = want[key]
        assert bad == w["bad"], key
        if not bad:
            assert has_list == w["has_list"], key
            assert count == w["clip_count"], key


def test_explode_clips(spark, case):
    source, _, want = case
    got = _by_key(transcription.explode_clips(spark, source).select(
        "job_master_id", "job_sub_id", "pos", "clip_index", "path").collect(), 3)
    expected = {}
    for key, rec in want.items():
        if rec["bad"] or not rec["has_list"]:
            continue
        for pos, clip in enumerate(rec["manifest"]["audioResultBySegment"]):
            expected[key + (pos,)] = (clip_index(clip), clip_path(clip))
    assert got == expected


def test_fetch_audio_flags_missing(spark, case):
    source, snap, want = case
    got = _by_key(transcription.fetch_audio(spark, source).select(
        "job_master_id", "job_sub_id", "pos", "missing").collect(), 3)
    expected = {}
    for key, rec in want.items():
        if rec["bad"] or not rec["has_list"]:
            continue
        for pos, clip in enumerate(rec["manifest"]["audioResultBySegment"]):
            expected[key + (pos,)] = (not snap.stored(clip_path(clip)),)
    assert got == expected


def test_recognize(spark, case):
    source, snap, want = case
    got = _by_key(transcription.recognize(spark, source).select(
        "job_master_id", "job_sub_id", "pos", "lang_code", "failed", "results").collect(), 3)
    expected = {}
    for key, rec in want.items():
        if rec["bad"] or rec["lang"] is None or not rec["has_list"]:
            continue
        for clip in rec["clips"]:
            if clip["missing"]:
                continue
            failed, results = snap.reply(clip["path"])
            expected[key + (clip["pos"],)] = (rec["lang"], failed, results)
    assert set(got) == set(expected)
    for k, (lang, failed, results) in got.items():
        wl, wf, wr = expected[k]
        assert (lang, failed) == (wl, wf), k
        assert (None if results is None else [list(a) for a in results]) == \
            (None if wr is None else [list(a) for a in wr]), k


def test_best_transcript(spark, case):
    source, snap, _ = case
    got = _by_key(transcription.best_transcript(spark, source).collect(), 1)
    for path, r in snap.replies.items():
        failed, text = reply_text(None if r["error"] is not None else r["results"])
        assert got[(path,)] == (failed, text), path


def test_job_outcomes(spark, case):
    source, _, want = case
    got = _by_key(transcription.job_outcomes(spark, source).collect())
    assert set(got) == set(want)
    for key, (state, reason, count, failed_pos) in got.items():
        w = want[key]
        assert (state, reason, failed_pos) == (w["out_state"], w["reason"], w["failed_pos"]), key
        assert count == (w["clip_count"] if not w["bad"] else None), key


def test_transcribe_jobs_values_parse_back(spark, case):
    source, _, want = case
    got = _by_key(transcription.transcribe_jobs(spark, source).collect())
    assert set(got) == set(want)
    for key, (state, value, reason) in got.items():
        w = want[key]
        assert (state, reason) == (w["out_state"], w["reason"]), key
        if state == "FAIL":
            assert value == "ERROR", key
        else:
            assert json.loads(value) == w["items"], key


def test_encode_results(spark, case):
    source, _, want = case
    got = _by_key(transcription.encode_results(spark, source).collect())
    expected = {k: w["items"] for k, w in want.items() if w["reason"] is None}
    assert set(got) == set(expected)
    for key, (value,) in got.items():
        assert json.loads(value) == expected[key], key


def test_assemble_results_reports_first_clip_error(spark, case):
    source, _, want = case
    got = _by_key(transcription.assemble_results(spark, source).select(
        "job_master_id", "job_sub_id", "error", "error_pos").collect())
    expected = {k: (w["reason"], w["failed_pos"]) for k, w in want.items()
                if not w["bad"] and w["lang"] is not None and w["has_list"]}
    assert got == expected


def test_manifests_that_name_a_field_twice(spark):
    """Made-up manifests: the last value of a repeated field counts; text that is no object stays bad."""
    cases = [
        ('{"recordTime": "1", "recordTime": "2"}', (False, "2", None)),
        ('{"audioResultBySegment": [{"index": 3, "index": "4", "audioFile": {"filePath": "a", "filePath": "b"}}, null]} tail', (False, None, ["b", None])),
        ('{"recordTime": "1", "recordTime": "2", "audioResultBySegment": [{"index": "x3"}]}', (True, "2", [None])),
        ('{"recordTime": "1", "recordTime": "2", "audioResult', (True, None, None)),
        ('[{"recordTime": "1", "recordTime": "2"}]', (True, None, None)),
    ]
    json = F.col("json")
    found = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "k int, value string").withColumn("json", manifest.parse("value")).select(
        "k", manifest.is_bad(json), manifest.text(json, "$.recordTime"), F.transform(manifest.clip_list(json), manifest.clip_path)).collect()
    assert {x[0]: tuple(x)[1:] for x in found} == {k: want for k, (_, want) in enumerate(cases)}
