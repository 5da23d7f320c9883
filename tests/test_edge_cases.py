"""Hand-built tables with one odd case per job, and what a pass makes of
each; plus properties of the roll-up, of partitioning, and of manifests
generated at random.

Every row below is made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute import parse_manifest
from voxqueue import schemas
from voxqueue.operators import transcribe as tr
from voxqueue.plans import passes, rollups, selection, transcription
from voxqueue.sources.store import TableStore, source_paths
from voxqueue.sources.tables import read_parts

T0 = datetime(2024, 7, 1, 9, 0, 0)


def clip(index, path):
    entry = {"audioFile": {"filePath": path, "storageFileName": f"{path}.wav"}}
    if index is not None:
        entry["index"] = index
    return entry


def manifest(*clips):
    return json.dumps({"recordTime": "12", "audioFile": {"filePath": "whole.wav"},
                       "audioResultBySegment": list(clips)})


# STT master id -> (project, document, section, segment, predecessor value,
# job states). Predecessor masters are numbered 100 below their STT master.
CASES = {
    201: (1, 1, 1, 1, manifest(clip(1, "p1"), clip(2, "p2")), ["WAIT"]),
    202: (1, 1, 1, 2, '{audioResultBySegment: [{index: "3", audioFile: {filePath: "p1"}}]} tail',
          ["WAIT"]),
    203: (1, 1, 1, 3, manifest(clip("x3", "p1")), ["WAIT"]),
    204: (1, 1, 1, 4, None, ["WAIT"]),
    205: (2, 1, 1, 5, manifest(clip(1, "p1")), ["WAIT"]),
    206: (1, 1, 1, 6, '{"recordTime": "5"}', ["WAIT"]),
    207: (1, 2, 1, 1, '{"audioResultBySegment": []}', ["WAIT"]),
    208: (1, 1, 1, 8, json.dumps({"audioResultBySegment": [clip(1, "p1"), None, clip(3, "p3")]}),
          ["WAIT"]),
    209: (1, 1, 1, 9, manifest(clip(1, "p4"), clip(2, "p3")), ["WAIT"]),
    210: (1, 1, 1, 10, manifest(clip(1, "p5")), ["WAIT"]),
    211: (3, 1, 1, 11, manifest(clip(1, "p1")), ["WAIT"]),
    212: (1, 1, 1, 12, manifest(clip(1, "p1")), ["wait"]),
    214: (1, 1, 1, 14, manifest(clip(2, "p1"), clip(1, "p1")), ["WAIT", "WAIT"]),
    216: (1, 1, 1, 16, json.dumps({"audioResultBySegment": [clip(None, "p6")]}, indent=2),
          ["FAIL"]),
    217: (1, 1, 1, 17, manifest(clip(1, "p7")), ["WAIT"]),
    218: (4, 1, 1, 18, manifest(clip(1, "p1")), ["WAIT"]),
}
# A master whose predecessor has no stored result.
NO_INPUT = 213

PROJECTS = [(1, "en", "A"), (2, "EN ", "A"), (3, "ja", "a"), (4, None, "A")]
AUDIO = [("p1", b"aa"), ("p1", b"aa"), ("p2", b"bbb"), ("p4", b"c"), ("p5", b"d"),
         ("p6", b""), ("p7", None), ("unused", b"zz")]
REPLIES = [("p1", [["hello", "hi"], [" world"]], None), ("p2", [["b"]], None),
           ("p4", None, "service unavailable"), ("p5", [[]], None), ("p6", [], None),
           ("p7", [["x"]], None)]

WANT = {
    (201, 1): ("COMPLETE", None, None, [{"index": 1, "sttText": "hello world"},
                                        {"index": 2, "sttText": "b"}]),
    (202, 1): ("COMPLETE", None, None, [{"index": 3, "sttText": "hello world"}]),
    (203, 1): ("FAIL", "BAD_MANIFEST", None, None),
    (204, 1): ("FAIL", "BAD_MANIFEST", None, None),
    (205, 1): ("FAIL", "BAD_LANGUAGE", None, None),
    (206, 1): ("FAIL", "NO_CLIP_LIST", None, None),
    (207, 1): ("COMPLETE", None, None, []),
    (208, 1): ("FAIL", "AUDIO_MISSING", 1, None),
    (209, 1): ("FAIL", "RECOGNIZER_ERROR", 0, None),
    (210, 1): ("FAIL", "RECOGNIZER_ERROR", 0, None),
    (214, 1): ("COMPLETE", None, None, [{"index": 2, "sttText": "hello world"},
                                        {"index": 1, "sttText": "hello world"}]),
    (214, 2): ("COMPLETE", None, None, [{"index": 2, "sttText": "hello world"},
                                        {"index": 1, "sttText": "hello world"}]),
    (215, 1): ("FAIL", "BAD_MANIFEST", None, None),
    (216, 1): ("COMPLETE", None, None, [{"index": 0, "sttText": ""}]),
    (217, 1): ("FAIL", "AUDIO_MISSING", 0, None),
    (218, 1): ("FAIL", "BAD_LANGUAGE", None, None),
}


def build_tables(spark, root):
    masters, subs, results, segments = [], [], [], []
    for mid, (proj, doc, sec, seg, value, job_states) in CASES.items():
        masters.append((mid - 100, None, proj, doc, sec, seg, "REC", "COMPLETE", T0))
        masters.append((mid, mid - 100, proj, doc, sec, seg, "STT", "WAIT", T0))
        results.append((mid - 100, 1, value, T0))
        segments.append((proj, doc, sec, seg, "STT", "WAIT", T0))
        for n, state in enumerate(job_states, start=1):
            subs.append((mid, n, proj, doc, sec, seg, 7, "STT", state,
                         "1" if mid == 201 else "0", None, T0, T0))
    masters.append((NO_INPUT, 999, 1, 1, 1, 13, "STT", "WAIT", T0))
    subs.append((NO_INPUT, 1, 1, 1, 1, 13, 7, "STT", "WAIT", "0", None, T0, T0))
    # The lowest stored result of a predecessor is its input, here ERROR.
    masters.append((215, 115, 1, 1, 1, 15, "STT", "WAIT", T0))
    subs.append((215, 1, 1, 1, 1, 15, 7, "STT", "WAIT", "0", None, T0, T0))
    results += [(115, 2, manifest(clip(1, "p1")), T0), (115, 1, "ERROR", T0)]
    histories = [(1, 201, 1, 7, "STT", "PROGRESS", "0"), (2, 201, 1, 7, "STT", "FAIL", "0"),
                 (2, 201, 1, 7, "STT", "FAIL", "0"), (5, 214, 2, 7, "STT", "FAIL", "0")]
    sections = [(1, 1, 1, 13, "STT", "WAIT", T0), (1, 2, 1, 1, "STT", "WAIT", T0)]
    users = [(1, 1, 1, 7, "STT", "WAIT", T0), (1, 2, 1, 7, "STT", "WAIT", T0),
             (1, 1, 1, 8, "STT", "WAIT", T0)]
    rows = {"projects": PROJECTS, "job_masters": masters, "job_subs": subs,
            "job_sub_results": results, "job_sub_histories": histories,
            "segments": segments, "sections": sections, "section_users": users,
            "audio_store": AUDIO, "recognitions": REPLIES}
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.SCHEMAS[name]).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def hand(spark):
    return build_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_queue_takes_exactly_the_ready_jobs(spark, hand):
    got = {(r["job_master_id"], r["job_sub_id"]): r
           for r in selection.work_queue(spark, hand).collect()}
    assert set(got) == set(WANT)
    assert got[(201, 1)]["history_cnt"] == 2
    assert got[(215, 1)]["value"] == "ERROR"


def test_outcome_of_every_odd_case(spark, hand):
    got = {(r["job_master_id"], r["job_sub_id"]): r
           for r in transcription.outcomes(spark, hand).collect()}
    assert set(got) == set(WANT)
    for key, (state, reason, pos, items) in WANT.items():
        r = got[key]
        assert (r["state"], r["reason"], r["failed_pos"]) == (state, reason, pos), key
        assert (json.loads(r["value"]) if state == "COMPLETE" else r["value"]) == \
            (items if state == "COMPLETE" else "ERROR"), key


def test_pass_over_hand_built_tables(spark, hand):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    res = passes.run_pass(spark, source_paths(hand), store, "pass-0001")
    read = {n: read_parts(spark, p, n) for n, p in res.paths.items()}
    masters = {r["id"]: r["current_state"] for r in read["job_masters"].collect()}
    assert masters[214] == "COMPLETE" and masters[208] == "FAIL"
    assert masters[NO_INPUT] == "WAIT" and masters[212] == "WAIT"
    new_history = read["job_sub_histories"].filter(
        (F.col("job_master_id") == 201) & (F.col("id") > 2)).orderBy("id").collect()
    assert [(h["id"], h["state"], h["reject_state"]) for h in new_history] == [
        (3, "PROGRESS", "0"), (4, "COMPLETE", "1")]
    gap = read["job_sub_histories"].filter(
        (F.col("job_master_id") == 214) & (F.col("job_sub_id") == 2)).collect()
    assert sorted(h["id"] for h in gap) == [5, 6, 7]
    done_segments = {(r["project_id"], r["document_id"], r["section_id"], r["id"])
                     for r in read["segments"].filter(F.col("current_state") == "COMPLETE")
                     .collect()}
    assert done_segments == {(1, 1, 1, 1), (1, 1, 1, 2), (1, 1, 1, 14), (1, 1, 1, 16),
                             (1, 2, 1, 1)}
    sections = {(r["document_id"], r["id"]): r["current_state"]
                for r in read["sections"].collect()}
    assert sections == {(1, 1): "WAIT", (2, 1): "COMPLETE"}
    users = {(r["document_id"], r["user_id"]): r["current_state"]
             for r in read["section_users"].collect()}
    assert users == {(1, 7): "WAIT", (2, 7): "COMPLETE", (1, 8): "WAIT"}


def _as_snapshot(spark, paths, root):
    for name, path in paths.items():
        read_parts(spark, path, name).write.parquet(f"{root}/{name}.parquet")
    return root


def test_roll_up_is_idempotent(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first = rollups.roll_up(spark, source)
    assert first.count() > 0
    after = source_paths(source)
    store = rollups.workspace(spark, "roll_up_again")
    marked = {}
    for name, df in (("segments", rollups.mark_complete_segments(spark, source)),
                     ("sections", rollups.mark_complete_sections(spark, source)),
                     ("section_users", rollups.mark_complete_assignees(spark, source))):
        store.write("v1", name, df)
        marked[name] = store.table_dir("v1", name)
    after.update(marked)
    again = _as_snapshot(spark, after, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert rollups.roll_up(spark, again).count() == 0


def test_outcomes_do_not_depend_on_partitioning(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    seen = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            seen.append(sorted(tuple(r) for r in
                               transcription.transcribe_jobs(spark, source).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert seen[0] == seen[1]


KEYS = st.sampled_from(["index", "audioFile", "filePath", "audioResultBySegment", "x"])
INDEX = st.one_of(st.none(), st.integers(-5, 99), st.sampled_from(["3", "+4", "-1", "x3", "3.5"]),
                  st.floats(0, 9, allow_nan=False), st.booleans())
PATH = st.one_of(st.none(), st.text(min_size=0, max_size=6))
CLIP = st.one_of(
    st.none(),
    st.builds(lambda i, p, drop: {k: v for k, v in
                                  {"index": i, "audioFile": {"filePath": p}}.items()
                                  if k != drop},
              INDEX, PATH, st.sampled_from([None, "index", "audioFile"])),
)
MANIFEST = st.one_of(
    st.builds(lambda clips, drop: json.dumps(
        {} if drop else {"recordTime": "1", "audioResultBySegment": clips}),
        st.lists(CLIP, max_size=4), st.booleans()),
    st.sampled_from(["", " ", "[]", "{}", "ERROR", '{"a":', "null", '"text"', "7"]),
    st.builds(lambda clips: json.dumps({"audioResultBySegment": clips}, indent=1),
              st.lists(CLIP, max_size=3)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(MANIFEST, min_size=1, max_size=40))
def test_generated_manifests_parse_as_stated(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               "job_sub_id bigint, value string").withColumn(
        "job_master_id", F.lit(1).cast("bigint"))
    got = {r["job_sub_id"]: (r["bad_manifest"], r["has_clip_list"], r["clip_count"])
           for r in tr.parse_manifests(df).collect()}
    for i, v in enumerate(values):
        bad, m = parse_manifest(v)
        if bad:
            assert got[i][0] is True, v
        else:
            clips = m.get("audioResultBySegment")
            assert got[i] == (False, clips is not None,
                              None if clips is None else len(clips)), v
