"""A pass with a client-backed recognizer (mapInPandas) calls the client
once per fetchable clip and records what the client answered."""

from __future__ import annotations

import json
import os
import tempfile

from tests.brute import Snapshot, outcomes
from voxqueue.operators.recognize import PandasRecognizer
from voxqueue.plans import passes
from voxqueue.sources.store import TableStore, source_paths


def make_client(calls):
    """A made-up speech client for the test: it answers with the clip's
    length in bytes, refuses empty audio, and counts its calls."""

    def client(content: bytes, lang: str, encoding: str, rate: int):
        calls.add(1)
        assert encoding == "LINEAR16" and rate == 16000
        if len(content) == 0:
            raise ValueError("empty audio")
        return [[f"{lang}:{len(content)}", "second best"]]

    return client


def test_client_recognizer_pass(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    snap = Snapshot(source)
    want = outcomes(snap)
    calls = spark.sparkContext.accumulator(0)
    recognizer = PandasRecognizer(lambda: make_client(calls), clips_per_task=50)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    res = passes.run_pass(spark, source_paths(source), store, "pass-0001",
                          recognizer=lambda tables: recognizer)
    got = {(r["job_master_id"], r["job_sub_id"]): r for r in res.outcomes.collect()}
    assert set(got) == set(want)

    fetchable = 0
    for key, w in want.items():
        if w["bad"] or w["lang"] is None or not w["has_list"]:
            assert got[key]["reason"] == w["reason"]
            continue
        texts, reason, pos = [], None, None
        for clip in w["clips"]:
            if clip["missing"]:
                err = "AUDIO_MISSING"
            else:
                fetchable += 1
                size = len(snap.audio[clip["path"]])
                err = None if size else "RECOGNIZER_ERROR"
                texts.append({"index": clip["index"], "sttText": f"{w['lang']}:{size}"})
            if err and reason is None:
                reason, pos = err, clip["pos"]
        assert (got[key]["reason"], got[key]["failed_pos"]) == (reason, pos), key
        if reason is None:
            assert json.loads(got[key]["value"]) == texts, key
        else:
            assert got[key]["value"] == "ERROR"
    # Outcomes are written once, so later readers never call the client again.
    res.outcomes.count()
    assert calls.value == fetchable
