"""A pass that continues an earlier one gives the same tables as one that starts from nothing.

Jobs arrive between the passes and recognition replies change, drawn by hash, so
that jobs fail first and complete later.
"""

from __future__ import annotations

import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_passes import _tables_of
from voxqueue.operators import queue as q
from voxqueue.plans import passes
from voxqueue.sources.store import TableStore, source_paths
from voxqueue.sources.tables import parts_of, read_parts, read_table

PASSES = 3


def test_continued_passes_equal_whole_ones(spark, sf0001, monkeypatch):
    monkeypatch.setattr(passes, "MOST_PARTS", 2)
    inputs = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs, replies = read_table(spark, sf0001, "job_subs"), read_table(spark, sf0001, "recognitions")
    for k in range(PASSES):
        jobs.where(F.pmod(F.xxhash64("job_master_id", "id"), F.lit(PASSES)) == k).write.parquet(f"{inputs}/jobs-{k}")
        replies.where(F.pmod(F.xxhash64("path"), F.lit(12)) <= 7 + 2 * k).write.parquet(f"{inputs}/replies-{k}")

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    current = source_paths(sf0001) | {"job_subs": f"{inputs}/jobs-0", "recognitions": f"{inputs}/replies-0"}
    last = passes.run_pass(spark, current, store, "v0")
    completed = 0
    for k in range(1, PASSES):
        current = last.paths | {"job_subs": [*parts_of(last.paths["job_subs"]), f"{inputs}/jobs-{k}"],
                                "recognitions": f"{inputs}/replies-{k}"}
        at = passes.PASS_TIME + timedelta(minutes=k)
        whole = passes.run_pass(spark, current, store, f"whole-{k}", at)
        with monkeypatch.context() as patched:
            # With counts at hand, selecting jobs leaves the audit trail alone.
            patched.setattr(q, "with_history_count", None)
            last = passes.run_pass(spark, current, store, f"v{k}", at, since=f"v{k - 1}")
        assert _tables_of(last.paths) == _tables_of(whole.paths)
        completed += sum(spark.read.parquet(last.paths[x][-1]).count() for x in ("segments", "section_users"))
    assert completed  # otherwise the roll-up had nothing to do

    kept = q.merged_counts(spark.read.parquet(*store.noted(last.version, passes.COUNTS)))
    recount = q.history_counts(read_parts(spark, last.paths["job_sub_histories"], "job_sub_histories"))
    columns = [*q.JOB_KEY, "distinct_rows", "max_id"]
    assert sorted(map(tuple, kept.select(*columns).collect()), key=str) == sorted(
        map(tuple, recount.select(*columns).collect()), key=str)

    # Tables that do not extend the earlier ones are rolled up as a whole.
    assert passes._Continued(spark, store, "v1", source_paths(sf0001)).added("job_subs") is None
    with pytest.raises(KeyError):
        passes.run_pass(spark, current, store, "other", since="missing")
