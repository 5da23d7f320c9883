"""Failed jobs are tried again at each trigger although no job arrives."""

from __future__ import annotations

import os
import tempfile
import time

from voxqueue.sources.store import TableStore, source_paths
from voxqueue.sources.tables import read_table
from voxqueue.streaming import streams


def test_failed_jobs_are_retried_without_new_files(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/arrivals")
    store = TableStore(spark, f"{root}/store")
    jobs = streams.at_every_trigger(streams.read_job_stream(spark, f"{root}/arrivals"))
    query = streams.stream_passes(jobs, source_paths(sf0001), store, f"{root}/checkpoint", trigger={"processingTime": "1 second"})
    try:
        until = time.monotonic() + 300
        while store.published("batch-00000001") is None and time.monotonic() < until:
            assert query.exception() is None
            time.sleep(1)
    finally:
        query.stop()
    after = store.load("batch-00000001")
    new = after.job_sub_histories.join(read_table(spark, sf0001, "job_sub_histories"), ["job_master_id", "job_sub_id", "id"], "left_anti")
    attempts = {(x.job_master_id, x.job_sub_id): x["count"] / 2 for x in new.groupBy("job_master_id", "job_sub_id").count().collect()}
    state = {(x.job_master_id, x.id): x.state for x in after.job_subs.collect()}
    assert set(attempts.values()) == {1, 2}
    assert all(state[x] == ("FAIL" if n == 2 else "COMPLETE") for x, n in attempts.items())
