"""Tables that grow with the queue are never sent to all tasks, however small their files are."""

from __future__ import annotations

import pytest

from voxqueue.plans import audits, rescoring, selection, transcription


def _broadcasts(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].count("BroadcastExchange")


@pytest.mark.parametrize(("job", "small"), [
    (selection.work_queue, 2),  # the projects, for the jobs and for their predecessors
    (audits.stored_transcripts, 0),
    (transcription.recognize, 2),
    (rescoring.rescore_alternatives, 2),  # the projects, and the number of words per language
])
def test_only_small_tables_are_broadcast(spark, sf0001, job, small):
    assert _broadcasts(job(spark, sf0001)) <= small
