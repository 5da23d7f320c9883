"""Every job with reference SQL returns exactly what the SQL states, over
the sf0.01 snapshot and over the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from voxqueue.plans import audits, reports, rollups, selection, transcription

CASES = {
    "load_tables": (selection.load_tables, selection.LOAD_TABLES_SQL),
    "pending_jobs": (selection.pending_jobs, selection.PENDING_JOBS_SQL),
    "with_master": (selection.with_master, selection.WITH_MASTER_SQL),
    "with_predecessor_result": (selection.with_predecessor_result,
                                selection.WITH_PREDECESSOR_RESULT_SQL),
    "with_project": (selection.with_project, selection.WITH_PROJECT_SQL),
    "with_history_count": (selection.with_history_count, selection.WITH_HISTORY_COUNT_SQL),
    "history_counts": (selection.history_counts, selection.HISTORY_COUNTS_SQL),
    "work_queue": (selection.work_queue, selection.WORK_QUEUE_SQL),
    "next_jobs": (selection.next_jobs, selection.NEXT_JOBS_SQL),
    "map_language": (selection.map_language, selection.MAP_LANGUAGE_SQL),
    "best_transcript": (transcription.best_transcript, transcription.BEST_TRANSCRIPT_SQL),
    "open_segments": (rollups.open_segments, rollups.OPEN_SEGMENTS_SQL),
    "open_sections": (rollups.open_sections, rollups.OPEN_SECTIONS_SQL),
    "open_assignees": (rollups.open_assignees, rollups.OPEN_ASSIGNEES_SQL),
    "segment_progress": (rollups.segment_progress, rollups.SEGMENT_PROGRESS_SQL),
    "section_progress": (rollups.section_progress, rollups.SECTION_PROGRESS_SQL),
    "assignee_progress": (rollups.assignee_progress, rollups.ASSIGNEE_PROGRESS_SQL),
    "completed_segments": (rollups.completed_segments, rollups.COMPLETED_SEGMENTS_SQL),
    "completed_sections": (rollups.completed_sections, rollups.COMPLETED_SECTIONS_SQL),
    "completed_assignees": (rollups.completed_assignees, rollups.COMPLETED_ASSIGNEES_SQL),
    "mark_complete_segments": (rollups.mark_complete_segments,
                               rollups.MARK_COMPLETE_SEGMENTS_SQL),
    "mark_complete_sections": (rollups.mark_complete_sections,
                               rollups.MARK_COMPLETE_SECTIONS_SQL),
    "mark_complete_assignees": (rollups.mark_complete_assignees,
                                rollups.MARK_COMPLETE_ASSIGNEES_SQL),
    "roll_up": (rollups.roll_up, rollups.ROLL_UP_SQL),
    "segment_blockers": (audits.segment_blockers, audits.SEGMENT_BLOCKERS_SQL),
    "result_state_conflicts": (audits.result_state_conflicts,
                               audits.RESULT_STATE_CONFLICTS_SQL),
    "unfinished_inputs": (audits.unfinished_inputs, audits.UNFINISHED_INPUTS_SQL),
    "blocked_jobs": (audits.blocked_jobs, audits.BLOCKED_JOBS_SQL),
    "stuck_jobs": (audits.stuck_jobs, audits.STUCK_JOBS_SQL),
    "retry_counts": (audits.retry_counts, audits.RETRY_COUNTS_SQL),
    "history_gaps": (audits.history_gaps, audits.HISTORY_GAPS_SQL),
    "dedupe_histories": (audits.dedupe_histories, audits.DEDUPE_HISTORIES_SQL),
    "job_state_paths": (audits.job_state_paths, audits.JOB_STATE_PATHS_SQL),
    "master_state_conflicts": (audits.master_state_conflicts,
                               audits.MASTER_STATE_CONFLICTS_SQL),
    "orphan_jobs": (audits.orphan_jobs, audits.ORPHAN_JOBS_SQL),
    "section_count_mismatches": (audits.section_count_mismatches,
                                 audits.SECTION_COUNT_MISMATCHES_SQL),
    "idle_assignees": (audits.idle_assignees, audits.IDLE_ASSIGNEES_SQL),
    "language_validation": (audits.language_validation, audits.LANGUAGE_VALIDATION_SQL),
    "top_assignees": (reports.top_assignees, reports.TOP_ASSIGNEES_SQL),
    "project_backlog": (reports.project_backlog, reports.PROJECT_BACKLOG_SQL),
    "assignee_workload": (reports.assignee_workload, reports.ASSIGNEE_WORKLOAD_SQL),
    "queue_by_language": (reports.queue_by_language, reports.QUEUE_BY_LANGUAGE_SQL),
}


def _sources():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_sources(), ids=lambda p: os.path.basename(p))
def source(request):
    return request.param


@pytest.fixture(scope="module")
def con(source):
    return duck(source)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, source, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, source), con, sql)
