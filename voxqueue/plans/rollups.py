"""Jobs over the completion roll-up.

The ``mark_complete_*`` and ``roll_up`` jobs write the new table versions
to a fresh store under the shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.functions import states
from voxqueue.operators import rollup as r
from voxqueue.plans.common import table, workspace
from voxqueue.plans.passes import PASS_TIME


def open_segments(spark: SparkSession, source: str) -> DataFrame:
    return r.open_segments(table(spark, source, "segments")).select(
        "project_id", "document_id", "section_id", "id")


def open_sections(spark: SparkSession, source: str) -> DataFrame:
    return r.open_sections(table(spark, source, "sections")).select(
        "project_id", "document_id", "id", "segment_count")


def open_assignees(spark: SparkSession, source: str) -> DataFrame:
    return r.open_assignees(table(spark, source, "section_users")).select(
        "project_id", "document_id", "section_id", "user_id")


def segment_progress(spark: SparkSession, source: str) -> DataFrame:
    return r.segment_progress(table(spark, source, "job_masters"))


def section_progress(spark: SparkSession, source: str) -> DataFrame:
    return r.section_progress(table(spark, source, "segments"))


def assignee_progress(spark: SparkSession, source: str) -> DataFrame:
    return r.assignee_progress(table(spark, source, "job_subs"))


def completed_segments(spark: SparkSession, source: str) -> DataFrame:
    return r.completed_segments(table(spark, source, "segments"),
                                table(spark, source, "job_masters"))


def completed_sections(spark: SparkSession, source: str) -> DataFrame:
    return r.completed_sections(table(spark, source, "sections"),
                                table(spark, source, "segments"))


def completed_assignees(spark: SparkSession, source: str) -> DataFrame:
    return r.completed_assignees(table(spark, source, "section_users"),
                                 table(spark, source, "job_subs"))


def mark_complete_segments(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "mark_complete_segments")
    new = r.mark_complete_segments(table(spark, source, "segments"),
                                   table(spark, source, "job_masters"), PASS_TIME)
    return store.write("v1", "segments", new)


def mark_complete_sections(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "mark_complete_sections")
    segments = store.write("v1", "segments", r.mark_complete_segments(
        table(spark, source, "segments"), table(spark, source, "job_masters"), PASS_TIME))
    new = r.mark_complete_sections(table(spark, source, "sections"), segments, PASS_TIME)
    return store.write("v1", "sections", new)


def mark_complete_assignees(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "mark_complete_assignees")
    new = r.mark_complete_assignees(table(spark, source, "section_users"),
                                    table(spark, source, "job_subs"), PASS_TIME)
    return store.write("v1", "section_users", new)


def roll_up(spark: SparkSession, source: str) -> DataFrame:
    """Mark segments, then sections over the written segments, then
    assignees; list every marked unit."""
    store = workspace(spark, "roll_up")
    masters = table(spark, source, "job_masters")
    subs = table(spark, source, "job_subs")
    done_seg = store.write("v1", "_done_segments", r.completed_segments(
        table(spark, source, "segments"), masters))
    segments = store.write("v1", "segments", r.mark_complete(
        table(spark, source, "segments"), done_seg, [*r.H, "id"], PASS_TIME))
    done_sec = store.write("v1", "_done_sections", r.completed_sections(
        table(spark, source, "sections"), segments))
    store.write("v1", "sections", r.mark_complete(
        table(spark, source, "sections"), done_sec, ["project_id", "document_id", "id"],
        PASS_TIME))
    done_asg = store.write("v1", "_done_assignees", r.completed_assignees(
        table(spark, source, "section_users"), subs))
    store.write("v1", "section_users", r.mark_complete(
        table(spark, source, "section_users"), done_asg.withColumn("process_code", F.lit(states.STT)),
        [*r.H, "user_id", "process_code"], PASS_TIME))
    return r.marked_units(done_seg, done_sec, done_asg, PASS_TIME)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each roll-up job returns; tests compare the jobs against it.

OPEN_SEGMENTS_SQL = """
SELECT project_id, document_id, section_id, id FROM segments
WHERE current_process = 'STT' AND current_state = 'WAIT'
"""

OPEN_SECTIONS_SQL = """
SELECT project_id, document_id, id, segment_count FROM sections
WHERE current_process = 'STT' AND current_state = 'WAIT'
"""

OPEN_ASSIGNEES_SQL = """
SELECT project_id, document_id, section_id, user_id FROM section_users
WHERE process_code = 'STT' AND current_state = 'WAIT'
"""

SEGMENT_PROGRESS_SQL = """
SELECT project_id, document_id, section_id, segment_id, count(*) AS total,
       count(*) FILTER (WHERE current_state = 'COMPLETE') AS done
FROM job_masters
WHERE process_code = 'STT' AND project_id IS NOT NULL AND document_id IS NOT NULL
  AND section_id IS NOT NULL AND segment_id IS NOT NULL
GROUP BY project_id, document_id, section_id, segment_id
"""

SECTION_PROGRESS_SQL = """
SELECT project_id, document_id, section_id, count(*) AS done FROM segments
WHERE current_process = 'STT' AND current_state = 'COMPLETE'
GROUP BY project_id, document_id, section_id
"""

ASSIGNEE_PROGRESS_SQL = """
SELECT project_id, document_id, section_id, user_id, count(*) AS total,
       count(*) FILTER (WHERE state = 'COMPLETE') AS done
FROM job_subs
WHERE process_code = 'STT' AND project_id IS NOT NULL AND document_id IS NOT NULL
  AND section_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY project_id, document_id, section_id, user_id
"""

COMPLETED_SEGMENTS_SQL = """
SELECT s.project_id, s.document_id, s.section_id, s.id, p.total, p.done
FROM (""" + OPEN_SEGMENTS_SQL + """) s
JOIN (""" + SEGMENT_PROGRESS_SQL + """) p
  ON p.project_id = s.project_id AND p.document_id = s.document_id
 AND p.section_id = s.section_id AND p.segment_id = s.id
WHERE p.total > 0 AND p.done = p.total
"""

COMPLETED_SECTIONS_SQL = """
SELECT s.project_id, s.document_id, s.id, s.segment_count, p.done
FROM (""" + OPEN_SECTIONS_SQL + """) s
JOIN (""" + SECTION_PROGRESS_SQL + """) p
  ON p.project_id = s.project_id AND p.document_id = s.document_id AND p.section_id = s.id
WHERE p.done > 0 AND p.done = s.segment_count
"""

COMPLETED_ASSIGNEES_SQL = """
SELECT a.project_id, a.document_id, a.section_id, a.user_id, p.total, p.done
FROM (""" + OPEN_ASSIGNEES_SQL + """) a
JOIN (""" + ASSIGNEE_PROGRESS_SQL + """) p
  ON p.project_id = a.project_id AND p.document_id = a.document_id
 AND p.section_id = a.section_id AND p.user_id = a.user_id
WHERE p.total > 0 AND p.done = p.total
"""

MARK_COMPLETE_SEGMENTS_SQL = """
WITH c AS (""" + COMPLETED_SEGMENTS_SQL + """)
SELECT s.project_id, s.document_id, s.section_id, s.id, s.current_process,
       CASE WHEN c.id IS NOT NULL THEN 'COMPLETE' ELSE s.current_state END AS current_state,
       CASE WHEN c.id IS NOT NULL THEN TIMESTAMP '2024-08-01 00:00:00'
            ELSE s.updated_datetime END AS updated_datetime
FROM segments s LEFT JOIN c
  ON c.project_id = s.project_id AND c.document_id = s.document_id
 AND c.section_id = s.section_id AND c.id = s.id
"""

MARK_COMPLETE_SECTIONS_SQL = """
WITH seg AS (""" + MARK_COMPLETE_SEGMENTS_SQL + """),
prog AS (SELECT project_id, document_id, section_id, count(*) AS done FROM seg
         WHERE current_process = 'STT' AND current_state = 'COMPLETE'
         GROUP BY project_id, document_id, section_id),
c AS (SELECT s.project_id, s.document_id, s.id FROM sections s
      JOIN prog p ON p.project_id = s.project_id AND p.document_id = s.document_id
                 AND p.section_id = s.id
      WHERE s.current_process = 'STT' AND s.current_state = 'WAIT'
        AND p.done > 0 AND p.done = s.segment_count)
SELECT s.project_id, s.document_id, s.id, s.segment_count, s.current_process,
       CASE WHEN c.id IS NOT NULL THEN 'COMPLETE' ELSE s.current_state END AS current_state,
       CASE WHEN c.id IS NOT NULL THEN TIMESTAMP '2024-08-01 00:00:00'
            ELSE s.updated_datetime END AS updated_datetime
FROM sections s LEFT JOIN c
  ON c.project_id = s.project_id AND c.document_id = s.document_id AND c.id = s.id
"""

MARK_COMPLETE_ASSIGNEES_SQL = """
WITH c AS (""" + COMPLETED_ASSIGNEES_SQL + """)
SELECT u.project_id, u.document_id, u.section_id, u.user_id, u.process_code,
       CASE WHEN c.user_id IS NOT NULL THEN 'COMPLETE' ELSE u.current_state END
         AS current_state,
       CASE WHEN c.user_id IS NOT NULL THEN TIMESTAMP '2024-08-01 00:00:00'
            ELSE u.updated_datetime END AS updated_datetime
FROM section_users u LEFT JOIN c
  ON c.project_id = u.project_id AND c.document_id = u.document_id
 AND c.section_id = u.section_id AND c.user_id = u.user_id AND u.process_code = 'STT'
"""

ROLL_UP_SQL = """
WITH seg AS (""" + MARK_COMPLETE_SEGMENTS_SQL + """),
prog AS (SELECT project_id, document_id, section_id, count(*) AS done FROM seg
         WHERE current_process = 'STT' AND current_state = 'COMPLETE'
         GROUP BY project_id, document_id, section_id)
SELECT 'segment' AS unit_level, project_id, document_id, section_id, id AS unit_id,
       TIMESTAMP '2024-08-01 00:00:00' AS updated_datetime
FROM (""" + COMPLETED_SEGMENTS_SQL + """)
UNION ALL
SELECT 'section', s.project_id, s.document_id, s.id, CAST(NULL AS BIGINT),
       TIMESTAMP '2024-08-01 00:00:00'
FROM sections s JOIN prog p ON p.project_id = s.project_id
  AND p.document_id = s.document_id AND p.section_id = s.id
WHERE s.current_process = 'STT' AND s.current_state = 'WAIT'
  AND p.done > 0 AND p.done = s.segment_count
UNION ALL
SELECT 'assignee', project_id, document_id, section_id, user_id,
       TIMESTAMP '2024-08-01 00:00:00'
FROM (""" + COMPLETED_ASSIGNEES_SQL + """)
"""
