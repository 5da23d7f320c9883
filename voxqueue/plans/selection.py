"""Jobs that select and inspect the work of a pass.

Each function takes a SparkSession and the directory of a table snapshot
(``<name>.parquet`` per table) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue import schemas
from voxqueue.functions import language
from voxqueue.operators import queue as q
from voxqueue.plans.common import PROJECT_TYPE, queue_of, table, tables
from voxqueue.sources.tables import table_checks


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Read the ten tables with their fixed schemas and check their keys."""
    return table_checks(tables(spark, source))


def pending_jobs(spark: SparkSession, source: str) -> DataFrame:
    return q.pending_jobs(table(spark, source, "job_subs")).select(
        "job_master_id", "job_sub_id", "state")


def with_master(spark: SparkSession, source: str) -> DataFrame:
    jobs = q.pending_jobs(table(spark, source, "job_subs"))
    return q.with_master(jobs, table(spark, source, "job_masters")).select(
        "job_master_id", "job_sub_id", "pre_job_id", "master_project_id",
        F.col("project_id").alias("job_project_id"))


def with_predecessor_result(spark: SparkSession, source: str) -> DataFrame:
    jobs = q.with_master(q.pending_jobs(table(spark, source, "job_subs")),
                         table(spark, source, "job_masters"))
    return q.with_predecessor_result(jobs, table(spark, source, "job_sub_results")).select(
        "job_master_id", "job_sub_id", "pre_job_id", "pre_job_sub_id", "value")


def with_project(spark: SparkSession, source: str) -> DataFrame:
    jobs = q.with_master(q.pending_jobs(table(spark, source, "job_subs")),
                         table(spark, source, "job_masters"))
    return q.with_project(jobs, table(spark, source, "projects"), PROJECT_TYPE).select(
        "job_master_id", "job_sub_id", "master_project_id", "to_lang", "project_type_code")


def with_history_count(spark: SparkSession, source: str) -> DataFrame:
    jobs = q.pending_jobs(table(spark, source, "job_subs"))
    return q.with_history_count(jobs, table(spark, source, "job_sub_histories")).select(
        "job_master_id", "job_sub_id", "history_cnt", "next_history_id")


def history_counts(spark: SparkSession, source: str) -> DataFrame:
    return q.history_counts(table(spark, source, "job_sub_histories"))


def work_queue(spark: SparkSession, source: str) -> DataFrame:
    return queue_of(tables(spark, source)).select(*q.QUEUE_COLUMNS)


def next_jobs(spark: SparkSession, source: str, n: int = 1000, skip: int = 500) -> DataFrame:
    """The ``n`` ready jobs that follow the first ``skip`` in key order."""
    queue = queue_of(tables(spark, source)).select(*q.JOB_KEY).checkpoint()
    return q.next_jobs(queue, n, q.nth_key(queue, skip))


def map_language(spark: SparkSession, source: str) -> DataFrame:
    return table(spark, source, "projects").select(
        "id", "to_lang", language.lang_code("to_lang").alias("lang_code"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each selection job returns; tests compare the jobs against it.

PENDING_JOBS_SQL = """
SELECT job_master_id, id AS job_sub_id, state
FROM job_subs
WHERE process_code = 'STT' AND state IN ('WAIT', 'FAIL')
"""

WITH_MASTER_SQL = """
SELECT s.job_master_id, s.id AS job_sub_id, m.pre_job_id,
       m.project_id AS master_project_id, s.project_id AS job_project_id
FROM job_subs s JOIN job_masters m ON m.id = s.job_master_id
WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
"""

WITH_PREDECESSOR_RESULT_SQL = """
WITH ranked AS (
  SELECT job_master_id, job_sub_id, value,
         row_number() OVER (PARTITION BY job_master_id ORDER BY job_sub_id) AS rn
  FROM job_sub_results)
SELECT s.job_master_id, s.id AS job_sub_id, m.pre_job_id,
       r.job_sub_id AS pre_job_sub_id, r.value
FROM job_subs s
JOIN job_masters m ON m.id = s.job_master_id
JOIN ranked r ON r.job_master_id = m.pre_job_id AND r.rn = 1
WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
"""

WITH_PROJECT_SQL = """
SELECT s.job_master_id, s.id AS job_sub_id, m.project_id AS master_project_id,
       p.to_lang, p.project_type_code
FROM job_subs s
JOIN job_masters m ON m.id = s.job_master_id
JOIN projects p ON p.id = m.project_id AND p.project_type_code = 'A'
WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
"""

WITH_HISTORY_COUNT_SQL = """
WITH h AS (
  SELECT job_master_id, job_sub_id, count(*) AS cnt, max(id) AS mx
  FROM (SELECT DISTINCT * FROM job_sub_histories) GROUP BY job_master_id, job_sub_id)
SELECT s.job_master_id, s.id AS job_sub_id,
       CAST(coalesce(h.cnt, 0) AS BIGINT) AS history_cnt,
       CAST(coalesce(h.mx, 0) + 1 AS BIGINT) AS next_history_id
FROM job_subs s
LEFT JOIN h ON h.job_master_id = s.job_master_id AND h.job_sub_id = s.id
WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
"""

HISTORY_COUNTS_SQL = """
SELECT job_master_id, job_sub_id, sum(n) AS n_rows, count(*) AS distinct_rows,
       max(id) AS max_id
FROM (SELECT id, job_master_id, job_sub_id, user_id, process_code, state, reject_state,
             count(*) AS n
      FROM job_sub_histories GROUP BY ALL)
GROUP BY job_master_id, job_sub_id
"""

WORK_QUEUE_SQL = """
WITH ranked AS (
  SELECT job_master_id, job_sub_id, value,
         row_number() OVER (PARTITION BY job_master_id ORDER BY job_sub_id) AS rn
  FROM job_sub_results),
h AS (
  SELECT job_master_id, job_sub_id, count(*) AS cnt
  FROM (SELECT DISTINCT * FROM job_sub_histories) GROUP BY job_master_id, job_sub_id)
SELECT s.job_master_id, s.id AS job_sub_id, s.process_code, s.user_id, m.pre_job_id,
       s.state, s.reject_state, s.reject_comment, s.project_id, s.section_id,
       s.segment_id, s.created_datetime, s.updated_datetime, r.value, p.to_lang,
       p.project_type_code, CAST(coalesce(h.cnt, 0) AS BIGINT) AS history_cnt
FROM job_subs s
JOIN job_masters m ON m.id = s.job_master_id
JOIN ranked r ON r.job_master_id = m.pre_job_id AND r.rn = 1
JOIN projects p ON p.id = m.project_id AND p.project_type_code = 'A'
LEFT JOIN h ON h.job_master_id = s.job_master_id AND h.job_sub_id = s.id
WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
"""

NEXT_JOBS_SQL = """
WITH q AS (""" + WORK_QUEUE_SQL + """),
o AS (SELECT job_master_id, job_sub_id,
             row_number() OVER (ORDER BY job_master_id, job_sub_id) AS rn FROM q),
skip AS (SELECT CASE WHEN count(*) >= 500 THEN 500 ELSE 0 END AS k FROM q)
SELECT job_master_id, job_sub_id, CAST(rn - k AS INTEGER) AS place
FROM o, skip WHERE rn > k AND rn <= k + 1000
"""

MAP_LANGUAGE_SQL = """
SELECT id, to_lang,
       CASE to_lang WHEN 'en' THEN 'en-US' WHEN 'ja' THEN 'ja-JP'
                    WHEN 'zh' THEN 'cmn-Hans-CN' WHEN 'es' THEN 'es-ES'
                    WHEN 'ru' THEN 'ru-RU' WHEN 'de' THEN 'de-DE'
                    WHEN 'fr' THEN 'fr-FR' WHEN 'ko' THEN 'ko-KR' END AS lang_code
FROM projects
"""


def _key_check_sql(name: str, key: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in key)
    keys = ", ".join(key)
    return f"""
SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(*) FROM {name} WHERE {null_key}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {name})
                              GROUP BY {keys} HAVING count(*) > 1)) AS conflicting_keys
"""


def _load_tables_sql() -> str:
    return "UNION ALL".join(_key_check_sql(n, schemas.KEYS[n]) for n in schemas.TABLE_NAMES)


LOAD_TABLES_SQL = _load_tables_sql()
