"""Capacity and backlog reports.

Sizing a pass (jobs, clips, recognizer calls, audio bytes), the spread of
work over projects, languages and users, and latency estimates. Quantiles
and distinct counts use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), which aggregate partially on every executor and
never gather a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxqueue.functions import language, states
from voxqueue.functions.times import moment
from voxqueue.operators import queue as q
from voxqueue.operators import transcribe as tr
from voxqueue.operators.recognize import ReplyTableRecognizer
from voxqueue.plans import selection
from voxqueue.plans.common import queue_of, table, tables
from voxqueue.plans.passes import PASS_TIME

# percentile_approx accuracy: relative rank error at most 1 / ACCURACY.
ACCURACY = 10_000


def _stt_jobs(spark: SparkSession, source: str) -> DataFrame:
    return table(spark, source, "job_subs").filter(states.is_("process_code", states.STT))


def clip_count_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Median, 90th and 99th percentile of clips per stored manifest."""
    parsed = tr.parse_manifests(table(spark, source, "job_sub_results")).filter(
        ~F.col("bad_manifest") & F.col("has_clip_list"))
    return parsed.agg(
        F.count(F.lit(1)).alias("manifests"),
        F.percentile_approx("clip_count", [0.5, 0.9, 0.99], ACCURACY).alias("_p"),
        F.max("clip_count").cast("int").alias("max_clips"),
    ).select("manifests", F.col("_p")[0].cast("int").alias("p50"),
             F.col("_p")[1].cast("int").alias("p90"),
             F.col("_p")[2].cast("int").alias("p99"), "max_clips")


def distinct_audio_paths(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct audio files referenced per recording project."""
    masters = table(spark, source, "job_masters").select(
        F.col("id").alias("job_master_id"), "project_id")
    parsed = tr.parse_manifests(table(spark, source, "job_sub_results")).filter(
        ~F.col("bad_manifest") & F.col("has_clip_list")).join(masters, "job_master_id", "inner")
    manifests = parsed.groupBy("project_id").agg(F.count(F.lit(1)).alias("manifests"))
    paths = tr.explode_clips(parsed, keep=["project_id"]).groupBy("project_id").agg(
        F.approx_count_distinct("path", 0.01).cast("double").alias("paths"))
    # Null-safe: results whose master has no project still form their group.
    on = manifests["project_id"].eqNullSafe(paths["project_id"])
    return manifests.join(paths, on, "left").select(
        manifests["project_id"], "manifests", F.coalesce("paths", F.lit(0.0)).alias("paths"))


def _seconds(start: str, end) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), end) / F.lit(1_000_000.0)


def completion_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    jobs = _stt_jobs(spark, source).filter(
        states.is_("state", states.COMPLETE)
        & F.col("created_datetime").isNotNull() & F.col("updated_datetime").isNotNull()
        & (F.col("updated_datetime") >= F.col("created_datetime")))
    lat = _seconds("created_datetime", F.col("updated_datetime"))
    return jobs.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx(lat, [0.5, 0.95], ACCURACY).alias("_p"),
    ).select("project_id", "jobs", F.col("_p")[0].cast("double").alias("p50"),
             F.col("_p")[1].cast("double").alias("p95"))


def backlog_age_quantiles(spark: SparkSession, source: str, ts=PASS_TIME) -> DataFrame:
    age = _seconds("created_datetime", moment(ts)) / F.lit(3600.0)
    return q.pending_jobs(table(spark, source, "job_subs")).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(states.is_("state", states.FAIL)).alias("retries"),
        F.percentile_approx(age, [0.5, 0.9], ACCURACY).alias("_p"),
        F.max(age).alias("max_age"),
    ).select("project_id", "pending", "retries", F.col("_p")[0].cast("double").alias("p50"),
             F.col("_p")[1].cast("double").alias("p90"), F.col("max_age").cast("double"))


def top_assignees(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The ``n`` users holding the most transcription jobs, with their share."""
    jobs = _stt_jobs(spark, source).filter(F.col("user_id").isNotNull())
    per_user = jobs.groupBy("user_id").agg(F.count(F.lit(1)).alias("jobs"))
    total = jobs.count()
    top = per_user.orderBy(F.col("jobs").desc(), F.col("user_id").asc()).limit(n)
    order = Window.orderBy(F.col("jobs").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("place"), "user_id", "jobs",
        (F.col("jobs") / F.lit(float(max(total, 1)))).alias("share"))


def project_backlog(spark: SparkSession, source: str) -> DataFrame:
    known = [states.WAIT, states.FAIL, states.PROGRESS, states.COMPLETE]
    return _stt_jobs(spark, source).groupBy("project_id").agg(
        F.count_if(states.is_("state", states.WAIT)).alias("waiting"),
        F.count_if(states.is_("state", states.FAIL)).alias("failed"),
        F.count_if(states.is_("state", states.PROGRESS)).alias("in_progress"),
        F.count_if(states.is_("state", states.COMPLETE)).alias("complete"),
        F.count_if(~states.is_in("state", *known)).alias("unrecognized"),
        F.count(F.lit(1)).alias("total"),
    )


def assignee_workload(spark: SparkSession, source: str) -> DataFrame:
    jobs = _stt_jobs(spark, source).filter(F.col("user_id").isNotNull())
    section = F.when(F.col("project_id").isNotNull() & F.col("document_id").isNotNull()
                     & F.col("section_id").isNotNull(),
                     F.struct("project_id", "document_id", "section_id"))
    return jobs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stt_jobs"),
        F.count_if(states.is_("state", states.COMPLETE)).alias("complete"),
        F.count_if(states.is_in("state", states.WAIT, states.FAIL)).alias("pending"),
        F.count_distinct(section).alias("sections"),
    )


def queue_by_language(spark: SparkSession, source: str) -> DataFrame:
    return queue_of(tables(spark, source)).groupBy("to_lang").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(states.is_("state", states.FAIL)).alias("retries"),
    ).select("to_lang", language.lang_code("to_lang").alias("lang_code"), "jobs", "retries")


def clip_counts(spark: SparkSession, source: str) -> DataFrame:
    parsed = tr.parse_manifests(queue_of(tables(spark, source)))
    return parsed.filter(F.coalesce(F.col("has_clip_list"), F.lit(False))).groupBy(
        "clip_count").agg(F.count(F.lit(1)).alias("jobs"))


def failure_reasons(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    outcomes = tr.transcribe_jobs(queue_of(t), t.audio_store, ReplyTableRecognizer(t.recognitions))
    return outcomes.filter(states.is_("state", states.FAIL)).groupBy(
        F.col("master_project_id").alias("project_id"), "reason").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_distinct("job_master_id").alias("masters"))


def _checked_clips(spark: SparkSession, source: str):
    t = tables(spark, source)
    checked = tr.pre_checks(tr.parse_manifests(queue_of(t)))
    ok = checked.filter(F.col("pre_reason").isNull())
    clips = tr.fetch_audio(tr.explode_clips(ok, keep=["master_project_id"]), t.audio_store,
                           with_content=False)
    return checked, ok, clips


def audio_bytes_by_project(spark: SparkSession, source: str) -> DataFrame:
    """Audio a pass must fetch per master project.

    Lengths come from a per-path aggregate of the store, so sizing a pass
    moves no audio bytes.
    """
    t = tables(spark, source)
    parsed = tr.parse_manifests(queue_of(t))
    clips = tr.fetch_audio(tr.explode_clips(parsed, keep=["master_project_id"]),
                           t.audio_store, with_content=False)
    return clips.groupBy(F.col("master_project_id").alias("project_id")).agg(
        F.count(F.lit(1)).alias("clips"),
        F.coalesce(F.sum(F.when(~F.col("missing"), F.col("audio_bytes"))), F.lit(0))
        .cast("bigint").alias("bytes"),
        F.count_if(F.col("missing")).alias("missing_clips"),
        F.count_distinct("job_master_id", "job_sub_id").alias("jobs"),
    )


def pass_clip_demand(spark: SparkSession, source: str) -> DataFrame:
    """Jobs, clips and recognizer calls ahead of a pass, in one row."""
    checked, ok, clips = _checked_clips(spark, source)
    jobs = checked.agg(
        F.count(F.lit(1)).alias("queued_jobs"),
        F.count_if(F.col("pre_reason").isNull()).alias("checked_jobs"))
    clip_totals = clips.agg(
        F.count(F.lit(1)).alias("clips"),
        F.count_if(~F.col("missing")).alias("fetchable_clips"))
    j = jobs.collect()[0]
    c = clip_totals.collect()[0]
    return spark.createDataFrame(
        [(j["queued_jobs"], j["checked_jobs"], c["clips"], c["fetchable_clips"],
          c["fetchable_clips"])],
        "queued_jobs bigint, checked_jobs bigint, clips bigint, fetchable_clips bigint, "
        "recognizer_calls bigint")


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# exact reports; tests compare against it.

TOP_ASSIGNEES_SQL = """
WITH u AS (SELECT user_id, count(*) AS jobs FROM job_subs
           WHERE process_code = 'STT' AND user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT sum(jobs) AS total FROM u)
SELECT CAST(row_number() OVER (ORDER BY jobs DESC, user_id) AS INTEGER) AS place,
       user_id, jobs, jobs / total AS share
FROM u, t ORDER BY jobs DESC, user_id LIMIT 10
"""

PROJECT_BACKLOG_SQL = """
SELECT project_id,
       count(*) FILTER (WHERE state = 'WAIT') AS waiting,
       count(*) FILTER (WHERE state = 'FAIL') AS failed,
       count(*) FILTER (WHERE state = 'PROGRESS') AS in_progress,
       count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
       count(*) FILTER (WHERE state IS NULL
                        OR state NOT IN ('WAIT', 'FAIL', 'PROGRESS', 'COMPLETE'))
         AS unrecognized,
       count(*) AS total
FROM job_subs WHERE process_code = 'STT' GROUP BY project_id
"""

ASSIGNEE_WORKLOAD_SQL = """
SELECT user_id, count(*) AS stt_jobs,
       count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
       count(*) FILTER (WHERE state IN ('WAIT', 'FAIL')) AS pending,
       count(DISTINCT (project_id, document_id, section_id)) FILTER (
         WHERE project_id IS NOT NULL AND document_id IS NOT NULL
           AND section_id IS NOT NULL) AS sections
FROM job_subs WHERE process_code = 'STT' AND user_id IS NOT NULL GROUP BY user_id
"""

QUEUE_BY_LANGUAGE_SQL = """
WITH q AS (""" + selection.WORK_QUEUE_SQL + """)
SELECT to_lang,
       CASE to_lang WHEN 'en' THEN 'en-US' WHEN 'ja' THEN 'ja-JP'
                    WHEN 'zh' THEN 'cmn-Hans-CN' WHEN 'es' THEN 'es-ES'
                    WHEN 'ru' THEN 'ru-RU' WHEN 'de' THEN 'de-DE'
                    WHEN 'fr' THEN 'fr-FR' WHEN 'ko' THEN 'ko-KR' END AS lang_code,
       count(*) AS jobs, count(*) FILTER (WHERE state = 'FAIL') AS retries
FROM q GROUP BY to_lang
"""
