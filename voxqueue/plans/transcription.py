"""Jobs that transcribe the queue: manifests, clips, audio, recognition and
outcomes. The recognizer is the stored-reply stand-in over ``recognitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.functions import transcript
from voxqueue.operators import transcribe as tr
from voxqueue.operators.recognize import ReplyTableRecognizer
from voxqueue.plans.common import queue_of, table, tables


def parse_manifests(spark: SparkSession, source: str) -> DataFrame:
    parsed = tr.parse_manifests(queue_of(tables(spark, source)))
    return parsed.select("job_master_id", "job_sub_id", "bad_manifest", "record_time",
                         "recording_path", "has_clip_list", "clip_count")


def explode_clips(spark: SparkSession, source: str) -> DataFrame:
    parsed = tr.parse_manifests(queue_of(tables(spark, source)))
    return tr.explode_clips(parsed)


def _all_clips(spark: SparkSession, source: str, with_content: bool) -> DataFrame:
    t = tables(spark, source)
    clips = tr.explode_clips(tr.parse_manifests(queue_of(t)))
    return tr.fetch_audio(clips, t.audio_store, with_content=with_content)


def fetch_audio(spark: SparkSession, source: str) -> DataFrame:
    return _all_clips(spark, source, True).select(
        "job_master_id", "job_sub_id", "pos", "path", "content", "missing")


def recognize(spark: SparkSession, source: str) -> DataFrame:
    """Recognize every fetchable clip of jobs with a supported language."""
    t = tables(spark, source)
    checked = tr.pre_checks(tr.parse_manifests(queue_of(t)))
    with_lang = checked.filter(F.col("lang_code").isNotNull()
                               & ~F.col("bad_manifest") & F.col("has_clip_list"))
    clips = tr.fetch_audio(tr.explode_clips(with_lang, keep=["lang_code"]), t.audio_store,
                           with_content=False)
    fetchable = clips.filter(~F.col("missing")).drop("missing", "audio_bytes")
    return ReplyTableRecognizer(t.recognitions).recognize(fetchable).select(
        "job_master_id", "job_sub_id", "pos", "lang_code", "results", "failed")


def best_transcript(spark: SparkSession, source: str) -> DataFrame:
    r = table(spark, source, "recognitions")
    failed = F.col("error").isNotNull() | transcript.reply_failed("results")
    return r.select("path", failed.alias("failed"),
                    F.when(~failed, transcript.best_text("results")).alias("stt_text"))


def _work(spark: SparkSession, source: str):
    t = tables(spark, source)
    return tr.clip_work(queue_of(t), t.audio_store, ReplyTableRecognizer(t.recognitions))


def assemble_results(spark: SparkSession, source: str) -> DataFrame:
    work = _work(spark, source)
    ok = work.checked.filter(F.col("pre_reason").isNull())
    return tr.assemble_results(ok, work.clip_results)


def encode_results(spark: SparkSession, source: str) -> DataFrame:
    return assemble_results(spark, source).filter(F.col("results").isNotNull()).select(
        "job_master_id", "job_sub_id", transcript.encode("results").alias("value"))


def outcomes(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return tr.transcribe_jobs(queue_of(t), t.audio_store, ReplyTableRecognizer(t.recognitions))


def transcribe_jobs(spark: SparkSession, source: str) -> DataFrame:
    return outcomes(spark, source).select(*tr.OUTCOME_COLUMNS)


def job_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return outcomes(spark, source).select(
        "job_master_id", "job_sub_id", "state", "reason", "clip_count", "failed_pos")


# Reference SQL (DuckDB dialect) for the one transcription step plain SQL can
# state: turning stored speech-service replies into clip transcripts.

BEST_TRANSCRIPT_SQL = """
WITH f AS (
  SELECT path, results,
         error IS NOT NULL OR results IS NULL
           OR coalesce(list_bool_or(list_transform(results, lambda a: a[1] IS NULL)), false)
           AS failed
  FROM recognitions)
SELECT path, failed,
       CASE WHEN NOT failed
            THEN coalesce(array_to_string(list_transform(results, lambda a: a[1]), ''), '')
       END AS stt_text
FROM f
"""
