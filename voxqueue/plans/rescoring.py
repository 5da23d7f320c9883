"""Choose among the speech service's alternatives with the help of stored transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.functions import language, transcript
from voxqueue.operators import rescore
from voxqueue.operators.joins import growing
from voxqueue.plans import audits, transcription
from voxqueue.plans.common import tables


def rescore_alternatives(spark: SparkSession, source: str) -> DataFrame:
    """The best-fitting alternatives of every reply that has a transcript.

    A language learns from the stored transcripts of jobs whose master's project
    has that target language.
    """
    t = tables(spark, source)
    codes = t.job_masters.join(t.projects.select(F.col("id").alias("project_id"), "to_lang"), "project_id").select(
        F.col("id").alias("job_master_id"), language.lang_code("to_lang").alias("lang_code"))
    stored = audits.stored_transcripts(spark, source).join(growing(codes.where("lang_code IS NOT NULL")), "job_master_id")
    replies = transcription.recognize(spark, source).where(~F.col("failed") & ~transcript.reply_failed("results"))
    return rescore.rescore(replies, stored)
