"""Report segments, sections and assignees as soon as their last transcription job completes.

Audit rows arrive as a stream. What is done so far is a table with a partition
per micro-batch, as are the reports, so a batch that is replayed after a restart
replaces its own partition and repeats nothing. A batch looks only at the jobs of
units that it touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxqueue import schemas
from voxqueue.functions import states
from voxqueue.sources.tables import Tables

H = schemas.HIERARCHY
JOB = ["job_master_id", "id"]
DONE = "job_master_id long, id long, batch_id int"
UNIT = ["unit_level", *H, "unit_id"]
REPORT = "unit_level string, project_id long, document_id long, section_id long, unit_id long, batch_id int"


def _finished(units: DataFrame, jobs: DataFrame, new: DataFrame, done: DataFrame, key: list[str]) -> DataFrame:
    """Keys of ``units`` with a newly done job and without one that is not done."""
    touched = jobs.join(new, JOB, "left_semi").select(*key).distinct()
    unfinished = jobs.join(touched, key, "left_semi").join(done, JOB, "left_anti").select(*key)
    return units.select(*key).join(touched, key, "left_semi").join(unfinished, key, "left_anti")


def completed_units(tables: Tables, new: DataFrame, done: DataFrame, reported: DataFrame) -> DataFrame:
    """Units that the jobs in ``new`` complete, given all done jobs and earlier reports.

    A segment and an assignee complete with their last transcription job, a
    section once as many of its segments as it declares have completed.
    """
    jobs = tables.job_subs.where(states.is_("process_code", states.STT))
    segments = _finished(tables.segments.withColumnRenamed("id", "segment_id"), jobs, new, done, [*H, "segment_id"])
    workers = tables.section_users.where(states.is_("process_code", states.STT))
    assignees = _finished(workers, jobs, new, done, [*H, "user_id"])
    now = segments.groupBy(*H).agg(F.count("*").alias("now"))
    before = (reported.where("unit_level = 'segment'").join(now, H, "left_semi").groupBy(*H).agg(F.count("*").alias("before")))
    count = F.col("segment_count")
    sections = (tables.sections.withColumnRenamed("id", "section_id").join(now, H).join(before, H, "left").fillna(0, ["before"])
                .where((count > 0) & (F.col("before") < count) & (F.col("before") + F.col("now") >= count)))
    levels = [("segment", segments, F.col("segment_id")), ("section", sections, F.lit(None)), ("assignee", assignees, F.col("user_id"))]
    return reduce(DataFrame.unionByName, [x.select(F.lit(level).alias("unit_level"), *H, unit.cast("long").alias("unit_id")) for level, x, unit in levels])


def stream_completions(rows: DataFrame, tables: Tables, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each unit to the Parquet table ``out/units`` in the batch that completes it.

    ``rows`` are audit rows; a job is done once one of them says that its
    transcription completed, whatever comes later. Order and repeats do not matter.
    """
    spark = rows.sparkSession

    def earlier(name: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{out}/{name}").where(F.col("batch_id") < batch_id)

    def report(batch: DataFrame, batch_id: int) -> None:
        complete = batch.where(states.is_("process_code", states.STT) & states.is_("state", states.COMPLETE))
        arrived = complete.select("job_master_id", F.col("job_sub_id").alias("id")).distinct()
        done = earlier("done", DONE, batch_id).select(*JOB)
        place = f"{out}/done/batch_id={batch_id}"
        arrived.join(done, JOB, "left_anti").write.mode("overwrite").parquet(place)
        new = spark.read.schema("job_master_id long, id long").parquet(place)
        units = completed_units(tables, new, done.unionByName(new), earlier("units", REPORT, batch_id))
        units.write.mode("overwrite").parquet(f"{out}/units/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(report)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
