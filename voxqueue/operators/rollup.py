"""Completion roll-up: segments, then sections, then assignees.

A unit (segment, section or assignee row) is open when it is in the
transcription process and ``WAIT``. Units only ever move from ``WAIT`` to
``COMPLETE``; a roll-up never reopens one and changes nothing on a second
run over its own output.

* A segment completes when it has at least one transcription master and
  all of them are ``COMPLETE``. Masters count, not jobs.
* A section completes when the number of its segments that are in the
  transcription process and ``COMPLETE`` is above zero and equals its
  declared ``segment_count`` (a null count never completes, nor does a
  surplus).
* An assignee completes when they hold at least one transcription job in
  the section and all of them are ``COMPLETE``, whatever the section's state.

Each step is one aggregate joined to the unit table; nothing is collected.
Child rows are first cut to those under open units, since only open units
can change.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxqueue import schemas
from voxqueue.functions import states
from voxqueue.functions.times import moment

H = schemas.HIERARCHY


def open_segments(segments: DataFrame, process: str = states.STT) -> DataFrame:
    return segments.filter(
        states.is_("current_process", process) & states.is_("current_state", states.WAIT)
    )


def open_sections(sections: DataFrame, process: str = states.STT) -> DataFrame:
    return sections.filter(
        states.is_("current_process", process) & states.is_("current_state", states.WAIT)
    )


def open_assignees(section_users: DataFrame, process: str = states.STT) -> DataFrame:
    return section_users.filter(
        states.is_("process_code", process) & states.is_("current_state", states.WAIT)
    )


def units_of(units: DataFrame, key: list[str], changed: list[DataFrame]) -> DataFrame:
    """The ``units`` whose ``key`` occurs in one of the ``changed`` tables.

    A unit can only complete when it or a row under it is new or changed. After
    a roll-up, the next one needs no others.
    """
    keys = reduce(DataFrame.unionByName, [x.select(*key) for x in changed])
    return units.join(keys, key, "left_semi").select(*units.columns)


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def segment_progress(job_masters: DataFrame, process: str = states.STT) -> DataFrame:
    """Masters of ``process`` per segment, and how many are COMPLETE."""
    return (
        job_masters
        .filter(states.is_("process_code", process) & _not_null(*H, "segment_id"))
        .groupBy(*H, "segment_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(states.is_("current_state", states.COMPLETE)).alias("done"),
        )
    )


def section_progress(segments: DataFrame, process: str = states.STT) -> DataFrame:
    """Segments per section that are both in ``process`` and COMPLETE."""
    return (
        segments
        .filter(states.is_("current_process", process)
                & states.is_("current_state", states.COMPLETE))
        .groupBy(*H)
        .agg(F.count(F.lit(1)).alias("done"))
    )


def assignee_progress(job_subs: DataFrame, process: str = states.STT) -> DataFrame:
    """Jobs of ``process`` per section and user, and how many are COMPLETE."""
    return (
        job_subs
        .filter(states.is_("process_code", process) & _not_null(*H, "user_id"))
        .groupBy(*H, "user_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(states.is_("state", states.COMPLETE)).alias("done"),
        )
    )


def _all_done() -> Column:
    return F.coalesce((F.col("total") > 0) & (F.col("done") == F.col("total")), F.lit(False))


def _children_of(children: DataFrame, units: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``children`` under one of ``units``, so only the open part of
    the hierarchy is aggregated."""
    return children.join(units.select(*key), key, "left_semi")


def completed_segments(segments: DataFrame, job_masters: DataFrame,
                       process: str = states.STT) -> DataFrame:
    units = open_segments(segments, process)
    masters = _children_of(job_masters, units.withColumnRenamed("id", "segment_id"),
                           [*H, "segment_id"])
    progress = segment_progress(masters, process).withColumnRenamed("segment_id", "id")
    return (
        units
        .join(progress, [*H, "id"], "inner")
        .filter(_all_done())
        .select(*H, "id", "total", "done")
    )


def completed_sections(sections: DataFrame, segments: DataFrame,
                       process: str = states.STT) -> DataFrame:
    units = open_sections(sections, process)
    children = _children_of(segments, units.withColumnRenamed("id", "section_id"), H)
    progress = section_progress(children, process).withColumnRenamed("section_id", "id")
    return (
        units
        .join(progress, ["project_id", "document_id", "id"], "inner")
        .filter(F.coalesce((F.col("done") > 0) & (F.col("done") == F.col("segment_count")),
                           F.lit(False)))
        .select("project_id", "document_id", "id", "segment_count", "done")
    )


def completed_assignees(section_users: DataFrame, job_subs: DataFrame,
                        process: str = states.STT) -> DataFrame:
    units = open_assignees(section_users, process)
    jobs = _children_of(job_subs, units, [*H, "user_id"])
    return (
        units
        .join(assignee_progress(jobs, process), [*H, "user_id"], "inner")
        .filter(_all_done())
        .select(*H, "user_id", "total", "done")
    )


def mark_complete(table: DataFrame, done: DataFrame, key: list[str],
                  ts: datetime, state_col: str = "current_state") -> DataFrame:
    """Set COMPLETE and ``ts`` on the rows of ``table`` whose key is in
    ``done``; every other row and column is unchanged.

    ``done`` holds distinct keys. A null key part matches nothing.
    """
    hits = done.select(*key).withColumn("_hit", F.lit(True))
    joined = table.join(hits, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for f in table.schema.fields:
        if f.name == state_col:
            out.append(F.when(hit, F.lit(states.COMPLETE)).otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "updated_datetime":
            out.append(F.when(hit, moment(ts))
                       .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def mark_complete_segments(segments: DataFrame, job_masters: DataFrame, ts: datetime,
                           process: str = states.STT) -> DataFrame:
    done = completed_segments(segments, job_masters, process)
    return mark_complete(segments, done, [*H, "id"], ts)


def mark_complete_sections(sections: DataFrame, segments: DataFrame, ts: datetime,
                           process: str = states.STT) -> DataFrame:
    done = completed_sections(sections, segments, process)
    return mark_complete(sections, done, ["project_id", "document_id", "id"], ts)


def mark_complete_assignees(section_users: DataFrame, job_subs: DataFrame, ts: datetime,
                            process: str = states.STT) -> DataFrame:
    done = completed_assignees(section_users, job_subs, process).withColumn(
        "process_code", F.lit(process)
    )
    return mark_complete(section_users, done, [*H, "user_id", "process_code"], ts)


def marked_units(segments: DataFrame, sections: DataFrame, assignees: DataFrame,
                 ts: datetime) -> DataFrame:
    """One row per unit marked COMPLETE, at every level."""
    t = moment(ts).alias("updated_datetime")
    seg = segments.select(F.lit("segment").alias("unit_level"), *H, F.col("id").alias("unit_id"), t)
    sec = sections.select(
        F.lit("section").alias("unit_level"), "project_id", "document_id",
        F.col("id").alias("section_id"), F.lit(None).cast("bigint").alias("unit_id"), t)
    asg = assignees.select(F.lit("assignee").alias("unit_level"), *H, F.col("user_id").alias("unit_id"), t)
    return seg.unionByName(sec).unionByName(asg)
