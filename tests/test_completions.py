"""Units are reported once, in the batch that completes them, also after a restart."""

from __future__ import annotations

import tempfile

from voxqueue import schemas
from voxqueue.sources.tables import Tables
from voxqueue.streaming import completions, streams


def _rows(spark, name: str, rows: list[dict]):
    fields = schemas.SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(x.get(f) for f in fields) for x in rows], schemas.SCHEMAS[name])


def test_units_are_reported_in_the_batch_that_completes_them(spark):
    """A made-up section with two segments, three jobs of two users, and one job of another process."""
    place = {"project_id": 1, "document_id": 1, "section_id": 7}
    jobs = [{"job_master_id": k, "id": 1, **place, "segment_id": segment, "user_id": user, "process_code": process}
            for k, segment, user, process in ((1, 1, 5, "STT"), (2, 1, 6, "STT"), (3, 2, 5, "STT"), (4, 2, 5, "REC"), (5, None, None, "STT"))]
    tables = Tables.of(
        job_subs=_rows(spark, "job_subs", jobs),
        segments=_rows(spark, "segments", [{**place, "id": k} for k in (1, 2, 3)]),
        sections=_rows(spark, "sections", [{"project_id": 1, "document_id": 1, "id": 7, "segment_count": 2}]),
        section_users=_rows(spark, "section_users", [{**place, "user_id": k, "process_code": x} for k in (5, 6, 8) for x in ("STT", "REC")]))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deliveries = [
        [(1, "COMPLETE", "STT"), (2, "FAIL", "STT"), (5, "COMPLETE", "STT"), (3, "COMPLETE", "REC")],
        [(2, "COMPLETE", "STT"), (2, "COMPLETE", "STT"), (1, "COMPLETE", "STT")],
        [(2, "FAIL", "STT"), (3, "COMPLETE", "STT"), (9, "COMPLETE", "STT")],
        [(1, "COMPLETE", "STT"), (3, "COMPLETE", "STT")],
    ]
    for rows in deliveries:
        _rows(spark, "job_sub_histories", [{"id": 1, "job_master_id": k, "job_sub_id": 1, "state": state, "process_code": process}
                                           for k, state, process in rows]).coalesce(1).write.mode("append").parquet(f"{root}/arrivals")
        stream = streams.read_history_stream(spark, f"{root}/arrivals")
        completions.stream_completions(stream, tables, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    found = spark.read.schema(completions.REPORT).parquet(f"{root}/out/units").collect()
    assert sorted((x.batch_id, x.unit_level, x.unit_id) for x in found if x.unit_level != "section") == [
        (1, "assignee", 6), (1, "segment", 1), (2, "assignee", 5), (2, "segment", 2)]
    assert [(x.batch_id, x.section_id, x.unit_id) for x in found if x.unit_level == "section"] == [(2, 7, None)]
