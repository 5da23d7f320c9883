"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voxqueue.functions import states
from voxqueue.operators import queue as q
from voxqueue.sources.store import TableStore, shared_dir
from voxqueue.sources.tables import Tables, load_tables, read_table

PROJECT_TYPE = states.DEFAULT_PROJECT_TYPE


def workspace(spark: SparkSession, job: str) -> TableStore:
    """A fresh store for one run of ``job`` under the shared checkpoint folder."""
    return TableStore(spark, f"{shared_dir(spark)}/voxqueue/{job}-{uuid.uuid4().hex[:12]}")


def tables(spark: SparkSession, source: str) -> Tables:
    return load_tables(spark, source)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, source, name)


def queue_of(t: Tables, project_type: str = PROJECT_TYPE) -> DataFrame:
    return q.work_queue(t.projects, t.job_masters, t.job_subs, t.job_sub_results,
                        t.job_sub_histories, project_type)
