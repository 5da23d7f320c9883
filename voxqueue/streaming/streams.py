"""Structured Streaming drivers of the work queue.

Job rows (``job_subs``) or audit rows arrive as a stream; the other tables
are read as they are. Every query keeps its progress in a checkpoint
location, and every sink is exactly-once: the Parquet file sink commits
each micro-batch once, and ``foreachBatch`` bodies write under names
derived from the batch id, so a batch replayed after a restart rewrites
the same output instead of adding to it.

* ``stream_work_queue``: the work queue of the jobs of each micro-batch,
  which reads only the results and audit rows of those jobs.
* ``stream_dedupe_histories``: each audit row is passed on once; the keys
  seen so far live in the streaming state store, partitioned by key.
* ``stream_daily_intake``: jobs created per day and process; late rows
  update their own day's count (state is one row per day and process).
* ``stream_passes``: a whole pass per micro-batch over the tables plus the
  arrived jobs, which also retries failed jobs; each batch publishes a new
  table version named by its batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from voxqueue import schemas
from voxqueue.functions import states
from voxqueue.operators import queue as q
from voxqueue.plans import passes
from voxqueue.sources.store import LOG_SCHEMA, TableStore
from voxqueue.sources.tables import Tables, parts_of

QUEUE_STREAM_COLUMNS = ["job_master_id", "job_sub_id", "pre_job_id", "value", "to_lang",
                        "history_cnt"]


def read_job_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                    ) -> DataFrame:
    """Job rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.JOB_SUBS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_history_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                        ) -> DataFrame:
    reader = spark.readStream.schema(schemas.JOB_SUB_HISTORIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_work_queue(jobs: DataFrame, tables: Tables, out: str, checkpoint: str,
                      project_type: str = states.DEFAULT_PROJECT_TYPE,
                      trigger: dict | None = None) -> StreamingQuery:
    """Add each arriving ready job, enriched, to the Parquet table ``out``.

    The table has one partition per micro-batch, ``batch_id``. A replayed
    batch replaces its partition.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        queue = q.work_queue(tables.projects, tables.job_masters, batch, tables.job_sub_results,
                             tables.job_sub_histories, project_type)
        queue.select(*QUEUE_STREAM_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(jobs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger)


def stream_dedupe_histories(rows: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append each audit row to ``out`` once; later replays are dropped."""
    deduped = rows.dropDuplicates()
    writer = (deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").option("path", out))
    return _start(writer, trigger)


def daily_intake(jobs: DataFrame) -> DataFrame:
    """Jobs per creation day (as written) and process code."""
    return jobs.groupBy(
        F.to_date("created_datetime").alias("created_day"), "process_code"
    ).agg(F.count(F.lit(1)).alias("jobs"))


def stream_daily_intake(jobs: DataFrame, store: TableStore, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep per-day counts current; each batch publishes the whole table.

    Without a watermark a late row still finds its day's count in the state
    store and updates it. The state holds one row per day and process.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:08d}"
        store.write(version, "daily_intake", batch)
        store.publish(version, {"daily_intake": store.table_dir(version, "daily_intake")})

    writer = (daily_intake(jobs).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _start(writer, trigger)


def at_every_trigger(jobs: DataFrame) -> DataFrame:
    """The arriving jobs, with a micro-batch at each trigger also while none arrive.

    A stream without new files runs no batch, so ``stream_passes`` would not retry
    failed jobs. A clock beside it always has something new, of which no row is
    kept. Use it with a ``processingTime`` trigger as long as the pause between
    passes.
    """
    clock = jobs.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().where("value < 0")
    return jobs.unionByName(clock.select(*(F.lit(None).cast(x.dataType).alias(x.name) for x in jobs.schema.fields)))


def stream_passes(
    jobs: DataFrame,
    initial: dict[str, str],
    store: TableStore,
    checkpoint: str,
    ts: datetime = passes.PASS_TIME,
    interval: timedelta = passes.PASS_INTERVAL,
    project_type: str = states.DEFAULT_PROJECT_TYPE,
    recognizer: Callable = passes.replies_recognizer,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a pass per micro-batch over the current tables plus arrived jobs.

    ``initial`` maps every table to its starting location (job rows that
    already exist, or an empty table). Batch ``k`` reads the version
    published by batch ``k - 1`` and publishes ``batch-k`` with pass time
    ``ts + k * interval``; a replayed batch finds its version already
    published and adds nothing.
    """
    spark = jobs.sparkSession

    def version_of(batch_id: int) -> str:
        return f"batch-{batch_id:08d}"

    def run(batch: DataFrame, batch_id: int) -> None:
        version = version_of(batch_id)
        if store.published(version) is not None:
            return
        previous = store.published(version_of(batch_id - 1)) if batch_id > 0 else None
        if batch_id > 0 and previous is None:
            # Starting again from the first tables would lose all earlier passes.
            raise ValueError(f"the store lacks version {version_of(batch_id - 1)}, which the checkpoint continues")
        current = previous or dict(initial)
        store.write(version, "_arrived", batch.select(*schemas.JOB_SUBS.fieldNames()))
        inputs = dict(current)
        inputs["job_subs"] = [*parts_of(current["job_subs"]), store.table_dir(version, "_arrived")]
        passes.run_pass(spark, inputs, store, version, ts + interval * batch_id,
                        project_type, recognizer, since=version_of(batch_id - 1) if previous else None)

    writer = (jobs.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(run))
    return _start(writer, trigger)


def latest_version(store: TableStore) -> str | None:
    """Name of the most recent published version (versions sort by name)."""
    try:
        rows = (store.spark.read.schema(LOG_SCHEMA).json(f"{store.root}/_published/*")
                .agg(F.max("version").alias("v")).collect())
    except AnalysisException:
        return None
    return rows[0]["v"] if rows else None
