"""A whole transcription pass, and passes run one after another.

A pass reads one version of the ten tables and publishes the next:

1. select the work queue and transcribe it into outcomes, which are
   written first so the recognizer runs at most once per clip even though
   four writers consume them;
2. record results, master states, history and job states;
3. roll completion up: segments over the new masters, sections over the
   written segments, assignees over the new jobs;
4. write the pass summary and publish the version.

Each step writes the rows of a table that are new or changed, as one more part
of it, so a pass that processes few jobs writes little, however large the tables
and the audit trail are. It goes on with what it reads back, which cuts the
lineage, so a lost executor costs at most one step.

A pass that continues an earlier one does not start from nothing. It takes the
number of audit rows per job from counts that are kept with each version, and
the roll-up looks at units only where something is new since then.

A pass restarted under the same version name skips the tables it already wrote
and writes the rest, so its finished output equals one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxqueue import schemas
from voxqueue.functions import states
from voxqueue.functions.times import moment
from voxqueue.operators import queue as q
from voxqueue.operators import record, rollup, transcribe
from voxqueue.operators.recognize import Recognizer, ReplyTableRecognizer
from voxqueue.sources.store import MOST_PARTS, TableStore, load_paths
from voxqueue.sources.tables import UPDATES, Tables, last_part, parts_of, read_parts

# Default pass time for reproducible runs over an exported snapshot.
PASS_TIME = datetime(2024, 8, 1, 0, 0, 0)
# Delay between passes of a timer-driven schedule.
PASS_INTERVAL = timedelta(minutes=10)

OUTCOMES = "_outcomes"
SUMMARY = "_summary"
COUNTS = "_history_counts"

OUTCOME_SCHEMA = T.StructType([
    T.StructField("job_master_id", T.LongType()),
    T.StructField("job_sub_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("clip_count", T.IntegerType()),
    T.StructField("failed_pos", T.IntegerType()),
    T.StructField("empty_results", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("reject_state", T.StringType()),
    T.StructField("next_history_id", T.LongType()),
    T.StructField("master_project_id", T.LongType()),
])

REPORT_SCHEMA = "table_name string, row_count bigint, changed_rows bigint"


def replies_recognizer(tables: Tables) -> Recognizer:
    """The stand-in recognizer: each clip gets the stored reply of its path."""
    return ReplyTableRecognizer(tables.recognitions)


class PassInterrupted(RuntimeError):
    """Raised by a step hook to stop a pass midway."""


@dataclass(frozen=True)
class PassResult:
    version: str
    inputs: dict[str, str | list[str]]
    paths: dict[str, str | list[str]]
    outcomes: DataFrame
    summary: DataFrame
    ts: datetime

    def report(self, spark: SparkSession) -> DataFrame:
        """Rows and changed rows per table of the new version."""
        return _report(spark, self.inputs, self.paths, self.outcomes, self.ts)


def changed_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of ``new`` with no identical row in ``old`` (null-safe on every
    column). Callers pass only the slices a pass can have touched."""
    old_d = old.distinct()
    cond = [new[c].eqNullSafe(old_d[c]) for c in new.columns]
    return new.join(old_d, cond, "left_anti")


class _Continued:
    """What a pass can take over from the version that its inputs continue."""

    def __init__(self, spark: SparkSession, store: TableStore, since: str, inputs: dict[str, str | list[str]]):
        self.spark = spark
        self.store = store
        self.since = since
        self.inputs = inputs
        self.before = store.published(since)
        if self.before is None:
            raise KeyError(f"version {since} is not published under {store.root}")

    def added(self, name: str) -> DataFrame | None:
        """Rows that came to a table since then; None if rows may have been replaced or removed."""
        then, now = parts_of(self.before[name]), parts_of(self.inputs[name])
        new = now[len(then):]
        if now[:len(then)] != then or any(x.endswith(UPDATES) for x in new):
            return None
        table = read_parts(self.spark, new or then[:1], name)
        return table if new else table.limit(0)

    def counts(self, version: str) -> list[str]:
        """Where the counts of audit rows lie; they are made if the earlier pass left none for this audit trail."""
        known = self.store.noted(self.since, COUNTS)
        if known and self.before["job_sub_histories"] == self.inputs["job_sub_histories"]:
            return known
        whole = q.history_counts(read_parts(self.spark, self.inputs["job_sub_histories"], "job_sub_histories"))
        self.store.write(version, f"{COUNTS}.all", whole.select(*q.JOB_KEY, "distinct_rows", "max_id"))
        return [self.store.table_dir(version, f"{COUNTS}.all")]


def _count_more(spark: SparkSession, store: TableStore, version: str, counts: list[str], rows: DataFrame) -> None:
    """Keep with ``version`` the counts so far and those of its own audit rows."""
    store.write(version, COUNTS + ".added", q.history_counts(rows).select(*q.JOB_KEY, "distinct_rows", "max_id"))
    counts = [*counts, store.table_dir(version, COUNTS + ".added")]
    if len(counts) > MOST_PARTS:
        store.write(version, COUNTS + ".merged", q.merged_counts(spark.read.parquet(*counts)))
        counts = [store.table_dir(version, COUNTS + ".merged")]
    store.note(version, COUNTS, counts)


def run_pass(
    spark: SparkSession,
    inputs: dict[str, str | list[str]],
    store: TableStore,
    version: str,
    ts: datetime = PASS_TIME,
    project_type: str = states.DEFAULT_PROJECT_TYPE,
    recognizer: Callable[[Tables], Recognizer] = replies_recognizer,
    on_step: Callable[[str], None] | None = None,
    copy_all: bool = False,
    since: str | None = None,
) -> PassResult:
    """Run one pass over the tables at ``inputs`` and publish ``version``.

    ``inputs`` maps each table name to its location. ``on_step`` is called
    after each table is written (used to stop a pass on purpose). Tables that
    a pass only reads are published where they are, unless ``copy_all`` asks
    for a version that does not depend on the inputs.

    ``since`` names the version of an earlier pass that the inputs continue, with
    or without further rows. The result is the same, but the pass then reads
    counts instead of the audit trail, and rolls up only what is new.
    """
    store.claim(version, inputs=inputs, ts=ts, project_type=project_type, copy_all=copy_all)
    existing = store.published(version)
    old = load_paths(spark, inputs)
    if existing is not None:
        outcomes = store.read(version, OUTCOMES, OUTCOME_SCHEMA)
        summary = store.read(version, SUMMARY, _summary_schema())
        return PassResult(version, dict(inputs), existing, outcomes, summary, ts)

    def step(name: str) -> None:
        if on_step is not None:
            on_step(name)

    earlier = _Continued(spark, store, since, inputs) if since else None
    counts = earlier.counts(version) if earlier else None
    queue = q.work_queue(old.projects, old.job_masters, old.job_subs, old.job_sub_results,
                         old.job_sub_histories, project_type,
                         counts=spark.read.parquet(*counts) if counts else None)
    outcomes = store.write(
        version, OUTCOMES,
        transcribe.transcribe_jobs(queue, old.audio_store, recognizer(old))
        .select(*OUTCOME_SCHEMA.fieldNames()))
    step(OUTCOMES)

    paths = dict(inputs)

    def put(name: str, rows: DataFrame, updates: bool = True) -> DataFrame:
        paths[name] = store.add_part(version, name, inputs[name], rows, updates, whole=copy_all)
        step(name)
        return read_parts(spark, paths[name], name)

    put("job_sub_results", record.result_rows(outcomes, ts))
    processed = outcomes.select("job_master_id", F.col("job_sub_id").alias("id"))
    touched = old.job_masters.join(processed.select(F.col("job_master_id").alias("id")), "id", "left_semi")
    masters = put("job_masters", record.set_master_state(touched, outcomes, ts))
    put("job_sub_histories", record.history_rows(outcomes), updates=False)
    if counts:
        _count_more(spark, store, version, counts, record.history_rows(outcomes))
    jobs = old.job_subs.join(processed, ["job_master_id", "id"], "left_semi")
    subs = put("job_subs", record.set_job_state(jobs, outcomes, ts))

    def written(name: str) -> DataFrame:
        return store.read(version, name + UPDATES, schemas.SCHEMAS[name])

    def news(units: DataFrame, name: str, key: list[str], below: str, parent: list[str]) -> DataFrame:
        """The open units of table ``name`` that may complete now: with changes in them or in the table ``below``."""
        if earlier is None:
            return units
        own, children = earlier.added(name), earlier.added(below)
        if own is None or children is None:
            return units
        changed = [x.select(*(F.col(a).alias(b) for a, b in zip(parent, key, strict=True))) for x in (children, written(below))]
        return rollup.units_of(units, key, [own, *changed])

    def complete(units: DataFrame) -> DataFrame:
        return units.where(states.is_("current_state", states.COMPLETE))

    h = schemas.HIERARCHY
    units = news(rollup.open_segments(old.segments), "segments", [*h, "id"], "job_masters", [*h, "segment_id"])
    segments = put("segments", complete(rollup.mark_complete_segments(units, masters, ts)))
    units = news(rollup.open_sections(old.sections), "sections", [*h[:2], "id"], "segments", h)
    put("sections", complete(rollup.mark_complete_sections(units, segments, ts)))
    units = news(rollup.open_assignees(old.section_users), "section_users", [*h, "user_id"], "job_subs", [*h, "user_id"])
    put("section_users", complete(rollup.mark_complete_assignees(units, subs, ts)))
    if copy_all:
        for name in schemas.READ_ONLY_TABLES:
            store.write(version, name, old.get(name))
            paths[name] = store.table_dir(version, name)
            step(name)
    summary = store.write(version, SUMMARY, record.pass_summary(outcomes))
    step(SUMMARY)
    store.publish(version, paths)
    return PassResult(version, dict(inputs), paths, outcomes, summary, ts)


def _summary_schema() -> T.StructType:
    fields = [T.StructField(n, T.LongType()) for n in
              ["jobs_read", "complete", "failed"] + [r.lower() for r in states.REASONS]
              + ["empty_results"]]
    return T.StructType(fields + [T.StructField("no_work", T.BooleanType())])


def _changed(name: str, old: DataFrame, new: DataFrame, part: DataFrame | None, outcomes: DataFrame,
             ts: datetime) -> DataFrame:
    """The rows of a table that a pass changed.

    Every row a pass changes carries the pass time, so only rows stamped
    with ``ts`` are compared (a filter pushed into the Parquet scan). If the new
    table is the old one and a ``part``, only rows of that part can differ. The
    audit table has no time column. A pass numbers its audit rows after all others
    of the job, so those of its part are new; without a part, the rows of the jobs
    that the pass processed are compared.
    """
    if name != "job_sub_histories":
        at_ts = F.col("updated_datetime").eqNullSafe(moment(ts))
        return changed_rows((new if part is None else part).filter(at_ts), old.filter(at_ts))
    if part is not None:
        return part.dropna(subset=q.JOB_KEY)
    jobs = outcomes.select(*q.JOB_KEY)
    return changed_rows(new.join(jobs, q.JOB_KEY, "left_semi"), old.join(jobs, q.JOB_KEY, "left_semi"))


def _report(spark: SparkSession, inputs: dict[str, str | list[str]], paths: dict[str, str | list[str]],
            outcomes: DataFrame, ts: datetime) -> DataFrame:
    """Rows and changed rows per table of the new version, counted in one job for all tables."""
    old, new = load_paths(spark, inputs), load_paths(spark, paths)
    counted = []
    for name, rows in new.items():
        counted.append(rows.select(F.lit(name).alias("table_name"), F.lit(False).alias("changed")))
        if name in schemas.MUTABLE_TABLES:
            part = last_part(spark, inputs[name], paths[name], name)
            changed = _changed(name, old.get(name), rows, part, outcomes, ts)
            counted.append(changed.select(F.lit(name).alias("table_name"), F.lit(True).alias("changed")))
    per_table = reduce(DataFrame.unionByName, counted).groupBy("table_name", "changed").count()
    n = {(r["table_name"], r["changed"]): r["count"] for r in per_table.collect()}
    return spark.createDataFrame(
        [(name, n.get((name, False), 0), n.get((name, True), 0)) for name in schemas.TABLE_NAMES], REPORT_SCHEMA)


def repeat_passes(
    spark: SparkSession,
    inputs: dict[str, str],
    store: TableStore,
    passes: int = 3,
    ts: datetime = PASS_TIME,
    interval: timedelta = PASS_INTERVAL,
    project_type: str = states.DEFAULT_PROJECT_TYPE,
    recognizer: Callable[[Tables], Recognizer] = replies_recognizer,
) -> list[PassResult]:
    """Run ``passes`` passes in a row, each on the previous one's output."""
    results = []
    current = dict(inputs)
    for k in range(1, passes + 1):
        res = run_pass(spark, current, store, f"pass-{k:04d}", ts + interval * (k - 1),
                       project_type, recognizer, since=results[-1].version if results else None)
        results.append(res)
        current = res.paths
    return results
