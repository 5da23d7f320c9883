"""Versioned table storage for passes.

Parquet tables cannot be updated in place, and overwriting a path that is
being read loses data, so every pass writes a **new version** of the
tables under a store root::

    <root>/<version>/<table>/          Parquet, written by one Spark job
    <root>/<version>/_log/<table>/     one JSON row, written after the table
    <root>/_published/<version>/       one JSON row per table: name and path

A table counts as written only once its log row exists, and a version is
visible only once it is published, after all its tables are written. A pass
that stops midway leaves at most unlogged tables behind; restarting it with
the same version name rewrites exactly those and publishes, so nothing is
recorded twice. Unchanged read-only tables are published by reference to
their existing location instead of being copied.

A changed table is published as a list of parts: those of the version before,
and one with the rows that are new or updated (``add_part``). So what a pass
writes grows with what it changes, not with its tables. Once a table has
``MOST_PARTS`` of them, it is written as one again.

A version also logs the inputs and parameters that it is made from. Asking for
it again with others raises an error instead of returning the old tables.

Every run keeps its tables. Nothing here removes a version, since a later one
may refer to its tables: delete a store's folder once no version of it is
needed any more.

All bookkeeping is done with DataFrame reads and writes, so it works on any
file system Spark can write to.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from voxqueue import schemas
from voxqueue.sources.tables import UPDATES, Tables, parts_of, read_parts, read_tables, table_path

ADDED = ".added"
"""Ends the location of a part whose rows are new."""
MOST_PARTS = 12
"""Parts of a table from which on the next version writes it as one."""

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def _log_rows(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    """Log rows built from literals in one partition (no Python rows to
    serialize, so writing a log costs one small JVM-side job)."""
    structs = [F.struct(*[F.lit(v).cast("string").alias(f.name)
                          for v, f in zip(row, LOG_SCHEMA.fields)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def _read_log(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).json(path).collect()
    except AnalysisException:
        return []


class TableStore:
    """Tables of successive passes under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/{name}"

    def _log_dir(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/_log/{name}"

    def is_written(self, version: str, name: str) -> bool:
        return bool(_read_log(self.spark, self._log_dir(version, name)))

    def claim(self, version: str, **made_from: object) -> None:
        """Tie a version to what it is made from; raise if it was made from something else."""
        request = json.dumps(made_from, sort_keys=True, default=str)
        log = self._log_dir(version, "_made_from")
        known = _read_log(self.spark, log)
        if not known:
            _log_rows(self.spark, [(version, "_made_from", request)]).write.mode("overwrite").json(log)
        elif known[0]["path"] != request:
            raise ValueError(f"version {version} was made from {known[0]['path']}, not from {request}")

    def note(self, version: str, name: str, parts: list[str]) -> None:
        """Remember where something lies that is derived from the tables of a version."""
        _log_rows(self.spark, [(version, name, json.dumps(parts))]).write.mode("overwrite").json(self._log_dir(version, name))

    def noted(self, version: str, name: str) -> list[str] | None:
        rows = _read_log(self.spark, self._log_dir(version, name))
        return json.loads(rows[0]["path"]) if rows else None

    def write(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of ``version`` unless already
        written, and return the stored copy (which cuts the lineage)."""
        path = self.table_dir(version, name)
        if not self.is_written(version, name):
            df.write.mode("overwrite").parquet(path)
            _log_rows(self.spark, [(version, name, path)]) \
                .write.mode("overwrite").json(self._log_dir(version, name))
        return self.spark.read.schema(df.schema).parquet(path)

    def add_part(self, version: str, name: str, location: str | list[str], rows: DataFrame,
                 updates: bool, whole: bool = False) -> str | list[str]:
        """Write ``rows`` as one more part of the table at ``location``; return where the new table is.

        With ``updates`` they replace the rows of the same keys. With ``whole``,
        or if there are many parts, the table is written as one.
        """
        part = name + (UPDATES if updates else ADDED)
        self.write(version, part, rows.select(*schemas.SCHEMAS[name].fieldNames()))
        parts = [*parts_of(location), self.table_dir(version, part)]
        if len(parts) <= MOST_PARTS and not whole:
            return parts
        self.write(version, name, read_parts(self.spark, parts, name))
        return self.table_dir(version, name)

    def read(self, version: str, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.table_dir(version, name))

    def publish(self, version: str, paths: dict[str, str | list[str]]) -> None:
        rows = [(version, n, json.dumps(p) if isinstance(p, list) else p) for n, p in paths.items()]
        _log_rows(self.spark, rows).write.mode("overwrite").json(
            f"{self.root}/_published/{version}")

    def published(self, version: str) -> dict[str, str | list[str]] | None:
        rows = _read_log(self.spark, f"{self.root}/_published/{version}")
        return {r["table_name"]: json.loads(r["path"]) if r["path"].startswith("[") else r["path"] for r in rows} or None

    def load_table(self, version: str, name: str) -> DataFrame:
        paths = self.published(version) or {}
        if name not in paths:
            raise KeyError(f"table {name} is not published in version {version}")
        if name in schemas.SCHEMAS:
            return read_parts(self.spark, paths[name], name)
        return self.spark.read.parquet(*parts_of(paths[name]))

    def load(self, version: str) -> Tables:
        paths = self.published(version)
        if paths is None:
            raise KeyError(f"version {version} is not published under {self.root}")
        return load_paths(self.spark, paths)


def source_paths(root: str) -> dict[str, str]:
    """Per-table paths of a snapshot directory of ``<name>.parquet`` tables."""
    return {n: table_path(root, n) for n in schemas.TABLE_NAMES}


def load_paths(spark: SparkSession, paths: dict[str, str | list[str]]) -> Tables:
    return read_tables(spark, paths)
