"""Typed reads of the work-queue tables.

A table is read from ``<root>/<name>.parquet`` (a file or a directory of
parts). Its stored schema must carry every documented column with the
documented type; a missing column or another type raises instead of being
cast, so later jobs start from verified input. Extra stored columns are
pruned away by the projection, and Parquet column pruning means they are
never read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxqueue import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a documented column or stores another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the fixed schema of ``name`` and project it."""
    expected = schemas.SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select([F.col(f.name) for f in expected.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return conform(spark.read.parquet(table_path(root, name)), name)


class Tables:
    """The ten tables a pass reads, one DataFrame each.

    Tables are opened on first use, so a job that needs three tables does
    not pay for reading the footers of ten.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._loaders:
            raise AttributeError(name)
        return self.get(name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.get(n)) for n in schemas.TABLE_NAMES]

    def with_tables(self, **changes: DataFrame) -> "Tables":
        loaders = dict(self._loaders)
        for n, df in changes.items():
            loaders[n] = (lambda d=df: d)
        return Tables(loaders)

    @staticmethod
    def of(**frames: DataFrame) -> "Tables":
        return Tables({n: (lambda d=df: d) for n, df in frames.items()})


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Open the ten tables of a snapshot directory."""
    return read_tables(spark, {n: table_path(root, n) for n in schemas.TABLE_NAMES})


UPDATES = ".updates"
"""Ends the location of a part whose rows replace those with the same key in parts that are not updates."""


def parts_of(location: str | list[str]) -> list[str]:
    return [location] if isinstance(location, str) else list(location)


def read_parts(spark: SparkSession, location: str | list[str], name: str) -> DataFrame:
    """One table from its parts: rows, and updates of them, of which the last one of a key counts.

    Only the updates are compared with each other; the rest of the table is read
    once and not sorted.
    """
    parts = parts_of(location)
    rows = conform(spark.read.parquet(*(x for x in parts if not x.endswith(UPDATES))), name)
    updates = [spark.read.schema(schemas.SCHEMAS[name]).parquet(x) for x in parts if x.endswith(UPDATES)]
    if not updates:
        return rows
    key = schemas.KEYS[name]
    newest = updates[0]
    if len(updates) > 1:
        numbered = reduce(DataFrame.unionByName, [x.withColumn("_part", F.lit(k)) for k, x in enumerate(updates)])
        order = Window.partitionBy(*key).orderBy(F.desc("_part"))
        newest = numbered.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").select(*rows.columns)
    return rows.join(newest.select(*key), key, "left_anti").select(*rows.columns).unionByName(newest)


def last_part(spark: SparkSession, before: str | list[str], now: str | list[str], name: str) -> DataFrame | None:
    """The rows of a table that come from its last part; None if it is not the table ``before`` and that part."""
    parts = parts_of(now)
    if parts[:-1] != parts_of(before):
        return None
    rows = spark.read.schema(schemas.SCHEMAS[name]).parquet(parts[-1])
    # ``read_parts`` takes one row of a key from several updates.
    several = sum(x.endswith(UPDATES) for x in parts) > 1
    return rows.dropDuplicates(schemas.KEYS[name]) if several and parts[-1].endswith(UPDATES) else rows


def read_tables(spark: SparkSession, paths: dict[str, str | list[str]]) -> Tables:
    """Open the ten tables from explicit locations, one or several parts per table."""
    def read(name: str) -> DataFrame:
        return read_parts(spark, paths[name], name)

    return Tables({n: (lambda n=n: read(n)) for n in schemas.TABLE_NAMES})


def _digest(df: DataFrame, key: list[str]) -> Column:
    """A digest of all columns outside the key; equal rows have equal ones."""
    parts = []
    for f in df.schema.fields:
        if f.name not in key:
            kind = f.dataType.typeName()
            value = F.sha2(f.name, 256) if kind == "binary" else F.col(f.name)
            # JSON would round times to milliseconds.
            parts.append((value.cast("string") if kind.startswith("timestamp") else value).alias(f.name))
    return F.md5(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}))


def key_check(df: DataFrame, name: str) -> DataFrame:
    """One row describing repeats, null keys and key conflicts of a table.

    A key held by two or more different rows is a conflict. Only the key and
    a digest of the other columns are shuffled, once, by key.
    """
    key = schemas.KEYS[name]
    rows = df.select(*key, _digest(df, key).alias("_digest")).repartition(*key)
    distinct = rows.groupBy(*key, "_digest").agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = distinct.groupBy(*key).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(any_null, F.col("_n")).otherwise(0)).alias("_null_rows"),
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("_null_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("_distinct") > 1).cast("bigint").alias("conflicting_keys"),
    )


def table_checks(tables: Tables) -> DataFrame:
    """Row counts, distinct rows, null keys and conflicting keys per table."""
    out = None
    for name, df in tables.items():
        one = key_check(df, name)
        out = one if out is None else out.unionByName(one)
    return out
