"""The stages of the pipeline keep rows apart, and all their columns, however the files are read."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline


@pytest.fixture
def stored(spark):
    """Made-up documents with columns named like those that the stages make, in many row groups."""
    rng = random.Random(3)
    rows = []
    for k in range(300):
        text = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)) + "."
        rows.append((k // 2 if k % 3 else None, text, "aa", "one source", len(text), k, f"use {k}", "mine", f"file {k}"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, row long, uses string, line_quality string, others string"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/documents"
    spark.createDataFrame(rows, schema).repartition(5).write.option("parquet.block.size", 4096).parquet(folder)
    return spark.read.parquet(folder)


def test_rows_have_the_same_numbers_however_they_are_read(spark, stored):
    def numbers() -> dict:
        return {x.others.row: x.row for x in corpus_pipeline._numbered(spark, stored).collect()}

    before = numbers()
    assert len(set(before.values())) == 300
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert numbers() == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("stage", [corpus_pipeline.clean, corpus_pipeline.drop_near_copies, corpus_pipeline.redact, corpus_pipeline.mix])
def test_stages_keep_columns_with_clashing_names(spark, stored, stage):
    result = stage(spark, stored, "")
    assert result.columns == stored.columns
    columns = [x for x in stored.columns if x != "text"]
    assert sorted(result.select(columns).collect(), key=lambda x: x.row) == sorted(stored.select(columns).collect(), key=lambda x: x.row)
