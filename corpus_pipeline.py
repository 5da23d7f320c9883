"""Turn a table of raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the one before
kept. Stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from voxqueue.llm import line_quality, near_copies, packing, personal_data, source_mix


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _others(docs: DataFrame) -> Column:
    """All columns but the text as one, so that none clashes with a column made here."""
    return F.struct(*(x for x in docs.columns if x != "text")).alias("others")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if x == "text" else F.col("others")[x].alias(x) for x in docs.columns))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that fail or lose most of their text."""
    kept = line_quality.clean_lines(docs.select(_others(docs), "text")).where("line_quality.kept")
    return _measured(_restored(kept, docs))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row, others, text), with a number of its own for each row, since ids can be null or repeat.

    The number says where in which file the row is. It is the same each time,
    however many tasks read the files. Rows that do not come straight from files
    are numbered once and kept.
    """
    try:
        placed = docs.select(_others(docs), "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        return docs.select(F.monotonically_increasing_id().alias("row"), _others(docs), "text").checkpoint()
    names = sorted(x["file"] for x in placed.select("file").distinct().collect())
    files = spark.createDataFrame(list(enumerate(names)), "number long, file string")
    return placed.join(F.broadcast(files), "file").select((F.col("number") * (1 << 40) + F.col("at")).alias("row"), "others", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the lowest doc_id."""
    numbered = _numbered(spark, docs)
    classes = near_copies.near_copies(numbered.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "class_id")
    members = classes.join(numbered.select("row", "others.doc_id"), "row").checkpoint()
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row"))
    kept = members.groupBy("class_id").agg(lowest.alias("lowest")).select("lowest.row")
    copies = members.select("row").join(kept, "row", "left_anti")
    return _restored(numbered.join(copies, "row", "left_anti"), docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(personal_data.redact(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources meet their targets; repeated ones become repeated rows."""
    numbered = _numbered(spark, docs)
    sized = source_mix.sized_documents(numbered.select(F.struct("others.doc_id", "row").alias("doc_id"), "others.source", "text")).select(
        "doc_id.*", "sources", "size").checkpoint()
    # Only rows without an id of their own are told apart by number: unique ids give the same mix however rows are stored.
    first = sized.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    again = F.when(F.col("first").isNull(), F.col("row")).alias("again")
    sized = sized.join(first, "row", "left").select(F.struct("doc_id", again).alias("doc_id"), "row", "sources", "size")
    mixed = source_mix.mix_sources(sized).where("times > 0").select("doc_id", "times")
    times = mixed.join(sized.select("doc_id", "row"), "doc_id").select("row", F.sequence(F.lit(1), F.col("times")).alias("uses"))
    return _restored(numbered.join(times, "row").withColumn("use", F.explode("uses")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces and give each its place in a training sequence."""
    return packing.pack(packing.cut_documents(docs))


STAGES = [
    ("clean lines", clean),
    ("drop near copies", drop_near_copies),
    ("redact personal data", redact),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the checkpoint folder and read again."""
    if not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    folder = f"{spark.sparkContext.getCheckpointDir()}/pipeline-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
