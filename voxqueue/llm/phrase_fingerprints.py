"""Fingerprint documents by the phrases of a Lempel-Ziv parse.

A text is parsed word by word into the shortest phrases that it has not used
before (LZ78), which are the phrases a compressor would store. The set of
phrases is reduced to a signature of minimum hashes. Two texts that would
compress well together have many phrases in common, and the share of equal
places in their signatures estimates how many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import arrays

PLACES = 128
"""Minimum hashes in a signature, one byte each; a likeness is off by 0.04 or so."""

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, PLACES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, PLACES, np.uint32)
_MASK = (1 << 44) - 1


def phrases(words: list[int]) -> set[int]:
    """Parse words, given as 44-bit hashes, into phrases, given alike."""
    seen: set[int] = set()
    phrase = 0
    for word in words:
        phrase = phrase * 1000003 + word & _MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def signatures(texts: arrays.Texts) -> np.ndarray:
    """One row of PLACES bytes for each text; all zero for a text without words."""
    begins, ends = texts.words()
    words = (texts.hashes(begins, ends) >> np.uint64(20)).tolist()
    cuts = np.searchsorted(begins, texts.bounds)
    found = [phrases(words[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    sizes = np.array([len(x) for x in found])
    out = np.zeros((len(texts), PLACES), np.uint8)
    filled = np.flatnonzero(sizes)
    if len(filled):
        flat = np.fromiter((x for own in found for x in own), np.uint64, int(sizes.sum()))
        flat = (arrays.mix(flat) >> np.uint64(32)).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[filled]
        for k in range(PLACES):
            least = np.minimum.reduceat(flat * _FACTORS[k] + _SHIFTS[k], starts)
            # The smallest value itself is skewed to zero; its low bits are not.
            out[filled, k] = arrays.mix(least.astype(np.uint64)) & np.uint64(255)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases of paired signatures, from 0 to 1."""
    equal = (a == b).mean(axis=1)
    chance = 1 / 256
    near = np.clip((equal - chance) / (1 - chance), 0, 1)
    return np.where(a.any(axis=1) == b.any(axis=1), near, 0.0)


def _texts(values: list[str]) -> Iterator[tuple[int, int, arrays.Texts]]:
    return arrays.slices(pa.array(values, pa.large_string()), 4 * arrays.SLICE_BYTES)


def _signed(values: list[str]) -> np.ndarray:
    return np.concatenate([signatures(x) for _, _, x in _texts(values)]) if values else np.zeros((0, PLACES), np.uint8)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in arrays.slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array([x.tobytes().hex() for x in signatures(texts)])],
                names=["doc_id", "fingerprint"])


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row; equal texts have equal fingerprints, and null counts as empty."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_fingerprint_batches, f"doc_id {kind}, fingerprint string")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the following one of its part; rows come in order."""
    left: list[tuple] = []
    for batch in batches:
        for first, end, _ in arrays.slices(batch.column(2)):
            rows = left + list(zip(*(batch.column(k).slice(first, end - first).to_pylist() for k in range(4)), strict=True))
            left = rows[-1:]
            texts = [x[2] for x in rows]
            edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
            own, changed = _signed(texts), _signed(edited)
            near_edited, near_next = likeness(own[:-1], changed), likeness(own[:-1], own[1:])
            at = [k for k in range(len(edited)) if rows[k][0] == rows[k + 1][0] and not rows[k][3]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[k][1] for k in at], pa.int64()), pa.array([len(texts[k]) for k in at], pa.int64()),
                 pa.array([hashlib.sha256(edited[k].encode()).hexdigest() for k in at], pa.string()),
                 pa.array([own[k].tobytes().hex() for k in at], pa.string()),
                 pa.array([changed[k].tobytes().hex() for k in at], pa.string()),
                 pa.array(near_edited[at]), pa.array(near_next[at])],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Compare each document with the next one and with a blend of both.

    Documents are in descending order of doc_id, and the first follows the
    last. The blend has the first half of the document and as much of the
    beginning of the next. Texts are shuffled once, into ranges of doc_id;
    the first document of each range is also put at the end of the range
    before. Rows without a doc_id are left out, and a null text is empty.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / (4 * tasks) for k in range(1, 4 * tasks)]
    cuts = documents.agg(F.percentile_approx("doc_id", shares, 100 * tasks)).first()[0] or []
    cuts = F.array(*(F.lit(x).cast("long") for x in sorted(set(cuts))))
    part = F.size(F.filter(cuts, lambda x: x < F.col("doc_id")))
    documents = documents.withColumn("part", part)
    # One id for each range reaches the driver.
    heads = sorted(tuple(x) for x in documents.groupBy("part").agg(F.max("doc_id")).collect())
    if not heads:
        heads = [(0, 0)]
    follows = [(own, heads[k - 1][1]) for k, (own, _) in enumerate(heads)]
    follows = F.broadcast(spark.createDataFrame(follows, "next_part int, doc_id long"))
    ends = documents.join(follows, "doc_id").select(F.col("next_part").alias("part"), "doc_id", "text", F.lit(1).alias("is_end"))
    rows = documents.select("part", "doc_id", "text", F.lit(0).alias("is_end")).unionByName(ends)
    return (rows.repartition(tasks, "part").sortWithinPartitions("part", "is_end", F.col("doc_id").desc(), "text")
            .select("part", "doc_id", "text", "is_end").mapInArrow(
                _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to edited and to other text."""
    return compare_with_next(spark.read.parquet(f"{table_dir}/documents.parquet"))
