"""Score the quality of documents by the labels of their nearest labelled neighbours.

A document is a bag of terms: runs of three bytes, and shapes of neighbouring
words (letter case, marks, and whether a word repeats the one before it). The
terms of a bounded sample of labelled documents are weighted by rarity and
reduced by a singular value decomposition to a few latent directions. The
sample's vectors are sent to every task. Each document is compared with all of
them, block by block, and its most similar ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import arrays

SAMPLE_PER_LABEL = 1000
"""Labelled documents to learn from, for each label, about; the only bound on what is read."""
DIRECTIONS = 48
NEIGHBOURS = 15
GOOD = 0.7

RUN_BUCKETS, SHAPE_BUCKETS = 2048, 1024
BUCKETS = RUN_BUCKETS + SHAPE_BUCKETS
ITERATIONS = 4
"""Power iterations of the decomposition; more change the directions hardly."""

# Letters in lower case and beyond ASCII, capitals, digits, white space, and four kinds of marks.
_KIND = np.full(256, 4, np.uint8)
_KIND[0x61:0x7B] = _KIND[0x80:] = 0
_KIND[0x41:0x5B] = 1
_KIND[0x30:0x3A] = 2
_KIND[arrays.IS_SPACE] = 3
_KIND[list(b".,;:'\"()?-")] = 5
_KIND[list(b"#*$%&|<>")] = 6
_KIND[list(b"!")] = 7
_BIT = np.left_shift(1, _KIND).astype(np.uint8)


@dataclass
class Model:
    """``weights`` and ``directions`` turn counts into vectors; ``vectors`` are the labelled ones, of length 1."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def _shapes(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and owner of the shapes of each two neighbouring words."""
    begins, ends = texts.words()
    if not len(begins):
        return begins, begins
    marks = np.append(_BIT[texts.data], np.uint8(0))
    has = np.bitwise_or.reduceat(marks, np.stack([begins, ends], axis=1).ravel())[::2].astype(np.int64)
    owner, digests = texts.owner(begins), texts.hashes(begins, ends)
    again = np.zeros(len(begins), np.int64)
    again[1:] = (digests[1:] == digests[:-1]) & (owner[1:] == owner[:-1])
    shape = has * 2 + again
    before = np.concatenate([[-1], shape[:-1]])
    before[np.concatenate([[True], owner[1:] != owner[:-1]])] = -1
    return (arrays.mix((shape * 1024 + before + 1).astype(np.uint64)) % np.uint64(SHAPE_BUCKETS)).astype(np.int64) + RUN_BUCKETS, owner


def _counts(texts: arrays.Texts) -> np.ndarray:
    """How often each text has each term, damped by the logarithm, over whole texts."""
    data, n = texts.data.astype(np.uint32), max(len(texts.data) - 2, 0)
    runs = (data[:n] * np.uint32(0x9E3779B1) + data[1:n + 1] * np.uint32(0x85EBCA77) + data[2:n + 2] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    begins = np.minimum(texts.bounds[:-1], n)
    ends = np.clip(texts.bounds[1:] - 2, begins, n)
    shapes, owner = _shapes(texts)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for k in range(len(texts)):
        out[k, :RUN_BUCKETS] = np.bincount(runs[begins[k]:ends[k]], minlength=RUN_BUCKETS)
        out[k, RUN_BUCKETS:] = np.bincount(shapes[cuts[k]:cuts[k + 1]] - RUN_BUCKETS, minlength=SHAPE_BUCKETS)
    return np.log1p(out, out=out)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of labelled texts: at most BUCKETS numbers each, however long the text."""
    for batch in batches:
        for first, end, texts in arrays.slices(batch.column(0)):
            counts = pa.array(list(_counts(texts)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, end - first) for k in (1, 2)), counts], names=["label", "place", "counts"])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray, labels: np.ndarray, prior: float, seed: int = 3) -> Model:
    """Find the latent directions of some labelled documents and place them there."""
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 0.1
    terms = _unit(counts * weights)
    found = np.random.default_rng(seed).normal(size=(BUCKETS, min(DIRECTIONS, len(counts)))).astype(np.float32)
    for _ in range(ITERATIONS):
        found, _ = np.linalg.qr(terms.T @ (terms @ found))
    return Model(weights, found, _unit(terms @ found), labels.astype(np.float32), prior)


def predict(model: Model, texts: arrays.Texts, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of label 1 among each text's nearest labelled documents, by similarity."""
    vectors = _unit((_counts(texts) * model.weights) @ model.directions)
    likeness = vectors @ model.vectors.T
    most = min(neighbours, likeness.shape[1])
    near = np.argpartition(-likeness, most - 1, axis=1)[:, :most]
    votes = np.maximum(np.take_along_axis(likeness, near, axis=1), 0).astype(np.float64) ** 2
    # A little weight of the prior decides where no neighbour is similar, as for an empty text.
    return ((votes * model.labels[near]).sum(axis=1) + 0.01 * model.prior) / (votes.sum(axis=1) + 0.01)


def _score_batches(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in arrays.slices(batch.column(1)):
            scores = np.full(len(texts), 0.5) if model is None else np.clip(predict(model, texts), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(scores)], names=["doc_id", "score"])


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model | None:
    """Learn from about ``per_label`` documents (doc_id, text) of each label (doc_id, label), 0 or 1.

    Which ones is decided by a hash of doc_id, before any text is read. Rows
    without a text, an id or a label teach nothing; without any row there is no
    model.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    sizes = {x["label"]: x["count"] for x in labels.groupBy("label").count().collect()}
    if not sizes:
        return None
    share = F.when(F.col("label") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share)
    # About two samples of ids at most, whatever the number of labels.
    bags = (documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("text", "label", F.xxhash64("doc_id").alias("place"))
            .mapInArrow(_bags, "label int, place long, counts array<float>").toArrow().sort_by("place").combine_chunks())
    if not len(bags):
        return None
    counts = bags.column("counts").combine_chunks().values.to_numpy().reshape(-1, BUCKETS)
    return fit(counts, bags.column("label").to_numpy(), sizes.get(1, 0) / sum(sizes.values()))


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) of each row, from its whole text: the higher, the likelier is label 1.

    A null text counts as empty, and an empty one gets the share of label 1
    among all labels. Without a model every score is 0.5. Repeated rows give
    repeated results.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(partial(_score_batches, model=model), f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """One document in four is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of all documents, from a model that has not seen the held-out ones."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return score(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
