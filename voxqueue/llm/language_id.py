"""Identify languages by averaged subword embeddings and a linear softmax.

Every run of three and of four bytes of a text, in lower case and with
digits and marks as spaces, is hashed to a bucket with an embedding. The
average of a text's embeddings goes through a linear layer and a softmax.
The model is trained by stochastic gradient descent on a bounded sample of
labelled documents. A part of the sample is kept apart to calibrate it: a
temperature makes scores match accuracy, and predictions that score below a
threshold are rejected.

Embeddings and layer are multiplied once after training, so predicting adds
up one row of a small table per run of bytes, over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import arrays

BUCKETS = 1 << 15
DIMENSIONS = 16
RUNS = (3, 4)
SAMPLE_PER_LANGUAGE = 500
"""Labelled documents to train on, for each language, about; the only bound on what is read."""

EPOCHS, BATCH, RATE = 8, 32, 30.0
ACCEPTED_ACCURACY = 0.99
UNKNOWN = "und"

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass
class Model:
    """``table`` has a row of logits per bucket; ``scale`` is one over the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    least: float = 0.0


def _buckets(texts: arrays.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, the bucket at each byte and the bounds of each text's runs."""
    plain = _PLAIN[texts.data]
    if len(plain) > 1:  # capital Latin letters with accents
        accented = (plain[:-1] == 0xC3) & (plain[1:] < 0x9F)
        plain[1:][accented] |= 0x20
    for size in RUNS:
        n = max(len(plain) - size + 1, 0)
        value = np.zeros(n, np.uint32)
        for k in range(size):
            value += plain[k:k + n] * _FACTORS[k]
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        begins = np.minimum(texts.bounds[:-1], n)
        yield value >> np.uint32(32 - 15), np.stack([begins, np.clip(texts.bounds[1:] - size + 1, begins, n)])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and their shares: at most BUCKETS of them, however long the text."""
    for batch in batches:
        for first, end, texts in arrays.slices(batch.column(0)):
            found = list(_buckets(texts))
            keys, shares = [], []
            for k in range(len(texts)):
                own, n = np.unique(np.concatenate([x[a:b] for x, (a, b) in ((x, y[:, k]) for x, y in found)]), return_counts=True)
                keys.append(own.astype(np.int32))
                shares.append((n / max(n.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, end - first), batch.column(2).slice(first, end - first), pa.array(keys, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                names=["lang", "place", "buckets", "shares"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(bags: Sequence[tuple[str, np.ndarray, np.ndarray]], seed: int = 5) -> Model:
    """Train on (language, buckets, shares) and calibrate on every fifth text."""
    rng = np.random.default_rng(seed)
    languages = sorted({x[0] for x in bags})
    label = np.array([languages.index(x[0]) for x in bags])
    order = rng.permutation(len(bags))
    kept_apart, order = (order[::5], np.delete(order, np.s_[::5])) if len(bags) >= 50 else (order, order)

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for k, row in enumerate(rows):
            out[k, bags[row][1]] = bags[row][2]
        return out

    vectors = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = EPOCHS * -(-len(order) // BATCH), 0
    for _ in range(EPOCHS):
        order = rng.permutation(order)
        for k in range(0, len(order), BATCH):
            rows = order[k:k + BATCH]
            used = np.unique(np.concatenate([bags[x][1] for x in rows]))
            shares = dense(rows)[:, used]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = shares @ vectors[used]
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            back = shares.T @ (error @ layer.T)
            layer -= 0.1 * rate * (mean.T @ error)
            vectors[used] -= rate * back
            bias -= 0.01 * rate * error.sum(axis=0)
    model = Model(languages, vectors @ layer, bias)
    logits = np.concatenate([dense(kept_apart[k:k + 64]) @ model.table + bias for k in range(0, len(kept_apart), 64)])
    truth = label[kept_apart]
    scales = 2.0 ** np.arange(-4, 5, 0.25)
    losses = [-np.log(_softmax(logits * x)[np.arange(len(truth)), truth] + 1e-9).mean() for x in scales]
    model.scale = float(scales[int(np.argmin(losses))])
    # The lowest score above which the predictions kept apart are right often enough.
    score = _softmax(logits * model.scale)
    falling = np.argsort(-score.max(axis=1))
    right = np.cumsum((score.argmax(axis=1) == truth)[falling]) / np.arange(1, len(truth) + 1)
    good = np.flatnonzero(right >= ACCEPTED_ACCURACY)
    model.least = float(score.max(axis=1)[falling[good[-1]]]) if len(good) else 1.0
    return model


def predict(model: Model, texts: arrays.Texts) -> np.ndarray:
    """Calibrated score of each language for each text."""
    sums = np.zeros((len(texts), len(model.languages)))
    n = np.zeros(len(texts))
    columns = [np.ascontiguousarray(x) for x in model.table.T]
    for value, (begins, ends) in _buckets(texts):
        n += ends - begins
        total = np.zeros(len(value) + 1)
        for k, column in enumerate(columns):
            np.cumsum(column[value], out=total[1:], dtype=np.float64)
            sums[:, k] += total[ends] - total[begins]
    return _softmax((sums / np.maximum(n, 1)[:, None] + model.bias) * model.scale)


def _predict_batches(model: Model | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in arrays.slices(batch.column(1)):
                marked = np.concatenate([[0], np.cumsum(letters[texts.data])])
                lettered = marked[texts.bounds[1:]] > marked[texts.bounds[:-1]]
                for k in np.flatnonzero(~lettered):
                    lettered[k] = any(map(str.isalpha, texts.data[texts.bounds[k]:texts.bounds[k + 1]].tobytes().decode()))
                if model is None:
                    names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                else:
                    scores = predict(model, texts)
                    names = [model.languages[x] if own else UNKNOWN for x, own in zip(scores.argmax(axis=1), lettered, strict=True)]
                    score = np.where(lettered, scores.max(axis=1), 0.0)
                accepted = lettered & (score >= (model.least if model else 1.1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                    names=["doc_id", "lang_pred", "score", "accepted"])
    return run


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Train on about ``per_language`` documents (doc_id, text, lang) of each language.

    Which ones is decided by a hash of doc_id. Rows without a language or a
    text teach nothing; without any row there is no model.
    """
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < F.col("share")
    bags = labelled.join(F.broadcast(share), "lang").where(drawn).select("text", "lang", F.xxhash64("doc_id").alias("place")).mapInArrow(
        _bags, "lang string, place long, buckets array<int>, shares array<float>").toArrow().sort_by("place").combine_chunks()
    columns = [bags.column(k) for k in ("lang", "buckets", "shares")]
    bags = [(lang.as_py(), own.values.to_numpy(), shares.values.to_numpy()) for lang, own, shares in zip(*columns, strict=True) if len(own)]
    return fit(bags) if bags else None


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of each row, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model. ``accepted`` is false where the score is
    below the calibrated threshold.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _predict_batches(model), f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of all documents, from a model that has not seen the held-out ones."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
