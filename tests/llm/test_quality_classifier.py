"""Accuracy on held-out documents, votes against a plain search, and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voxqueue.llm import arrays, quality_classifier

SCHEMA = "doc_id long, text string, label int, score string"


def text_of(rng: random.Random, label: int) -> str:
    """Made-up prose, or the same with marks after each word."""
    words = ["".join(rng.choice(("an", "the", "ro", "li", "so")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(40, 90))]
    return (" " if label else rng.choice(("### ", "!! "))).join(words) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(k, text_of(rng, int(k % 4 > 0)), int(k % 4 > 0), "own column") for k in range(400)]
    return spark.createDataFrame([*rows, (900, None, 1, ""), (901, "no label", None, ""), (None, "no id", 0, "")], SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return quality_classifier.train(labelled, labelled)


def test_unseen_texts_are_told_apart(spark, model):
    rng = random.Random(2)
    rows = [(k, text_of(rng, k % 2), None, "own column") for k in range(100)]
    found = quality_classifier.score(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(found) == 100
    assert all((x.score >= quality_classifier.GOOD) == (x.doc_id % 2 == 1) for x in found)


def test_votes_equal_a_plain_search(model):
    rng = random.Random(3)
    (_, _, texts), = arrays.slices(pa.array([text_of(rng, k % 2) for k in range(20)] + ["", "x"]))
    vectors = (quality_classifier._counts(texts) * model.weights) @ model.directions
    for vector, score in zip(vectors, quality_classifier.predict(model, texts), strict=True):
        size = np.linalg.norm(vector) or 1
        votes = sorted(((float(vector @ x) / size, label) for x, label in zip(model.vectors, model.labels, strict=True)), reverse=True)[:quality_classifier.NEIGHBOURS]
        votes = [(max(x, 0) ** 2, label) for x, label in votes]
        want = (sum(x * label for x, label in votes) + 0.01 * model.prior) / (sum(x for x, _ in votes) + 0.01)
        assert score == pytest.approx(want, abs=1e-3)


def test_odd_rows_have_scores(spark, model):
    rows = [(1, None, None, ""), (1, "", None, ""), (2, "so " * 200_000, None, ""), (None, "a", None, "")]
    found = [tuple(x) for x in quality_classifier.score(spark.createDataFrame(rows, SCHEMA), model).collect()]
    assert [x[0] for x in found] == [1, 1, 2, None]
    assert found[0] == found[1] == (1, pytest.approx(model.prior))
    assert all(0 <= x[1] <= 1 for x in found)


def test_without_labels_there_is_no_model(spark, labelled):
    assert quality_classifier.train(labelled, labelled.limit(0)) is None
    assert quality_classifier.train(labelled.limit(0), labelled) is None
    assert {x.score for x in quality_classifier.score(labelled, None).collect()} == {0.5}
    assert quality_classifier.score(labelled.limit(0), None).collect() == []


def test_held_out_documents_are_scored_right(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = quality_classifier.document_quality(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    right = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.98
