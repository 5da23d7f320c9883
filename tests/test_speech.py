"""The trained speech model: alignment against a plain search, and words heard from unseen speakers."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxqueue.plans import speech
from voxqueue.speech import letters, sound, training


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_path_is_the_best_of_all():
    """Made-up scores of seven frames in the states of a pause, a letter and a pause."""
    rng = np.random.default_rng(1)
    n = 3 * letters.STATES
    for _ in range(20):
        scores = rng.normal(size=(2, 7, n)) * 3
        skips = np.zeros(n, bool)
        totals, path = letters.align(scores, skips)
        best = {}
        for shift in range(2):
            for steps in itertools.product((0, 1), repeat=6):
                for first in (0, letters.STATES):
                    states = first + np.concatenate([[0], np.cumsum(steps)])
                    if states[-1] in (n - 1, n - 1 - letters.STATES):
                        value = scores[shift, np.arange(7), states].sum() + sum((letters.STAY, letters.MOVE)[x] for x in steps)
                        best[shift] = max(best.get(shift, (-np.inf,)), (value, tuple(states)))
        assert totals == pytest.approx([best[0][0], best[1][0]])
        assert tuple(path) == max(best.values())[1]


def test_words_of_unseen_speakers_are_heard(spark, folder):
    found = speech.speech_word_errors(spark, folder).groupBy("held_out").agg(F.sum("words").alias("words"), F.sum("errors").alias("errors")).collect()
    assert {x.held_out for x in found} == {True, False}
    # A model that always hears the same, or nothing, gets nearly all words wrong.
    assert all(x.words > 30 and x.errors <= 0.1 * x.words for x in found)


def test_every_queued_clip_is_transcribed_once(spark, folder):
    found = speech.recognize_with_model(spark, folder).toPandas()
    assert not found.duplicated(["job_master_id", "job_sub_id", "pos"]).any()
    clips = {x.path: x for x in speech.recordings(spark, folder).collect()}
    written = [(x.stt_text, training.plain_text(clips[x.path].transcript)) for x in found.itertuples()
               if x.path in clips and clips[x.path].transcript and not x.failed]
    assert len(written) > 20
    assert sum(a == b for a, b in written) >= 0.8 * len(written)
    assert found[found["failed"]]["stt_text"].isna().all()


def test_odd_recordings(spark):
    """Made-up recordings: none, empty, cut off in the header, and of a single sample."""
    header = b"RIFF" + bytes(sound.HEADER - 4)
    rows = [(None, "a"), (b"", "a"), (header[:20], "a"), (header, "a"), (header + b"\1\0", "a long text"), (header + b"\1\0", None)]
    table = spark.createDataFrame(rows, "content binary, transcript string")
    assert training.train(table) is None
    assert training.train(table.limit(0)) is None
    with pytest.raises(ValueError, match="not a recording"):
        sound.samples(header)
    assert sound.features(sound.samples(header + b"\1\0")).shape == (len(sound.SHIFTS), 1, sound.CEPSTRA)


def test_clips_are_heard_in_tasks_of_equal_number(spark, folder, monkeypatch):
    """However few bytes the clips have, their tasks are not put together."""
    monkeypatch.setattr(speech, "CLIPS_PER_TASK", 100)
    found = speech.recognize_with_model(spark, folder).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(found) > sum(x["count"] for x in found) / 100
    assert max(x["count"] for x in found) < 200
