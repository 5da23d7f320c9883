"""Train the letter model on transcribed recordings, with sums that Spark adds up.

Each round cuts every recording into the sounds of its transcript, in the tasks
that hold the recordings, and gathers how often each sound was heard and its sum
of features. These few sums per letter make the next model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxqueue.speech import letters, sound
from voxqueue.speech.letters import PAUSE, STATES, Model

ROUNDS = 8
MOST_WORDS = 5000
"""Words that the model can hear: the most frequent ones of the transcripts."""
RECORDINGS_PER_TASK = 50
SMOOTHING = 1e-3
"""Added to the variance of every feature."""

FEATURES = [f"f{k}" for k in range(sound.CEPSTRA)]
MOMENT = ""
"""In place of a letter: rows of the sum of products of features."""


def plain_text(transcript: str) -> str:
    """A transcript in lower case with single spaces."""
    return " ".join(transcript.lower().split())


def _path(model: Model, text: str, found: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The state of each frame, and the frames of the shift that fits best; None if the text is too long for them."""
    text = f" {text} " if text else PAUSE
    states = model.states(text)
    if found.shape[1] < len(states):
        return None
    middle = found[len(sound.SHIFTS) // 2]
    if text == PAUSE:
        return states[np.arange(len(middle)) * STATES // len(middle)], middle
    if not len(model.means):
        level = middle[:, 0]
        return states[letters.flat_path(level > (level.max() + level.min()) / 2, len(states))], middle
    skips = np.repeat([k > 0 and text[k - 1] == PAUSE for k in range(len(text))], STATES)
    skips[1::STATES] = False
    totals, path = letters.align(model.scores(found)[:, :, states], skips)
    return states[path], found[int(totals.argmax())]


def _sums(batches: Iterator[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    n = np.zeros(len(model.units) * STATES)
    sums, moment = np.zeros((len(n), sound.CEPSTRA)), np.zeros((sound.CEPSTRA, sound.CEPSTRA))
    for batch in batches:
        for content, transcript in zip(batch["content"], batch["transcript"], strict=True):
            try:
                found = _path(model, plain_text(transcript), sound.features(sound.samples(content)))
            except ValueError:  # not a recording
                continue
            if found is not None:
                path, frames = found[0], found[1].astype(float)
                n += np.bincount(path, minlength=len(n))
                np.add.at(sums, path, frames)
                moment += frames.T @ frames
    out = pd.DataFrame(np.concatenate([sums, moment]), columns=FEATURES)
    out.insert(0, "unit", [*np.repeat(model.units, STATES), *[MOMENT] * sound.CEPSTRA])
    out.insert(1, "state", [*np.tile(np.arange(STATES), len(model.units)), *range(sound.CEPSTRA)])
    out.insert(2, "n", [*n, *[0.0] * sound.CEPSTRA])
    yield out


def _next_model(model: Model, sums: pd.DataFrame) -> Model | None:
    moment = sums[sums["unit"] == MOMENT].sort_values("state")[FEATURES].to_numpy()
    heard = sums[sums["unit"] != MOMENT].set_index(["unit", "state"]).loc[[(x, k) for x in model.units for k in range(STATES)]]
    n, totals = heard["n"].to_numpy()[:, None], heard[FEATURES].to_numpy()
    if not n.sum():
        return None
    means = totals / np.maximum(n, 1)
    within = (moment - (means * n).T @ means) / n.sum() + SMOOTHING * np.eye(sound.CEPSTRA)
    whitening = np.linalg.cholesky(np.linalg.inv(within))
    return Model(model.units, model.words, means @ whitening, whitening)


def train(recordings: DataFrame, rounds: int = ROUNDS, most_words: int = MOST_WORDS) -> Model | None:
    """Learn from recordings (``content, transcript``) with a transcript; None if there are none.

    Recordings that cannot be read, or are too short for their transcript,
    teach nothing.
    """
    recordings = recordings.select("content", "transcript").where("transcript IS NOT NULL AND content IS NOT NULL")
    recordings = recordings.repartition(math.ceil(recordings.count() / RECORDINGS_PER_TASK) or 1).checkpoint()
    word = F.explode(F.split(F.lower("transcript"), r"\s+")).alias("word")
    words = recordings.select(word).where("word != ''").groupBy("word").count()
    heard = [x["word"] for x in words.orderBy(F.desc("count"), "word").limit(most_words).collect()]
    used = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct()
    units = [PAUSE, *sorted(x["letter"] for x in used.collect())]
    model = Model(units, sorted(heard), np.zeros((0, sound.CEPSTRA)), np.eye(sound.CEPSTRA))
    for _ in range(rounds):
        schema = "unit string, state int, n double, " + ", ".join(f"{x} double" for x in FEATURES)
        sums = recordings.mapInPandas(partial(_sums, model=model), schema)
        model = _next_model(model, sums.groupBy("unit", "state").agg(*(F.sum(x).alias(x) for x in ["n", *FEATURES])).toPandas())
        if model is None:
            return None
    return model


class SpeechClient:
    """Hears recordings with a trained model, as a client of ``PandasRecognizer``."""

    def __init__(self, model: Model):
        self.model = model

    def __call__(self, content: bytes, lang_code: str, encoding: str, rate: int) -> list[list[str]]:
        """One result with the words heard, or none for silence; raises if the bytes are not a recording."""
        words = letters.hear(self.model, sound.features(sound.samples(content)))
        return [[" ".join(words)]] if words else []
