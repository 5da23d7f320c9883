"""Jobs that transcribe recorded speech with a model trained on transcribed recordings.

``speech_clips`` holds recordings (``path, speaker_id, content, transcript``),
some of which a person has transcribed. A share of the speakers is never learned
from, so that errors on them show how well the model hears new voices.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxqueue.operators import transcribe as tr
from voxqueue.operators.recognize import PandasRecognizer
from voxqueue.plans.common import queue_of, tables
from voxqueue.speech import training

HELD_OUT = 4
"""One speaker in so many is held out, about."""
CLIPS_PER_TASK = 4000
"""More than a speech service gets from one task, since a repeated call costs little here."""


def recordings(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/speech_clips.parquet").select("path", "speaker_id", "content", "transcript")


def held_out(speaker_id: Column) -> Column:
    return F.pmod(F.crc32(speaker_id.cast("string").cast("binary")), F.lit(HELD_OUT)) == 0


def _recognizer(speech: DataFrame) -> PandasRecognizer:
    model = training.train(speech.where(~held_out(F.col("speaker_id"))))
    if model is None:
        raise ValueError("no transcribed recordings to learn from")
    return PandasRecognizer(lambda: training.SpeechClient(model), CLIPS_PER_TASK)


def recognize_with_model(spark: SparkSession, source: str) -> DataFrame:
    """Transcribe every queued clip whose job has a language.

    A clip's audio is its recording in ``speech_clips``, else the content of the
    audio store. ``failed`` is true where there is no audio or it cannot be read;
    ``stt_text`` is then null, and empty where no word is heard. One model serves
    all languages: it knows the words of the transcripts it is trained on.
    """
    t, speech = tables(spark, source), recordings(spark, source)
    ready = tr.pre_checks(tr.parse_manifests(queue_of(t))).where("pre_reason IS NULL")
    clips = tr.explode_clips(ready, keep=["lang_code"]).checkpoint()
    # Hearing takes far longer than the few bytes of a clip suggest, so its tasks are dealt by number.
    tasks = max(1, math.ceil(clips.count() / CLIPS_PER_TASK))
    spoken = tr.fetch_audio(clips, speech.select("path", "content"), tasks=tasks)
    others = tr.fetch_audio(spoken.where("missing").select(*clips.columns), t.audio_store, tasks=tasks)
    fetched = spoken.where("NOT missing").unionByName(others)
    return tr.best_transcripts(_recognizer(speech).recognize(fetched)).select(*tr.CLIP_KEY, "path", "lang_code", "results", "failed", "stt_text")


@F.pandas_udf(T.IntegerType())
def _word_errors(transcript: pd.Series, heard: pd.Series) -> pd.Series:
    """Words to insert, delete or replace in what was heard to get the transcript."""
    def distance(wanted: list[str], words: list[str]) -> int:
        row = list(range(len(words) + 1))
        for k, word in enumerate(wanted, 1):
            before, row[0] = row[0], k
            for j, other in enumerate(words, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (word != other))
        return row[-1]

    return pd.Series([distance(training.plain_text(a).split(), b.split()) for a, b in zip(transcript, heard, strict=True)])


def speech_word_errors(spark: SparkSession, source: str) -> DataFrame:
    """Word errors of the trained model on transcribed recordings, per speaker.

    ``held_out`` marks speakers that the model was not trained on. A recording
    that cannot be read counts as heard without words.
    """
    speech = recordings(spark, source)
    written = speech.where("transcript IS NOT NULL").withColumn("lang_code", F.lit(None).cast("string"))
    heard = tr.best_transcripts(_recognizer(speech).recognize(written))
    errors = _word_errors("transcript", F.coalesce("stt_text", F.lit("")))
    words = F.size(F.filter(F.split("transcript", r"\s+"), lambda x: x != ""))
    return (heard.withColumn("words", words).withColumn("errors", errors)
            .groupBy("speaker_id").agg(F.count("*").alias("clips"), F.sum("words").alias("words"), F.sum("errors").alias("errors"))
            .select("speaker_id", held_out(F.col("speaker_id")).alias("held_out"), "clips", "words", "errors",
                    F.when(F.col("words") > 0, F.col("errors") / F.col("words")).alias("word_error_rate")))
