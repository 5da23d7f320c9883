"""Recognizers: turn fetched clips into speech-service replies.

A recognizer receives clip rows (``job_master_id, job_sub_id, pos, path,
lang_code`` and, when it needs the audio, ``content``) and returns the same
rows without audio plus ``results`` (an ordered list of results, each a
list of alternatives, best first) and ``failed`` (the call raised, or there
was no audio to send; results is then null). Requests declare 16-bit linear PCM at 16 kHz.

Two implementations:

* ``ReplyTableRecognizer`` answers from a table of replies keyed by audio
  path. It is a plain equi-join, so it runs inside the JVM, needs no audio
  bytes and answers each clip exactly once by construction. It stands in
  for the speech service in tests and replays.
* ``PandasRecognizer`` calls a client built once per partition over Arrow
  batches (``mapInPandas``). The client call is opaque per-clip work (a
  remote request or a model), the one place Python runs per row. Callers
  must materialize its output before using it twice, since every action
  over a lazy ``mapInPandas`` calls the service again.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxqueue import schemas
from voxqueue.operators.joins import growing

ENCODING = "LINEAR16"
SAMPLE_RATE_HZ = 16000

CLIPS_PER_TASK = 500
"""Clips that one task sends to a client, and at most sends again when it is retried."""


class Recognizer(ABC):
    """Recognizes clips in their job's language."""

    needs_audio: bool = True
    clips_per_task: int = CLIPS_PER_TASK
    encoding: str = ENCODING
    sample_rate_hz: int = SAMPLE_RATE_HZ

    @abstractmethod
    def recognize(self, clips: DataFrame) -> DataFrame:
        """Add ``results`` and ``failed``; drop ``content``."""


class ReplyTableRecognizer(Recognizer):
    """Answers each clip with the stored reply for its audio path.

    ``replies`` has ``path, results, error`` with one row per path. A clip
    fails when there is no reply, the reply carries an error, or its
    results are null.
    """

    needs_audio = False

    def __init__(self, replies: DataFrame):
        self.replies = replies.select(
            "path",
            F.col("results").alias("_results"),
            F.col("error").alias("_error"),
            F.lit(True).alias("_answered"),
        )

    def recognize(self, clips: DataFrame) -> DataFrame:
        joined = clips.drop("content").join(growing(self.replies), "path", "left")
        failed = (
            F.col("_answered").isNull()
            | F.col("_error").isNotNull()
            | F.col("_results").isNull()
        )
        return (
            joined
            .withColumn("failed", failed)
            .withColumn("results", F.when(~F.col("failed"), F.col("_results")))
            .drop("_results", "_error", "_answered")
        )


# A client takes (audio bytes, language code, encoding, sample rate) and
# returns the reply's results, or raises.
Client = Callable[[bytes, str, str, int], list]


class PandasRecognizer(Recognizer):
    """Runs ``client_factory()`` once per partition and calls it per clip.

    Clips are recognized where they are, so fetched audio is not shuffled
    again; ``clips_per_task`` tells the caller how to divide them. Clips
    without audio are not sent. Audio bytes are dropped from the output as
    soon as a clip is recognized.
    """

    needs_audio = True

    def __init__(self, client_factory: Callable[[], Client],
                 clips_per_task: int = CLIPS_PER_TASK):
        self.client_factory = client_factory
        self.clips_per_task = clips_per_task

    def recognize(self, clips: DataFrame) -> DataFrame:
        factory = self.client_factory
        encoding, rate = self.encoding, self.sample_rate_hz
        out_fields = [f for f in clips.schema.fields if f.name != "content"]
        out_schema = T.StructType(out_fields + [
            T.StructField("results", schemas.RESULTS, True),
            T.StructField("failed", T.BooleanType(), False),
        ])
        keep = [f.name for f in out_fields]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = factory()
            for pdf in batches:
                results, failed = [], []
                for content, lang in zip(pdf["content"], pdf["lang_code"]):
                    try:
                        reply = None if content is None else client(content, lang, encoding, rate)
                        results.append([list(r) for r in reply] if reply is not None else None)
                        failed.append(reply is None)
                    except Exception:
                        results.append(None)
                        failed.append(True)
                out = pdf[keep].copy()
                out["results"] = results
                out["failed"] = failed
                yield out

        return clips.mapInPandas(run, out_schema)
