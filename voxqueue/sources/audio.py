"""Audio kept as files instead of a table.

``audio_files`` reads every file under a folder with Spark's ``binaryFile``
source and presents it as an audio store (``path, content``), so the same
``fetch_audio`` join serves both layouts. A file's store path is its path
below the folder, behind the prefix the manifests use: with prefix
``mem://`` the file ``<folder>/rec/1/a.wav`` is stored as
``mem://rec/1/a.wav``.

Files are read one row each, in parallel, and only their bytes and path
are kept. Zero-byte files are not listed by ``binaryFile``, so clips
pointing at them count as missing audio.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue import schemas


def audio_files(spark: SparkSession, folder: str, prefix: str = "",
                glob: str | None = None) -> DataFrame:
    """An audio store over the files under ``folder`` (recursively).

    ``glob`` keeps only file names matching it (for example ``*.wav``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    below = F.regexp_replace("path", "^.*?" + re.escape(folder.rstrip("/")) + "/", "")
    return files.select(
        F.concat(F.lit(prefix), below).alias("path"), F.col("content")
    ).select(*schemas.AUDIO_STORE.fieldNames())
