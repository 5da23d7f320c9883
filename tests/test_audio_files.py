"""Audio kept as files serves a pass the same as the audio table."""

from __future__ import annotations

import os
import tempfile

from voxqueue.operators import transcribe as tr
from voxqueue.sources.audio import audio_files


def test_files_read_as_store_paths(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up audio bytes for the test.
    files = {"rec/1/a.wav": b"RIFFaaaa", "rec/2/b c.wav": b"RIFFb", "rec/2/empty.wav": b"",
             "notes.txt": b"skip"}
    for rel, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    store = audio_files(spark, root, prefix="mem://", glob="*.wav")
    got = {r["path"]: bytes(r["content"]) for r in store.collect()}
    assert got == {"mem://rec/1/a.wav": b"RIFFaaaa", "mem://rec/2/b c.wav": b"RIFFb"}

    clips = spark.createDataFrame(
        [(1, 1, 0, 0, "mem://rec/1/a.wav", None), (1, 1, 1, 1, "mem://rec/2/empty.wav", None),
         (1, 1, 2, 2, None, None)],
        "job_master_id bigint, job_sub_id bigint, pos int, clip_index int, path string, "
        "file_name string")
    fetched = {r["pos"]: (r["missing"], r["audio_bytes"])
               for r in tr.fetch_audio(clips, store).collect()}
    assert fetched == {0: (False, 8), 1: (True, None), 2: (True, None)}
