"""Looking up which audio is stored shuffles no audio; fetching it scans the store once."""

from __future__ import annotations

import re

from voxqueue.operators import transcribe as tr

CLIPS = "job_master_id long, job_sub_id long, pos int, path string"


def _plan(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_audio_is_moved_only_where_it_is_needed(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = spark.read.parquet(f"{sf0001}/audio_store.parquet")
        path = store.filter("content IS NOT NULL").first()["path"]
        clips = spark.createDataFrame([(1, 1, 0, path), (1, 1, 1, None), (1, 1, 2, "none"), (1, 2, 0, path)], CLIPS)
        facts, whole = tr.fetch_audio(clips, store, with_content=False), tr.fetch_audio(clips, store)
        moved = re.findall(r"\) Exchange\nInput[^\n]*", _plan(facts))
        assert moved and not any("content#" in x for x in moved)
        assert _plan(whole).count("Scan parquet") == 2  # the node in the tree, and its details
        # Audio that no clip refers to is dropped where it is read.
        assert tr.referenced_audio(store, clips).select("path").distinct().collect() == [(path,)]
        assert "Exchange" not in _plan(tr.referenced_audio(store, clips)).split("Scan parquet")[0].split("BroadcastHashJoin")[-1]
        columns = ["job_master_id", "job_sub_id", "pos", "missing", "audio_bytes"]
        assert sorted(facts.select(columns).collect()) == sorted(whole.select(columns).collect(), key=lambda x: x[:3])
        assert [x["missing"] for x in sorted(facts.select(columns).collect())] == [False, True, True, False]
        content = store.filter(store.path == path).first()["content"]
        assert {bytes(x["content"]) for x in whole.filter("NOT missing").collect()} == {bytes(content)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
