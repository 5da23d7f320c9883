"""Pass times and manifest texts that are easily misread."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from voxqueue.functions import manifest
from voxqueue.functions.times import moment


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Seoul", "UTC"])
def test_a_moment_does_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = spark.range(1).select(moment(datetime(2024, 8, 1)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == "2024-08-01 00:00:00"


def test_only_json_is_a_manifest(spark):
    # Made-up manifests, and whether they are unusable.
    texts = {
        "{'audioFile': null}": True, '{"recordTime": NaN}': True, "[1]": True, '"{}"': True, "{} tail": False,
        '{"audioResultBySegment": [{"index": "3\\n"}]}': True, '{"audioResultBySegment": [{"index": "3"}]}': False,
        '{"audioResultBySegment": [{"index": 3.0}]}': True, '{"audioResultBySegment": [5, null]}': False,
        '{"audioFile": "x", "audioResultBySegment": []}': False,
    }
    rows = spark.createDataFrame([(x,) for x in texts], "value string").select(manifest.parse("value").alias("m"))
    assert [x[0] for x in rows.select(manifest.is_bad(F.col("m"))).collect()] == list(texts.values())
