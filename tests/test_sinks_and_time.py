"""Size-routed partitioned writes and UTC calendar days."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

from pyspark.sql import functions as F

from voronoi.functions.timestamps import utc_date
from voronoi.sources.sinks import route_by_size


def test_route_by_size_bounds_files(spark):
    # One hot key with most rows, a few small ones; every file holds about 100 rows.
    rows = [("hot", i) for i in range(1000)] + [(f"k{j}", j) for j in range(5)]
    df = spark.createDataFrame(rows, "key string, id bigint").repartition(7)
    sizes = df.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    # Adaptive execution would merge these tiny partitions into one task; the
    # routing itself is what is checked here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        route_by_size(df, sizes, ["key"], "id", rows_per_file=100).write.partitionBy("key") \
            .parquet(out)
    finally:
        spark.conf.set(key, before)
    files = {d: [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]
             for d in os.listdir(out) if d.startswith("key=")}
    assert 1 < len(files["key=hot"]) <= math.ceil(1000 / 100)
    assert all(len(files[f"key=k{j}"]) == 1 for j in range(5))
    back = spark.read.parquet(out)
    assert sorted((r["key"], r["id"]) for r in back.collect()) == sorted(rows)


def test_utc_date_ignores_session_zone(spark):
    utc = datetime.timezone.utc
    stamps = [datetime.datetime(2026, 3, 1, 0, 30, tzinfo=utc),
              datetime.datetime(2026, 2, 28, 23, 59, 59, tzinfo=utc),
              datetime.datetime(2026, 6, 30, 7, 0, tzinfo=utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
        got = [r[0] for r in df.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime.date(2026, 3, 1), datetime.date(2026, 2, 28),
                   datetime.date(2026, 6, 30)]
