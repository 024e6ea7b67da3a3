"""Streams stopped and restarted from their checkpoints lose and repeat nothing.

The input table is split into files; the stream first sees part of them,
stops, and then resumes from its checkpoint after the rest arrive.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voronoi.operators import assign as A
from voronoi.plans import labelling
from voronoi.sources.tables import read_table
from voronoi.streaming import jobs as streams


def _split(spark, base, table, order_col, parts):
    """Write ``table`` as ``parts`` files, in ``order_col`` ranges, into two folders:
    the first half now and the second half later."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    df = read_table(spark, base, table).repartitionByRange(parts, order_col)
    df.write.parquet(os.path.join(root, "all"))
    files = sorted(f for f in os.listdir(os.path.join(root, "all")) if f.endswith(".parquet"))
    src = os.path.join(root, "src")
    os.makedirs(src)
    return root, src, [os.path.join(root, "all", f) for f in files]


def _arrive(files, src):
    for f in files:
        os.link(f, os.path.join(src, os.path.basename(f)))


def test_assign_stream_restart(spark, small_dir):
    root, src, files = _split(spark, small_dir, "point_vectors", "point_id", 4)
    sink, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _arrive(files[:2], src)
    first = streams.run_assign_stream(spark, small_dir, src, sink, ckpt, files_per_trigger=1)
    assert 0 < first.count() < read_table(spark, small_dir, "point_vectors").count()
    _arrive(files[2:], src)
    final = streams.run_assign_stream(spark, small_dir, src, sink, ckpt, files_per_trigger=1)
    batch = labelling.labelled_points(spark, small_dir).select(
        "point_id", "collection_id", "cluster_id", "sq_dist")
    assert Counter(map(tuple, final.collect())) == Counter(map(tuple, batch.collect()))


@pytest.mark.parametrize("first_limit", [30, A.MAX_BROADCAST_VALUES])
def test_assign_stream_restart_with_codebooks_over_the_limit(spark, small_dir, monkeypatch,
                                                             first_limit):
    # The codebooks are over the limit in both runs, or outgrow it between them.
    limits = iter([first_limit, 30])

    def run(*paths):
        monkeypatch.setattr(A, "MAX_BROADCAST_VALUES", next(limits))
        monkeypatch.setattr(A, "_assign_in_blocks", in_few_blocks)
        return streams.run_assign_stream(spark, small_dir, *paths)

    whole = A._assign_in_blocks

    def in_few_blocks(points, centroids, key, features, precision, values):
        monkeypatch.setattr(A, "MAX_BROADCAST_VALUES", values)  # two blocks
        return whole(points, centroids, key, features, precision, values)

    got = _in_two_runs(spark, small_dir, "point_vectors", "point_id", run)
    want = labelling.labelled_points(spark, small_dir).select(
        "point_id", "collection_id", "cluster_id", "sq_dist")
    assert got == Counter(map(str, want.collect()))


def test_cluster_sizes_restart_counts_once(spark, small_dir):
    root, src, files = _split(spark, small_dir, "point_vectors", "point_id", 3)
    sink, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _arrive(files[:1], src)
    streams.run_stream_cluster_sizes(spark, small_dir, src, sink, ckpt)
    _arrive(files[1:], src)
    final = streams.run_stream_cluster_sizes(spark, small_dir, src, sink, ckpt)
    want = (labelling.labelled_points(spark, small_dir)
            .groupBy("collection_id", "cluster_id").agg(F.count(F.lit(1)).alias("points")))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))


def test_feed_latest_state_restart(spark, small_dir):
    # Files are cut by arrival, so later feed_seq values may come first.
    root, src, files = _split(spark, small_dir, "vector_feed", "arrived_at", 3)
    sink, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _arrive(files[:2], src)
    streams.run_stream_feed_latest_state(spark, src, sink, ckpt)
    _arrive(files[2:], src)
    final = streams.run_stream_feed_latest_state(spark, src, sink, ckpt)
    whole = streams.stream_feed_latest_state(spark, small_dir)
    assert sorted(map(str, final.collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("late_hours", [6])
def test_hourly_counts_restart(spark, small_dir, late_hours):
    root, src, files = _split(spark, small_dir, "point_vectors", "ingested_at", 3)
    sink, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _arrive(files[:1], src)
    streams.run_stream_cluster_counts_hourly(spark, small_dir, src, sink, ckpt)
    _arrive(files[1:], src)
    final = streams.run_stream_cluster_counts_hourly(spark, small_dir, src, sink, ckpt)
    whole = streams.stream_cluster_counts_hourly(spark, small_dir)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, whole.collect()))


def _in_two_runs(spark, base, table, order_col, run):
    """The result of a stream that stops after half its files and resumes."""
    root, src, files = _split(spark, base, table, order_col, 4)
    for part in (files[:2], files[2:]):
        _arrive(part, src)
        result = run(src, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    return Counter(map(str, result.collect()))


def test_feed_labels_restart(spark, small_dir):
    got = _in_two_runs(spark, small_dir, "vector_feed", "arrived_at",
                       lambda *paths: streams.run_label_feed_stream(spark, small_dir, *paths))
    assert got == Counter(map(str, streams.label_feed_stream(spark, small_dir).collect()))


def test_dedupe_restart(spark, small_dir):
    got = _in_two_runs(spark, small_dir, "point_vectors", "ingested_at",
                       lambda *paths: streams.run_stream_dedupe_points(spark, *paths))
    points = read_table(spark, small_dir, "point_vectors")
    assert got == Counter(map(str, points.dropDuplicates(["point_id"]).collect()))


def test_quarantine_restart(spark, small_dir):
    got = _in_two_runs(
        spark, small_dir, "point_vectors", "ingested_at",
        lambda *paths: streams.run_stream_quarantine_invalid(spark, small_dir, *paths)
        .select("point_id", "collection_id", "reason"))
    assert got == Counter(map(str, streams.stream_quarantine_invalid(spark, small_dir).collect()))


def test_label_change_alerts_restart(spark, small_dir):
    got = _in_two_runs(
        spark, small_dir, "vector_feed", "arrived_at",
        lambda *paths: streams.run_stream_label_change_alerts(spark, small_dir, *paths))
    assert got == Counter(map(str, streams.stream_label_change_alerts(spark, small_dir).collect()))


def test_incremental_runs_cover_every_row_once(spark, small_dir):
    state_dir = tempfile.mkdtemp(prefix="incremental-")
    labelling.label_new_points(spark, small_dir, state_dir, upto="2026-03-01 00:00:00")
    labelling.label_new_points(spark, small_dir, state_dir)
    labelling.label_new_points(spark, small_dir, state_dir)
    got = spark.read.parquet(f"{state_dir}/labels").select("point_id", "cluster_id", "sq_dist")
    want = labelling.labelled_points(spark, small_dir).select("point_id", "cluster_id", "sq_dist")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
