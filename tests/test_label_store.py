"""Merging labels into a versioned label store."""

from __future__ import annotations

import datetime
import os
import tempfile

from voronoi.plans import labelling
from voronoi.sources.tables import read_table
from voronoi.streaming.state import committed_versions, write_version

RUN = datetime.datetime(2026, 7, 2, 12, 0, 0)
OLD = datetime.datetime(2026, 1, 5, 0, 0, 0)


def test_merge_actions(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    stored = spark.createDataFrame(
        [(1, 10, 0, OLD), (2, 10, 1, OLD), (3, 10, 2, OLD), (4, 10, -1, OLD)],
        "point_id bigint, codebook_id bigint, cluster_id int, assigned_at timestamp")
    write_version(stored, store, 0)
    new = spark.createDataFrame(
        [(1, 10, 0), (2, 10, 5), (3, 11, 2), (5, None, -1)],
        "point_id bigint, codebook_id bigint, cluster_id int")
    merged = {r["point_id"]: r for r in
              labelling.merge_label_store(new, store, RUN).collect()}
    assert {k: r["action"] for k, r in merged.items()} == {
        1: "unchanged", 2: "updated", 3: "updated", 4: "kept", 5: "inserted"}
    assert merged[1]["assigned_at"] == OLD and merged[4]["assigned_at"] == OLD
    assert merged[2]["assigned_at"] == RUN and merged[5]["assigned_at"] == RUN
    assert (merged[2]["cluster_id"], merged[3]["codebook_id"]) == (5, 11)
    assert merged[5]["codebook_id"] is None
    assert committed_versions(spark, store) == [0, 1]


def test_relabel_every_point_once(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    write_version(read_table(spark, small_dir, "label_store"), store, 0)
    merged = labelling.relabel_into_store(spark, small_dir, store, RUN)
    points = read_table(spark, small_dir, "point_vectors").select("point_id").distinct()
    stored = read_table(spark, small_dir, "label_store").select("point_id")
    assert merged.count() == merged.select("point_id").distinct().count()
    assert merged.count() == points.union(stored).distinct().count()
