"""Nearest-centroid labelling of vector tables and streams on Spark.

* ``functions``: column expressions over float vectors and the NumPy kernels
  that label Arrow batches.
* ``operators``: labelling (``assign_nearest`` and friends), codebook checks,
  balanced chunks and transposes, skew-safe top-n, k-means building blocks.
* ``sources``: table schemas and readers, the seeded vector generator, sinks,
  and the shared folder jobs write to.
* ``plans``: the batch jobs, each ``(spark, store_folder) -> DataFrame``.
* ``streaming``: the Structured Streaming jobs and their replay-safe sinks.
"""
