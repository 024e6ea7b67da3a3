"""Reproducible uniform random vectors, generated by Spark itself.

Coordinate ``d`` of vector ``i`` is the first six hex digits of
``md5("{seed}:{tag}:{i}:{d}")`` read as an integer and divided by 2^24. The
value is exact in float, lies in [0, 1), and depends only on the seed, the tag
and the ids, so the table is the same for any number of partitions, after a
lost task is re-run, and in any engine that has md5 (a DuckDB statement can
rebuild it bit for bit).

The generator is a source for benchmarks and tests at any size: ``spark.range``
spreads the ids over ``partitions`` tasks and nothing passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 2^24: six hex digits give 24 random bits, exact in a float mantissa.
UNIT = 16_777_216.0


def uniform_coordinate(seed: int, tag: str, id_col: Column, d: int) -> Column:
    """Coordinate ``d`` of the vector with id ``id_col``, uniform on [0, 1)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), id_col.cast("string"), F.lit(str(d)))
    bits = F.conv(F.substring(F.md5(key), 1, 6), 16, 10).cast("bigint")
    return (bits / F.lit(UNIT)).cast("float")


def uniform_vectors(spark: SparkSession, n: int, dim: int, *, seed: int = 42,
                    tag: str = "points", partitions: int | None = None,
                    id_col: str = "point_id", features: str = "features") -> DataFrame:
    """``n`` rows of ``(id_col BIGINT, features ARRAY<FLOAT>)`` with ids 0..n-1."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    return ids.select(i.alias(id_col),
                      F.array(*[uniform_coordinate(seed, tag, i, d) for d in range(dim)])
                      .alias(features))
