"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from voronoi.sources.storage import fresh_dir
from voronoi.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let the session hand data to Python in Arrow batches of about ``size`` bytes.

    By default a batch has 10,000 rows. With texts in them such batches take much
    memory in the executor and in its Python workers, and neither gives it back.
    """
    spark.conf.set(_BATCH_BYTES, size)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """``limit_batches`` for a while."""
    before = spark.conf.get(_BATCH_BYTES)
    limit_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read, and read it back.

    The copy lies in the shared folder, so a lost executor costs no recomputation
    and every reader sees the same rows.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    with small_batches(spark):
        frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
