"""Tables that streaming micro-batches write into, safe to replay.

Two shapes:

* Versioned: a micro-batch writes the whole new state of a small, bounded
  table (per-cluster counts, a codebook) to ``<path>/v=<batch_id>``.
* Change log: a micro-batch writes only what it changed to
  ``<path>/batch=<batch_id>``; readers fold the batches together (latest row
  per key). The work per batch follows the batch, not the table.

Either way a batch that is replayed after a failure overwrites its own folder,
and readers see only folders whose write finished (``_SUCCESS``), so a restart
from the stream checkpoint never counts a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def committed_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Ids of the ``<prefix><id>`` folders that finished writing (have ``_SUCCESS``)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(),
                                                                        "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def read_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """The rows a micro-batch changed, as folder ``batch=<batch_id>`` of a change log."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Every committed batch of a change log, with its id in column ``batch``."""
    ids = committed_versions(spark, path, prefix="batch=")
    if not ids:
        return None
    return spark.read.option("basePath", path).parquet(*[f"{path}/batch={i}" for i in ids])


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder finished writing (has ``_SUCCESS``)."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)
