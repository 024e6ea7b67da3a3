"""Writing partitioned tables without a file per task and partition value.

Spark writes one file per task for every partition value the task holds. When
the rows of each value are spread over all tasks, that is tasks x values small
files. The helpers here first route the rows so that each partition value
goes to a number of tasks proportional to its size: a hot value still spreads
over many tasks, a small one lands in one, and every file holds about
``rows_per_file`` rows. Adaptive execution may still merge small routed
partitions into one task, which only makes files larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 4_000_000


def route_by_size(df: DataFrame, sizes: DataFrame, keys: list[str], id_col: str, *,
                  rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Repartition ``df`` by ``keys`` plus a salt of ``id_col`` with
    ``ceil(rows / rows_per_file)`` values per key.

    ``sizes`` has ``keys`` and ``rows`` with one row per key; it must be small
    (one row per partition value), as it is broadcast.
    """
    salts = sizes.select(*keys, F.greatest(F.lit(1), F.ceil(F.col("rows") / rows_per_file))
                         .cast("long").alias("_salts"))
    return (df.join(F.broadcast(salts), keys, "left")
            .withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)),
                                        F.coalesce(F.col("_salts"), F.lit(1))))
            .repartition(*[F.col(k) for k in keys], F.col("_salt"))
            .drop("_salts", "_salt"))


def route_by_position(df: DataFrame, keys: list[str], pos_col: str, *,
                      rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Repartition ``df`` by ``keys`` plus the block of ``rows_per_file`` consecutive
    positions that ``pos_col`` falls in; exact when positions are dense."""
    block = F.floor(F.col(pos_col) / F.lit(rows_per_file))
    return df.repartition(*[F.col(k) for k in keys], block)
