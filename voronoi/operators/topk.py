"""Top-n rows per group without putting a hot group into one task.

A plain ``row_number()`` window sorts each group inside a single task, so a
group holding a third of the rows would hold a third of the data in one task.
Here the group is first split by a hash of ``salt_col`` into ``salts`` parts;
each part keeps its own top ``n`` (a window over a bounded slice), and the
final window ranks at most ``salts * n`` survivors per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int, *,
                    salt_col: str, salts: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order), rank in ``rank_col``."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    part = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(part)).where(F.col("_r") <= n)
    whole = Window.partitionBy(*group_cols).orderBy(*order)
    return (kept.withColumn(rank_col, F.row_number().over(whole)).where(F.col(rank_col) <= n)
            .drop("_salt", "_r"))
