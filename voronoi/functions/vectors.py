"""Column expressions over float vectors stored as ``ARRAY<FLOAT>``.

Everything here is a built-in Spark expression, so it runs inside the JVM and
is planned, pruned and pushed down like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite float32 value, widened to double. A distance counts only when
# it is strictly below this bound, so NaN, infinite and overflowing distances
# never win a nearest-centroid search.
FLT_MAX = 3.4028234663852886e38

PRECISIONS = ("float64", "float32")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str, precision: str = "float64") -> Column:
    """Sum of (a_i - b_i)^2 over dimensions, added in ascending dimension order.

    ``float64`` widens the float inputs before subtracting; ``float32`` rounds
    every step to float. The result is null when either vector is null, holds a
    null element or the lengths differ (``zip_with`` pads the shorter side with
    nulls). NaN and infinities propagate by IEEE rules.
    """
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}")
    t = "double" if precision == "float64" else "float"
    a, b = _col(a), _col(b)
    diffs = F.zip_with(a, b, lambda x, y: (x.cast(t) - y.cast(t)) * (x.cast(t) - y.cast(t)))
    return F.aggregate(diffs, F.lit(0).cast(t), lambda acc, v: acc + v).cast("double")


def has_null_element(v: Column | str) -> Column:
    return F.exists(_col(v), lambda x: x.isNull())


def has_non_finite(v: Column | str) -> Column:
    return F.exists(_col(v), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def usable_vector(v: Column | str, dim: Column | str | int) -> Column:
    """A vector can be labelled: non-null, exactly ``dim`` long, no null element."""
    v = _col(v)
    d = F.lit(dim) if isinstance(dim, int) else _col(dim)
    return F.coalesce(v.isNotNull() & (F.size(v) == d) & ~has_null_element(v), F.lit(False))


def finite_vector(v: Column | str, dim: Column | str | int) -> Column:
    """Usable and every element finite: the rows a centroid may be fitted on."""
    return usable_vector(v, dim) & ~F.coalesce(has_non_finite(v), F.lit(False))


def vector_problem(v: Column | str, dim: Column | str | int) -> Column:
    """First failing check of a vector, or null when it is clean.

    Order: ``null_vector``, ``wrong_length`` (also for empty arrays and unknown
    collections), ``null_element``, ``not_finite``. Large finite values pass.
    """
    v = _col(v)
    d = F.lit(dim) if isinstance(dim, int) else _col(dim)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(d.isNull() | (F.size(v) != d), F.lit("wrong_length"))
        .when(has_null_element(v), F.lit("null_element"))
        .when(has_non_finite(v), F.lit("not_finite"))
    )


def as_vector(*cols: Column | str) -> Column:
    """Gather numeric columns, in the given order, into one float vector."""
    return F.array(*[_col(c).cast("float") for c in cols])


def vector_columns(v: Column | str, dim: int, prefix: str = "f") -> list[Column]:
    """One FLOAT column per dimension; null past the end of a short vector."""
    v = _col(v)
    return [F.get(v, d).cast("float").alias(f"{prefix}{d}") for d in range(dim)]
