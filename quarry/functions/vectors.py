"""Dense vector columns (``array<float>``): norms, scaling, dot products.

All sums run in double inside JVM higher-order functions, so they stay in
the generated code path rather than a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dsum(col: Column) -> Column:
    return F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(v: Column) -> Column:
    """Euclidean norm in double; null for a null vector."""
    return F.sqrt(_dsum(F.transform(v, lambda x: x.cast("double") * x.cast("double"))))


def l2_normalize(v: Column) -> Column:
    """``v`` scaled to unit length, as float; a zero vector stays zero."""
    n = l2_norm(v)
    scaled = F.transform(v, lambda x: (x.cast("double") / n).cast("float"))
    return F.when(n > 0, scaled).otherwise(F.transform(v, lambda x: x.cast("float")))


def truncate_pair(a: Column, b: Column) -> tuple[Column, Column]:
    n = F.least(F.size(a), F.size(b))
    return F.slice(a, 1, n), F.slice(b, 1, n)


def dot(a: Column, b: Column) -> Column:
    """Inner product in double over the shorter length."""
    x, y = truncate_pair(a, b)
    return _dsum(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")))


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences in double (vectors of equal length)."""
    return _dsum(F.zip_with(a, b, lambda p, q: (p.cast("double") - q.cast("double"))
                            * (p.cast("double") - q.cast("double"))))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors cut to the shorter length; 0 when a norm is 0."""
    x, y = truncate_pair(a, b)
    den = l2_norm(x) * l2_norm(y)
    return F.when(den > 0, dot(x, y) / den).otherwise(F.lit(0.0))
