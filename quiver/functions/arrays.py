"""Numerically stable array expressions over logits and labels.

Every function returns a ``Column`` built from Spark's higher-order array
functions, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(logits) -> Column:
    """exp(z - max z) / sum exp(z - max z); finite for logits of +-1000."""
    z = _col(logits)
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / s)


def logsumexp(logits) -> Column:
    """log(sum exp z) computed as max z + log(sum exp(z - max z))."""
    z = _col(logits)
    m = F.array_max(z)
    s = F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(s)


def log_softmax_at(logits, index) -> Column:
    """z[index] - logsumexp(z) for a 0-based index column."""
    z = _col(logits)
    return F.element_at(z, _col(index).cast("int") + 1) - logsumexp(z)


def argmax(logits) -> Column:
    """0-based position of the largest value; the lowest index wins a tie."""
    z = _col(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("bigint")


def one_hot(label, size) -> Column:
    """0/1 double vector of ``size`` slots; out-of-range labels give zeros."""
    lab = _col(label)
    n = size if isinstance(size, Column) else F.lit(size)
    vec = F.transform(F.sequence(F.lit(0), n - 1),
                      lambda j: F.when(j.cast("bigint") == lab, 1.0).otherwise(0.0))
    return F.when(lab.isNull(), F.lit(None)).otherwise(vec)
