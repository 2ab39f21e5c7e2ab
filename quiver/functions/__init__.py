"""Column-expression building blocks (all JVM-side, no Python UDFs)."""

from quiver.functions.arrays import (
    argmax, log_softmax_at, logsumexp, one_hot, softmax,
)
