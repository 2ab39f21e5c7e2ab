"""User-defined models: compose layers, train them, score them from SQL.

``register_model`` adds an architecture under a new kind; the trainer and
``predict`` then accept it like a built-in one. ``register_sql_scorer``
exposes a trained model as a vectorised SQL function returning the class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from quiver.session import ship_package
from quiver.training import architectures
from quiver.training.trainer import Trainer


def register_model(kind: str, builder) -> None:
    """``builder(spec, rng) -> Layer``; see quiver.training.layers."""
    architectures.register(kind)(builder)


def register_sql_scorer(spark: SparkSession, name: str, trainer: Trainer, builder=None) -> None:
    """Register ``name(features)`` in SQL: the most likely class of a row.

    The weights travel once as a broadcast; rows are scored in Arrow batches.
    A custom architecture's builder is shipped with the function, so the
    executors can rebuild the network.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast((trainer.spec, trainer.snapshot(), builder))

    @pandas_udf("bigint")
    def score(features: pd.Series) -> pd.Series:
        spec, snap, build = bc.value
        if build is not None and spec["kind"] not in architectures.kinds():
            architectures.register(spec["kind"])(build)
        net = architectures.build(spec, 0)
        tr = Trainer.__new__(Trainer)
        tr.net = net
        from quiver.training.optimizers import Optimizer
        tr.opt = Optimizer("sgd")
        tr.restore(snap)
        if not len(features):
            return pd.Series([], dtype="int64")
        x = np.stack([np.asarray(f, dtype=np.float64) for f in features])
        return pd.Series(np.argmax(net.forward(x, False), 1).astype(np.int64))

    spark.udf.register(name, score)
