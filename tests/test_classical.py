"""Classical classifiers against plain NumPy versions."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from quiver.training import cross_validation


@pytest.fixture(scope="module")
def rows(sf001):
    ex = pd.read_parquet(f"{sf001}/examples.parquet")
    ex = ex[(ex.task == "tumor") & ex.label.isin([0, 1]) & (ex.features.map(len) == 9)]
    ex = ex[ex.features.map(lambda v: all(x is not None and np.isfinite(x) for x in v))]
    test = ex.example_id % 10 == 0
    return [(np.stack(part.features).astype(float), part.label.to_numpy().astype(int), part.example_id.to_numpy())
            for part in (ex[~test], ex[test])]


def predictions(df):
    return {r.example_id: r.prediction for r in df.select("example_id", "prediction").collect()}


def test_fold_sums_need_room_for_a_few_rows_only():
    rng = np.random.default_rng(2)
    x, label, fold = rng.normal(size=(20_000, 9)), rng.integers(0, 3, 20_000), rng.integers(0, 5, 20_000)
    weights, folds = rng.normal(size=(5, 10, 3)), np.arange(5)
    tracemalloc.start()
    sums = cross_validation._partial_sums(x, label, fold, weights, folds)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < x.nbytes
    z = np.column_stack([x, np.ones(len(x))]) @ weights[3]
    p = np.exp(z) / np.exp(z).sum(1, keepdims=True)
    own = fold == 3
    gradient = np.column_stack([x, np.ones(len(x))])[~own].T @ (p - np.eye(3)[label])[~own]
    assert np.allclose(sums[3, :30], gradient.ravel())
    assert np.allclose(sums[3, 30:], [(~own).sum(), -np.log(p[own, label[own]]).sum(), (z.argmax(1) == label)[own].sum(), own.sum()])
