"""Full-batch training checked against plain NumPy re-computations."""

import numpy as np
import pandas as pd
import pytest

from quiver.plans import linear_training as L
from quiver.training.optimizers import Optimizer


def _clean(data_dir):
    df = pd.read_parquet(f"{data_dir}/examples.parquet")
    df = df[df.task == "tumor"]
    ok = df.features.map(lambda f: f is not None and len(f) == 9
                         and all(x is not None and np.isfinite(x) for x in f))
    df = df[ok & df.label.isin([0, 1])]
    return (np.stack(df.features.map(lambda f: np.asarray(f, dtype=np.float64))),
            df.label.to_numpy().astype(int))


def _grad(X, y, W, b):
    z = X @ W + b
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    r = p - np.eye(W.shape[1])[y]
    return X.T @ r / len(X), r.mean(0)


def _weights(df):
    rows = sorted(df.collect())
    return {(r.tensor, r.flat_index): r.value for r in rows}


def _expected(W, b):
    out = {("weights", i): v for i, v in enumerate(W.ravel())}
    out.update({("biases", i): v for i, v in enumerate(b)})
    return out


def test_logistic_matches_numpy(spark, sf001):
    X, y = _clean(sf001)
    W, b = np.zeros((9, 2)), np.zeros(2)
    for _ in range(3):
        gW, gb = _grad(X, y, W, b)
        W, b = W - 0.01 * gW, b - 0.01 * gb
    got = _weights(L.train_logistic(spark, sf001))
    exp = _expected(W, b)
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k], abs=1e-12)


def test_optimizers_match_numpy(spark, sf001):
    X, y = _clean(sf001)
    got = {}
    for r in L.train_with_optimizer(spark, sf001).collect():
        got[(r.optimizer, r.tensor, r.flat_index)] = r.value
    for name in ("sgd", "momentum", "adagrad", "adadelta", "adam", "rmsprop", "ftrl"):
        opt = Optimizer(name)
        p = {"weights": np.zeros((9, 2)), "biases": np.zeros(2)}
        for _ in range(3):
            gW, gb = _grad(X, y, p["weights"], p["biases"])
            opt.step(p, {"weights": gW, "biases": gb})
        for (t, i), v in _expected(p["weights"], p["biases"]).items():
            assert got[(name, t, i)] == pytest.approx(v, abs=1e-10)


def test_adagrad_step_by_hand():
    opt = Optimizer("adagrad", 0.01)
    p = {"w": np.array([1.0])}
    opt.step(p, {"w": np.array([0.5])})
    assert p["w"][0] == pytest.approx(1.0 - 0.01 * 0.5 / np.sqrt(0.1 + 0.25))


def test_unknown_optimizer_fails():
    with pytest.raises(ValueError):
        Optimizer("nadam")


def test_resume_equals_unbroken_run(spark, sf001, tmp_path):
    a = _weights(L.resume_after_stop(spark, sf001, steps=3, stop_after=1,
                                     ckpt_dir=str(tmp_path / "a")))
    b = _weights(L.resume_after_stop(spark, sf001, steps=3, stop_after=2,
                                     ckpt_dir=str(tmp_path / "b")))
    X, y = _clean(sf001)
    opt = Optimizer("adagrad")
    p = {"weights": np.zeros((9, 2)), "biases": np.zeros(2)}
    for _ in range(3):
        gW, gb = _grad(X, y, p["weights"], p["biases"])
        opt.step(p, {"weights": gW, "biases": gb})
    exp = _expected(p["weights"], p["biases"])
    for k in exp:
        assert a[k] == pytest.approx(exp[k], abs=1e-12)
        assert b[k] == pytest.approx(exp[k], abs=1e-12)


def test_lr_decay_staircase():
    assert L.decayed_rate(0.01, 0.96, 100, 0) == 0.01
    assert L.decayed_rate(0.01, 0.96, 100, 99) == 0.01
    assert L.decayed_rate(0.01, 0.96, 100, 250) == pytest.approx(0.01 * 0.96 ** 2)


def test_sparse_logistic_matches_dense_numpy(spark, sf001):
    df = pd.read_parquet(f"{sf001}/sparse_examples.parquet")
    ok = df.apply(lambda r: r.label in (0, 1) and len(r.ids) == len(r["values"])
                  and all(0 <= i < 124 for i in r.ids), axis=1)
    df = df[ok]
    X = np.zeros((len(df), 124))
    for row, (ids, vals) in enumerate(zip(df.ids, df["values"])):
        for i, v in zip(ids, vals):
            X[row, i] += v
    y = df.label.to_numpy().astype(int)
    W, b = np.zeros((124, 2)), np.zeros(2)
    for _ in range(3):
        gW, gb = _grad(X, y, W, b)
        W, b = W - 0.01 * gW, b - 0.01 * gb
    got = _weights(L.train_sparse_logistic(spark, sf001))
    for k, v in _expected(W, b).items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_least_squares_matches_numpy(spark, sf01):
    df = pd.read_parquet(f"{sf01}/valuations.parquet")
    ok = df.features.map(lambda f: f is not None and len(f) == 13
                         and all(x is not None and np.isfinite(x) for x in f)) & df.target.notna()
    df = df[ok]
    X = np.stack(df.features.map(lambda f: np.asarray(f, dtype=np.float64)))
    A = np.hstack([X, np.ones((len(X), 1))])
    coef = np.linalg.lstsq(A, df.target.to_numpy(), rcond=None)[0]
    got = {r.name: r.value for r in L.train_linear_regressor(spark, sf01).collect()}
    for j in range(13):
        assert got[f"w{j}"] == pytest.approx(coef[j], rel=1e-6, abs=1e-9)
    assert got["b"] == pytest.approx(coef[13], rel=1e-6)


def test_reports_and_checkpoints_every_few_steps(spark, sf001, tmp_path):
    whole, cut = str(tmp_path / "whole"), str(tmp_path / "cut")
    ids = pd.read_parquet(f"{sf001}/examples.parquet")
    ids = ids[(ids.task == "tumor") & ids.label.isin([0, 1]) & ids.features.map(
        lambda f: len(f) == 9 and all(x is not None and np.isfinite(x) for x in f))]
    held = (ids.example_id % 10 == 0).to_numpy()
    X, y = _clean(sf001)
    opt, p, expected = Optimizer("adagrad", 0.1), {"weights": np.zeros((9, 2)), "biases": np.zeros(2)}, []
    for step in range(1, 7):
        gW, gb = _grad(X[~held], y[~held], p["weights"], p["biases"])
        opt.step(p, {"weights": gW, "biases": gb})
        if step % 2 == 0:
            z = X @ p["weights"] + p["biases"]
            m = z[:, 1] - z[:, 0]
            row = [step, np.logaddexp(0, np.where(y == 1, -m, m))[~held].mean()]
            for side in (~held, held):
                pos, neg = m[side & (y == 1)], m[side & (y == 0)]
                row += [((m > 0) == y)[side].mean(), ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2)]
            expected.append(row)
    got = L.train_with_validation(spark, sf001, steps=6, every=2, store_dir=whole).collect()
    assert np.allclose([tuple(r) for r in got], expected, atol=2e-3)
    events = spark.read.parquet(whole + "/metric_events")
    assert events.count() == 15 and {r.step for r in events.collect()} == {2, 4, 6}

    parts = [L.train_with_validation(spark, sf001, steps=n, every=2, store_dir=cut).collect() for n in (4, 6, 6)]
    assert [len(p) for p in parts] == [2, 1, 0]
    assert np.allclose([tuple(r) for p in parts for r in p], [tuple(r) for r in got], atol=1e-9)


def test_decayed_rates_and_losses(spark, sf001):
    X, y = _clean(sf001)
    W, b = np.zeros((9, 2)), np.zeros(2)
    for r in L.train_with_lr_decay(spark, sf001, steps=5, rate=0.02, decay=0.5, every=2).orderBy("step").collect():
        z = X @ W + b
        assert r.learning_rate == pytest.approx(0.02 * 0.5 ** (r.step // 2))
        assert r.loss == pytest.approx((np.logaddexp(z[:, 0], z[:, 1]) - z[np.arange(len(y)), y]).mean())
        gW, gb = _grad(X, y, W, b)
        W, b = W - r.learning_rate * gW, b - r.learning_rate * gb


def test_line_over_one_feature(spark, sf001):
    val = pd.read_parquet(f"{sf001}/valuations.parquet")
    ok = val.features.map(lambda f: len(f) == 13 and f[4] is not None and np.isfinite(f[4])) & np.isfinite(val.target.astype(float))
    x = np.array([float(f[4]) for f in val[ok].features])
    t = val[ok].target.to_numpy().astype(float)
    w = b = 1.0
    for r in L.train_univariate(spark, sf001).orderBy("epoch").collect():
        error = w * x + b - t
        w, b = w - 0.2 * (error * x).mean(), b - 0.2 * error.mean()
        assert (r.w, r.b, r.loss) == pytest.approx((w, b, ((w * x + b - t) ** 2).mean()), rel=1e-6)
