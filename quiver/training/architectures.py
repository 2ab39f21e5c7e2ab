"""Network architectures as named, parameterised builders.

A spec is a plain dict (JSON-friendly) so it can travel to executors and be
stored with checkpoints: {"kind": ..., "features": d, "classes": k, ...}.
Users add their own with :func:`register`.
"""

from __future__ import annotations

import numpy as np

from quiver.training import layers as L

_BUILDERS = {}


def register(kind: str):
    """Decorator: make ``kind`` available to :func:`build`."""
    def wrap(fn):
        _BUILDERS[kind] = fn
        return fn
    return wrap


def kinds():
    return sorted(_BUILDERS)


def build(spec: dict, seed: int = 0) -> L.Layer:
    """Build a network; a spec may carry its own ``builder`` (custom models
    travel to the executors that way)."""
    fn = _BUILDERS.get(spec["kind"]) or spec.get("builder")
    if fn is None:
        raise ValueError(f"unknown architecture {spec['kind']!r}; known: {kinds()}")
    return fn(spec, np.random.default_rng(seed))


def _mlp_layers(spec, rng, n_in, prefix="", start=0, dropout=None, batch_norm=False):
    out, width, i = [], n_in, start
    init = spec.get("init", "glorot")
    for h in spec.get("hidden", [128, 32, 8]):
        out.append(L.Dense(f"{prefix}layer{i}", width, h, rng, init))
        if batch_norm:
            out.append(L.BatchNorm(f"{prefix}layer{i}/bn", h))
        out.append(L.ReLU())
        width, i = h, i + 1
    if dropout is not None:
        out.append(L.Dropout(dropout))
    out.append(L.Dense(f"{prefix}output", width, spec["classes"], rng, init))
    if batch_norm:
        out.append(L.BatchNorm(f"{prefix}output/bn", spec["classes"]))
    return out


@register("lr")
def _lr(spec, rng):
    return L.Sequential([L.Dense("", spec["features"], spec["classes"], rng, spec.get("init", "glorot"))])


@register("dnn")
def _dnn(spec, rng):
    return L.Sequential(_mlp_layers(spec, rng, spec["features"], dropout=spec.get("dropout"),
                                    batch_norm=spec.get("batch_norm", False)))


@register("wide_and_deep")
def _wide_deep(spec, rng):
    wide = L.Sequential([L.Dense("wide", spec["features"], spec["classes"], rng)])
    return L.Sum([wide, L.Sequential(_mlp_layers(spec, rng, spec["features"], prefix="deep/"))])


@register("cnn")
def _cnn(spec, rng):
    h, w = spec.get("height", 3), spec.get("width", 3)
    f = spec.get("filters", 8)
    return L.Sequential([L.Conv3x3("conv0", h, w, f, rng), L.ReLU(),
                         L.Dense("output", h * w * f, spec["classes"], rng)])


@register("lstm")
def _lstm(spec, rng):
    s, w, u = spec.get("steps", 3), spec.get("width", 3), spec.get("units", 128)
    return L.Sequential([L.LSTM("lstm", w, u, s, rng), L.Dense("output", u, spec["classes"], rng)])


@register("bilstm")
def _bilstm(spec, rng):
    s, w, u = spec.get("steps", 3), spec.get("width", 3), spec.get("units", 64)
    both = L.Concat([L.LSTM("forward", w, u, s, rng),
                     L.LSTM("backward", w, u, s, rng, reverse=True, steps_used=1)])
    return L.Sequential([both, L.Dense("output", 2 * u, spec["classes"], rng)])


@register("gru")
def _gru(spec, rng):
    s, w, u = spec.get("steps", 3), spec.get("width", 3), spec.get("units", 128)
    return L.Sequential([L.GRU("gru", w, u, s, rng), L.Dense("output", u, spec["classes"], rng)])


def _sparse_first(spec, rng):
    hidden = list(spec.get("hidden", [128, 32, 8]))
    first = L.SparseDense("layer0", spec["features"], hidden[0], rng)
    rest = dict(spec, hidden=hidden[1:])
    return [first, L.ReLU()] + _mlp_layers(rest, rng, hidden[0], start=1, dropout=spec.get("dropout"))


@register("sparse_lr")
def _sparse_lr(spec, rng):
    return L.Sequential([L.SparseDense("", spec["features"], spec["classes"], rng)])


@register("sparse_dnn")
def _sparse_dnn(spec, rng):
    return L.Sequential(_sparse_first(spec, rng))


@register("sparse_wide_and_deep")
def _sparse_wide_deep(spec, rng):
    wide = L.Sequential([L.SparseDense("wide", spec["features"], spec["classes"], rng)])
    return L.Sum([wide, L.Sequential(_sparse_first(spec, rng))])


def is_sparse(spec: dict) -> bool:
    return spec["kind"].startswith("sparse")


def tensor_name(name: str) -> str:
    """Strip the leading '/' of unnamed single-layer models ('/weights')."""
    return name.lstrip("/")
