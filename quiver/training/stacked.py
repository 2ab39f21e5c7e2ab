"""Training steps of several shards at the same time in one task.

Calls into NumPy cost more than the arithmetic of a small network. Here the
weights of up to SHARDS shards lie in one array with a row for each, so that one
call serves them all. Every shard still takes its own batches and updates its own
weights: the result is that of one shard after the other, up to rounding.
Features are columns here, as a small network has more rows than units.
"""

from __future__ import annotations

import numpy as np

from quiver.training.layers import Dense, ReLU, Sequential, Sum, walk

# Shards trained at the same time at most, and the results of their widest layer that stay in a core's cache.
SHARDS, CACHED = 8, 65_536


def branches_of(net) -> list | None:
    """The layers of every branch whose outputs are summed; None if other layers than Dense and ReLU take part."""
    parts = net.branches if isinstance(net, Sum) else [net]
    plain = all(isinstance(p, Sequential) for p in parts) and all(type(layer) in (Dense, ReLU) for layer in walk(net))
    return [p.layers for p in parts] if plain else None


def shards_at_once(net, rows: int) -> int:
    """How many shards to train together if each takes ``rows`` rows for an update."""
    widest = max(v.shape[-1] for layer in walk(net) for v in layer.params.values())
    return max(1, min(SHARDS, CACHED // (rows * widest)))


def _loss(z, y, share, regression: bool):
    """Summed loss of each shard's rows, and the gradient of its mean loss. ``share`` is 1 / rows, 0 where a row is missing."""
    there = share > 0
    if regression:
        d = z[:, 0] - y
        return (d * d * there).sum(1), (2 * d * share)[:, None]
    z = z - z.max(1, keepdims=True)
    g = np.exp(z)
    total = g.sum(1)
    own = y[:, None] == np.arange(z.shape[1])[:, None]
    loss = ((np.log(total) - (z * own).sum(1)) * there).sum(1)
    g /= total[:, None]
    g -= own
    g *= share[:, None]
    return loss, g


def train(net, opt, shards: list, starts: np.ndarray, stops: np.ndarray, l2: float, regression: bool, kind):
    """Train each of ``shards``, (features, labels) with a column for each row, from the weights of ``net``.

    An update takes the rows from ``starts`` to ``stops``, counted on over the epochs: a line for each update and a
    column for each shard. Returns the weights and the rule's state of every shard, and the summed loss of every update.
    """
    branches, many = branches_of(net), len(shards)
    params = {k: v for layer in walk(net) for k, v in layer.params.items()}
    keys, at, places = sorted(params), 0, {}
    for k in keys:
        places[k] = slice(at, at + params[k].size), (many, *params[k].shape)
        at += params[k].size

    def stack(values: list) -> np.ndarray:
        return np.tile(np.concatenate([np.ravel(v) for v in values]).astype(kind), (many, 1))

    weights, grads = stack([params[k] for k in keys]), np.empty((many, at), kind)
    opt.state = {f"/{slot}": stack([opt.state[f"{k}/{slot}"] for k in keys]) for slot in opt.SLOTS[opt.name]}
    decay = np.concatenate([np.full(params[k].size, l2 * k.endswith("weights"), kind) for k in keys])
    w, g_of = ({k: array[:, cut].reshape(shape) for k, (cut, shape) in places.items()} for array in (weights, grads))
    sizes = stops - starts
    most = int(sizes.max())
    x = np.zeros((many, len(shards[0][0]), most), kind)
    y = np.zeros((many, most), shards[0][1].dtype)
    losses, before = np.zeros(starts.shape), None
    for i, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
        if size != before:
            shares = np.where(np.arange(most) < sizes[i][:, None], 1 / sizes[i][:, None], 0).astype(kind)
            before = size
        for s, (features, labels) in enumerate(shards):
            n = len(labels)
            first = start[s] % n
            if first + size[s] <= n:
                x[s, :, :size[s]], y[s, :size[s]] = features[:, first:first + size[s]], labels[first:first + size[s]]
            else:
                rows = np.arange(first, first + size[s]) % n
                x[s, :, :size[s]], y[s, :size[s]] = features[:, rows], labels[rows]
        out, inputs = 0, []
        for layers in branches:
            a = x
            for layer in layers:
                inputs.append(a)
                if type(layer) is Dense:
                    a = w[layer.w].transpose(0, 2, 1) @ a
                    a += w[layer.b][:, :, None]
                else:
                    a = np.maximum(a, 0)
            out = out + a
        losses[i], back = _loss(out, y, shares, regression)
        for layers in reversed(branches):
            g = back
            for layer in reversed(layers):
                a = inputs.pop()
                if type(layer) is Dense:
                    g_of[layer.w][...] = a @ g.transpose(0, 2, 1)
                    g_of[layer.b][...] = g.sum(2)
                    if layer is not layers[0]:
                        g = w[layer.w] @ g
                else:
                    g = g * (a > 0)
        opt.step({"": weights}, {"": grads + decay * weights if l2 else grads})
    states = [{f"{k}{slot}": joined[s, places[k][0]].reshape(params[k].shape) for slot, joined in opt.state.items() for k in keys}
              for s in range(many)]
    return [{k: w[k][s] for k in keys} for s in range(many)], states, losses
