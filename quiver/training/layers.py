"""Network layers with hand-written forward and backward passes (NumPy).

Each layer keeps its trainable arrays in ``params`` (name -> array) and
fills ``grads`` with the same names on ``backward``. Names follow the model
store's tensor naming (``layer<i>/weights``...), so a trained network can be
exported and scored like any stored model.
"""

from __future__ import annotations

import numpy as np


def init_weights(rng, shape, scheme="glorot"):
    """Starting weights: scaled normal by default (unit-variance normal makes
    deep ReLU stacks blow up); 'normal' and 'truncated_normal' on request."""
    fan_in, fan_out = shape[0], shape[-1]
    if scheme == "normal":
        return rng.normal(0.0, 1.0, shape)
    if scheme == "truncated_normal":
        w = rng.normal(0.0, 0.1, shape)
        while (far := np.abs(w) > 0.2).any():
            w[far] = rng.normal(0.0, 0.1, far.sum())
        return w
    return rng.normal(0.0, np.sqrt(2.0 / (fan_in + fan_out)), shape)


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class Layer:
    # The layer takes the input of the network, whose gradient nobody needs.
    first = False

    def __init__(self):
        self.params, self.grads, self.state = {}, {}, {}

    def forward(self, x, train: bool, rng=None):
        raise NotImplementedError

    def backward(self, g):
        raise NotImplementedError


class Dense(Layer):
    def __init__(self, name, n_in, n_out, rng, init="glorot"):
        super().__init__()
        self.w, self.b = f"{name}/weights", f"{name}/biases"
        self.params = {self.w: init_weights(rng, (n_in, n_out), init),
                       self.b: np.zeros(n_out) if init == "glorot" else init_weights(rng, (n_out,), init)}

    def forward(self, x, train, rng=None):
        self.x = x
        z = x @ self.params[self.w]
        z += self.params[self.b]
        return z

    def backward(self, g):
        self.grads = {self.w: self.x.T @ g, self.b: g.sum(0)}
        return None if self.first else g @ self.params[self.w].T


class SparseDense(Layer):
    """First layer of sparse models: b + sum over pairs of value * W[id].

    Input is (rows, ids, values, n). The gradient only touches the rows of
    ids present in the batch. A batch that is small as a matrix is made one.
    """

    SMALL = 1 << 21  # numbers

    def __init__(self, name, feature_size, n_out, rng, init="glorot"):
        super().__init__()
        self.w, self.b = f"{name}/weights", f"{name}/biases"
        self.params = {self.w: init_weights(rng, (feature_size, n_out), init), self.b: np.zeros(n_out)}

    def forward(self, x, train, rng=None):
        rows, ids, vals, n = x
        weights = self.params[self.w]
        self.x, self.dense = x, None
        if n * len(weights) <= self.SMALL:
            cells = np.bincount(rows * len(weights) + ids, vals, n * len(weights)).astype(weights.dtype, copy=False)
            self.dense = cells.reshape(n, -1)
            return self.dense @ weights + self.params[self.b]
        out = np.zeros((n, weights.shape[1]), weights.dtype) + self.params[self.b]
        if len(ids):
            np.add.at(out, rows, vals[:, None] * self.params[self.w][ids])
        return out

    def backward(self, g):
        if self.dense is not None:
            self.grads = {self.w: self.dense.T @ g, self.b: g.sum(0)}
            return None
        rows, ids, vals, _ = self.x
        gw = np.zeros_like(self.params[self.w])
        if len(ids):
            np.add.at(gw, ids, vals[:, None] * g[rows])
        self.grads = {self.w: gw, self.b: g.sum(0)}
        return None


class ReLU(Layer):
    def forward(self, x, train, rng=None):
        # As numbers, the mask multiplies twice without another conversion.
        self.mask = (x > 0).astype(x.dtype)
        return x * self.mask

    def backward(self, g):
        return g * self.mask


class Dropout(Layer):
    """Training only: keep each unit with probability ``keep``, scaled by 1/keep."""

    def __init__(self, keep=0.5):
        super().__init__()
        self.keep = keep

    def forward(self, x, train, rng=None):
        if not train:
            self.mask = None
            return x
        self.mask = ((rng.random(x.shape) < self.keep) / self.keep).astype(x.dtype, copy=False)
        return x * self.mask

    def backward(self, g):
        return g if self.mask is None else g * self.mask


class BatchNorm(Layer):
    """Normalise by batch mean and population variance (training) or by the
    running statistics (scoring), then scale and shift."""

    def __init__(self, name, dim, eps=0.001, momentum=0.99):
        super().__init__()
        self.g, self.bt = f"{name}/gamma", f"{name}/beta"
        self.params = {self.g: np.ones(dim), self.bt: np.zeros(dim)}
        self.state = {f"{name}/moving_mean": np.zeros(dim), f"{name}/moving_variance": np.ones(dim)}
        self.mm, self.mv = f"{name}/moving_mean", f"{name}/moving_variance"
        self.eps, self.momentum = eps, momentum

    def forward(self, x, train, rng=None):
        if train:
            mu = x.sum(0) / len(x)
            apart = x - mu
            var = (apart * apart).sum(0) / len(x)
            self.state[self.mm] = self.momentum * self.state[self.mm] + (1 - self.momentum) * mu
            self.state[self.mv] = self.momentum * self.state[self.mv] + (1 - self.momentum) * var
        else:
            apart, var = x - self.state[self.mm], self.state[self.mv]
        self.inv = 1.0 / np.sqrt(var + self.eps)
        apart *= self.inv
        self.xh = apart
        return self.params[self.g] * self.xh + self.params[self.bt]

    def backward(self, g):
        n = g.shape[0]
        self.grads = {self.g: (g * self.xh).sum(0), self.bt: g.sum(0)}
        back = g - self.grads[self.bt] / n
        back -= self.xh * (self.grads[self.g] / n)
        back *= self.params[self.g] * self.inv
        return back


class Conv3x3(Layer):
    """3x3 convolution, stride 1, zero padding keeping H x W, one input
    channel, then flattened position-major (H, W, filters)."""

    def __init__(self, name, height, width, filters, rng, init="glorot"):
        super().__init__()
        self.k, self.b = f"{name}/weights", f"{name}/biases"
        self.h, self.wd, self.f = height, width, filters
        self.params = {self.k: init_weights(rng, (9, filters), init), self.b: np.zeros(filters)}
        idx = np.full((height * width, 9), height * width)
        for r in range(height):
            for c in range(width):
                for t, (dr, dc) in enumerate((a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)):
                    rr, cc = r + dr, c + dc
                    if 0 <= rr < height and 0 <= cc < width:
                        idx[r * width + c, t] = rr * width + cc
        self.idx = idx

    def forward(self, x, train, rng=None):
        padded = np.concatenate([x, np.zeros((x.shape[0], 1), x.dtype)], axis=1)
        self.patches = padded[:, self.idx]
        out = self.patches @ self.params[self.k] + self.params[self.b]
        return out.reshape(x.shape[0], -1)

    def backward(self, g):
        g = g.reshape(g.shape[0], self.h * self.wd, self.f)
        self.grads = {self.k: self.patches.reshape(-1, 9).T @ g.reshape(-1, self.f), self.b: g.sum((0, 1))}
        return None


class LSTM(Layer):
    """LSTM over ``steps`` steps of ``width`` inputs (x viewed row-major),
    returning the last output. Gates i, j, f, o from [x, h] W + b;
    c = c * sigmoid(f + forget_bias) + sigmoid(i) * tanh(j); h = tanh(c) * sigmoid(o).
    ``steps_used`` < steps reads only the last steps (the backward cell of a
    bidirectional layer, reversed, sees one step before the last output).

    Inside, rows are columns, so that each gate is one block of memory. The
    first step has no state yet and leaves out what would multiply it."""

    def __init__(self, name, width, units, steps, rng, forget_bias=1.0, reverse=False,
                 steps_used=None, init="glorot"):
        super().__init__()
        self.w, self.b = f"{name}/weights", f"{name}/biases"
        self.width, self.units, self.steps = width, units, steps
        self.fb, self.reverse, self.used = forget_bias, reverse, steps_used or steps
        self.params = {self.w: init_weights(rng, (width + units, 4 * units), init),
                       self.b: np.zeros(4 * units)}

    def _seq(self, x):
        xs = np.ascontiguousarray(x.T).reshape(self.steps, self.width, -1)
        return xs[::-1][:self.used] if self.reverse else xs[-self.used:]

    def forward(self, x, train, rng=None):
        n, u, d, w = len(x), self.units, self.width, self.params[self.w]
        # sigmoid(z) = (1 + tanh(z / 2)) / 2: with halved weights one tanh serves all gates.
        half = np.full(4 * u, 0.5, w.dtype)
        half[u:2 * u] = 1
        bias = self.params[self.b].copy()
        bias[2 * u:3 * u] += self.fb
        w = w * half
        # A last row of ones takes the biases.
        self.xs = np.concatenate([np.concatenate(self._seq(x), 1), np.ones((1, n * self.used), x.dtype)])
        gates = np.concatenate([w[:d], (bias * half)[None]]).T @ self.xs
        self.hs = np.empty((u, n * self.used), gates.dtype)
        self.cache = []
        c = None
        for s in range(self.used):
            now = slice(s * n, s * n + n)
            z = gates[:, now]
            if s:
                z = z + w[d:].T @ self.hs[:, now.start - n:now.start]
            z = np.tanh(z)
            for part in (z[:u], z[2 * u:]):
                part += 1
                part *= 0.5
            i, j, f, o = z.reshape(4, u, n)
            c_prev, c = c, i * j
            if s:
                c += c_prev * f
            tc = np.tanh(c)
            np.multiply(tc, o, out=self.hs[:, now])
            self.cache.append((c_prev, i, j, f, o, tc))
        return self.hs[:, -n:].T if n else np.zeros((0, u), x.dtype)

    def backward(self, g):
        n, u, d, w = len(g), self.units, self.width, self.params[self.w]
        dzs = np.empty((4 * u, n * self.used), g.dtype)
        dh, dc = np.ascontiguousarray(g.T), 0
        for s in reversed(range(self.used)):
            c_prev, i, j, f, o, tc = self.cache[s]
            dz = dzs[:, s * n:s * n + n]
            dho = dh * o
            dc = dc + dho * (1 - tc * tc)
            di = dc * i
            np.multiply(di * j, 1 - i, out=dz[:u])
            np.multiply(di, 1 - j * j, out=dz[u:2 * u])
            np.multiply(dho * tc, 1 - o, out=dz[3 * u:])
            dc *= f
            if s:
                np.multiply(dc * c_prev, 1 - f, out=dz[2 * u:3 * u])
                dh = w[d:] @ dz
            else:
                dz[2 * u:3 * u] = 0
        gw = np.empty_like(w)
        inputs = self.xs @ dzs.T
        gw[:d] = inputs[:d]
        np.matmul(self.hs[:, :-n], dzs[:, n:].T, out=gw[d:])
        self.grads = {self.w: gw, self.b: inputs[d]}
        return None


class GRU(Layer):
    """GRU over ``steps`` steps: r, u = sigmoid([x, h] Wg + bg);
    c = tanh([x, r * h] Wc + bc); h = u * h + (1 - u) * c. Last output.

    Laid out like :class:`LSTM`."""

    def __init__(self, name, width, units, steps, rng, init="glorot"):
        super().__init__()
        self.wg, self.bg = f"{name}/gates/weights", f"{name}/gates/biases"
        self.wc, self.bc = f"{name}/candidate/weights", f"{name}/candidate/biases"
        self.width, self.units, self.steps = width, units, steps
        self.params = {self.wg: init_weights(rng, (width + units, 2 * units), init),
                       self.bg: np.ones(2 * units),
                       self.wc: init_weights(rng, (width + units, units), init),
                       self.bc: np.zeros(units)}

    def forward(self, x, train, rng=None):
        u, d = self.units, self.width
        wg, wc = self.params[self.wg], self.params[self.wc]
        bg, bc = self.params[self.bg][:, None], self.params[self.bc][:, None]
        h = None
        self.cache = []
        for xt in np.ascontiguousarray(x.T).reshape(self.steps, d, -1):
            z = wg[:d].T @ xt
            if h is not None:
                z += wg[d:].T @ h
            z += bg
            r, uu = sigmoid(z).reshape(2, u, -1)
            cc = wc[:d].T @ xt
            rh = None if h is None else r * h
            if h is not None:
                cc += wc[d:].T @ rh
            cc += bc
            np.tanh(cc, out=cc)
            h_prev = h
            h = cc - uu * cc
            if h_prev is not None:
                h += uu * h_prev
            self.cache.append((xt, h_prev, r, uu, rh, cc))
        return h.T

    def backward(self, g):
        d = self.width
        wg, wc = self.params[self.wg], self.params[self.wc]
        gwg, gbg = np.zeros_like(wg), np.zeros_like(self.params[self.bg])
        gwc, gbc = np.zeros_like(wc), np.zeros_like(self.params[self.bc])
        dh = np.ascontiguousarray(g.T)
        for xt, h_prev, r, uu, rh, cc in reversed(self.cache):
            dcc = dh * (1 - uu) * (1 - cc * cc)
            gwc[:d] += xt @ dcc.T
            gbc += dcc.sum(1)
            du = dh * uu * (1 - uu)
            if h_prev is None:
                # The reset gate had nothing to reset.
                du *= -cc
                gwg[:d, self.units:] += xt @ du.T
                gbg[self.units:] += du.sum(1)
                break
            du *= h_prev - cc
            gwc[d:] += rh @ dcc.T
            drh = wc[d:] @ dcc
            dzg = np.concatenate([drh * h_prev * r * (1 - r), du])
            gwg[:d] += xt @ dzg.T
            gwg[d:] += h_prev @ dzg.T
            gbg += dzg.sum(1)
            dh = dh * uu + drh * r + wg[d:] @ dzg
        self.grads = {self.wg: gwg, self.bg: gbg, self.wc: gwc, self.bc: gbc}
        return None


class Sequential(Layer):
    def __init__(self, layers):
        super().__init__()
        self.layers = layers

    def forward(self, x, train, rng=None):
        for layer in self.layers:
            x = layer.forward(x, train, rng)
        return x

    def backward(self, g):
        for layer in reversed(self.layers):
            g = layer.backward(g)
            if g is None:
                break
        return g


class Sum(Layer):
    """Sum of several branches applied to the same input (wide and deep)."""

    def __init__(self, branches):
        super().__init__()
        self.branches = branches

    def forward(self, x, train, rng=None):
        return sum(b.forward(x, train, rng) for b in self.branches)

    def backward(self, g):
        for b in self.branches:
            b.backward(g)
        return None


class Concat(Layer):
    """Concatenation of several branches applied to the same input."""

    def __init__(self, branches):
        super().__init__()
        self.branches = branches

    def forward(self, x, train, rng=None):
        outs = [b.forward(x, train, rng) for b in self.branches]
        self.sizes = [o.shape[1] for o in outs]
        return np.concatenate(outs, 1)

    def backward(self, g):
        start = 0
        for b, s in zip(self.branches, self.sizes):
            b.backward(g[:, start:start + s])
            start += s
        return None


def walk(layer):
    """Every leaf layer of a (nested) network."""
    if isinstance(layer, Sequential):
        for sub in layer.layers:
            yield from walk(sub)
    elif isinstance(layer, (Sum, Concat)):
        for b in layer.branches:
            yield from walk(b)
    else:
        yield layer


def mark_first(layer) -> None:
    """Tell the layers of a (nested) network that take its input so."""
    if isinstance(layer, Sequential):
        mark_first(layer.layers[0])
    elif isinstance(layer, (Sum, Concat)):
        for b in layer.branches:
            mark_first(b)
    else:
        layer.first = True


# Layers that treat each row by itself, so that a batch may pass through them in pieces.
ROW_BY_ROW = (Dense, SparseDense, ReLU, Dropout, Conv3x3, LSTM, GRU)
