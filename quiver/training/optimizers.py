"""Parameter update rules, applied on the driver to small parameter sets.

State and parameters are dicts of NumPy arrays keyed by tensor name. The
constants are the defaults the update rules are usually published with.
"""

from __future__ import annotations

import numpy as np

OPTIMIZERS = ("sgd", "momentum", "adagrad", "adadelta", "adam", "rmsprop", "ftrl")


class Optimizer:
    """One update rule with its per-tensor state."""

    def __init__(self, name: str, rate: float = 0.01):
        if name not in OPTIMIZERS:
            raise ValueError(f"unknown optimizer {name!r}; choose one of {OPTIMIZERS}")
        self.name, self.rate, self.t, self.state = name, rate, 0, {}

    def _slot(self, key, like, start=0.0):
        if key not in self.state:
            self.state[key] = np.full_like(like, start, dtype=np.float64)
        return self.state[key]

    def step(self, params: dict, grads: dict, rate: float | None = None) -> None:
        """Update ``params`` in place from ``grads``."""
        r = self.rate if rate is None else rate
        self.t += 1
        for k, g in grads.items():
            w = params[k]
            if self.name == "sgd":
                w -= r * g
            elif self.name == "momentum":
                v = self._slot(k + "/v", w)
                v *= 0.9
                v += g
                w -= r * v
            elif self.name == "adagrad":
                a = self._slot(k + "/a", w, 0.1)
                root = g * g
                a += root
                np.sqrt(a, out=root)
                step = r * g
                step /= root
                w -= step
            elif self.name == "adadelta":
                a = self._slot(k + "/a", w)
                d = self._slot(k + "/d", w)
                a[...] = 0.95 * a + 0.05 * g * g
                u = g * np.sqrt(d + 1e-8) / np.sqrt(a + 1e-8)
                d[...] = 0.95 * d + 0.05 * u * u
                w -= r * u
            elif self.name == "adam":
                m = self._slot(k + "/m", w)
                v = self._slot(k + "/v", w)
                m[...] = 0.9 * m + 0.1 * g
                v[...] = 0.999 * v + 0.001 * g * g
                lr = r * np.sqrt(1 - 0.999 ** self.t) / (1 - 0.9 ** self.t)
                w -= lr * m / (np.sqrt(v) + 1e-8)
            elif self.name == "rmsprop":
                s = self._slot(k + "/s", w, 1.0)
                s[...] = 0.9 * s + 0.1 * g * g
                w -= r * g / np.sqrt(s + 1e-10)
            elif self.name == "ftrl":
                n = self._slot(k + "/n", w, 0.1)
                z = self._slot(k + "/z", w)
                n2 = n + g * g
                z += g - (np.sqrt(n2) - np.sqrt(n)) * w / r
                n[...] = n2
                w[...] = -r * z / np.sqrt(n2)

    # Slots of each rule and their starting values.
    SLOTS = {"sgd": {}, "momentum": {"v": 0.0}, "adagrad": {"a": 0.1},
             "adadelta": {"a": 0.0, "d": 0.0}, "adam": {"m": 0.0, "v": 0.0},
             "rmsprop": {"s": 1.0}, "ftrl": {"n": 0.1, "z": 0.0}}

    def init_slots(self, params: dict) -> None:
        """Create every slot up front (so that averaged states line up)."""
        for k, w in params.items():
            for slot, start in self.SLOTS[self.name].items():
                self._slot(f"{k}/{slot}", w, start)

    def get_state(self) -> dict:
        return {"t": self.t, **{k: v.copy() for k, v in self.state.items()}}

    def set_state(self, state: dict) -> None:
        self.t = int(state.get("t", 0))
        self.state = {k: np.asarray(v, dtype=np.float64) for k, v in state.items() if k != "t"}
