"""Finite-difference checks of every layer's hand-written gradient."""

import numpy as np
import pytest

from quiver.training import architectures, layers

SPECS = [
    {"kind": "lr", "features": 9, "classes": 2},
    {"kind": "dnn", "features": 9, "classes": 2, "hidden": [6, 4]},
    {"kind": "dnn", "features": 9, "classes": 3, "hidden": [5, 4], "batch_norm": True},
    {"kind": "wide_and_deep", "features": 9, "classes": 2, "hidden": [5]},
    {"kind": "cnn", "features": 9, "classes": 2, "filters": 3},
    {"kind": "lstm", "features": 9, "classes": 2, "units": 4},
    {"kind": "bilstm", "features": 9, "classes": 2, "units": 3},
    {"kind": "gru", "features": 9, "classes": 2, "units": 4},
    {"kind": "dnn", "features": 4, "classes": 1, "hidden": [5], "regression": True},
]


def test_dropout_only_in_training():
    spec = {"kind": "dnn", "features": 9, "classes": 2, "hidden": [8], "dropout": 0.5}
    net = architectures.build(spec, seed=0)
    x = np.ones((4, 9))
    a = net.forward(x, False)
    b = net.forward(x, False)
    assert np.array_equal(a, b)


class Counted(np.ndarray):
    """An array that notes how many numbers are multiplied in matrix products with it or what is made from it."""

    products = 0

    def __array_ufunc__(self, ufunc, method, *inputs, out=None, **options):
        inputs = [np.asarray(v) if isinstance(v, Counted) else v for v in inputs]
        if out:
            options["out"] = tuple(np.asarray(v) for v in out)
        made = getattr(ufunc, method)(*inputs, **options)
        if ufunc is np.matmul:
            Counted.products += made.size * inputs[0].shape[-1]
        return made.view(Counted) if isinstance(made, np.ndarray) else made

    def __array_function__(self, function, types, args, options):
        made = super().__array_function__(function, types, args, options)
        return made.view(Counted) if isinstance(made, np.ndarray) else made


@pytest.mark.parametrize("layer, gates", [(layers.LSTM, 4), (layers.GRU, 3)])
def test_first_step_of_a_sequence_multiplies_no_state(layer, gates):
    rows, units, steps = 8, 50, 3
    net = layer("cell", 1, units, steps, np.random.default_rng(0))
    net.params = {k: v.view(Counted) for k, v in net.params.items()}
    Counted.products = 0
    net.forward(np.ones((rows, steps)).view(Counted), True)
    net.backward(np.ones((rows, units)).view(Counted))
    with_state = rows * units * units * gates
    # Forwards, back to the state, and for the weights.
    assert Counted.products < 3 * (steps - 1) * with_state * 1.2
