import math
import re
import zlib

import numpy as np
from canopy.llm.recurrent import CLASSES, Network


def test_gradients_match_finite_differences():
    net, rng = Network(width=5), np.random.default_rng(1)
    for k in ("x", "u", "w", "b"):
        setattr(net, k, getattr(net, k).astype(float))
    a, b = rng.integers(0, CLASSES, (2, 3, 6))
    h = rng.normal(size=(3, 5))

    def loss():
        s, total = h, 0.0
        for c, t in zip(a.T, b.T):
            _, s = net.gradients(c[:, None], t[:, None], s)
            total -= np.log(net.probabilities(s)[np.arange(3), t]).sum()
        return total / b.size

    grads, _ = net.gradients(a, b, h)
    for k, g in zip(("x", "u", "w", "b"), grads):
        p = getattr(net, k)
        for i in rng.choice(p.size, 12):
            old, p.flat[i] = p.flat[i], p.flat[i] + 1e-5
            up = loss()
            p.flat[i] = old - 1e-5
            down = loss()
            p.flat[i] = old
            assert abs((up - down) / 2e-5 - g.flat[i]) < 1e-6


def test_windows_carry_the_state():
    net, rng = Network(), np.random.default_rng(2)
    sizes = [0, 1, 31, 32, 33, 200]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    classes = rng.integers(1, CLASSES, bounds[-1])
    for got, a, b in zip(net.log10(classes, bounds), bounds, bounds[1:]):
        h, last, want = np.zeros((1, net.u.shape[0]), np.float32), 0, 0.0
        for c in [*classes[a:b], 0]:
            _, h = net.gradients(np.array([[last]]), np.array([[c]]), h)
            want, last = want + math.log10(net.probabilities(h)[0, c]), c
        assert abs(got - want) < 1e-3 * max(1, abs(want))
