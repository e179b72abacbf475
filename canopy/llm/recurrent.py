"""A gated recurrent network over word classes, trained and applied with numpy.

The output softmax is factored: the network gives the probability of the next word's class,
and within a class words are as likely as their corpus counts say. Words are classed by how
they begin and in which kind of document they occur, so that a class exists for every word.
"""

from __future__ import annotations

import numpy as np

from canopy.llm import text

KINDS, BANDS = 8, 3  # kinds of documents, and bands of frequency within a kind
CLASSES = 1 + KINDS * BANDS  # class 0 is the end of a text
BEGINNINGS = 1 << 16
BUCKETS = 512
WIDTH = 24
STEPS = 32
NAMES = ("x", "u", "w", "b")  # the network's weights


def beginnings(w: text.Words) -> np.ndarray:
    """16-bit hash of the first three bytes of every word."""
    return (w.hashes(w.start, np.minimum(w.start + 3, w.end)) >> np.uint64(48)).astype(np.int64)


def shapes(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each text by how often it uses the beginnings in each of ``BUCKETS`` buckets."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    hist = np.bincount(owner * BUCKETS + starts % BUCKETS, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)
    return np.sqrt(hist / np.maximum(sizes, 1)[:, None])


def nearest(hist: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Kind of each text: the nearest of the centres."""
    return (hist @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def word_classes(uses: np.ndarray) -> np.ndarray:
    """Class of each beginning, from how often every kind of text uses it.

    A beginning belongs to the kind of text that uses it most for its size. Unseen
    beginnings belong to the largest kind's rarest band.
    """
    share = (uses + 1e-3) / (uses.sum(axis=1, keepdims=True) + 1)
    total = uses.sum(axis=0)
    kind = np.where(total > 0, share.argmax(axis=0), uses.sum(axis=1).argmax())
    band = np.full(len(total), BANDS - 1)
    for k in range(KINDS):  # bands hold about equally many words
        own = np.flatnonzero((kind == k) & (total > 0))
        own = own[np.argsort(-total[own], kind="stable")]
        part = np.cumsum(total[own]) / max(total[own].sum(), 1)
        band[own] = np.minimum((part * BANDS).astype(int), BANDS - 1)
    return (1 + kind * BANDS + band).astype(np.int8)


def gates(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update and reset gates, the state's part of the candidate, and the candidate."""
    g, n = h @ u, h.shape[1]
    both = 1 / (1 + np.exp(-(x[:, :2 * n] + g[:, :2 * n])))
    inner = g[:, 2 * n:]
    return both, inner, np.tanh(x[:, 2 * n:] + both[:, n:] * inner)


class Network:
    def __init__(self, width: int = WIDTH) -> None:
        rng = np.random.default_rng(0)
        self.x = (rng.normal(size=(CLASSES, 3 * width)) * 0.3).astype(np.float32)  # input of each class
        self.u = (rng.normal(size=(width, 3 * width)) / np.sqrt(width)).astype(np.float32)
        self.w = (rng.normal(size=(width, CLASSES)) * 0.1).astype(np.float32)
        self.b = np.zeros(CLASSES, np.float32)

    def weights(self) -> np.ndarray:
        return np.concatenate([getattr(self, k).ravel() for k in NAMES])

    def set_weights(self, values: np.ndarray) -> None:
        for k in NAMES:
            own = getattr(self, k)
            own[...], values = values[:own.size].reshape(own.shape), values[own.size:]

    def train(self, sequence: np.ndarray, lanes: int = 128, rate: float = 0.01) -> None:
        """Truncated backpropagation over texts laid end to end; class 0 ends each and clears the state."""
        lanes = max(min(lanes, len(sequence) // (64 * STEPS)), 1)  # short texts give enough updates too
        grid = np.append(0, sequence)[: (len(sequence) // lanes) * lanes + 1]
        grid = np.stack([grid[:-1].reshape(lanes, -1), grid[1:].reshape(lanes, -1)])
        first = {k: np.zeros_like(getattr(self, k)) for k in NAMES}
        second = {k: np.zeros_like(getattr(self, k)) for k in NAMES}
        h = np.zeros((lanes, self.u.shape[0]), np.float32)
        for turn, at in enumerate(range(0, grid.shape[2], STEPS), start=1):
            inputs, targets = grid[:, :, at:at + STEPS]
            grads, h = self.gradients(inputs, targets, h)
            for k, g in zip(NAMES, grads, strict=True):  # Adam
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                step = first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
                getattr(self, k)[...] -= rate * step

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, and the state after it."""
        n, saved = h.shape[1], []
        for c in inputs.T:
            before = h * (c > 0)[:, None]
            both, inner, new = gates(self.x[c], before, self.u)
            h = new + both[:, :n] * (before - new)
            saved.append((before, both, inner, new, h))
        # What does not depend on the next step's gradient is computed for all steps at once.
        after = np.concatenate([s[-1] for s in saved])
        wrong = self.probabilities(after)
        wrong[np.arange(targets.size), targets.T.ravel()] -= 1
        wrong /= targets.size
        out = (wrong @ self.w.T).reshape(len(saved), *h.shape)
        dstate, dinput = (np.empty((len(saved), len(h), 3 * n), h.dtype) for _ in range(2))
        back = np.zeros_like(h)
        for k in range(len(saved) - 1, -1, -1):
            before, both, inner, new, _ = saved[k]
            back += out[k]
            z = both[:, :n]
            dnew = back * (1 - z) * (1 - new * new)
            dinput[k, :, :n], dinput[k, :, n:2 * n], dinput[k, :, 2 * n:] = back * (before - new), dnew * inner, dnew
            dinput[k, :, :2 * n] *= both * (1 - both)
            dstate[k] = dinput[k]
            dstate[k, :, 2 * n:] *= both[:, n:]
            back = (back * z + dstate[k] @ self.u.T) * (inputs[:, k] > 0)[:, None]
        flat, given = dinput.reshape(-1, 3 * n), np.zeros((inputs.size, CLASSES), h.dtype)
        given[np.arange(inputs.size), inputs.T.ravel()] = 1
        du = np.concatenate([s[0] for s in saved]).T @ dstate.reshape(-1, 3 * n)
        return [given.T @ flat, du, after.T @ wrong, wrong.sum(axis=0)], h

    def probabilities(self, h: np.ndarray) -> np.ndarray:
        out = h @ self.w + self.b
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def log10(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each text's whole sequence of classes, its end included.

        Texts run side by side from window to window with their states carried over; those
        that have ended drop out.
        """
        sizes = np.diff(bounds) + 1
        order = np.argsort(-sizes, kind="stable")
        sizes, starts, total = sizes[order], bounds[:-1][order], np.zeros(len(order))
        h, last = np.zeros((len(order), self.u.shape[0]), np.float32), np.zeros(len(order), np.int64)
        padded, n = np.append(classes, 0), self.u.shape[0]
        for at in range(0, sizes[0] if len(sizes) else 0, STEPS):
            live = int(np.searchsorted(-sizes, -at))
            h, last, steps = h[:live], last[:live], np.arange(at, at + STEPS)
            inside = steps < sizes[:live, None]
            target = np.where(steps < sizes[:live, None] - 1, padded[np.minimum(starts[:live, None] + steps, len(padded) - 1)], 0)
            states = np.empty((STEPS, live, n), np.float32)
            for k in range(STEPS):
                both, _, new = gates(self.x[last], h, self.u)
                h = states[k] = new + both[:, :n] * (h - new)
                last = target[:, k]
            p = self.probabilities(states.reshape(-1, n))[np.arange(STEPS * live), target.T.ravel()]
            total[:live] += np.where(inside, np.log10(p.reshape(STEPS, live).T), 0).sum(axis=1)
        out = np.zeros(len(total))
        out[order] = total
        return out
