"""A small bidirectional gated recurrent network over bytes, in numpy.

Every byte looks up its gate inputs in a table.  A cell keeps a hidden state
`h` and updates it by `h + z * (n - h)`, where the update gate `z` and the reset
gate `r` are piecewise-linear sigmoids and the candidate `n` a clipped linear
unit; these need no exponentials, which is most of the cost of a recurrent
cell on a processor.  One cell reads forwards, one backwards, and a softmax
over both states labels every position.

Arrays run (features, windows), so that each operation works on long rows.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _gate(x: np.ndarray) -> np.ndarray:
    return np.clip(0.25 * x + 0.5, 0.0, 1.0)


class ByteTagger:
    """Labels every byte of fixed-width windows with one of `classes` labels."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights: dict[str, np.ndarray] = {}
        for side in "fb":
            self.weights[f"in_{side}"] = rng.normal(0, 0.5, (3 * hidden, 256)).astype(np.float32)
            self.weights[f"gates_{side}"] = rng.normal(0, hidden**-0.5, (2 * hidden, hidden)).astype(np.float32)
            self.weights[f"new_{side}"] = rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (classes, 2 * hidden)).astype(np.float32)
        self.weights["bias"] = np.zeros((classes, 1), dtype=np.float32)

    def _states(self, windows: np.ndarray, side: str, kept: list | None = None) -> list[np.ndarray]:
        """Hidden state after each position; `kept` gathers what the backward pass needs."""
        h, width = self.hidden, windows.shape[1]
        table, gates, new = (self.weights[f"{k}_{side}"] for k in ("in", "gates", "new"))
        state = np.zeros((h, len(windows)), dtype=np.float32)
        states: list[np.ndarray] = [state] * width
        columns = np.ascontiguousarray(windows.T)
        for t in range(width) if side == "f" else range(width - 1, -1, -1):
            x = np.take(table, columns[t], axis=1)
            zr = gates @ state
            zr += x[: 2 * h]
            zr *= 0.25
            zr += 0.5
            np.clip(zr, 0.0, 1.0, out=zr)
            z, r = zr[:h], zr[h:]
            raw = new @ (r * state)
            raw += x[2 * h :]
            n = np.clip(raw, -1.0, 1.0)
            if kept is not None:
                kept.append((t, state, z, r, n, raw))
            n_minus = n - state
            n_minus *= z
            n_minus += state
            states[t] = state = n_minus
        return states

    def _softmax(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        h = self.hidden
        logits = self.weights["out"][:, :h] @ forward
        logits += self.weights["out"][:, h:] @ backward
        logits += self.weights["bias"]
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits

    def pooled(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """(windows, classes): label probabilities summed over the first `lengths` positions of each window."""
        ahead, back = self._states(windows, "f"), self._states(windows, "b")
        total = np.zeros((len(self.weights["bias"]), len(windows)), dtype=np.float32)
        for t in range(windows.shape[1]):
            total += self._softmax(ahead[t], back[t]) * (lengths > t)
        return total.T

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        h, (count, width) = self.hidden, windows.shape
        kept: dict[str, list] = {"f": [], "b": []}
        states = {side: self._states(windows, side, kept[side]) for side in "fb"}
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        from_output: dict[str, list] = {"f": [None] * width, "b": [None] * width}
        every = np.arange(count)
        for t in range(width):
            error = self._softmax(states["f"][t], states["b"][t])
            error[labels, every] -= 1.0
            error /= count * width
            grads["out"] += error @ np.concatenate([states["f"][t], states["b"][t]]).T
            grads["bias"] += error.sum(axis=1, keepdims=True)
            back = self.weights["out"].T @ error
            from_output["f"][t], from_output["b"][t] = back[:h], back[h:]
        for side in "fb":
            gates, new = self.weights[f"gates_{side}"], self.weights[f"new_{side}"]
            d_state = np.zeros((h, count), dtype=np.float32)
            d_inputs = np.zeros((width, 3 * h, count), dtype=np.float32)
            for t, before, z, r, n, raw in reversed(kept[side]):
                d_state = d_state + from_output[side][t]
                d_n = d_state * z * (np.abs(raw) < 1.0)
                d_reset = new.T @ d_n
                d_zr = np.concatenate([d_state * (n - before), d_reset * before])
                gate = np.concatenate([z, r])
                d_zr *= 0.25 * ((gate > 0.0) & (gate < 1.0))
                grads[f"new_{side}"] += d_n @ (r * before).T
                grads[f"gates_{side}"] += d_zr @ before.T
                d_inputs[t, : 2 * h], d_inputs[t, 2 * h :] = d_zr, d_n
                d_state = d_state * (1.0 - z) + d_reset * r + gates.T @ d_zr
            flat = d_inputs.transpose(1, 0, 2).reshape(3 * h, -1)
            order = windows.T.reshape(-1)
            for row in range(3 * h):
                grads[f"in_{side}"][row] = np.bincount(order, weights=flat[row], minlength=256)
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches, the rate falling linearly to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            for k, g in self._gradients(windows[chosen], labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = rate * (1 - (step - 1) / steps)
                self.weights[k] -= size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
