"""A GRU network with a class-factored softmax, run on a single task's token stream.

Token 0 ends a text and resets the hidden state. In-vocabulary words are assigned to equal-sized
classes in frequency order, and P(word) = P(class) * P(word | class). Each remaining token
represents an open class of out-of-vocabulary (OOV) words, for which only P(class) is predicted.

A stream is split into a batch of sequences that are processed one window of time steps at a time.
The hidden state carries over between windows; gradients are truncated at the start of each window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

END_TOKEN = 0
_MAX_LANES = 512
_UPDATES_PER_STREAM = 128


@dataclass(frozen=True)
class Architecture:
    hidden: int = 16
    word_classes: int = 32
    class_size: int = 32
    open_classes: int = 13
    window: int = 16

    @property
    def listed_words(self) -> int:
        return self.word_classes * self.class_size

    @property
    def tokens(self) -> int:
        return self.listed_words + self.open_classes

    def class_of_tokens(self) -> np.ndarray:
        sizes = [self.class_size] * self.word_classes + [1] * self.open_classes
        return np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each parameter.

        Gates are stacked as update, reset, candidate. An output layer's last column is its bias.
        """
        size = self.hidden
        return {
            "embedding": (self.tokens, size),
            "input": (3 * size, size),
            "recurrent": (3 * size, size),
            "bias": (3 * size, 1),
            "class_output": (self.word_classes + self.open_classes, size + 1),
            "word_output": (self.word_classes, self.class_size, size + 1),
        }

    def parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight or gradient vector into views keyed by parameter name."""
        shapes = self.shapes()
        chunks = np.split(
            vector, np.cumsum([prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: chunk.reshape(shapes[name]) for name, chunk in zip(shapes, chunks)
        }


def initialize_weights(
    arch: Architecture, frequencies: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return initial weights that make the network predict the unigram distribution."""
    n_params = sum(prod(shape) for shape in arch.shapes().values())
    weights = np.zeros(n_params, np.float32)
    params = arch.parts(weights)
    rng = np.random.default_rng(seed)
    for name in ("embedding", "input", "recurrent"):
        params[name][:] = rng.normal(0, 0.5 / np.sqrt(arch.hidden), params[name].shape)
    # Initialize the update gate biases for memory timescales of 2 to about 20 steps.
    params["bias"][: arch.hidden, 0] = np.linspace(0, 3, arch.hidden)
    mass = np.maximum(frequencies, 1e-9)
    params["class_output"][:, -1] = np.log(np.bincount(arch.class_of_tokens(), mass))
    params["word_output"][..., -1] = np.log(mass[: arch.listed_words]).reshape(
        -1, arch.class_size
    )
    return weights


class Network:
    def __init__(self, arch: Architecture, weights: np.ndarray):
        self.shape = arch
        self.weights = weights.copy()
        self._parts = arch.parts(self.weights)
        self._class_of = arch.class_of_tokens()

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability given all preceding tokens in its text."""
        text_starts = np.flatnonzero(np.roll(stream, 1) == END_TOKEN)
        sequence_ids = text_starts // (len(stream) // _MAX_LANES + 1)
        starts = text_starts[np.flatnonzero(np.diff(sequence_ids, prepend=-1))]
        result = np.zeros(len(stream), self.weights.dtype)
        state = self._blank_state(len(starts))
        for indices, mask in self._windows(starts, len(stream)):
            states, _ = self._forward(stream[indices - 1], state[:, : indices.shape[1]])
            state, indices = states[-1], indices[mask]
            result[indices] = self._predict(
                _build_features(states, mask), stream[indices]
            )[0]
        return result

    def train(self, streams: Iterable[np.ndarray], learning_rate: float) -> int:
        """Run one epoch of truncated backpropagation with Adam and return the token count."""
        moment1, moment2 = np.zeros((2, len(self.weights)), self.weights.dtype)
        n_tokens = steps = 0
        for stream in streams:
            n_tokens += len(stream)
            seq_len = max(
                self.shape.window * _UPDATES_PER_STREAM, len(stream) // _MAX_LANES + 1
            )
            starts = np.arange(0, len(stream), seq_len)
            state = self._blank_state(len(starts))
            for indices, mask in self._windows(starts, len(stream)):
                inputs = stream[indices - 1]
                targets = stream[indices]
                _, gradient, state = self.loss(
                    inputs, targets, mask, state[:, : indices.shape[1]]
                )
                steps += 1
                moment1 += 0.1 * (gradient - moment1)
                moment2 += 0.01 * (gradient * gradient - moment2)
                scale = np.sqrt(moment2 / (1 - 0.99**steps)) + 1e-4
                self.weights -= learning_rate / (1 - 0.9**steps) * moment1 / scale
        return n_tokens

    def loss(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's mean loss where `mask` is true, its gradient, and the next state."""
        gradient = np.zeros_like(self.weights)
        grads = self.shape.parts(gradient)
        states, cache = self._forward(inputs, state)
        log_p, feature_grads = self._predict(
            _build_features(states, mask), targets[mask], grads
        )
        state_grads = np.zeros((*mask.shape, self.shape.hidden), gradient.dtype)
        state_grads[mask] = feature_grads[:, :-1]
        self._backward(inputs, cache, state_grads.transpose(0, 2, 1), grads)
        return -log_p.mean(), gradient / len(log_p), states[-1]

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, batch_size), self.weights.dtype)

    def _windows(
        self, starts: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield stream indices and a validity mask, shaped (step, batch), longest sequence first."""
        lengths = np.diff(starts, append=size)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        for offset in range(0, lengths[0], self.shape.window):
            n_active = np.count_nonzero(lengths > offset)
            steps = np.arange(offset, min(offset + self.shape.window, lengths[0]))[
                :, None
            ]
            yield np.minimum(starts[:n_active] + steps, size - 1), steps < lengths[
                :n_active
            ]

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return hidden states shaped (step, hidden, batch) and the cache for the backward pass."""
        size, params = self.shape.hidden, self._parts
        embedded = params["embedding"].take(inputs, axis=0)
        gates = params["input"] @ embedded.transpose(0, 2, 1)
        gates += params["bias"]
        carry_mask = (inputs != END_TOKEN).astype(state.dtype)
        prev_states, candidate_proj, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, gate in enumerate(gates):
            state = np.multiply(state, carry_mask[step], out=prev_states[step])
            h_proj = params["recurrent"] @ state
            candidate_proj[step] = h_proj[2 * size :]
            gate[: 2 * size] = 0.5 + 0.5 * np.tanh(
                0.5 * (gate[: 2 * size] + h_proj[: 2 * size])
            )
            update, reset, candidate = gate.reshape(3, size, -1)
            np.tanh(candidate + reset * candidate_proj[step], out=candidate)
            state = np.add(candidate, update * (state - candidate), out=states[step])
        return states, (embedded, gates, prev_states, candidate_proj, carry_mask)

    def _backward(
        self, inputs: np.ndarray, cache: tuple, state_grads: np.ndarray, grads: dict
    ):
        size, params = self.shape.hidden, self._parts
        embedded, gates, prev_states, candidate_proj, carry_mask = cache
        embedded_grads = np.empty((size, *inputs.shape), gates.dtype)
        gate_grads = np.empty_like(gates[0])
        update_grad, reset_grad, candidate_grad = gate_grads.reshape(3, size, -1)
        grad = np.zeros_like(prev_states[0])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, size, -1)
            grad += state_grads[step]
            gated_grad = grad * (1 - update)
            np.multiply(
                gated_grad * update, prev_states[step] - candidate, out=update_grad
            )
            np.multiply(gated_grad, 1 - candidate * candidate, out=candidate_grad)
            np.multiply(
                candidate_grad * candidate_proj[step],
                reset * (1 - reset),
                out=reset_grad,
            )
            grads["input"] += gate_grads @ embedded[step]
            grads["bias"] += gate_grads.sum(axis=1, keepdims=True)
            embedded_grads[:, step] = params["input"].T @ gate_grads
            candidate_grad *= reset
            grads["recurrent"] += gate_grads @ prev_states[step].T
            grad = (grad * update + params["recurrent"].T @ gate_grads) * carry_mask[
                step
            ]
        tokens = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(embedded_grads):
            grads["embedding"][:, unit] = np.bincount(
                tokens, values.ravel(), self.shape.tokens
            )

    def _predict(
        self, features: np.ndarray, targets: np.ndarray, grads: dict | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log-probabilities of `targets` and the gradients for `features`.

        Output layer gradients are accumulated into `grads`. If it is None, no gradients are returned.
        """
        class_output = self._parts["class_output"]
        word_output = self._parts["word_output"]
        classes = self._class_of[targets]
        class_errors = class_output @ features.T
        log_p = _log_softmax_with_gradients(class_errors, classes)

        order = np.argsort(classes, kind="stable")
        offsets = np.searchsorted(
            classes[order], np.arange(self.shape.word_classes + 1)
        )
        vocab_rows = order[: offsets[-1]]
        groups = [slice(*bounds) for bounds in pairwise(offsets)]
        word_features = features.take(vocab_rows, axis=0)
        word_errors = np.empty((self.shape.class_size, len(vocab_rows)), features.dtype)
        for output, group in zip(word_output, groups):
            word_errors[:, group] = output @ word_features[group].T
        log_p[vocab_rows] += _log_softmax_with_gradients(
            word_errors, targets[vocab_rows] % self.shape.class_size
        )
        if grads is None:
            return log_p, None

        grads["class_output"] += class_errors @ features
        feature_grads = class_errors.T @ class_output
        for output, output_grads, group in zip(
            word_output, grads["word_output"], groups
        ):
            output_grads += word_errors[:, group] @ word_features[group]
            word_features[group] = word_errors[:, group].T @ output
        feature_grads[vocab_rows] += word_features
        return log_p, feature_grads


def _build_features(states: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one row per hidden state selected by `mask`, with a trailing 1 for the bias."""
    features = np.ones((*mask.shape, states.shape[1] + 1), states.dtype)
    features[..., :-1] = states.transpose(0, 2, 1)
    return features.reshape(mask.size, -1).compress(mask.ravel(), axis=0)


def _log_softmax_with_gradients(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log-probability and overwrite `logits` with loss gradients."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / totals
    logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(totals)
