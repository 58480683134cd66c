"""A small gated recurrent network (Cho et al., 2014) over numbered units, for use inside tasks.

The output is factored by class (Goodman, 2001): one softmax over the classes, and one over the
members of the target's class, both given the state. Unit u is member u % members of class
u // members. Unit 0 ends a document, and the state is zero when a document begins.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortrank.llm.batches import lengths_to_offsets

END = 0

_MAX_LANES = 256
_MIN_UPDATES = 256
_SCORED_TOKENS_PER_WINDOW = 4096


class Weights(NamedTuple):
    """Views of one flat vector. The three gates are in the order reset, update, candidate."""

    embedding: np.ndarray
    inward: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """The size of the state and of the output, and how many steps a gradient reaches back."""

    hidden: int = 16
    classes: int = 16
    members: int = 32
    window: int = 16

    @property
    def units(self) -> int:
        """How many different tokens the network tells apart."""
        return self.classes * self.members

    def views(self, vector: np.ndarray) -> Weights:
        """The weights that a flat vector holds."""
        shapes = self._shapes()
        parts = np.split(
            vector, lengths_to_offsets([np.prod(shape) for shape in shapes])[1:-1]
        )
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial(self, unit_counts: np.ndarray) -> np.ndarray:
        """A vector of weights that predicts each unit by its frequency alone."""
        size = sum(np.prod(shape) for shape in self._shapes())
        vector = (
            np.random.default_rng(0)
            .normal(0, self.hidden**-0.5, size)
            .astype(np.float32)
        )
        weights = self.views(vector)
        counts = unit_counts.reshape(self.classes, self.members, 1)
        weights.gate_bias[:] = weights.to_class[:] = weights.to_member[:] = 0
        # The update gate starts out keeping most of the state.
        weights.gate_bias[1] = 0.5
        weights.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        weights.member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return vector

    def _shapes(self) -> list[tuple[int, ...]]:
        size = self.hidden
        classes = self.classes
        members = self.members
        gates = [(3, size, size), (3, size, size), (3, 1, size)]
        outputs = [
            (classes, size),
            (classes, 1),
            (classes, members, size),
            (classes, members, 1),
        ]
        return [(self.units, size), *gates, *outputs]


class Trainer:
    """Improves a vector of weights by truncated backpropagation through time, with Adam."""

    def __init__(self, network: Network, vector: np.ndarray, rate: float) -> None:
        self.vector = vector.copy()
        self._network = network
        self._rate = rate
        self._steps = 0
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(vector)), vector.dtype
        )
        self._weights, self._slopes = network.views(self.vector), network.views(
            self._gradient
        )

    def learn(self, units: np.ndarray) -> None:
        """Take one pass over documents laid end to end, in lanes that advance side by side."""
        window = self._network.window
        lanes = int(np.clip(len(units) // (window * _MIN_UPDATES), 1, _MAX_LANES))
        # The last lane is filled up from the beginning.
        shape = (lanes, -(-len(units) // lanes))
        targets = np.resize(units, shape).T
        inputs = np.resize(np.roll(units, 1), shape).T
        state = np.zeros((lanes, self._network.hidden), self.vector.dtype)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            state = backpropagate(
                self._weights, self._slopes, inputs[steps], targets[steps], state
            )
            self._update(self._gradient / (window * lanes))

    def _update(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        spread = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-4
        self.vector -= self._rate / (1 - 0.9**self._steps) * self._mean / spread


def log_likelihoods(
    weights: Weights, units: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log probability of each document, whose units end with ``END``.

    All documents advance together, window by window, and each carries its state to its end.
    """
    lengths = np.diff(offsets)
    inputs = np.roll(units, 1)
    table = _build_gate_table(weights)
    totals = np.zeros(len(lengths))
    active = np.arange(len(lengths))
    state = np.zeros((len(active), table.shape[1]), table.dtype)
    done = 0
    while len(active):
        stop = min(
            done + _SCORED_TOKENS_PER_WINDOW // len(active) + 1, lengths[active].max()
        )
        steps = np.arange(done, stop)[:, None]
        places = offsets[active] + np.minimum(steps, lengths[active] - 1)
        states, _ = _recurrent_forward(weights, table, inputs[places], state)
        chances, _ = _output_forward(
            weights, states.reshape(places.size, -1), units[places].ravel()
        )
        within = steps < lengths[active]
        totals[active] += chances.reshape(places.shape).sum(0, np.float64, where=within)
        goes_on = lengths[active] > stop
        active = active[goes_on]
        state = states[-1][goes_on]
        done = stop
    return totals


def backpropagate(
    weights: Weights,
    slopes: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Write the gradient of a window's negative log likelihood to ``slopes``; return the state."""
    states, through_time = _recurrent_forward(
        weights, _build_gate_table(weights), inputs, state
    )
    _, through_output = _output_forward(
        weights, states.reshape(inputs.size, -1), targets.ravel()
    )
    through_time(through_output(slopes).reshape(states.shape), slopes)
    return states[-1]


def _build_gate_table(weights: Weights) -> np.ndarray:
    """What each unit adds to each gate, with a row per gate and unit."""
    table = weights.embedding @ weights.inward + weights.gate_bias
    return table.reshape(-1, table.shape[2])


def _recurrent_forward(
    weights: Weights, table: np.ndarray, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """The states after each step of each lane, and the function that propagates back."""
    units, size = weights.embedding.shape
    gates = table.take(inputs[:, None, :] + units * np.arange(3)[:, None], axis=0)
    befores, recalled, states = np.empty((3, *inputs.shape, size), table.dtype)
    begins = inputs == END
    restarts = begins.any(axis=1).tolist()
    for step, (reset, update, candidate) in enumerate(gates):
        before, switches = befores[step], gates[step, :2]
        before[:] = state
        if restarts[step]:
            before[begins[step]] = 0
        from_state = before @ weights.recurrent
        recalled[step] = from_state[2]
        # A gate is (1 + tanh(x)) / 2, the logistic function of 2x.
        switches += from_state[:2]
        np.tanh(switches, out=switches)
        switches += 1
        switches *= 0.5
        candidate += reset * from_state[2]
        np.tanh(candidate, out=candidate)
        state = np.add(candidate, update * (before - candidate), out=states[step])

    def through_time(state_slopes: np.ndarray, slopes: Weights) -> None:
        gate_slopes = np.empty((3, *states.shape), table.dtype)
        backward = np.ascontiguousarray(weights.recurrent.transpose(0, 2, 1))
        slope = slopes.recurrent[:] = 0
        for step in reversed(range(len(gates))):
            reset, update, candidate = gates[step]
            slope = slope + state_slopes[step]
            kept = slope * update
            replaced = slope - kept
            of_candidate = replaced * (1 - candidate * candidate)
            own = gate_slopes[:, step]
            np.multiply(of_candidate, reset, out=own[2])
            np.multiply(own[2] * recalled[step], 2 - 2 * reset, out=own[0])
            np.multiply(2 * replaced, states[step] - candidate, out=own[1])
            slopes.recurrent[:] += befores[step].T @ own
            slope = kept + (own @ backward).sum(axis=0)
            own[2] = of_candidate
            if restarts[step]:
                slope[begins[step]] = 0
        flat = gate_slopes.reshape(3, -1, size)
        seen = inputs.ravel().astype(np.intp)
        slopes.gate_bias[:] = np.ones((1, len(seen)), flat.dtype) @ flat
        slopes.inward[:] = weights.embedding.take(seen, axis=0).T @ flat
        of_embeddings = (
            flat @ np.ascontiguousarray(weights.inward.transpose(0, 2, 1))
        ).sum(axis=0)
        cells = np.arange(units * size).reshape(units, size).take(seen, axis=0)
        slopes.embedding.flat = np.bincount(
            cells.ravel(), of_embeddings.ravel(), units * size
        )

    return states, through_time


def _output_forward(
    weights: Weights, states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """The log probability of each target, and the function that propagates back to the states."""
    class_count, member_count, _ = weights.to_member.shape
    order = np.argsort(targets, kind="stable")
    original = np.empty_like(order)
    original[order] = np.arange(len(order))
    classes, members = np.divmod(targets[order].astype(np.intp), member_count)
    states = states.take(order, axis=0)
    bounds = np.searchsorted(classes, np.arange(class_count + 1)).tolist()
    runs = [slice(start, stop) for start, stop in pairwise(bounds)]

    by_class = weights.to_class @ states.T + weights.class_bias
    by_member = np.empty((member_count, len(states)), states.dtype)
    for each, run in enumerate(runs):
        by_member[:, run] = (
            weights.to_member[each] @ states[run].T + weights.member_bias[each]
        )
    chances = _softmax(by_class, classes) + _softmax(by_member, members)

    def through_output(slopes: Weights) -> np.ndarray:
        slopes.to_class[:] = by_class @ states
        slopes.class_bias[:, 0] = by_class.sum(axis=1)
        state_slopes = by_class.T @ weights.to_class
        for each, run in enumerate(runs):
            errors = by_member[:, run]
            slopes.to_member[each] = errors @ states[run]
            slopes.member_bias[each, :, 0] = errors.sum(axis=1)
            state_slopes[run] += errors.T @ weights.to_member[each]
        return state_slopes.take(original, axis=0)

    return chances[original], through_output


def _softmax(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Each column's log probability of its chosen row. The scores become that loss's gradient."""
    cells = chosen * len(chosen) + np.arange(len(chosen))
    flat = scores.reshape(-1)
    scores -= scores.max(axis=0)
    own = flat[cells]
    totals = np.exp(scores, out=scores).sum(axis=0)
    scores *= 1 / totals
    flat[cells] -= 1
    return own - np.log(totals)
