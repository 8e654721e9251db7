"""Per-task hidden Markov model computations: log-likelihoods and expected counts for a batch of sequences.

Sequences are packed by time step, longest first, so each step is one matrix product over all active sequences.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from touchline.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

# Pseudocount per symbol, distributed across states by their overall occupancy. Prevents rare words from getting
# zero probability in states where they were never observed.
PRIOR_PSEUDOCOUNT = 2.0


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the symbols in time-major order, each symbol's packed index, and the offsets of the time steps."""
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(
        length_ranks, lengths
    )
    packed = np.empty(len(symbols), np.intp)
    packed[packed_indices] = symbols
    return packed, packed_indices, step_offsets.tolist()


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition (row state to column state) and emission (symbol by state) probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def at_random(cls, frequencies: np.ndarray, states: int, seed: int) -> Self:
        """Initialize a model with sticky transitions and randomly perturbed symbol frequencies as emissions."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), states)
        )
        transitions = 0.98 * np.eye(states) + 0.02 / states
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int) -> Self:
        """Run the M-step: estimate the parameters from summed `expected_counts`."""
        (initial_counts,), transition_counts, emission_counts = np.split(
            counts.reshape(-1, states), [1, 1 + states]
        )
        occupancy = (emission_counts.sum(axis=0) + 1) / (emission_counts.sum() + states)
        totals = emission_counts.sum(axis=1, keepdims=True)
        emissions = (
            (totals + 0.1)
            * (emission_counts + PRIOR_PSEUDOCOUNT * occupancy)
            / (totals + PRIOR_PSEUDOCOUNT)
        )
        transitions = (transition_counts + 1) / (transition_counts + 1).sum(
            axis=1, keepdims=True
        )
        return cls(
            (initial_counts + 1) / (initial_counts + 1).sum(),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @property
    def size(self) -> int:
        """The number of parameters, which is also the length of the `expected_counts` vector."""
        return self.initial.size + self.transitions.size + self.emissions.size

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalized over all state paths."""
        packed, packed_indices, step_offsets = _pack_sequences(symbols, offsets)
        _, scales = self._forward(packed, step_offsets, np.float64)
        return row_sums(np.log10(scales)[packed_indices], offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step: return the expected initial state, transition and emission counts as one flat vector."""
        packed, _, step_offsets = _pack_sequences(symbols, offsets)
        posteriors, _ = self._forward(packed, step_offsets, np.float32)
        transitions = self.transitions.astype(np.float32)
        transition_sums = np.zeros_like(self.transitions)
        # The backward pass turns filtered posteriors (given a prefix) into smoothed ones (given the full sequence).
        for prev, start, stop in reversed(
            list(zip(step_offsets, step_offsets[1:], step_offsets[2:], strict=False))
        ):
            active = posteriors[prev : prev + stop - start]
            correction = posteriors[start:stop] / active.dot(transitions)
            transition_sums += active.T.dot(correction)
            active *= correction.dot(transitions.T)
        emission_counts = np.stack(
            [np.bincount(packed, probs, len(self.emissions)) for probs in posteriors.T],
            axis=1,
        )
        initial_counts = posteriors[: np.count_nonzero(np.diff(offsets))].sum(
            axis=0, dtype=float
        )
        return np.concatenate(
            [
                initial_counts,
                (transition_sums * self.transitions).ravel(),
                emission_counts.ravel(),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int], dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward algorithm, returning filtered posteriors and P(symbol | preceding symbols)."""
        posteriors = self.emissions.astype(dtype).take(symbols, axis=0)
        transitions = self.transitions.astype(dtype)
        scales = np.empty(len(symbols), dtype)
        ones = np.ones_like(transitions)
        predicted = self.initial[None].astype(dtype)
        for start, stop in pairwise(step_offsets):
            alpha = posteriors[start:stop]
            alpha *= predicted[: stop - start]
            sums = alpha.dot(ones)
            alpha /= sums
            scales[start:stop] = sums[:, 0]
            predicted = alpha.dot(transitions)
        return posteriors, scales
