"""Batched inference for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Emission scores have one row per state and one column per token. ``transitions[a, b]`` is the score of moving from
state ``a`` to state ``b``, and every sequence starts with an implicit transition from state 0.
"""

from itertools import pairwise

import numpy as np

from footfall.llm.batches import lengths_to_offsets


class PackedSequences:
    """Packs sequences in time-major order, longest first, so that each time step is a contiguous column slice.

    ``tokens[c]`` is the index of column ``c``'s token in the concatenated sequences, and ``columns`` is the inverse
    permutation.
    """

    def __init__(self, lengths: np.ndarray):
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        time_steps = np.arange(lengths.sum()) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        offsets = lengths_to_offsets(np.bincount(time_steps))
        self.columns = offsets[time_steps] + np.repeat(ranks, lengths)
        self.tokens = np.empty_like(self.columns)
        self.tokens[self.columns] = np.arange(len(time_steps))
        spans = list(pairwise(offsets.tolist()))
        self._first = slice(*spans[0]) if spans else slice(0)
        # For each time step after the first: the previous and current column slices of its active sequences.
        self._links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(spans)
        ]

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the state of each column on the highest-scoring path through its sequence."""
        scores = emissions.copy()
        transition_scores = transitions[:, :, None]
        scores[:, self._first] += transition_scores[0]
        for prev, curr in self._links:
            scores[:, curr] += (scores[:, None, prev] + transition_scores).max(axis=0)
        states = scores.argmax(axis=0)
        for prev, curr in reversed(self._links):
            states[prev] = (
                scores[:, prev] + transitions.take(states[curr], axis=1)
            ).argmax(axis=0)
        return states

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-column state marginals and expected transition counts with the forward-backward algorithm."""
        exp_emissions = np.exp(emissions - emissions.max(axis=0))
        exp_transitions = np.exp(transitions)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        forward[:, self._first] = _normalize(
            exp_emissions[:, self._first] * exp_transitions[0][:, None]
        )
        for prev, curr in self._links:
            forward[:, curr] = _normalize(
                exp_emissions[:, curr] * (exp_transitions.T @ forward[:, prev])
            )
        counts = np.zeros_like(exp_transitions)
        for prev, curr in reversed(self._links):
            message = exp_emissions[:, curr] * backward[:, curr]
            message /= (forward[:, prev] * (exp_transitions @ message)).sum(axis=0)
            backward[:, prev] = exp_transitions @ message
            counts += exp_transitions * (forward[:, prev] @ message.T)
        marginals = forward * backward
        counts[0] += marginals[:, self._first].sum(axis=1)
        return marginals, counts

    def count_transitions(self, states: np.ndarray, n_states: int) -> np.ndarray:
        """Count the occurrences of each transition, given the state of each column."""
        prev_states = np.zeros_like(states)
        counts = np.zeros((n_states, n_states))
        for prev, curr in self._links:
            prev_states[curr] = states[prev]
        np.add.at(counts, (prev_states, states), 1)
        return counts


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
