"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

A *state* is a history seen in training. An *arc* consumes one token, is weighted by its smoothed
log10 probability and leads to the longest history that is a state. A state with no arc for the
token follows its *failure arc*, which consumes nothing, adds the backoff weight and drops the
oldest word from the history.

Each task builds only the part of the automaton that is reachable from its own texts.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cobasket.llm.arrays import hash_binary_values, mix_hashes, split_words

# The empty history. It has an arc for every token, including out-of-vocabulary tokens.
_ROOT = 0

# The token stream is scored in vectorized lanes of this many tokens each.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002), which requires only counts.

    Unigram counts get a pseudocount of ``added``, with one extra shared by all unknown tokens. A
    history seen ``c`` times assigns ``trust * c / (c + prior)`` of the probability mass to its
    observed continuations and backs off to the next shorter history for the rest.
    """

    added: float = 0.1
    prior: float = 100.0
    trust: float = 0.5


class Ngrams(NamedTuple):
    """Texts as a single token stream, with its distinct n-grams assigned IDs by ascending length.

    ID 0 is the empty n-gram, and each token is stored as its unigram ID. The end-of-sequence (EOS)
    token follows each text and also starts the stream, so it is the history of every first word.
    """

    tokens: np.ndarray
    ends: np.ndarray  # positions of the EOS tokens in the stream
    levels: list[int]  # offsets of the n-grams of each order, starting with unigrams
    keys: np.ndarray  # hash of each n-gram; odd if and only if it is a unigram
    counts: np.ndarray  # count of each n-gram in this batch's training texts
    histories: np.ndarray  # ID of each n-gram with its last token removed
    suffixes: np.ndarray  # ID of each n-gram with its first token removed
    labels: np.ndarray  # last token of each n-gram

    @classmethod
    def of(cls, texts: pa.Array, is_training: np.ndarray, order: int) -> Self:
        """Extract n-grams of up to ``order`` tokens from the ASCII-lowercased texts."""
        words = split_words(pc.ascii_lower(texts))
        codes, vocab = words.coded()
        eos_id = 1
        tokens = np.insert(codes + eos_id + 1, words.offsets, eos_id)
        ends = words.offsets + np.arange(len(words.offsets))
        train_mask = np.concatenate([[False], np.repeat(is_training, np.diff(ends))])

        keys = np.concatenate(
            [np.array([0, 1], np.uint64), hash_binary_values(vocab) | 1]
        )
        counts = np.bincount(tokens[train_mask], minlength=len(keys))
        roots = np.full(len(keys), _ROOT)
        table, levels = [keys, counts, roots, roots, np.arange(len(keys))], [
            1,
            len(keys),
        ]
        ending_at = tokens.copy()
        positions = np.arange(1, len(tokens))
        for _ in range(order - 1):
            keys = table[0]
            hashes = (
                mix_hashes(
                    mix_hashes(keys[ending_at[positions - 1]]) + keys[tokens[positions]]
                )
                << 1
            )
            new_keys, inverse = np.unique(hashes, return_inverse=True)
            seen_at = np.empty(len(new_keys), np.int64)
            seen_at[inverse] = positions
            counts = np.bincount(
                inverse[train_mask[positions]], minlength=len(new_keys)
            )
            rows = [
                new_keys,
                counts,
                ending_at[seen_at - 1],
                ending_at[seen_at],
                tokens[seen_at],
            ]
            table = [np.concatenate(pair) for pair in zip(table, rows)]
            ending_at[positions] = levels[-1] + inverse
            levels.append(len(table[0]))
            positions = positions[tokens[positions] != eos_id] + 1
        return cls(tokens, ends, levels, *table)


class BackoffAutomaton(NamedTuple):
    """A backoff n-gram automaton whose states and arcs use the IDs of their n-grams."""

    arcs: (
        pd.Index
    )  # keys of the existing arcs: source state * number of n-grams + token
    arc_numbers: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray
    longest_history: int

    @classmethod
    def of(
        cls,
        ngrams: Ngrams,
        counts: np.ndarray,
        n_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ) -> Self:
        """Build the automaton from corpus-wide n-gram counts, token count and vocabulary size."""
        histories = ngrams.histories
        suffixes = ngrams.suffixes
        n_unigrams = ngrams.levels[1]
        mass_per_count = smoothing.trust / (counts + smoothing.prior)
        backoffs = 1 - mass_per_count * counts
        probabilities = (counts + smoothing.added) / (
            n_tokens + smoothing.added * (vocab_size + 1)
        )

        # Highest-order n-grams are never histories, and EOS resets the history.
        is_state = counts > 0
        is_state[n_unigrams:] &= ngrams.labels[n_unigrams:] != ngrams.tokens[0]
        is_state[ngrams.levels[-2] :] = False
        targets = np.where(is_state, np.arange(len(counts)), _ROOT)
        for level in (slice(*bounds) for bounds in pairwise(ngrams.levels[1:])):
            history = histories[level]
            suffix = suffixes[level]
            discounted_probs = mass_per_count[history] * counts[level]
            probabilities[level] = (
                discounted_probs + backoffs[history] * probabilities[suffix]
            )
            targets[level] = np.where(is_state[level], targets[level], targets[suffix])

        arc_ids = np.flatnonzero((counts > 0) | (histories == _ROOT))
        arcs = pd.Index(histories[arc_ids] * len(counts) + ngrams.labels[arc_ids])
        weights = np.log10(probabilities)
        failure_weights = np.log10(backoffs[: ngrams.levels[-2]])
        longest_history = len(ngrams.levels) - 2
        return cls(
            arcs, arc_ids, weights, targets, failure_weights, suffixes, longest_history
        )

    def read(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token from each state and return the next states and their path weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            matches = self.arcs.get_indexer(
                states[pending] * len(self.targets) + tokens[pending]
            )
            done = pending[matches >= 0]
            arc_ids = self.arc_numbers[matches[matches >= 0]]
            weights[done] += self.weights[arc_ids]
            states[done] = self.targets[arc_ids]
            pending = pending[matches < 0]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Score a token stream from left to right, returning each token's log10 probability.

        A state depends only on the last ``longest_history`` tokens, so warming up a lane on that
        many preceding tokens exactly reproduces the previous lane's final state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        weights = np.empty((_LANE_TOKENS, len(lane_starts)))
        for step in range(-self.longest_history, 0):
            states, _ = self.read(states, tokens.take(lane_starts + step, mode="clip"))
        for step in range(_LANE_TOKENS):
            states, weights[step] = self.read(
                states, tokens.take(lane_starts + step, mode="clip")
            )
        return weights.T.ravel()[: len(tokens)]
