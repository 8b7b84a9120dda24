"""Batch byte-pair encoding of words in a single depth-first traversal of their trie.

Two properties make the encoding of a prefix reusable (Berglund and van der Merwe, 2023). First,
dropping the last token of an encoding gives the encoding of the remaining prefix. Second, a token
sequence is a valid encoding if and only if every adjacent pair is *compatible*, meaning that no
merge would cross their boundary. Each trie node therefore stores only its *last token*: among the
tokens ending at that node, the one compatible with the last token of the preceding prefix. Common
prefixes are encoded only once.

Words are sequences of *symbols*: byte values, with 256 added to the last byte of the word.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np

from cobasket.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

WORD_END = 256

# A pair of token ids is packed into one integer, with the left id shifted by this many bits.
_ID_BITS = 32

# The token pair compatibility cache is cleared once it exceeds this many entries.
_MAX_CACHE_ENTRIES = 300_000


class _Trie(NamedTuple):
    """Trie nodes in depth-first order, and the terminal node of each word."""

    symbols: np.ndarray
    depths: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of(cls, words: Sequence[bytes]) -> Self:
        """Build a trie from distinct words.

        In sorted order, each word adds the nodes after its common prefix with the previous word.
        """
        order = sorted(range(len(words)), key=[word[:-1] for word in words].__getitem__)
        sorted_words = [words[index] for index in order]
        lengths = np.fromiter(map(len, sorted_words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        symbols = np.frombuffer(b"".join(sorted_words), np.uint8).astype(np.int64)
        symbols[offsets[1:] - 1] += WORD_END
        depths = concat_ranges(np.ones_like(lengths), lengths)
        word_idx = lengths_to_parent_indices(lengths)
        prev_word_pos = np.arange(len(symbols)) - lengths[word_idx - 1]
        n_mismatches = lengths_to_offsets(
            (symbols != symbols.take(prev_word_pos, mode="clip")) | (word_idx == 0)
        )
        is_new = n_mismatches[1:] > n_mismatches[offsets[word_idx]]
        word_nodes = np.empty_like(lengths)
        word_nodes[order] = np.cumsum(is_new)[offsets[1:] - 1] - 1
        return cls(symbols[is_new], depths[is_new], word_nodes)


class TrieEncoder:
    """A BPE encoder built from ``(left, right, merged)`` token id triples in priority order."""

    def __init__(
        self, symbol_ids: Mapping[int, int], merges: Sequence[tuple[int, ...]]
    ) -> None:
        self._ranks = {
            left << _ID_BITS | right: n for n, (left, right, _) in enumerate(merges)
        }
        self._origins = dict.fromkeys(symbol_ids.values(), (-1, -1, -1))
        id_to_text = {token: chr(symbol) for symbol, token in symbol_ids.items()}
        for rank, (left, right, token) in enumerate(merges):
            # Skip merges whose inputs can never be adjacent, since their token is unreachable.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right, rank)
            ):
                self._origins[token] = (rank, left, right)
                id_to_text[token] = id_to_text[left] + id_to_text[right]
        self._tokens = {text: token for token, text in id_to_text.items()}
        self._beginnings = {s[:end] for s in self._tokens for end in range(len(s) + 1)}
        self._states: dict[str, tuple[int, tuple, str]] = {}
        self._moves: dict[int, tuple[int, tuple, str]] = {}
        self._apart: dict[int, bool] = {}

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct, non-empty words into a flat token id array and per-word offsets."""
        trie = _Trie.of(words)
        last_tokens, previous_nodes = self._walk(trie)
        steps = []
        nodes = trie.word_nodes
        word_idx = np.arange(len(words))
        counts = np.zeros(len(words), np.int64)
        while len(nodes):
            steps.append((word_idx, last_tokens[nodes]))
            counts[word_idx] += 1
            nodes = previous_nodes[nodes]
            nodes, word_idx = nodes[nodes >= 0], word_idx[nodes >= 0]
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for from_end, (word_idx, tokens) in enumerate(steps, start=1):
            ids[offsets[word_idx + 1] - from_end] = tokens
        return ids, offsets

    def _walk(self, trie: _Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last token and the node preceding that token (-1 for the root)."""
        if len(self._apart) > _MAX_CACHE_ENTRIES:
            self._apart.clear()
        pair_cache = self._apart
        transitions = self._moves
        n_merges = len(self._ranks)
        # Track the path from the root to the current node, indexed by depth.
        height = trie.depths.max(initial=0) + 1
        states = [self._state("")] * height
        tokens = [0] * height
        nodes = [-1] * height
        last_tokens, previous_nodes = [], []
        for node, (symbol, depth) in enumerate(
            zip(trie.symbols.tolist(), trie.depths.tolist())
        ):
            base_offset, _, suffix = states[depth - 1]
            if (state := transitions.get(base_offset + symbol)) is None:
                state = transitions[base_offset + symbol] = self._state(
                    suffix + chr(symbol)
                )
            for token, length in state[1]:
                # The single-symbol token is tried last and must be correct if no longer token is.
                if length == depth or length == 1:
                    break
                prev_token = tokens[depth - length]
                pair = prev_token << _ID_BITS | token
                if (is_compatible := pair_cache.get(pair)) is None:
                    is_compatible = pair_cache[pair] = self._stay_apart(
                        prev_token, token, n_merges
                    )
                if is_compatible:
                    break
            states[depth], tokens[depth], nodes[depth] = state, token, node
            last_tokens.append(token)
            previous_nodes.append(nodes[depth - length])
        return np.array(last_tokens, np.int32), np.array(previous_nodes, np.int64)

    def _state(self, suffix: str) -> tuple[int, tuple, str]:
        """Return a state of the lazily built Aho-Corasick automaton over the tokens.

        A state holds its base offset in the transition table, the matching ``(token, length)``
        pairs (longest first), and the longest suffix of the path that is a prefix of some token.
        """
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in self._states:
            suffixes = (suffix[start:] for start in range(len(suffix)))
            tokens = tuple(
                (self._tokens[s], len(s)) for s in suffixes if s in self._tokens
            )
            self._states[suffix] = (len(self._states) * 2 * WORD_END, tokens, suffix)
        return self._states[suffix]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked before ``rank_limit`` crosses the boundary of two tokens.

        Undoes the merges that produced the tokens in reverse order. A cross-boundary merge would
        have applied if it ranks before the merge that consumed one of its inputs. Ties go to the
        leftmost merge.
        """
        ranks, origins = self._ranks, self._origins
        while ranks.get(left << _ID_BITS | right, rank_limit) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False
