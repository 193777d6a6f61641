"""Vectorized byte-pair encoding (BPE): match greedily, verify, and fall back to exact merging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from rowferry.llm.arrays import lengths_to_offsets, run_starts, expand_ranges

_NO_MERGE_RANK = np.iinfo(np.int32).max


def build_merge_tables(
    vocabulary: Mapping[str, int], merges: Sequence, word_suffix: str | None
) -> dict:
    """Build the `Merges` constructor arguments as plain arrays that can be sent to executors."""
    vocab_size = max(vocabulary.values()) + 1
    word_suffix = word_suffix or ""
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
    rules = [[vocabulary[token] for token in (*pair, "".join(pair))] for pair in pairs]
    left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
    token_ranks = np.full(vocab_size, -1)
    ranks = np.arange(len(merged_ids))
    token_ranks[merged_ids] = ranks
    if (token_ranks[merged_ids] != ranks).any() or (
        np.maximum(token_ranks[left_ids], token_ranks[right_ids]) >= ranks
    ).any():
        raise ValueError("each merge must make a new token out of earlier ones")

    characters = [token for token in vocabulary if len(token) == 1]
    symbols = np.full((2, max(map(ord, characters)) + 2), -1)
    for character in characters:
        symbols[:, ord(character)] = vocabulary[character], vocabulary.get(
            character + word_suffix, -1
        )

    token_symbols = {token: (token,) for token in symbols[symbols >= 0].tolist()}
    for left, right, token in rules:
        if left in token_symbols and right in token_symbols:
            token_symbols[token] = token_symbols[left] + token_symbols[right]
    # Build a trie of symbol sequences, where edge i leads to node i and the root is -1.
    edges, terminals = {}, {}
    for token, sequence in token_symbols.items():
        node = -1
        for symbol in sequence:
            node = edges.setdefault(node * vocab_size + symbol, len(edges))
        terminals[node] = token
    token_at = np.array([terminals.get(node, -1) for node in range(len(edges))])
    steps = np.array([left_ids, right_ids, merged_ids])
    trie = {"edges": np.array(list(edges)), "token_at": token_at}
    return {"steps": steps, "born": token_ranks, "symbols": symbols} | trie


class Merges:
    """A vocabulary's BPE merge rules and token trie.

    `steps` holds the (left, right, merged) token ids in rank order. `born` maps each token to the
    rank of the merge that creates it, or -1 if there is none.
    """

    def __init__(
        self,
        steps: np.ndarray,
        born: np.ndarray,
        symbols: np.ndarray,
        edges: np.ndarray,
        token_at: np.ndarray,
    ):
        self._lefts, self._rights, merged_ids = steps
        self._born = born
        self._symbols = symbols
        self._size = len(born)
        pair_keys = self._lefts * self._size + self._rights
        self._pairs = pd.Index(pair_keys)
        self._edges = pd.Index(edges)
        self._made = merged_ids
        # Exclude a token from greedy matching if its own text does not encode to it.
        is_valid = np.ones(self._size + 1, bool)
        is_valid_merge = self.are_compatible(
            self._lefts, self._rights, born[merged_ids]
        )
        while (is_valid[merged_ids] != is_valid_merge).any():
            is_valid[merged_ids] = is_valid_merge
            is_valid_merge = (
                is_valid_merge & is_valid[self._lefts] & is_valid[self._rights]
            )
        self._token_at = np.where(is_valid[token_at], token_at, -1)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word token counts. Unknown characters are dropped."""
        symbols, offsets = self.spell(words)
        proposed = self.propose(symbols, offsets)
        starts = np.flatnonzero(proposed >= 0)
        tokens = proposed[starts]
        word_idx = np.searchsorted(offsets, starts, "right") - 1
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        fallback_idx = np.unique(
            word_idx[
                pair_idx[~self.are_compatible(tokens[pair_idx], tokens[pair_idx + 1])]
            ]
        )

        lengths = np.diff(offsets)[fallback_idx]
        positions = expand_ranges(offsets[fallback_idx], lengths)
        proposed[positions] = self.merge(symbols[positions], lengths)
        starts = np.flatnonzero(proposed >= 0)
        return proposed[starts], np.diff(np.searchsorted(starts, offsets))

    def spell(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split words into single-character tokens; return the token ids and word offsets."""
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, words), int))
        is_last = np.zeros(len(code_points) + 1, np.intp)
        is_last[offsets] = 1
        symbols = self._symbols[
            is_last[1:], np.minimum(code_points, self._symbols.shape[1] - 1)
        ]
        return symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match; return the token starting at each position, or -1."""
        proposed = np.full(len(symbols), -1, np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        while (unfinished := starts < ends).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            active_idx = np.arange(len(starts))
            nodes = np.full(len(starts), -1)
            pos = starts
            match_ends = starts + 1
            while active_idx.size:
                nodes = self._edges.get_indexer(nodes * self._size + symbols[pos])
                pos, tokens = pos + 1, self._token_at[nodes]
                is_match = (nodes >= 0) & (tokens >= 0)
                (
                    proposed[starts[active_idx[is_match]]],
                    match_ends[active_idx[is_match]],
                ) = (tokens[is_match], pos[is_match])
                is_active = (nodes >= 0) & (pos < ends[active_idx])
                active_idx = active_idx[is_active]
                nodes = nodes[is_active]
                pos = pos[is_active]
            starts = match_ends
        return proposed

    def are_compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `rank_limit` crosses its boundary.

        The merges that created the two tokens are undone in reverse order. At each step, the two
        subtokens at the boundary must not have a merge that would precede the one just undone.
        """
        compatible = np.ones(len(left_ids), bool)
        active_idx = np.arange(len(left_ids))
        while active_idx.size:
            crosses_boundary = self._ranks(left_ids, right_ids) < rank_limit
            compatible[active_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[left_ids], self._born[right_ids]) >= 0
            )
            active_idx = active_idx[is_active]
            left_ids = left_ids[is_active]
            right_ids = right_ids[is_active]
            left_rank = self._born[left_ids]
            right_rank = self._born[right_ids]
            undo_left = left_rank > right_rank
            # When two merges of equal rank overlap, the leftmost takes precedence.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left_ids = np.where(undo_left, self._rights[left_rank], left_ids)
            right_ids = np.where(undo_left, right_ids, self._lefts[right_rank])
        return compatible

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact BPE encoding of concatenated words, in the same format as `propose`.

        Each iteration applies every word's lowest-rank merge wherever possible, left to right.
        """
        merged, tokens, pos = (
            np.full(len(symbols), -1),
            symbols.copy(),
            np.arange(len(symbols)),
        )
        word_idx = np.repeat(np.arange(len(lengths)), lengths)
        ranks, is_new = np.empty(len(tokens), np.int64), np.ones(len(tokens), bool)
        while tokens.size:
            stale_idx = np.flatnonzero(is_new[:-1] | is_new[1:])
            word_starts = run_starts(word_idx)
            ranks[stale_idx] = self._ranks(tokens[stale_idx], tokens[stale_idx + 1])
            ranks[word_starts - 1] = _NO_MERGE_RANK
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_idx)),
            )
            is_active = min_ranks < _NO_MERGE_RANK
            merged[pos[~is_active]] = tokens[~is_active]

            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            run_lengths = np.diff(
                run_starts(merge_idx - np.arange(len(merge_idx))), append=len(merge_idx)
            )
            merge_idx = merge_idx[expand_ranges(0, run_lengths) % 2 == 0]
            is_new = np.zeros(len(tokens), bool)
            tokens[merge_idx], is_new[merge_idx], is_active[merge_idx + 1] = (
                self._made[ranks[merge_idx]],
                True,
                False,
            )
            active_idx = np.flatnonzero(is_active)
            tokens, pos, word_idx, ranks, is_new = (
                x[active_idx] for x in (tokens, pos, word_idx, ranks, is_new)
            )
        return merged

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left_ids.astype(np.int64) * self._size + right_ids
        )
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)
