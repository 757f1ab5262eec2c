"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by BPE.

Construction starts from one state with a self-loop for each byte. Each merge (u, v) is then applied in order:
every path u, v gets a shortcut arc for the merged token, and the arcs for u are redirected to a copy of their
target state that has no arc for v (Berglund, Martens and van der Merwe, 2024). Every byte string corresponds
to exactly one path in the resulting DFA, whose labels are its encoding.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from deskpulse.llm import arrays
from deskpulse.llm.texts import Texts

_START_STATE = 0
_PAGE_BITS = 10
_PAGE_SIZE = 1 << _PAGE_BITS

# With this many unfinished words or fewer, a scalar loop is faster than vectorized steps.
_SMALL_BATCH_WORDS = 16


class TokenAutomaton:
    """The DFA transition table. Token ids are internal to the automaton; ``labels`` maps them to bytes.

    All arcs for a token share one target state. A bit matrix records which states have which arcs. Its rows
    consist of shared pages, since a copied state differs from its original in only one range of token ids.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        token_ids, range_starts = _number_by_left_part(merges)
        self.labels = sorted(token_ids, key=token_ids.get)
        self._lengths = np.array([len(label) for label in self.labels])
        self._targets = np.full(len(token_ids), _START_STATE, np.int32)
        self._rows = np.zeros(
            (len(merges) + 1, -(-len(token_ids) // _PAGE_SIZE)), np.int32
        )
        pages = [(1 << _PAGE_SIZE) - 1, 0]
        reachable = {bytes([byte]) for byte in range(256)}
        for state, (left, right) in enumerate(merges, start=1):
            u = token_ids[left]
            v = token_ids[right]
            row = self._rows[state]
            row[:] = self._rows[self._targets[u]]
            if (
                left in reachable
                and right in reachable
                and pages[row[v // _PAGE_SIZE]] >> v % _PAGE_SIZE & 1
            ):
                reachable.add(left + right)
                self._targets[token_ids[left + right]], self._targets[u] = (
                    self._targets[v],
                    state,
                )
                # The copied state has no arc for v, so also remove shortcuts starting with v from this merge onward.
                _remove_arcs(row, pages, range_starts[state - 1], v + 1)
        self._pages = np.frombuffer(
            b"".join(page.to_bytes(_PAGE_SIZE // 8, "little") for page in pages),
            np.uint8,
        )
        self._index_labels({label: token_ids[label] for label in sorted(reachable)})

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens are the canonical BPE encoding of their concatenated bytes."""
        tokens = np.asarray(tokens, np.int64)
        # A token whose merge can never apply has no arcs and is not in the trie.
        states = np.append(_START_STATE, self._targets[tokens])[:-1]
        is_reachable = np.isin(tokens, self._trie_tokens)
        return bool(is_reachable.all() and self._has_arc(states, tokens).all())

    def encode(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return the token ids with their per-word offsets.

        Each prefix of a word has a unique path, so exactly one of the tokens ending at each byte has an
        arc from its preceding state. The path for the whole word is then recovered by backtracking.
        """
        arcs = self._longest_labels(words)
        states = np.full(len(words.data), _START_STATE, np.int32)
        positions = words.offsets[:-1]
        ends = words.offsets[1:]
        while len(positions) > _SMALL_BATCH_WORDS:
            pending = positions
            while len(
                pending := pending[self._is_barred(pending, arcs[pending], states)]
            ):
                arcs[pending] = self._shorter[arcs[pending]]
            positions, ends = (
                positions[positions + 1 < ends] + 1,
                ends[positions + 1 < ends],
            )
            states[positions] = self._targets[arcs[positions - 1]]
        for start, end in zip(positions.tolist(), ends.tolist()):
            self._finish_alone(arcs.data, states.data, start, end)
        on_path = self._path_ends(arcs, words.offsets)
        return arcs[on_path], arrays.lengths_to_offsets(
            arrays.row_sums(on_path, words.offsets)
        )

    def _finish_alone(
        self, arcs: memoryview, states: memoryview, start: int, end: int
    ) -> None:
        """Run the forward pass of ``encode`` as a scalar loop over the rest of one long word."""
        lengths = self._lengths.data
        suffix_links = self._shorter.data
        targets = self._targets.data
        has_arc = lru_cache(1 << 16)(self._has_arc)
        for pos in range(start, end):
            while not has_arc(states[pos + 1 - lengths[arcs[pos]]], arcs[pos]):
                arcs[pos] = suffix_links[arcs[pos]]
            if pos + 1 < end:
                states[pos + 1] = targets[arcs[pos]]

    def _path_ends(self, arcs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a token ends in each word's final encoding."""
        on_path = np.zeros(len(arcs), bool)
        lengths = self._lengths[arcs]
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(positions) > _SMALL_BATCH_WORDS:
            on_path[positions] = True
            positions = positions - lengths[positions]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        for start, pos in zip(starts, positions):
            while pos >= start:
                on_path[pos] = True
                pos -= lengths[pos]
        return on_path

    def _has_arc(
        self, states: np.ndarray | int, tokens: np.ndarray | int
    ) -> np.ndarray:
        page = self._rows[states, tokens >> _PAGE_BITS]
        return (
            self._pages[page * (_PAGE_SIZE // 8) + ((tokens & _PAGE_SIZE - 1) >> 3)]
            >> (tokens & 7)
            & 1
        )

    def _is_barred(
        self, end_positions: np.ndarray, tokens: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        return (
            self._has_arc(states[end_positions + 1 - self._lengths[tokens]], tokens)
            == 0
        )

    def _index_labels(self, token_ids: dict[bytes, int]) -> None:
        """Build a trie of the labels and link each to its longest proper suffix that is also a label."""
        nodes = {bytes([byte]): byte for byte in range(256)}
        self._shorter = np.full(len(self.labels), -1, np.int32)
        for label, token_id in token_ids.items():
            for length in range(2, len(label) + 1):
                nodes.setdefault(label[:length], len(nodes))
            suffixes = (label[start:] for start in range(1, len(label)))
            self._shorter[token_id] = next(
                (token_ids[suffix] for suffix in suffixes if suffix in token_ids), -1
            )
        edges = [
            nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if len(prefix) > 1
        ]
        self._trie_edges = pd.Index(edges, dtype=np.int64)
        self._trie_tokens = np.array(
            [token_ids.get(prefix, -1) for prefix in nodes], np.int32
        )

    def _longest_labels(self, words: Texts) -> np.ndarray:
        """Return the longest token ending at each byte position, without crossing word boundaries."""
        continues_word = np.ones(len(words.data) + 1, bool)
        continues_word[words.offsets] = False
        positions = np.arange(len(words.data))
        nodes = words.data.astype(np.int64)
        longest = self._trie_tokens[nodes]
        while len(active := np.flatnonzero(continues_word[positions + 1])):
            positions = positions[active] + 1
            edges = self._trie_edges.get_indexer(
                nodes[active] << 8 | words.data[positions]
            )
            positions = positions[edges >= 0]
            nodes = edges[edges >= 0] + 256
            tokens = self._trie_tokens[nodes]
            longest[positions[tokens >= 0]] = tokens[tokens >= 0]
        return longest


def _number_by_left_part(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[dict[bytes, int], list[int]]:
    """Assign token ids so that the arcs removed by each merge form a contiguous range.

    Tokens form a forest in which a merged token's parent is its left part. Ids are assigned in post-order,
    with children in merge order. Also returns, for each merge, the first id in its right token's subtree
    after the child subtrees rooted at earlier merges.
    """
    subtree_sizes = {bytes([byte]): 1 for byte in range(256)}
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones"
            )
        subtree_sizes[left + right] = 1
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]
    roots = list(subtree_sizes)[:256]
    next_ids = dict(
        zip(
            roots,
            arrays.lengths_to_offsets([subtree_sizes[root] for root in roots]).tolist(),
        )
    )
    range_starts = []
    for left, right in merges:
        range_starts.append(next_ids[right])
        next_ids[left + right] = next_ids[left]
        next_ids[left] += subtree_sizes[left + right]
    return next_ids, range_starts


def _remove_arcs(row: np.ndarray, pages: list[int], start: int, end: int) -> None:
    """Clear a range of a state's bits. Pages are shared, so they are copied on write; page 1 is the empty page."""
    for slot in range(start // _PAGE_SIZE, (end - 1) // _PAGE_SIZE + 1):
        low = max(start - slot * _PAGE_SIZE, 0)
        high = min(end - slot * _PAGE_SIZE, _PAGE_SIZE)
        if bits := pages[row[slot]] & ~((1 << high) - (1 << low)):
            pages.append(bits)
        row[slot] = len(pages) - 1 if bits else 1
