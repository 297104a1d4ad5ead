"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Construction starts from one state with a self-loop for every character. Each merge `u v -> uv` adds a transition `uv`
alongside every path `u`, `v`, and redirects the `u` transitions to a copy of their target with no `v` transition. See
Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024.

All transitions with the same label share a target state, and each state allows nearly every label. The transition
table therefore stores the disallowed label ranges for the state after each token. Labels are numbered so that `v` and
all tokens that extend it through later merges form a contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

# Limits for the cache of encoded word suffixes: number of entries and suffix length.
MAX_SUFFIXES = 200_000
MAX_SUFFIX_LENGTH = 24
_NONE = -1


class TokenAutomaton:
    """A BPE DFA compiled from `(left, right, merged)` ids in priority order. Ids no merge produces are characters."""

    def __init__(self, n_tokens: int, merges: Sequence[tuple[int, int, int]]):
        subtree_sizes = [1] * n_tokens
        for left, _, merged in reversed(merges):
            subtree_sizes[left] += subtree_sizes[merged]
        merged_tokens = {merged for _, _, merged in merges}
        token_chars = {
            token: (token,) for token in range(n_tokens) if token not in merged_tokens
        }

        # Token t has label `_label[t]`. Labels from there up to `reserved_end[t]` are reserved for future descendants.
        self._label = [0] * n_tokens
        reserved_end = [0] * n_tokens
        n_labels = 0
        for token in token_chars:
            self._label[token], n_labels = n_labels, n_labels + subtree_sizes[token]
            reserved_end[token] = n_labels

        self._state_after = [array("i")] * n_tokens
        for left, right, merged in merges:
            if reserved_end[merged] or not (reserved_end[left] and reserved_end[right]):
                raise ValueError(
                    "every token must be made by one merge, after both of its parts"
                )
            left_state = self._state_after[left]
            if (
                left in token_chars
                and right in token_chars
                and bisect_right(left_state, self._label[right]) % 2 == 0
            ):
                token_chars[merged] = token_chars[left] + token_chars[right]
            self._state_after[merged] = self._state_after[right]
            self._state_after[left] = _remove_transitions(
                left_state, self._label[right], reserved_end[right]
            )
            reserved_end[merged] = reserved_end[left]
            self._label[merged] = reserved_end[left] = (
                reserved_end[left] - subtree_sizes[merged]
            )
        self._index_spellings(n_tokens, token_chars)
        self._endings: dict[tuple[int, ...], tuple[int, ...]] = {}

    def _index_spellings(
        self, n_tokens: int, token_chars: dict[int, tuple[int, ...]]
    ) -> None:
        """Build a trie for longest-match lookup, and link each token to its longest proper prefix token."""
        self._n_tokens = n_tokens
        self._next_node: dict[int, int] = {}
        self._longest = [_NONE]
        self._shorter, self._length = [_NONE] * n_tokens, [0] * n_tokens
        for token, characters in sorted(
            token_chars.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for character in characters:
                parent = node
                node = self._next_node.setdefault(
                    node * n_tokens + character, len(self._longest)
                )
                if node == len(self._longest):
                    self._longest.append(self._longest[parent])
            self._shorter[token], self._longest[node], self._length[token] = (
                self._longest[node],
                token,
                len(characters),
            )

    def encode(self, word: tuple[int, ...]) -> tuple[int, ...]:
        """Return the token ids along the unique path that matches the characters of `word`.

        Tries longer tokens first, with backtracking. Only one path reaches any position, so a failed position is never
        revisited and the running time is linear in the word length. The path onward from any position is also unique,
        so a cached suffix needs only a single transition check.
        """
        if cached := self._endings.get(word):
            return cached
        next_node = self._next_node.get
        prefix_token = self._shorter
        length = self._length
        label = self._label
        n_tokens, word_length = self._n_tokens, len(word)
        path = []
        disallowed = ()
        failed_positions = set()
        pos = 0
        while pos < word_length:
            if (
                suffix_tokens := word_length - pos <= MAX_SUFFIX_LENGTH
                and self._endings.get(word[pos:])
            ):
                if bisect_right(disallowed, label[suffix_tokens[0]]) % 2 == 0:
                    return self._joined(word, pos, path, suffix_tokens)
                token = _NONE
            else:
                node, end = 0, pos
                while end < word_length and (
                    child := next_node(node * n_tokens + word[end])
                ):
                    node, end = child, end + 1
                token = self._longest[node]
            while (
                token == _NONE
                or bisect_right(disallowed, label[token]) % 2
                or pos + length[token] in failed_positions
            ):
                if token == _NONE:
                    failed_positions.add(pos)
                    token = path.pop()
                    pos = pos - length[token]
                    disallowed = self._state_after[path[-1]] if path else ()
                token = prefix_token[token]
            path.append(token)
            pos = pos + length[token]
            disallowed = self._state_after[token]
        return self._joined(word, pos, path, ())

    def _joined(
        self,
        word: tuple[int, ...],
        pos: int,
        path: list[int],
        suffix_tokens: tuple[int, ...],
    ) -> tuple[int, ...]:
        """Concatenate `path`, which ends at `pos`, with `suffix_tokens`, and cache the resulting longer suffixes."""
        min_pos = len(word) - MAX_SUFFIX_LENGTH
        while (
            path
            and len(self._endings) < MAX_SUFFIXES
            and (pos := pos - self._length[path[-1]]) >= min_pos
        ):
            suffix_tokens = self._endings[word[pos:]] = (path.pop(), *suffix_tokens)
        return (*path, *suffix_tokens) if path else suffix_tokens


def _remove_transitions(state: array, start: int, end: int) -> array:
    """Copy `state`, the sorted bounds of its disallowed label ranges, and also disallow labels in `[start, end)`."""
    start_idx = bisect_left(state, start)
    end_idx = bisect_right(state, end)
    bounds = [
        bound for bound, idx in ((start, start_idx), (end, end_idx)) if idx % 2 == 0
    ]
    return state[:start_idx] + array("i", bounds) + state[end_idx:]
