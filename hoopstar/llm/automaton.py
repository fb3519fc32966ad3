"""Suffix automaton over one or more sequences (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Sequence

import numpy as np

ROOT = 0


class SuffixAutomaton:
    """A deterministic automaton that recognises all substrings of the input sequences.

    Each state represents the substrings that share a set of end positions. ``longest[state]`` is
    the length of the longest one, and ``link[state]`` is the state's suffix link. There are
    at most two states per input symbol.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def edges(self) -> np.ndarray:
        """Return all transitions as an array with three rows: source, symbol and target."""
        edges = (
            (state, *edge)
            for state, out in enumerate(self.moves)
            for edge in out.items()
        )
        return np.fromiter(edges, np.dtype((np.int32, 3))).T

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._direct_successor(state, symbol)
        new_state = self._add_state(self.longest[state] + 1, ROOT, {})
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._direct_successor(state, symbol)
        return new_state

    def _direct_successor(self, state: int, symbol: int) -> int:
        """Return the ``symbol`` successor of length ``longest[state] + 1``, cloning if needed."""
        dest = self.moves[state][symbol]
        if self.longest[dest] == self.longest[state] + 1:
            return dest
        clone = self._add_state(
            self.longest[state] + 1, self.link[dest], dict(self.moves[dest])
        )
        self.link[dest] = clone
        while state >= 0 and self.moves[state].get(symbol) == dest:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone
