"""A generalised suffix automaton over sequences of word ids.

It accepts every substring of every input sequence and has at most two states per word (Blumer et
al., 1985). Running a text through it gives the longest matching substring that ends at each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Parallel lists of each state's transitions, suffix link and longest substring length."""

    moves: list[dict[int, int]]
    links: list[int]
    longest: list[int]

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        automaton = cls([{}], [-1], [0])
        for sequence in sequences:
            state = _ROOT
            for word in sequence:
                state = automaton._extend(state, word)
        return automaton

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions, links, max_lengths = self
        state = length = 0
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def window_states(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each ``width``-word n-gram in a sequence the automaton was built from."""
        state = _ROOT
        for count, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            if count >= width:
                while self.longest[self.links[state]] >= width:
                    state = self.links[state]
                yield state

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, _ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer substrings."""
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1
