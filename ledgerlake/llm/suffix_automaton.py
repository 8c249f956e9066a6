"""The generalized suffix automaton of Blumer et al. (1985), over sequences of integers."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every substring of the given sequences, with at most two states per symbol.

    A state represents substrings with the same set of end positions. The longest has
    `length[state]` symbols, and the rest are its suffixes longer than `length[link[state]]`.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        transitions = self._moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def window_states(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of `width` symbols in an indexed sequence."""
        state = 0
        for n_consumed, symbol in enumerate(sequence, 1):
            state = self._moves[state][symbol]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if n_consumed >= width:
                yield state

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self._moves[last_state]:
            return self._exact_target(last_state, symbol)
        new_state = self._add({}, 0, self.length[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Get or create the state whose longest substring is that of `state` plus `symbol`."""
        target = self._moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
