"""An in-memory, word-level suffix automaton over one shard of passages."""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Accepts exactly the contiguous word sequences found in a passage (Blumer et al., 1985).

    It has fewer than two states per word, and both construction and matching take linear time.
    """

    def __init__(self, passages: Iterable[Iterable[Hashable]]):
        self._moves: list[dict] = [{}]
        self._link, self._length = [-1], [0]
        last = 0
        for passage in passages:
            # The None sentinel equals no word, so matches cannot cross passage boundaries.
            last = self._extend(last, [*passage, None])

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest passage match ending at each word."""
        transitions = self._moves
        link = self._link
        length = self._length
        state, match_length, statistics = 0, 0, []
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = link[state]
                match_length = length[state]
            if target is not None:
                state, match_length = target, match_length + 1
            statistics.append(match_length)
        return statistics

    def _extend(self, last: int, words: Iterable[Hashable]) -> int:
        transitions = self._moves
        link = self._link
        length = self._length
        for word in words:
            state = last
            last = self._add_state({}, 0, length[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = self._add_state(
                transitions[target].copy(), link[target], length[state] + 1
            )
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        return last

    def _add_state(self, transitions: dict, link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._moves) - 1
