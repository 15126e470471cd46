"""A generalised suffix automaton that matches every n-gram in a set of word sequences."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class WindowAutomaton:
    """Finds item *windows* in a word stream. A window is an n-gram of ``window`` words, or a whole item if shorter."""

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window: int):
        self.word_ids: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        encoded = [
            (item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words])
            for item, words in items
        ]
        for _, words in encoded:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self.shortest_window = min(
            [window, *(len(words) for _, words in encoded if words)]
        )
        self._window = window
        self._mark_windows(encoded)

    def longest_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest n-gram that ends there and occurs in an item."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, _ROOT)
            length = length + 1 if state else 0
            yield state, length

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each window occurrence as ``(start, end, items_of key, length of the longest match ending there)``."""
        nearest_window = self._nearest_window
        min_width = self.shortest_window
        for end, (state, length) in enumerate(self.longest_matches(words), start=1):
            state = nearest_window[state] if length >= min_width else _ROOT
            while state:
                width = min(self._longest[state], self._window)
                if width <= length:
                    yield end - width, end, state, length
                state = nearest_window[self._link[state]]

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._next[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1

    def _mark_windows(self, items: list[tuple[Hashable, list[int]]]) -> None:
        """Index items by window state, and record each state's nearest window state along its suffix links."""
        states_by_length = sorted(
            range(1, len(self._next)), key=self._longest.__getitem__
        )
        truncated_states = list(range(len(self._next)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= self._window:
                truncated_states[state] = truncated_states[self._link[state]]
        self.items_of: dict[int, set] = defaultdict(set)
        for item, words in items:
            for state, length in self.longest_matches(words):
                if length >= min(self._window, len(words)):
                    self.items_of[truncated_states[state]].add(item)
        self._nearest_window = [_ROOT] * len(self._next)
        for state in states_by_length:
            self._nearest_window[state] = (
                state
                if state in self.items_of
                else self._nearest_window[self._link[state]]
            )
