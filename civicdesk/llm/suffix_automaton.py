"""A generalised suffix automaton over word ids: every run of words that occurs in a set of items."""

from __future__ import annotations


class SuffixAutomaton:
    """Knows all substrings of the items added; :meth:`matches` streams other words against them.

    A match of ``window`` words counts, and so does a whole item that is shorter.
    """

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.top = [self._shortened(s) for s in range(len(self.link))]
        self.items_at: dict[int, set[int]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            state = 0
            for n, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.length[self.link[state]] >= n:
                    state = self.link[state]
                if n >= window:
                    self.items_at.setdefault(self.top[state], set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        #: By state, the short items that are a suffix of its longest string.
        self.whole = [()] * len(self.link)
        if whole:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                self.whole[state] = self.whole[self.link[state]] + tuple(whole.get(state, ()))

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, source: int, word: int) -> int:
        """The state for exactly ``source``'s longest string and ``word``, made from a longer one if need be."""
        target = self.steps[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._add(self.length[source] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.steps[source].get(word) == target:
            self.steps[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.steps[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _shortened(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while state > 0 and self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words, hit, offset: int = 0) -> set[int]:
        """Sets ``hit[offset + i]`` for every word inside a match; returns the items matched."""
        steps, link, length, window, whole = self.steps, self.link, self.length, self.window, self.whole
        found: set[int] = set()
        state = longest = 0
        for i, word in enumerate(words, offset):
            while state and word not in steps[state]:
                state = link[state]
                longest = length[state]
            if word not in steps[state]:
                longest = 0
                continue
            state = steps[state][word]
            longest += 1
            if longest >= window:
                hit[i + 1 - window:i + 1] = True
                found |= self.items_at[self.top[state]]
            for n, item in whole[state]:
                if longest >= n:
                    hit[i + 1 - n:i + 1] = True
                    found.add(item)
        return found
