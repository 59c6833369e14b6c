"""A generalised suffix automaton over word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class WordAutomaton:
    """Recognises every run of consecutive words of the added sequences.

    It has at most two states for each added word. ``find`` streams a text through
    it and keeps, at each word, the longest run ending there that some sequence holds.
    """

    def __init__(self) -> None:
        self.edges: list[dict] = [{}]
        self.link = [-1]
        self.size = [0]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (sequence, position) of whole prefixes
        self.own: dict[int, dict[int, set]] = {}
        self.marks: list[tuple] = [()]

    def _state(self, size: int, edges: dict, link: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.size.append(size)
        self.ends.append([])
        return len(self.size) - 1

    def _split(self, state: int, word, to: int) -> int:
        """The state of exactly ``state`` followed by ``word``, split off ``to`` if need be."""
        if self.size[to] == self.size[state] + 1:
            return to
        copy = self._state(self.size[state] + 1, dict(self.edges[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.edges[state].get(word) == to:
            self.edges[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word) -> int:
        if word in self.edges[last]:
            return self._split(last, word, self.edges[last][word])
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.edges[last][word])
        return new

    def add(self, key: int, words: Iterable) -> None:
        """Add a sequence; ``key`` names it in ``places``."""
        last = 0
        for at, word in enumerate(words):
            last = self._extend(last, word)
            self.ends[last].append((key, at))

    def mark(self, label, words: Sequence, width: int) -> None:
        """Report every run of ``width`` words of an added sequence under ``label``.

        Call it after all sequences are added, and ``finish`` after the last mark.
        """
        state = 0
        for at, word in enumerate(words):
            state = self.edges[state][word]
            while self.size[self.link[state]] >= width:
                state = self.link[state]
            if at + 1 >= width:
                self.own.setdefault(state, {}).setdefault(width, set()).add(label)

    def finish(self) -> WordAutomaton:
        """Hand marks down to the longer runs that end with a marked one."""
        self.marks = [()] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            own = self.own.get(state)
            above = self.marks[self.link[state]]
            self.marks[state] = above + tuple(sorted((n, tuple(x)) for n, x in own.items())) if own else above
        return self

    def places(self) -> list[list[tuple[int, int]]]:
        """For each state, (sequence, position of the last word) of all its occurrences."""
        found = [list(x) for x in self.ends]
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            found[self.link[state]] += found[state]
        found[0] = []
        return found

    def find(self, words: Sequence, least: int = 0) -> tuple[list[tuple], list[tuple]]:
        """(marked, longest) of a text.

        ``marked`` holds (last word's position, width, labels) for each marked run in
        the text, by position; ``longest`` holds (last word's position, length, state)
        for each run of ``least`` words or more that cannot be made longer to either
        side, or nothing if ``least`` is 0.
        """
        edges, link, size, marks = self.edges, self.link, self.size, self.marks
        root, state, length = edges[0], 0, 0
        marked: list[tuple] = []
        longest: list[tuple] = []
        for at, word in enumerate(words):
            if state:
                to = edges[state].get(word)
                if to is None:
                    if least and length >= least:
                        longest.append((at - 1, length, state))
                    while to is None and state:
                        state = link[state]
                        to = edges[state].get(word)
                    if to is None:
                        length = 0
                        continue
                    length = size[state]
            else:
                to = root.get(word)
                if to is None:
                    continue
            state = to
            length += 1
            if marks[to]:
                for width, labels in marks[to]:
                    if width <= length:
                        marked.append((at, width, labels))
        if least and length >= least:
            longest.append((len(words) - 1, length, state))
        return marked, longest
