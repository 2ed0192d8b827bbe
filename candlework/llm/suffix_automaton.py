"""Word-level suffix automaton (Blumer et al., 1985) for computing the matching statistics of a text."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Indexes every contiguous word sequence in a set of passages, with the end position of its first occurrence.

    Each passage is a tuple of its first word's corpus position and its words. Passages must be sorted by position.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> None:
        edges = [{}]
        links = [-1]
        depths = [0]
        first_ends = [0]
        last = 0
        for position, words in passages:
            # None is a sentinel separator: it never occurs in a text, so no match can span two passages.
            for end, word in enumerate([*words, None], position):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                depths.append(depths[state] + 1)
                first_ends.append(end)
                while (
                    state >= 0
                    and (next_state := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if depths[next_state] == depths[state] + 1:
                    links[last] = next_state
                    continue
                clone = len(edges)
                edges.append(edges[next_state].copy())
                links.append(links[next_state])
                depths.append(depths[state] + 1)
                first_ends.append(first_ends[next_state])
                links[next_state] = links[last] = clone
                while state >= 0 and edges[state][word] == next_state:
                    edges[state][word] = clone
                    state = links[state]
        self._edges = edges
        self._links = links
        self._depths = depths
        self._first_ends = first_ends

    def matching_statistics(
        self, position: int, words: Sequence[Hashable]
    ) -> list[int]:
        """For each word of a text at ``position``, return the length of the longest earlier match ending with it."""
        edges = self._edges
        links = self._links
        depths = self._depths
        first_ends = self._first_ends
        lengths, state, length = [], 0, 0
        for end, word in enumerate(words, position):
            while True:
                next_state = edges[state].get(word)
                if next_state and first_ends[next_state] < end:
                    state, length = next_state, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = depths[state]
            lengths.append(length)
        return lengths
