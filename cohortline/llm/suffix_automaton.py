"""A generalised suffix automaton (Blumer et al., 1987) for matching a text against template token sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT = 0


class Match(NamedTuple):
    """A match of ``length`` tokens, ending at ``end`` in the text and ``template_end`` in the template (exclusive)."""

    template: int
    end: int
    template_end: int
    length: int


class SuffixAutomaton:
    """Recognises every substring of several templates, with at most twice as many states as they have tokens.

    A match is long if it has at least ``min_match`` tokens or covers a whole template.
    """

    def __init__(self, templates: Sequence[Sequence[int]], min_match: int):
        self.templates = templates
        self.min_match = min_match
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        prefix_states = []
        for template_idx, tokens in enumerate(templates):
            state = ROOT
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefix_states.append((state, (template_idx, end)))

        # Per state: its end positions in the templates (endpos set), and the minimum length containing a long match.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.moves]
        self.long_from = [min_match] * len(self.moves)
        for state, (template_idx, end) in prefix_states:
            self.ends[state].add((template_idx, end))
            if end == len(templates[template_idx]):
                self.long_from[state] = min(end, min_match)
        states_by_length = sorted(
            range(1, len(self.moves)), key=self.lengths.__getitem__
        )
        for state in reversed(states_by_length):
            self.ends[self.links[state]] |= self.ends[state]
        for state in states_by_length:
            self.long_from[state] = min(
                self.long_from[state], self.long_from[self.links[state]]
            )

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template substring ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = ROOT
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(token, ROOT)
            length = length + 1 if state else 0
            yield state, length

    def long_matches(self, tokens: Sequence[int]) -> Iterator[Match]:
        """Yield every maximal long match (one that cannot be extended on either side), ordered by end position."""
        min_lengths = self.long_from
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            seen_ends: set[tuple[int, int]] | tuple = ()
            while length >= min_lengths[state]:
                for template_idx, template_end in sorted(
                    self.ends[state].difference(seen_ends)
                ):
                    template = self.templates[template_idx]
                    can_extend = template_end < len(template) and tokens[
                        end : end + 1
                    ] == [template[template_end]]
                    if not can_extend and length >= min(self.min_match, len(template)):
                        yield Match(template_idx, end, template_end, length)
                seen_ends = self.ends[state]
                state = self.links[state]
                length = self.lengths[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add({}, ROOT, self.lengths[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state whose longest string is that of ``source`` plus ``token``, cloning the target if needed."""
        target = self.moves[source][token]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        while source >= 0 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.links[source]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
