"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms (Schulz and Mihov, 2002) are intersected with a trie of the terms, so
terms with a common prefix share states. A state records the trie nodes reachable from the input so far and
the minimum number of edits for each. Transitions are computed lazily and cached, after which each
character costs one dictionary lookup regardless of lexicon size.

An edit is an insertion, deletion, substitution, or transposition of two adjacent, otherwise unedited characters.
Stems use a prefix automaton: once a prefix of the word is within the edit limit, every later state also accepts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

# A term with this suffix is a stem: it matches every word that starts with the preceding characters.
STEM_MARK = "*"

# The state cache is cleared when it exceeds this size, and states are recomputed on demand.
_MAX_STATES = 50_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for ``term``. Short terms must match exactly to avoid false positives."""
    n_chars = len(term.removesuffix(STEM_MARK))
    return 0 if n_chars < 5 else 1 if n_chars < 9 else 2


class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.budget = 0
        self.term: str | None = None
        self.stem: str | None = None


class _PendingTransposition(NamedTuple):
    """A partial transposition: if the next character is ``skipped``, ``node`` is reached at a cost of ``edits``."""

    skipped: str
    node: _TrieNode
    edits: int


class _AutomatonState:
    def __init__(
        self,
        edits: dict[_TrieNode, int],
        transpositions: Sequence[_PendingTransposition],
        matches: dict[str, int],
    ):
        self.edits = edits
        self.swaps = transpositions
        self.matches = matches
        self.next: dict[str, _AutomatonState] = {}


class FuzzyMatcher:
    """Matches words against ``terms``, allowing up to ``max_edits(term)`` edits per term."""

    def __init__(
        self, terms: Iterable[str], max_edits: Callable[[str], int] = allowed_edits
    ):
        self._root = _TrieNode()
        self._max_edits = max_edits
        for term in terms:
            self._add(term)
        self._forget()

    def matches(self, word: str) -> dict[str, int]:
        """Map each term that matches ``word`` to its edit distance. Stems are measured against the closest prefix."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = self._start
        for char in word:
            state = state.next.get(char) or self._step(state, char)
            if not state.edits:
                break
        return state.matches

    def _add(self, term: str) -> None:
        path = [self._root]
        for char in term.removesuffix(STEM_MARK):
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        if term.endswith(STEM_MARK):
            path[-1].stem = term
        else:
            path[-1].term = term
        for node in path:
            node.budget = max(node.budget, self._max_edits(term))

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)], [], {})

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = [
            (pending.node, pending.edits)
            for pending in state.swaps
            if pending.skipped == char
        ]
        transpositions = []
        for node, edits in state.edits.items():
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                # Treat the character as an insertion or a substitution.
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
                for skipped, child in node.children.items():
                    if char in child.children:
                        transpositions.append(
                            _PendingTransposition(
                                skipped, child.children[char], edits + 1
                            )
                        )
        stem_matches = {
            term: edits
            for term, edits in state.matches.items()
            if term.endswith(STEM_MARK)
        }
        state.next[char] = self._state(frontier, transpositions, stem_matches)
        return state.next[char]

    def _state(
        self,
        frontier: list[tuple[_TrieNode, int]],
        transpositions: Sequence[_PendingTransposition],
        stem_matches: dict[str, int],
    ) -> _AutomatonState:
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    # Deletion: the term's next character may be missing from the word.
                    frontier += [(child, edits + 1) for child in node.children.values()]
        matches = dict(stem_matches)
        for node, edits in min_edits.items():
            if node.term and edits <= self._max_edits(node.term):
                matches[node.term] = edits
            if node.stem and edits <= matches.get(
                node.stem, self._max_edits(node.stem)
            ):
                matches[node.stem] = edits
        cache_key = frozenset([*min_edits.items(), *transpositions, *matches.items()])
        return self._states.setdefault(
            cache_key, _AutomatonState(min_edits, transpositions, matches)
        )
