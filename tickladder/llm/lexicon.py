"""Fuzzy-match possibly misspelled words against the terms of a lexicon.

A word's Levenshtein automaton has the states (letters read, edits used). Intersecting it with the
lexicon's trie gives states (letters read, edits used, trie node). Only reachable states are
visited, so terms with no prefix similar to the word's add no search cost.
The search is vectorized: the automata for a batch of words advance together in one array.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickladder.llm.batches import sizes_to_offsets, concat_ranges
from tickladder.llm.words import unpack

STEM_MARK = "-"
_WORD_BATCH_SIZE = 4096
_DEAD, _ROOT = 0, 1


class Lexicon:
    """A trie of terms. Terms ending in `STEM_MARK` match prefixes; the rest match whole words.

    Both kinds allow one edit at five letters and another for every four additional letters, up to
    `max_edits`. An edit is an insertion, deletion, substitution or adjacent transposition.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1):
        self.terms = sorted({term for term in terms if term.rstrip(STEM_MARK)})
        spellings = [term.rstrip(STEM_MARK) for term in self.terms]
        alphabet = sorted({ord(char) for spelling in spellings for char in spelling})
        # Characters outside the alphabet map to ID 0, which always leads to the dead state.
        self._numbers = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._numbers[alphabet] = np.arange(1, len(alphabet) + 1)

        prefixes = {
            spelling[:end] for spelling in spellings for end in range(len(spelling) + 1)
        }
        nodes = {
            prefix: node for node, prefix in enumerate(sorted(prefixes | {""}), _ROOT)
        }
        self._step = np.full((len(nodes) + 1, len(alphabet) + 1), _DEAD, np.int32)
        for prefix in prefixes - {""}:
            self._step[nodes[prefix[:-1]], self._numbers[ord(prefix[-1])]] = nodes[
                prefix
            ]
        self._children = self._step[self._step != _DEAD]
        self._n_children = np.count_nonzero(self._step, axis=1)
        self._first_child = sizes_to_offsets(self._n_children)[:-1]

        self._word_at, self._stem_at = np.full((2, len(self._step)), -1)
        self._allowed_at, self._allowed_below = np.full((2, len(self._step)), -1)
        for term_id, (term, spelling) in enumerate(zip(self.terms, spellings)):
            node, edit_limit = nodes[spelling], min(max_edits, (len(spelling) - 1) // 4)
            self._allowed_at[node] = edit_limit
            if term == spelling:
                self._word_at[node] = term_id
            else:
                self._stem_at[node] = term_id
            path = [nodes[spelling[:end]] for end in range(len(spelling) + 1)]
            self._allowed_below[path] = np.maximum(
                self._allowed_below[path], edit_limit
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in `terms` of each word's best match (or -1) and its edit distance."""
        no_match = np.iinfo(np.int64).max
        best = np.full(len(words), no_match)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            self._search(words[start : start + _WORD_BATCH_SIZE], best[start:])
        edits, term_ids = np.divmod(best, len(self.terms) + 1)
        return np.where(best == no_match, -1, term_ids), np.where(
            best == no_match, 0, edits
        )

    def _search(self, words: pa.Array, best: np.ndarray) -> None:
        """Update `best` in place with the minimum encoded (edits, term) match for each word."""
        code_points = np.frombuffer(
            f"{unpack(words)[0].decode()}\0\0".encode("utf-32-le"), "<u4"
        )
        char_ids = self._numbers.take(code_points, mode="clip")
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.zeros((4, len(words)), np.int32)
        states[0], states[1], states[2] = np.arange(len(words)), offsets[:-1], _ROOT
        while states.size:
            word, pos, node, edits = states
            remaining = offsets[1:][word] - pos
            is_whole_word = (remaining == 0) & (self._word_at[node] >= 0)
            term = np.where(is_whole_word, self._word_at[node], self._stem_at[node])
            found = np.flatnonzero((term >= 0) & (edits <= self._allowed_at[node]))
            np.minimum.at(
                best, word[found], edits[found] * (len(self.terms) + 1) + term[found]
            )
            states = self._advance(states, remaining, char_ids)

    def _advance(
        self, states: np.ndarray, remaining: np.ndarray, char_ids: np.ndarray
    ) -> np.ndarray:
        """Return the states after one transition: a character match or an edit within the limit."""

        def transition(
            sources: np.ndarray, consumed: int, nodes: np.ndarray, cost: int
        ) -> np.ndarray:
            valid = (remaining[sources] >= consumed) & (
                edits[sources] + cost <= self._allowed_below[nodes]
            )
            sources = sources[valid]
            return np.stack(
                [
                    word[sources],
                    pos[sources] + consumed,
                    nodes[valid],
                    edits[sources] + cost,
                ]
            )

        word, pos, node, edits = states
        next_nodes = self._step[node, char_ids[pos]]
        matching = np.flatnonzero(next_nodes)
        editable = np.flatnonzero(edits < self._allowed_below[node])
        n_children = self._n_children[node[editable]]
        parents = np.repeat(editable, n_children)
        children = self._children[
            concat_ranges(self._first_child[node[editable]], n_children)
        ]
        transposed = self._step[
            self._step[node[editable], char_ids[pos[editable] + 1]],
            char_ids[pos[editable]],
        ]
        return np.hstack(
            [
                transition(matching, 1, next_nodes[matching], 0),
                transition(editable, 1, node[editable], 1),
                transition(parents, 0, children, 1),
                transition(parents, 1, children, 1),
                transition(editable, 2, transposed, 1),
            ]
        )
