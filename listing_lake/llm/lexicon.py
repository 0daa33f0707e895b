"""Fuzzy term matching with a trie and Levenshtein automata vectorized across words.

An edit is an insertion, a deletion, a substitution or a transposition of adjacent characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listing_lake.llm.arrays import (
    to_code_points,
    lengths_to_parent_indices,
    concat_ranges,
)
from listing_lake.llm.disguises import normalize_spellings

MAX_EDITS = 2
# An automaton uses one bit per prefix of its word and must fit in 32 bits.
_MAX_WORD_LENGTH = 31
MAX_TERM_LENGTH = _MAX_WORD_LENGTH - MAX_EDITS
# A term ending in this wildcard is a prefix that matches any longer word starting with it.
SUFFIX_WILDCARD = "-"

# Leetspeak characters used in place of letters to evade filters. These do not count as edits.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "e": "3",
    "i": "1",
    "l": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}
_MAX_MASKS_PER_BATCH = 2**23


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 1 for 4-7 characters and 2 for 8 or more.

    Shorter terms and wildcard terms allow no edits.
    """
    return 0 if term.endswith(SUFFIX_WILDCARD) else min(len(term) // 4, MAX_EDITS)


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: int | None = None
    most_edits_below: int = 0


class Lexicon:
    """A fuzzy-matching index of terms with at most ``MAX_TERM_LENGTH`` characters each."""

    def __init__(self, terms: Sequence[str]):
        if any(not 0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} letters")
        self.terms = list(terms)
        self._root = _Node()
        for term_id, term in enumerate(terms):
            node = self._root
            for letter in term:
                node = node.children.setdefault(letter, _Node())
                node.most_edits_below = max(node.most_edits_below, allowed_edits(term))
            node.term = term_id
        alphabet = sorted(
            {
                *"".join(terms),
                *_LEET_SUBSTITUTIONS,
                *"".join(_LEET_SUBSTITUTIONS.values()),
            }
        )
        self._row_of = {letter: row for row, letter in enumerate(alphabet, start=1)}

    def read(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``nearest``, but also match obfuscated terms and allow no edits for numbers."""
        term_ids, edits = self.nearest(words)
        for normalized in normalize_spellings(words):
            unmatched = np.flatnonzero(
                (term_ids < 0) & np.asarray(pc.not_equal(normalized, words))
            )
            term_ids[unmatched], edits[unmatched] = self.nearest(
                normalized.take(unmatched), max_edits=0
            )
        is_fuzzy_number = (edits > 0) & np.asarray(pc.utf8_is_digit(words))
        term_ids[is_fuzzy_number], edits[is_fuzzy_number] = -1, MAX_EDITS + 1
        return term_ids, edits

    def nearest(
        self, words: pa.Array, max_edits: int = MAX_EDITS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term and the edit distance to it.

        The index is -1 if no term is within the allowed distance. Ties go to the first term listed.
        """
        term_ids = np.full(len(words), -1)
        edits = np.full(len(words), MAX_EDITS + 1)
        eligible = np.flatnonzero(pc.utf8_length(words).to_numpy() <= _MAX_WORD_LENGTH)
        batch_size = _MAX_MASKS_PER_BATCH // len(self._row_of)
        for start in range(0, len(eligible), batch_size):
            indices = eligible[start : start + batch_size]
            term_ids[indices], edits[indices] = self._intersect(
                words.take(indices), max_edits
            )
        return term_ids, edits

    def _intersect(
        self, words: pa.Array, max_edits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie depth-first, pruning words whose automaton has no active state."""
        char_masks, accept_bits = self._letter_places(words)
        term_ids = np.full(len(words), -1)
        edits = np.full(len(words), MAX_EDITS + 1)
        initial_states = [
            np.full(len(words), (2 << distance) - 1, np.uint32)
            for distance in range(max_edits + 1)
        ]
        initial_swaps = [np.zeros(len(words), np.uint32)] * max_edits
        stack = [(self._root, np.arange(len(words)), initial_states, initial_swaps)]
        while stack:
            node, active, states, swaps = stack.pop()
            if node.term is not None:
                for distance, state in enumerate(
                    states[: allowed_edits(self.terms[node.term]) + 1]
                ):
                    matched = active[state & accept_bits[active] != 0]
                    wins_tie = (edits[matched] == distance) & (
                        term_ids[matched] > node.term
                    )
                    matched = matched[(edits[matched] > distance) | wins_tie]
                    term_ids[matched], edits[matched] = node.term, distance
            for letter, child in node.children.items():
                if letter == SUFFIX_WILDCARD:
                    next_states = [
                        accept_bits[active]
                        * (states[0] & (accept_bits[active] - 1) != 0)
                    ]
                    next_swaps = []
                else:
                    match_mask = char_masks[self._row_of[letter]].take(active)
                    next_states, next_swaps = _advance_automata(
                        states[: child.most_edits_below + 1], swaps, match_mask
                    )
                if len(keep := np.flatnonzero(next_states[-1] != 0)):
                    next_states, next_swaps = (
                        [bits.take(keep) for bits in masks]
                        for masks in (next_states, next_swaps)
                    )
                    stack.append((child, active.take(keep), next_states, next_swaps))
        return term_ids, edits

    def _letter_places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a position bitmask per letter and word, and each word's accepting state bit."""
        code_points, lengths = to_code_points(words)
        row_lookup = np.zeros(max(map(ord, self._row_of)) + 2, np.int64)
        row_lookup[list(map(ord, self._row_of))] = list(self._row_of.values())
        char_masks = np.zeros((len(self._row_of) + 1, len(words)), np.uint32)
        indices = row_lookup.take(code_points, mode="clip") * len(
            words
        ) + lengths_to_parent_indices(lengths)
        np.add.at(
            char_masks.reshape(-1),
            indices,
            (1 << concat_ranges(0, lengths)).astype(np.uint32),
        )
        for letter, substitutes in _LEET_SUBSTITUTIONS.items():
            for substitute in substitutes:
                char_masks[self._row_of[letter]] |= char_masks[self._row_of[substitute]]
        return char_masks, np.uint32(1) << lengths.astype(np.uint32)


def _advance_automata(
    states: list[np.ndarray], swaps: list[np.ndarray], match_mask: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Advance the automata by one input character.

    Bit ``n`` of ``states[e]`` is set if a word's first ``n`` characters are within ``e`` edits of
    the input so far. In ``swaps[e]``, it is set if that held before the last input character and
    that character occurs one position later in the word, so the next may complete a transposition.
    """
    next_states = [(states[0] & match_mask) << 1]
    for lower_state, state, pending_swap in zip(
        states, states[1:], swaps, strict=False
    ):
        swapped = (pending_swap & match_mask) << 2
        next_states.append(
            ((state & match_mask) | lower_state | next_states[-1]) << 1
            | lower_state
            | swapped
        )
    return next_states, [lower_state & (match_mask >> 1) for lower_state in states[:-1]]
