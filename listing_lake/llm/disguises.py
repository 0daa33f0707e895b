"""Normalization of filter-evading word obfuscations that span more than one or two edits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listing_lake.llm.arrays import (
    to_binary_array,
    run_start_mask,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Shorter runs of single-letter words or repeated letters are common in normal text.
_MIN_SPELLED_OUT_LETTERS = 4
_MIN_REPEATED_LETTERS = 3


def join_spelled_out(
    words: pa.Array, row_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge long runs of single-letter words within each row; return the words and row ids."""
    is_letter = np.asarray(
        pc.and_(pc.equal(pc.utf8_length(words), 1), pc.utf8_is_alpha(words))
    )
    positions, lengths = _run_positions_and_lengths(
        run_start_mask(is_letter) | run_start_mask(row_ids)
    )
    is_start = ~is_letter | (positions == 0) | (lengths < _MIN_SPELLED_OUT_LETTERS)
    data, offsets = flatten_bytes(words)
    return (
        to_binary_array(data, offsets[np.append(is_start, True)]).cast(pa.string()),
        row_ids[is_start],
    )


def normalize_spellings(words: pa.Array) -> list[pa.Array]:
    """Apply NFKD, lowercase, strip accents and invisible characters, and collapse long repeats.

    A repeated letter may represent a single or a double letter, so both variants are returned.
    """
    decomposed = pc.utf8_lower(pc.utf8_normalize(words, "NFKD"))
    stripped = pc.replace_substring_regex(decomposed, r"[\p{Mn}\p{Cf}]", "")
    code_points, word_lengths = to_code_points(stripped)
    positions, lengths = _run_positions_and_lengths(
        run_start_mask(code_points)
        | run_start_mask(lengths_to_parent_indices(word_lengths))
    )
    return [
        _filter_letters(
            stripped, (lengths < _MIN_REPEATED_LETTERS) | (positions < limit)
        )
        for limit in (1, 2)
    ]


def _run_positions_and_lengths(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's position within its run and the length of that run."""
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    return concat_ranges(0, lengths), np.repeat(lengths, lengths)


def _filter_letters(words: pa.Array, char_mask: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(words)
    is_char_start = (data & 0xC0) != 0x80
    byte_mask = char_mask[np.cumsum(is_char_start) - 1]
    return to_binary_array(
        data[byte_mask], lengths_to_offsets(byte_mask)[offsets]
    ).cast(pa.string())
