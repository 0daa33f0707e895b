r"""Vectorised pre-tokenization: split texts into the words that byte-level BPE merges within.

Splits are computed from the classes of adjacent characters and are equivalent to this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listing_lake.llm.arrays import (
    to_binary_array,
    run_start_mask,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    map_code_points,
    concat_ranges,
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a flat binary array, along with each text's offset into it.

    A special token is kept as one word, and the segments around it are split independently.
    """
    code_points, lengths = to_code_points(texts)
    offsets = lengths_to_offsets(lengths)
    special_spans = np.array(
        list(_find_special_token_spans(texts, offsets, special_tokens)), int
    ).reshape(-1, 2)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    starts = _find_word_starts(code_points, is_boundary)
    starts[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    starts = np.flatnonzero(starts)
    text_bytes = flatten_bytes(texts)[0]
    byte_offsets = np.append(np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes))
    return to_binary_array(text_bytes, byte_offsets[starts]), np.searchsorted(
        starts, offsets
    )


def _find_special_token_spans(
    texts: pa.Array, offsets: np.ndarray, tokens: Collection[str]
) -> Iterator[np.ndarray]:
    pattern = "|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    matching_rows = (
        pc.indices_nonzero(pc.match_substring(texts, token)) for token in tokens
    )
    for row_id in {
        row_id for row_ids in matching_rows for row_id in row_ids.to_pylist()
    }:
        for match in re.finditer(pattern, texts[row_id].as_py()):
            yield offsets[row_id] + np.array(match.span())


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, plus an end sentinel. Words never cross a segment boundary."""
    char_classes = map_code_points(code_points, _classify_characters)
    is_start = np.append(run_start_mask(char_classes), True) | is_boundary

    # Split off the last whitespace character before a word; a plain space becomes part of the word.
    leading_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[leading_spaces] = True
    is_start[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for shift, letter in enumerate(contraction, start=1):
            positions = positions[~is_boundary[positions + shift]]
            positions = positions[code_points[positions + shift] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(contraction)] = (
            False,
            True,
        )
    return is_start


def _classify_characters(characters: list[str]) -> np.ndarray:
    char_array = pa.array(characters, pa.string())
    is_space = pc.match_substring_regex(char_array, r"[\t-\r\x85\pZ]")
    masks = map(
        np.asarray,
        (pc.utf8_is_alpha(char_array), pc.utf8_is_numeric(char_array), is_space),
    )
    return np.select(list(masks), [_LETTER, _NUMBER, _SPACE], _OTHER)
