"""Two-stage suffix sorting, limited to the prefix depth needed for duplicate detection.

See Itoh and Tanaka, "An Efficient Method for In Memory Construction of Suffix Arrays" (1999), and
Ko and Aluru, "Space Efficient Linear Time Construction of Suffix Arrays" (2003).
"""

import numpy as np

from listing_lake.llm.arrays import lengths_to_offsets, concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the end
    of the bucket for their first byte. One induced sorting pass then places the L-type suffixes at
    the front of their buckets, in the order their successors are scanned.
    """
    suffix_array = np.empty(len(text), np.int64)
    if not len(text):
        return suffix_array
    is_s_type = _s_type_mask(text)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_type_counts = np.bincount(text[is_s_type], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffix_array[concat_ranges(s_type_starts, s_type_counts)] = _sort_by_prefix(
        text, is_s_type, depth
    )

    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        counts = np.bincount(text[suffixes], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(text[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffix_array[s_type_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    windows = _sliding_byte_windows(text, np.dtype("<u8")).copy()
    limits = np.minimum(
        len(text) - np.maximum(suffix_array[:-1], suffix_array[1:]), depth
    )
    lcp = np.zeros(len(limits), np.int64)
    pairs = np.arange(len(limits))
    for offset in range(0, depth, 8):
        difference = (
            windows[suffix_array[pairs] + offset]
            ^ windows[suffix_array[pairs + 1] + offset]
        )
        trailing_zeros = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lcp[pairs] += trailing_zeros // 8
        pairs = pairs[(difference == 0) & (limits[pairs] > offset + 8)]
    return np.concatenate([[0], np.minimum(lcp, limits)])[: len(suffix_array)]


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, whose next differing byte is larger. The final run is L-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_by_prefix(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    # Put shorter suffixes first so that the stable sort resolves ties caused by zero padding.
    starts = np.flatnonzero(mask)[::-1]
    prefixes = _sliding_byte_windows(text, np.dtype(f"S{depth}"))[starts]
    return starts[np.argsort(prefixes, kind="stable")]


def _sliding_byte_windows(text: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return overlapping fixed-width windows, one per byte offset, zero-padded at the end."""
    padded = np.pad(text, (0, dtype.itemsize))
    return np.ndarray(len(text), dtype, padded, strides=(1,))
