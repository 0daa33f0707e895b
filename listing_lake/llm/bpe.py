"""Byte-level BPE encoding and decoding with a given vocabulary.

Each task pre-tokenizes a batch of texts into words and concatenates the bytes of the distinct
words. Merge rounds are vectorized across words: adjacent symbols are looked up by binary search in
the vocabulary's sorted pairs, and each word merges its lowest-ranked pairs. No shuffle is needed.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sliding_min,
)
from listing_lake.llm.batches import apply_text_udf
from listing_lake.llm.pretokenizer import pretokenize

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Bytes that map to the same code point in the vocabulary file's byte-to-Unicode encoding.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary stored as flat arrays, bounded in size by its source file."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a vocabulary from a ``tokenizers`` JSON file.

        Defaults to ``DEFAULT_VOCABULARY_FILE`` in ``$TOKENIZER_DIR``.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        splitter = config["pre_tokenizer"] or {}
        is_supported = (
            splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"]
        )
        if config["normalizer"] or not is_supported:
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")

        ids = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token)) for token, i in ids.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        return cls(
            byte_ids=np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int64
            ),
            token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
            token_offsets=lengths_to_offsets([len(token) for token in tokens]),
            special_ids=special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``_NO_MERGE`` if it has none."""
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text and add or replace the ``token_ids`` and ``n_tokens`` columns.

    Null or empty texts produce no tokens. Special tokens are never inserted, but any that appear in
    the text map to their ids. Rows are encoded independently, regardless of ids or duplicates.
    """
    token_ids = apply_text_udf(
        lambda texts: _encode_texts(texts, vocabulary), "array<int>"
    )
    return docs.withColumn("token_ids", token_ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        starts = vocabulary.token_offsets.take(ids, mode="clip")
        lengths = vocabulary.token_offsets.take(ids + 1, mode="clip") - starts
        text_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data = vocabulary.token_bytes[concat_ranges(starts, lengths)]
        return to_binary_array(data, lengths_to_offsets(lengths)[text_offsets])

    return F.make_valid_utf8(decode_batch(token_ids).cast("string"))


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    words, text_offsets = pretokenize(texts, vocabulary.special_ids)
    word_indices, distinct_words = dictionary_encode(words)
    tokens, counts = _apply_merges(
        *_initial_symbols(distinct_words, vocabulary), vocabulary
    )
    lengths = counts[word_indices]
    token_ids = tokens[concat_ranges(lengths_to_offsets(counts)[word_indices], lengths)]
    offsets = lengths_to_offsets(lengths)[text_offsets]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), token_ids.astype(np.int32)
    )


def _initial_symbols(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return one token id per byte or special token, and the word index of each."""
    data, offsets = flatten_bytes(words)
    symbols = vocabulary.byte_ids[data]
    keep_mask = np.ones(len(data), bool)
    for token, token_id in vocabulary.special_ids.items():
        if (word_index := words.index(token.encode()).as_py()) >= 0:
            symbols[offsets[word_index]] = token_id
            keep_mask[offsets[word_index] + 1 : offsets[word_index + 1]] = False
    return symbols[keep_mask], lengths_to_parent_indices(np.diff(offsets))[keep_mask]


def _apply_merges(
    symbols: np.ndarray, word_ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the concatenated token ids and the token count per word."""
    max_token_length = int(np.diff(vocabulary.token_offsets).max())
    ranks = np.full(len(symbols), _NO_MERGE, np.int32)
    stale = np.ones(len(symbols), bool)
    finished = [(symbols[:0], word_ids[:0])]
    while len(symbols):
        is_word_start = run_start_mask(word_ids)
        ranks[stale] = _NO_MERGE
        indices = np.flatnonzero(stale[:-1] & ~is_word_start[1:])
        ranks[indices] = vocabulary.ranks(symbols[indices], symbols[indices + 1])

        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(symbols))
        min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        active = min_ranks != _NO_MERGE
        finished.append((symbols[~active], word_ids[~active]))
        if lengths.max() > 4 * max_token_length:
            # Merges more than a token apart are independent, so long words apply many per round.
            padded = np.pad(ranks, max_token_length, constant_values=_NO_MERGE)
            min_ranks = np.maximum(
                min_ranks, sliding_min(padded, 2 * max_token_length + 1)
            )

        indices = _drop_overlapping_merges(
            np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE)), ranks
        )
        symbols[indices] = vocabulary.merged_ids[ranks[indices]]
        stale = np.zeros(len(symbols), bool)
        stale[indices] = stale[indices - 1] = True
        active[indices + 1] = False
        keep = np.flatnonzero(active)
        symbols = symbols[keep]
        word_ids = word_ids[keep]
        ranks = ranks[keep]
        stale = stale[keep]

    tokens, token_word_ids = map(np.concatenate, zip(*finished, strict=True))
    return tokens[np.argsort(token_word_ids, kind="stable")], np.bincount(
        token_word_ids
    )


def _drop_overlapping_merges(candidates: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other merge candidate in a run of identical pairs, such as ``aaaaa``.

    A run is skipped until its first pair is a candidate.
    """
    indices = np.arange(len(candidates))
    run_start = candidates[
        np.maximum.accumulate(
            np.where(run_start_mask(candidates - indices), indices, 0)
        )
    ]
    has_first_pair = (run_start == 0) | (ranks[run_start - 1] != ranks[run_start])
    return candidates[has_first_pair & ((candidates - run_start) % 2 == 0)]
