"""Word tokenization for batches of texts, dictionary-encoded so that each distinct word is processed once."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsmith.llm.batches import unflatten_strings, flatten_strings

WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()

# A word is a run of bytes of the same class. Class 0 marks delimiters.
NON_SPACE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    2 if byte in _PUNCTUATION else NON_SPACE_CLASSES[byte] for byte in range(256)
)
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_values(self.distinct)[self.codes]


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    data, text_offsets = flatten_strings(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]])
    words = unflatten_strings(data, run_offsets).take(word_runs).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(run_offsets[word_runs], text_offsets),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, ignoring case, punctuation and whitespace differences."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), _ALPHANUMERIC)


def hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


def hash_windows(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Return one hash per complete sliding window, combining the elements at ``offsets`` from the window start."""
    num_windows = max(0, len(hashes) - offsets[-1])
    return combine_hashes(
        (hashes[offset : offset + num_windows] for offset in offsets), num_windows, seed
    )


def combine_hashes(
    columns: Iterable[np.ndarray], num_rows: int, seed: int = 0
) -> np.ndarray:
    """Combine columns of ``num_rows`` hashes into one hash per row. The result depends on column order."""
    combined = np.full(num_rows, seed, np.uint64)
    for column in columns:
        combined += column
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate values by sorting, which is several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
