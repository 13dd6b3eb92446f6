"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barsmith.llm.batches import unflatten_strings, flatten_strings

ID_TYPE = np.dtype("<u4")
# Each worker caches the token ids of this many short segments, which takes about 100 MB.
REMEMBERED_SEGMENTS = 600_000
REMEMBERED_BYTES = 32
_ENCODE_BATCH_SIZE = 256

# Lookup tables for bytes that cannot start UTF-8 whitespace, ASCII letters, and word-ending punctuation.
_NON_SPACE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION = bytes(byte in b'.,:;!?")*&%$#/-' for byte in range(256))
# Per-segment encoding is enabled only if it matches whole-text encoding on every sequence of three of these.
_PROBE_PARTS = (
    "the",
    "A",
    "\N{COMBINING TILDE}",
    "'s",
    "42",
    ".",
    ",",
    "!",
    " ",
    "\n",
    "\xa0",
    "\N{EM SPACE}",
)


class Encoder:
    """Encodes whole texts without the tokenizer's automatic special tokens, and appends ``end_id`` to each.

    Most tokenizers never merge across word boundaries. For those, texts are split into segments at word boundaries and
    a segment is encoded only on a cache miss, which is several times faster. Other tokenizers receive unsplit texts.
    With ``plain_specials``, special token strings that appear in a text are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_file: str,
        end_id: int,
        plain_specials: bool = False,
    ):
        self.end_id = end_id
        self._plain_specials = plain_specials
        tokenizer = Tokenizer.from_file(vocabulary_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Python workers reuse a broadcast value across tasks, so each worker's segment cache persists too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))
        specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = ["".join(parts) for parts in product(_PROBE_PARTS, repeat=3)] + [
            f"a {name} a" for name in specials
        ]
        unsegmented, segmented = (
            self._encode(pa.array(probes), by_segment) for by_segment in (False, True)
        )
        self.by_segment = all(map(np.array_equal, unsegmented, segmented))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their bounds: each text's start offset, then the final end offset."""
        ids, bounds = self._encode(texts, self.by_segment)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def _encode(
        self, texts: pa.Array, by_segment: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_strings(texts)
        segment_bounds = _find_word_boundaries(data, bounds) if by_segment else bounds
        segments = unflatten_strings(data, segment_bounds).dictionary_encode()
        encoded = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_bounds = flatten_strings(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_bounds[np.searchsorted(segment_bounds, bounds)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = self._shared.value
        tokenizer.encode_special_tokens = self._plain_specials
        encoded = list(map(cache.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _ENCODE_BATCH_SIZE):
            indices = cache_misses[start : start + _ENCODE_BATCH_SIZE]
            texts = [segments[i].decode() for i in indices]
            for i, result in zip(
                indices,
                tokenizer.encode_batch_fast(texts, add_special_tokens=False),
                strict=True,
            ):
                encoded[i] = struct.pack(f"<{len(result)}I", *result.ids)
            if len(cache) < REMEMBERED_SEGMENTS:
                cache.update(
                    (segments[i], encoded[i])
                    for i in indices
                    if len(segments[i]) <= REMEMBERED_BYTES
                )
        return encoded


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Find splits between texts, before a space or newline ending whitespace, and between a letter and punctuation."""
    raw = data.tobytes()
    is_non_space, is_letter, is_punct = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_NON_SPACE, _LETTER, _PUNCTUATION)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    is_boundary[:-2] |= (
        ((data == ord(" ")) | (data == ord("\n")))[:-1]
        & is_non_space[1:]
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    return np.flatnonzero(is_boundary)
