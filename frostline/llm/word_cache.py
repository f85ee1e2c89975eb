"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE never merges across pre-token boundaries. Texts are split only where the pre-tokenization pattern is
guaranteed to split too, so concatenating the per-word token IDs gives the same result as encoding the full text.
"""

import string
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from frostline.llm.workers import offsets_and_bytes

WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 40

_OTHER, _LETTER, _PUNCTUATION, _MAYBE_BLANK, _SPACE, _NEWLINE = range(6)
_BYTE_CLASSES = {
    # Control characters and the UTF-8 lead bytes of non-ASCII whitespace.
    **dict.fromkeys([*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3], _MAYBE_BLANK),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b".,;:!?", _PUNCTUATION),
    ord(" "): _SPACE,
    ord("\n"): _NEWLINE,
}
_BYTE_CLASS_TABLE = bytes(_BYTE_CLASSES.get(byte, _OTHER) for byte in range(256))


class WordBatch:
    """A batch of texts losslessly split into dictionary-encoded words. Each word keeps its leading space."""

    def __init__(self, texts: pa.Array):
        text_offsets, data = offsets_and_bytes(texts)
        word_offsets = _find_split_offsets(data.to_pybytes(), text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        ).dictionary_encode()
        self.distinct: list[str] = words.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.sequence: pa.Array = words.indices
        self.text_starts: np.ndarray = np.searchsorted(word_offsets, text_offsets)


class CachedEncoder:
    """Tokenizes text word by word, caching the token IDs of up to roughly ``capacity`` words."""

    def __init__(
        self, encode: Callable[[str], Sequence[int]], capacity: int = WORD_CACHE_SIZE
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self.encode(WordBatch(texts))

    def encode(self, words: WordBatch) -> pa.ListArray:
        """Return the token IDs for each text."""
        if len(self._known) > self._capacity:
            # Evict the newest half of the cache, since frequent words tend to be cached first.
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        get_cached = self._known.get
        packed_ids = [get_cached(word) or self._learn(word) for word in words.distinct]
        offsets, data = offsets_and_bytes(
            pa.array(packed_ids, pa.large_binary()).take(words.sequence)
        )
        ids = np.frombuffer(data, np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets[words.text_starts] // ids.itemsize, pa.int32()), ids
        )

    def _learn(self, word: str) -> bytes:
        packed_ids = array("i", self._encode(word)).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed_ids
        return packed_ids


def _find_split_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Find splits between texts, before a single space or around a newline preceding a word, and before punctuation."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[text_offsets] = True
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]
    is_separator = (
        (current >= _SPACE)
        & (previous != _SPACE)
        & (following < _MAYBE_BLANK)
        & ~is_boundary[2:-1]
    )
    is_boundary[1:-2] |= is_separator
    is_boundary[2:-1] |= is_separator & (current == _NEWLINE)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    return np.flatnonzero(is_boundary)
