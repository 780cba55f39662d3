"""Tokenize batches of texts into words without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmart.llm.arrays import lengths_to_parent_indices

WHITE_SPACE = string.whitespace.encode()
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Buffer:
    """Texts in one contiguous UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: bytes = b"", after: bytes = b"") -> "Buffer":
        """Build a buffer, wrapping each text in ``before`` and ``after``. Nulls count as empty."""
        wrapped = pc.binary_join_element_wise(
            before, texts.cast(pa.binary()).fill_null(b""), after, b""
        )
        _, offsets, data = wrapped.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(wrapped) + 1).astype(np.int64)
        return cls(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)

    def holds(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), np.bool_)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def continuations(self) -> np.ndarray:
        """Return a boolean mask of the UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def character_offsets(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the buffer to character offsets within the given texts."""
        continuations = np.flatnonzero(self.continuations())
        starts = self.offsets[text_indices]
        extra_bytes = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - extra_bytes

    def between(self, boundaries: np.ndarray) -> pa.Array:
        """Return zero-copy slices between consecutive ``boundaries``, which must be ascending."""
        if len(boundaries) < 2:
            return pa.array([], pa.binary())
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in reading order.

    Word ``j`` is ``distinct[ids[j]]`` and spans ``starts[j]`` to ``ends[j]`` in ``buffer``.
    Text ``i`` contains the words from ``first[i]`` up to, but excluding, ``first[i + 1]``.
    """

    buffer: Buffer
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    ids: np.ndarray
    distinct: pa.Array

    @classmethod
    def at(
        cls, buffer: Buffer, starts: np.ndarray, ends: np.ndarray, words: pa.Array
    ) -> "Words":
        """Dictionary-encode ``words``, given their byte ranges in ``buffer``."""
        encoded = words.dictionary_encode()
        text_offsets = np.searchsorted(starts, buffer.offsets)
        return cls(
            buffer,
            starts,
            ends,
            text_offsets,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts())

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        prefix_sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return np.diff(prefix_sums[self.first])

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is absent."""
        return pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()[self.ids]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``, which must include newline."""
    buffer = Buffer.of(texts, after=b"\n")
    boundaries = np.flatnonzero(np.diff(buffer.holds(separators), prepend=True))
    words = buffer.between(boundaries).take(np.arange(0, len(boundaries), 2))
    return Words.at(buffer, boundaries[::2].copy(), boundaries[1::2], words)


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return split_words(pc.ascii_lower(texts), NON_ALPHANUMERIC)
