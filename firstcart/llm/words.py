"""Vectorized tokenization of text batches, with words stored as offsets into one byte buffer."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (
                index
                for index, pattern in indexed_patterns
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# A word is a run of bytes of the same class. All bytes of non-ASCII characters count as letters.
NON_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
WORDS_AND_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``n`` is ``data[starts[n]:ends[n]]``. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes, lower: bool = False) -> "Words":
        """Tokenize non-null binary ``texts`` using ``class_table``, optionally lowercasing A-Z."""
        data, offsets = flatten_texts(texts)
        data = data.lower() if lower else data
        byte_classes = np.frombuffer(
            b"\0" + data.translate(class_table) + b"\0", np.uint8
        )
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0))
        ends = np.flatnonzero(is_boundary & (byte_classes[:-1] != 0))
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` by text. Each sum is independent of the rest of the batch."""
        return np.bincount(self.owners(), values, len(self.bounds) - 1).astype(
            np.float64
        )

    def previous(self, values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        """Lag ``values`` by one word, using ``fill_value`` for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[self.bounds < len(values)]] = fill_value
        return shifted

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return gaps_and_words.take(np.arange(1, len(offsets), 2, dtype=np.int32))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(indices: np.ndarray | slice, offsets: np.ndarray) -> np.ndarray:
            unused_bits = 8 * np.maximum(8 - (lengths[indices] - offsets), 0).astype(
                np.uint64
            )
            chunks = windows[self.starts[indices] + offsets] << unused_bits
            return mix64(
                chunks
                + (offsets + lengths[indices]).astype(np.uint64) * np.uint64(_HASH_BASE)
            )

        hashes = hash_chunks(slice(None), np.zeros(1, np.int64))
        n_extra_chunks = (lengths - 1) >> 3
        long_words = np.repeat(np.arange(len(lengths)), n_extra_chunks)
        offsets = 8 * (
            np.cumsum(n_extra_chunks)[long_words] - np.arange(len(long_words))
        )
        np.add.at(hashes, long_words, hash_chunks(long_words, offsets))
        return hashes

    def phrase(self, start_idx: int, end_idx: int) -> str:
        """Join the words from ``start_idx`` to ``end_idx`` (exclusive) with spaces."""
        ranges = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return b" ".join([self.data[start:stop] for start, stop in ranges]).decode(
            errors="replace"
        )


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, plus the end offset."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine the ``hashes`` arrays element-wise into one order-sensitive hash per position."""
    combined = hashes[0].copy()
    for next_hashes in hashes[1:]:
        combined *= np.uint64(_HASH_BASE)
        combined += next_hashes
    return mix64(combined)


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its high bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
