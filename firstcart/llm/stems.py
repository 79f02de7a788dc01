"""Tokenization and prefix stemming for any script, with lengths measured in code points."""

import numpy as np
import pyarrow as pa

from firstcart.llm.words import LETTERS_AND_DIGITS, Words

# Words are truncated to this many code points so that inflected forms share their counts.
STEM_CHARS = 6

# Longer tokens are unlikely to be a single word, so they are split into stem-sized chunks.
MAX_WORD_LENGTH = 32

# Each code point in these ranges is its own token, since their words are not space-delimited.
_SINGLE_CHAR_TOKEN_RANGES = [
    (0x00A0, 0x00C0),  # No-break space and Latin-1 punctuation
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan and Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x2000, 0x2C00),  # Spaces, punctuation and symbols
    (0x2E80, 0xA4D0),  # Chinese, Japanese and Yi
    (0xAC00, 0xD7B0),  # Hangul syllables
    (0xF900, 0xFB00),  # Compatibility ideographs
    (0xFF00, 0xFFF0),  # Full-width and half-width forms
    (0x1F000, 0x40000),  # Emoji and rare ideographs
]
# UTF-8 byte order matches code point order, so range lookups work without decoding the text.
_RANGE_BOUNDARIES = np.frombuffer(
    b"".join(
        chr(bound).encode().ljust(4, b"\0")
        for pair in _SINGLE_CHAR_TOKEN_RANGES
        for bound in pair
    ),
    ">u4",
).astype(np.int64)


def tokenize_and_stem(texts: pa.Array) -> tuple[Words, Words]:
    """Tokenize binary ``texts`` with A-Z lowercased, and return the words and their stems."""
    tokens = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
    padded = tokens.data + bytes(4)
    data = np.frombuffer(padded, np.uint8)
    is_char_start = data & 0xC0 != 0x80
    is_char_start[tokens.starts] = is_char_start[tokens.ends] = True
    offsets = np.flatnonzero(is_char_start)
    char_counts = np.cumsum(is_char_start, dtype=np.int32)
    starts = char_counts[tokens.starts] - 1
    ends = char_counts[tokens.ends] - 1

    multibyte = np.flatnonzero(data[is_char_start] >= 0xC0)
    unused_bits = 8 * np.maximum(4 - (offsets[multibyte + 1] - offsets[multibyte]), 0)
    windows = np.ndarray(len(tokens.data) + 1, ">u4", padded, strides=(1,))[
        offsets[multibyte]
    ]
    single_chars = multibyte[
        np.searchsorted(
            _RANGE_BOUNDARIES, windows >> unused_bits << unused_bits, "right"
        )
        % 2
        == 1
    ]
    starts, ends = _split(starts, ends, np.union1d(single_chars, single_chars + 1))

    long_words = np.flatnonzero(ends - starts > MAX_WORD_LENGTH)
    n_splits = (ends[long_words] - starts[long_words] - 1) // STEM_CHARS
    chunk_indices = np.repeat(np.cumsum(n_splits), n_splits) - np.arange(n_splits.sum())
    starts, ends = _split(
        starts,
        ends,
        np.repeat(starts[long_words], n_splits) + STEM_CHARS * chunk_indices,
    )

    word_starts = offsets[starts]
    stem_ends = offsets[np.minimum(ends, starts + STEM_CHARS)]
    bounds = np.searchsorted(
        word_starts, np.append(tokens.starts, len(tokens.data))[tokens.bounds]
    )
    words = Words(tokens.data, word_starts, offsets[ends], bounds)
    return words, Words(tokens.data, word_starts, stem_ends, bounds)


def _split(
    starts: np.ndarray, ends: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split the ranges at ``points``, which must be unique and within or on the edge of a range."""
    range_indices = np.searchsorted(starts, points, "right") - 1
    points = points[(starts[range_indices] < points) & (points < ends[range_indices])]
    return tuple(
        np.sort(np.append(bounds, points), kind="stable") for bounds in (starts, ends)
    )
