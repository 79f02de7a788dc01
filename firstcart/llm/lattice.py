"""Vectorized lattices over all segmentations of words into subword pieces."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from firstcart.llm.words import flatten_texts

# Arcs use over 100 bytes of memory per byte of text, so they are built in chunks of this size.
_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary stored as a byte trie, with a log probability per node.

    Attributes:
        edges: Each node's incoming edge, encoded as ``256 * (parent_index + 1) + last_byte``.
        log_probs: Log probability of the piece ending at each node, or ``-inf`` if there is none.
    """

    edges: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Pieces":
        """Build a trie from piece ``weights``, normalizing them to probabilities.

        Missing single bytes are added with the minimum weight, so that any word can be segmented.
        """
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        prefixes = sorted(
            {piece[: n + 1] for piece in weights for n in range(len(piece))}
        )
        prefix_ids = {prefix: i for i, prefix in enumerate([b"", *prefixes])}
        edges = np.array(
            [256 * prefix_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        return cls.weighted(
            edges, np.array([weights.get(prefix, 0.0) for prefix in prefixes])
        )

    @classmethod
    def weighted(
        cls, edges: np.ndarray, weights: np.ndarray, reserved_weight: float = 0
    ) -> "Pieces":
        """Build pieces by normalizing node ``weights``, adding ``reserved_weight`` to the total."""
        with np.errstate(divide="ignore"):
            return cls(edges, np.log(weights / (weights.sum() + reserved_weight)))

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "Pieces":
        """Load pieces and scores from a SentencePiece model. A leading space marks a word start.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces by frequency, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        exclusion_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in exclusion_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (ranks + 10.0) if np.all(scores == scores.round()) else np.exp(scores)
        )
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls.of(dict(zip(pieces, weights)))

    def neighbors(self) -> np.ndarray:
        """Return an adjacency matrix where ``[a, b]`` is true if byte b follows a in any piece."""
        parents, last_bytes = np.divmod(self.edges[self.edges >= 256], 256)
        adjacency = np.zeros((256, 256), bool)
        adjacency[self.edges[parents - 1] % 256, last_bytes] = True
        return adjacency


class SegmentationLattice:
    """A lattice of all segmentations of ``words``, each prefixed with a space.

    Every segmentation must split between two bytes that are not adjacent in any piece, so a word's
    probability factorizes over the spans between these breakpoints. Text without spaces, such as
    Chinese or Base64, therefore needs no more steps or memory than short words do.
    """

    def __init__(self, words: pa.Array, pieces: Pieces):
        data, offsets = flatten_texts(pc.binary_replace_slice(words, 0, 0, b" "))
        self._data = np.frombuffer(data, np.uint8)
        is_break = np.ones(len(data) + 1, bool)
        is_break[1:-1] = ~pieces.neighbors()[self._data[:-1], self._data[1:]]
        is_break[offsets] = True
        self._breaks = np.flatnonzero(is_break)
        self._word_of = offsets.searchsorted(self._breaks[:-1], "right") - 1
        self._n_words = len(words)
        self._pieces = pieces

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log-likelihood, marginalized over all segmentations."""
        span_log_probs = np.hstack(
            [[], *[arcs.log_likelihoods() for _, arcs in self._parts()]]
        )
        return np.bincount(self._word_of, span_log_probs, self._n_words).astype(
            np.float64
        )

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each trie node's piece, weighted by word ``frequencies``."""
        counts = (
            arcs.expected_counts(frequencies[word_ids])
            for word_ids, arcs in self._parts()
        )
        return sum(counts, np.zeros(len(self._pieces.edges)))

    def _parts(self) -> Iterator[tuple[np.ndarray, "_Arcs"]]:
        """Yield chunks of spans as (word index of each span, arcs) pairs."""
        chunk_starts = np.flatnonzero(
            np.diff(self._breaks[:-1] // _CHUNK_BYTES, prepend=-1)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(self._word_of)]):
            breaks = self._breaks[start : end + 1]
            data = self._data[breaks[0] : breaks[-1]]
            yield self._word_of[start:end], _Arcs(
                data, breaks - breaks[0], self._pieces
            )


class _Arcs:
    """Lattice arcs, one per piece occurrence in the spans of ``data`` delimited by ``offsets``.

    A span of n bytes has n + 1 states. Each path from its first to its last state is a segmentation.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, pieces: Pieces):
        span_ids = np.arange(len(offsets) - 1, dtype=np.int32)
        byte_to_span = np.repeat(span_ids, np.diff(offsets))
        span_ends = offsets[1:].astype(np.int32)[byte_to_span]

        # Traverse the trie from all start positions at once, advancing one byte per iteration.
        edge_index = pd.Index(pieces.edges)
        arcs = [np.zeros((3, 0), np.int32)]
        is_piece = np.isfinite(pieces.log_probs)
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), -1)
        while len(starts):
            ends = starts + len(arcs)
            nodes = edge_index.get_indexer(256 * (nodes + 1) + data[ends - 1])
            matched = np.flatnonzero((nodes >= 0) & is_piece[nodes])
            arcs.append(
                np.stack(
                    [starts[matched], ends[matched], nodes[matched]], dtype=np.int32
                )
            )
            can_extend = (nodes >= 0) & (ends < span_ends[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        starts, ends, self._nodes = np.hstack(arcs)
        self._owners = byte_to_span[starts]
        self._sources, self._targets = starts + self._owners, ends + self._owners
        self._first = offsets[:-1] + span_ids
        self._last = offsets[1:] + span_ids
        self._n_states = len(data) + len(span_ids)
        self._pieces = pieces
        self._weights = pieces.log_probs[self._nodes]

    def log_likelihoods(self) -> np.ndarray:
        """Return each span's natural log-likelihood, marginalized over all segmentations."""
        return self._sweep(self._first, self._sources, self._targets)[self._last]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each trie node's piece, weighted by span ``frequencies``."""
        forward = self._sweep(self._first, self._sources, self._targets)
        backward = self._sweep(self._last, self._targets, self._sources)
        log_joint = forward[self._sources] + self._weights + backward[self._targets]
        arc_counts = (
            np.exp(log_joint - forward[self._last][self._owners])
            * frequencies[self._owners]
        )
        return np.bincount(self._nodes, arc_counts, len(self._pieces.edges))

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each state's log probability, summed over all paths from its span's origin."""
        log_probs = np.full(self._n_states, -np.inf)
        log_probs[origins] = 0
        # Arcs starting at the same depth never share a target, so each level can be vectorized.
        depths = np.abs(sources - origins[self._owners])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        level_ends = np.cumsum(np.bincount(depths)).tolist()
        for level in map(slice, [0, *level_ends], level_ends):
            incoming = log_probs[sources[level]] + weights[level]
            log_probs[targets[level]] = np.logaddexp(
                log_probs[targets[level]], incoming
            )
        return log_probs
