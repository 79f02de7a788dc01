"""Exact BPE token counting that skips the merge step for known single-token words.

A string in the vocabulary is not guaranteed to encode to one token, since the merges may be applied
in a different order. Each vocabulary string is therefore encoded once up front, and those that
produce a single token count as 1 wherever they appear as a pre-token.
"""

import os
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from firstcart.llm.batches import TextFunction, with_text_columns

# Each task caches token counts for up to this many short segments, using tens of megabytes.
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_CHARS = 32

_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_PROBE_TEXT = " One  two,three 45 it's\n\n été \xa0 x\u0301 \u0301 \t"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per ``text``, in one pass with no shuffle.

    Counts match the ``tokenizers`` library without added special tokens, truncation or padding. A
    special token that appears literally in a text counts as one token. Each input row produces one
    output row, including duplicates and rows with a null ``doc_id``. Null and empty texts count as
    0. Other columns are ignored.

    Raises:
        ValueError: If the tokenizer is not a deterministic BPE, or its tokens span word boundaries
            or depend on the surrounding text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    is_bpe = isinstance(tokenizer.model, models.BPE) and not tokenizer.model.dropout
    if not is_bpe or tokenizer.pre_tokenizer is None:
        raise ValueError(f"{tokenizer_path} is not a deterministic BPE over pre-tokens")
    for token in tokenizer.get_added_tokens_decoder().values():
        is_normalized = token.normalized and tokenizer.normalizer is not None
        if token.lstrip or token.rstrip or token.single_word or is_normalized:
            raise ValueError(
                f"{tokenizer_path} doesn't match {token.content} literally"
            )
    single_token_words = find_single_token_words(tokenizer)
    probe = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    if _TokenCountCache(tokenizer, single_token_words).of_text(_PROBE_TEXT) != len(
        probe
    ):
        raise ValueError(
            f"{tokenizer_path} doesn't end its pre-tokens before a space and a word"
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_token_words)
    )

    def make_counter() -> TextFunction:
        cache = _TokenCountCache(
            _load_tokenizer(tokenizer_bc.value[0]), tokenizer_bc.value[1]
        )

        def count_batch(texts: pa.Array) -> Sequence:
            n_tokens = [
                cache.of_text(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
            return pc.binary_length(texts), n_tokens

        return count_batch

    return with_text_columns(
        docs, "n_bytes bigint, n_tokens bigint", make_counter, keep=["doc_id"]
    )


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings verified to encode to exactly one token."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    words = {token.removesuffix(model.end_of_word_suffix or "") for token in vocabulary}
    return frozenset(word for word in words if len(model.tokenize(word)) == 1)


class _TokenCountCache(dict):
    """Lazily populated cache of token counts for text segments that follow a space."""

    def __init__(self, tokenizer: Tokenizer, single_token_words: frozenset[str]):
        normalizer = tokenizer.normalizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._whole = single_token_words
        self._normalize = normalizer.normalize_str if normalizer is not None else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def of_text(self, text: str) -> int:
        parts = self._added_token.split(text)
        count = len(parts) - 1
        for first, *rest in map(_SPACE_BEFORE_WORD.split, parts):
            count += self._of_stretch(first) + sum(map(self.__getitem__, rest))
        return count

    def __missing__(self, segment: str) -> int:
        count = self._of_stretch(" " + segment)
        if len(segment) <= _MAX_CACHE_KEY_CHARS and len(self) < _MAX_CACHE_ENTRIES:
            self[segment] = count
        return count

    def _of_stretch(self, segment: str) -> int:
        count = 0
        for pre_token, _ in self._split(self._normalize(segment)):
            count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
