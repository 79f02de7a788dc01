"""Test token counts against direct encoding with the ``tokenizers`` library."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from firstcart.llm.token_counts import (
    count_tokens,
    resolve_tokenizer_path,
    find_single_token_words,
)
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    table,
    collect_sorted,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "\u3000",
    "\u200b",
    "\u0301",
    "é",
    "İ",
]
FRAGMENTS += [
    "it",
    "'s",
    "'LL",
    "'",
    "Σ",
    "42",
    "½",
    "?!",
    "</w>",
    "😀",
    "漢",
    "word",
    "unheardof",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(spark, small_sample, name):
    rng = random.Random(0)
    texts = pq.read_table(small_sample / "documents.parquet")["text"].to_pylist()
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
    docs = make_edge_case_documents() + list(enumerate(texts))
    encode = Tokenizer.from_file(str(resolve_tokenizer_path(name))).encode
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in docs
    ]
    counts_df = count_tokens(
        add_conflicting_columns(table(spark, docs)), resolve_tokenizer_path(name)
    )
    assert collect_sorted(counts_df) == collect_sorted(expected)


def test_unreachable_vocabulary_entry_is_not_counted_as_single_token(spark, tmp_path):
    # This toy tokenizer merges "bc" first, so it never produces the "abc" token.
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    assert find_single_token_words(tokenizer) == {"a", "b", "c", "bc", "ab"}
    counts_df = count_tokens(
        table(spark, [(1, "abc ab abc")]), tmp_path / "tokenizer.json"
    )
    assert collect_sorted(counts_df) == [(1, 10, 5)]


def test_rejects_non_bpe_tokenizer(spark, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="BPE"):
        count_tokens(table(spark, []), tmp_path / "tokenizer.json")


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            count_tokens(table(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
        )
        == []
    )
