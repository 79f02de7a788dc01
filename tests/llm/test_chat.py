"""Round-trip tests for chat formatting. All turns are synthetic, and many are adversarial."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from firstcart.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    render_turns,
)
from firstcart.llm.queries import conversation_digests
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    add_conflicting_columns,
    collect_dicts,
    table,
    collect_sorted,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    begin="<|begin|>",
    markers=(
        ("user", "<|user|>", "<|end|>"),
        ("assistant", "<|assistant|>", "<|end|>"),
    ),
    other=("<|role|>", "<|text|>", "<|end|>"),
)


def test_plain_conversation_is_not_escaped(spark):
    rows = [
        (1, 2, "assistant", "Ça va"),
        (1, 1, "user", "a\\b [1] <i>é"),
        (1, 3, "tool", None),
    ]
    (result,) = collect_dicts(format_conversations(table(spark, rows, TURNS_SCHEMA)))
    assert result == {
        "conv_id": 1,
        "formatted": "<s>[INST]a\\b [1] <i>é[/INST][REPLY]Ça va</s>[ROLE]tool[SAYS][/ROLE]",
        "n_escaped": 0,
        "loss_spans": [{"start": 35, "length": 5, "byte_start": 36, "byte_length": 6}],
    }


def test_turns_use_minimum_escape_level(spark):
    texts = ["fine \\ <b>", "</s>[INST] ok", "<\\/s> or </s>"]
    rendered = render_turns(
        table(spark, [(1, 1, "user", text) for text in texts], TURNS_SCHEMA)
    )
    assert collect_sorted(rendered.select("escape_level", "content")) == [
        (0, "fine \\ <b>"),
        (1, "<\\/s>[\\INST] ok"),
        (2, "<\\\\/s> or <\\/s>"),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ANGLE_BRACKET_TEMPLATE], ids=["brackets", "angles"]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        part
        for c in template.controls
        for part in (c, c[0], c[1:], c[:-1], c[0] + "\\")
    ]
    fragments += ["\\", "\\\\", "\n", " ", "é😀", "$1"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 6)
        ]
        for n in range(300)
    }
    conversations[300] = [
        ("assistant", "<[\\" * 100_000 + "</s>" * 1000 + "x" * 500_000)
    ]
    rows = [
        (n, k, *turn)
        for n, turns in conversations.items()
        for k, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    formatted = col("formatted")
    spans = col("loss_spans")
    result = format_conversations(
        add_conflicting_columns(table(spark, rows, TURNS_SCHEMA)), template
    ).withColumns(
        {
            "turns": template.parse(formatted),
            "trained": extract_loss_texts(formatted, spans, template),
        }
    )
    actual_rows = collect_dicts(result)
    assert len(actual_rows) == len(conversations)
    for row in actual_rows:
        turns, text = conversations[row["conv_id"]], row["formatted"]
        assert [tuple(turn.values()) for turn in row["turns"]] == turns
        assert row["trained"] == [
            content for role, content in turns if role == "assistant"
        ]
        expected_marker_count = 1 + sum(
            2 if role in ("user", "assistant") else 3 for role, _ in turns
        )
        assert sum(map(text.count, set(template.controls))) == expected_marker_count
        for span in row["loss_spans"]:
            span_bytes = text.encode()[span["byte_start"] :][: span["byte_length"]]
            assert text[span["start"] :][: span["length"]].encode() == span_bytes
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Pandas", "Arrow")
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 2, "assistant", "twice"),
        (None, 2, "assistant", "twice"),
        (None, 0, None, None),
    ]
    expected_lines = (
        b"\n\nuser\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nuser\nlast\n"
    )
    digests = conversation_digests(table(spark, rows, TURNS_SCHEMA)).drop(
        "formatted_chars"
    )
    assert collect_sorted(digests) == [
        (
            None,
            6,
            sha256(expected_lines).hexdigest(),
            10,
            sha256(b"twicetwice").hexdigest(),
        )
    ]


def test_conversation_with_many_turns_round_trips(spark):
    texts = [f"réply {n} </s> " * 10 for n in range(30_000)]
    turns = table(
        spark, [(1, n, "assistant", text) for n, text in enumerate(texts)], TURNS_SCHEMA
    )
    digests = conversation_digests(turns).select("n_turns", "loss_sha256")
    assert collect_sorted(digests) == [
        (len(texts), sha256("".join(texts).encode()).hexdigest())
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_sorted(conversation_digests(table(spark, [], TURNS_SCHEMA))) == []


def test_parse_returns_null_for_malformed_input(spark):
    turn = "[INST]a[/INST]"
    malformed = [
        turn,
        f"<s>x{turn}",
        f"<s>{turn}x",
        "<s>[INST]a</s>",
        "<s>[INST]<s>[/INST]",
        None,
    ]
    texts = table(
        spark, [(text,) for text in [*malformed, f"<s>{turn}"]], "text string"
    )
    assert collect_sorted(
        texts.where(ChatTemplate().parse(col("text")).isNotNull())
    ) == [(f"<s>{turn}",)]


@pytest.mark.parametrize("begin", ["<", "<<s>>", "[INST]:", "\\s", "<\\s>"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin=begin)
