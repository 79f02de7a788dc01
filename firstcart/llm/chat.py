"""Chat template formatting with round-trip validation.

Each turn is rendered, parsed back and compared with its source. If they differ because the text
contains the template's control strings, the escape level is raised until they match. Only built-in
Spark functions are used.

Escaping inserts a backslash after the first character of a control string, so input text can't
inject one into the tokenizer: ``</s>`` becomes ``<\\/s>``, and an existing ``<\\/s>`` gets another
backslash.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

# 0: no escaping. 1: escape control strings. 2: also escape those that already look escaped.
ESCAPE_LEVELS = (0, 1, 2)


@dataclass(frozen=True)
class ChatTemplate:
    """A template with the grammar ``begin turn*``, where each turn is wrapped in role markers.

    Attributes:
        markers: Tuples of role, opening marker and closing marker.
        other: Fallback markers for unlisted roles, placed before the role name, before the text
            and after the text.
        trained_role: The role whose turns are included in the loss mask.
    """

    begin: str = "<s>"
    markers: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        openers = [opener for _, opener, _ in self.markers] + [self.other[0]]
        if len(set(openers)) < len(openers):
            raise ValueError("each role needs an opening marker of its own")
        for control in self.controls:
            other_controls = [other for other in self.controls if other != control]
            is_prefix = any(other.startswith(control) for other in other_controls)
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} can overlap another control string or an escape"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings in the grammar."""
        return [
            self.begin,
            *[m for _, *pair in self.markers for m in pair],
            *self.other,
        ]

    def escape(self, text: Column, level: int) -> Column:
        """Escape ``text`` at the given level from ``ESCAPE_LEVELS``."""
        if level == 0:
            return text
        control_pattern = self._any_control(r"\\*+" if level == 2 else "")
        return regexp_replace(text, f"(?s)(?={control_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove one backslash from each escaped control string in ``text``."""
        escaped_pattern = self._any_control(r"\\++")
        unescaped = regexp_replace(text, rf"(?s)(?={escaped_pattern})(.)\\", "$1")
        return when(text.contains("\\"), unescaped).otherwise(text)

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn as a struct of ``opening``, ``content`` and ``closing``."""
        prefix, separator, suffix = map(lit, self.other)
        opening = concat(prefix, self.escape(role, level), separator)
        closing = suffix
        for known_role, opener, closer in self.markers:
            opening = when(role == known_role, opener).otherwise(opening)
            closing = when(role == known_role, closer).otherwise(closing)
        content = self.escape(text, level).alias("content")
        return struct(opening.alias("opening"), content, closing.alias("closing"))

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` into an array of ``role`` and ``text`` structs; null if malformed."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        text_pattern = f"(?:[^{first_chars}]++|(?!{self._any_control()}).)*+"
        marker_groups = [pair for _, *pair in self.markers] + [self.other]
        turn_pattern = "|".join(
            text_pattern.join(map(re.escape, group)) for group in marker_groups
        )
        # The last alternative consumes any input after the well-formed turns without capturing it.
        body = substr(formatted, lit(len(self.begin) + 1))
        turns = regexp_extract_all(body, lit(f"(?s)({turn_pattern})|.+"), 1)

        def decode_turns(matches: Column) -> Column:
            is_valid = formatted.startswith(self.begin) & ~array_contains(matches, "")
            return when(
                is_valid, transform(matches, lambda turn: self._decode_turn(turn))
            )

        return _evaluate_once(turns, decode_turns)

    def _decode_turn(self, turn: Column) -> Column:
        def strip_markers(opener: str, closer: str) -> Column:
            return substr(
                turn, lit(len(opener) + 1), length(turn) - len(opener + closer)
            )

        def build_turn_struct(role: Column, content: Column) -> Column:
            return struct(role.alias("role"), self.unescape(content).alias("text"))

        prefix, separator, suffix = self.other
        role_name, content = (
            substring_index(strip_markers(prefix, suffix), separator, n)
            for n in (1, -1)
        )
        result = build_turn_struct(self.unescape(role_name), content)
        for role, opener, closer in self.markers:
            known_role_turn = build_turn_struct(
                lit(role), strip_markers(opener, closer)
            )
            result = when(turn.startswith(opener), known_role_turn).otherwise(result)
        return result

    def _any_control(self, escape_pattern: str = "") -> str:
        return "|".join(
            re.escape(c[0]) + escape_pattern + re.escape(c[1:]) for c in self.controls
        )


def render_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each turn at the lowest ``escape_level`` that round-trips, without a shuffle.

    Returns:
        ``conv_id``, ``turn``, ``role``, ``source_hash``, ``escape_level``, and the rendered
        ``opening``, ``content`` and ``closing``.
    """
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    role, text = col("role"), col("text")
    candidates = [template.render(role, text, level) for level in ESCAPE_LEVELS]

    def passes_round_trip(parts: Column) -> Column:
        formatted_turn = concat(
            lit(template.begin), parts.opening, parts.content, parts.closing
        )
        return template.parse(formatted_turn) == array(struct(role, text))

    min_level = coalesce(
        *[when(passes_round_trip(parts), n) for n, parts in enumerate(candidates)]
    )
    level = col("escape_level")
    selected_parts = coalesce(
        *[when(level == n, parts) for n, parts in enumerate(candidates)]
    )
    return (
        turns_df.select("conv_id", "turn", *filled_cols)
        .withColumns({"source_hash": xxhash64(role, text), "escape_level": min_level})
        .withColumn("parts", selected_parts)
        .select("conv_id", "turn", "role", "source_hash", "escape_level", "parts.*")
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training text per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are retained.
    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
    other columns are ignored. Text is never truncated. Each conversation is collected into a single
    value, so it must fit in a task's memory; use ``render_turns`` for larger ones. The final text
    is parsed again, and the job fails if it does not match the source.

    Returns:
        ``conv_id``, ``formatted``, ``n_escaped`` (the number of escaped turns) and ``loss_spans``:
        the zero-based span of each text from the trained role, in code points (``start``,
        ``length``) and in UTF-8 bytes (``byte_start``, ``byte_length``).
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "content"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    rendered_turn = concat("opening", "content", "closing")
    span_fields = []
    for prefix, length_fn in {"": length, "byte_": octet_length}.items():
        offset = length_fn(lit(template.begin)) + zeroifnull(
            F.sum(length_fn(rendered_turn)).over(preceding_window)
        )
        span_fields.append(
            (offset + length_fn("opening")).cast("int").alias(f"{prefix}start")
        )
        span_fields.append(length_fn("content").alias(f"{prefix}length"))
    turn_with_span = struct(
        struct(*span_fields).alias("span"),
        rendered_turn.alias("piece"),
        (col("role") == template.trained_role).alias("is_trained"),
        "source_hash",
    )
    conversations_df = (
        render_turns(turns_df, template)
        .withColumn("placed", turn_with_span)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("placed")).alias("turns"),
            count_if(col("escape_level") > 0).alias("n_escaped"),
        )
        .withColumn(
            "formatted", concat(lit(template.begin), array_join("turns.piece", ""))
        )
    )
    parsed_hashes = transform(
        template.parse(col("formatted")), lambda t: xxhash64(t.role, t.text)
    )
    matches_source = parsed_hashes == col("turns.source_hash")
    round_trip_error = raise_error(
        format_string("conversation %s doesn't parse back", "conv_id")
    )
    return conversations_df.select(
        "conv_id",
        when(matches_source, col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        "n_escaped",
        F.filter("turns", lambda turn: turn.is_trained)["span"].alias("loss_spans"),
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(utf8_bytes: Column, span: Column) -> Column:
        content = substr(utf8_bytes, span.byte_start + 1, span.byte_length)
        return template.unescape(content.cast("string"))

    def extract_all_spans(utf8_bytes: Column) -> Column:
        return transform(loss_spans, lambda span: extract_span(utf8_bytes, span))

    # Cast once: casting inside the transform would copy the whole conversation for each span.
    return _evaluate_once(formatted.cast("binary"), extract_all_spans)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
