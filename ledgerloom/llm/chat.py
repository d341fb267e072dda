"""Chat formatting that is proved by a round trip, in built-in expressions only.

Each turn is rendered, parsed back and compared with its source. A turn that does not come back identical is
escaped more strongly and tried again, so ordinary text stays untouched and no text can forge or end a turn.
"""

from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import clean_text_column
from ledgerloom.operators.ordered import with_preceding_aggregates

_ESCAPE_PREFIX = "\\u"


class EscapeLevel(IntEnum):
    """What is replaced by ``\\uXXXX`` escapes. The last level also stops text from completing a marker."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    ALSO_LOOKALIKE_ESCAPES = 2
    ALL_CONTROL_PUNCTUATION = 3


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar ``(turn_start role role_end text turn_end separator)*``. The defaults are ChatML.

    ``reserved`` lists further strings that the tokenizer treats specially and that no text may contain.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        for control in self.role_controls:
            if not control or control[0].isalnum():
                raise ValueError(
                    f"control string {control!r} must begin with punctuation or white space"
                )
            if "\\" in control or max(control) > "\uffff":
                raise ValueError(
                    f"control string {control!r} holds a character that cannot be escaped"
                )

    @property
    def text_controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def role_controls(self) -> tuple[str, ...]:
        return *self.text_controls, self.role_end


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: tuple[str, ...] = ("assistant",),
    part_chars: int = 2**18,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts with a loss mask.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``escaped_turns``. The spans (``start`` and
    ``end`` in code points, end exclusive) cover the texts of ``loss_roles`` as they stand in ``formatted``.
    A conversation is one row, part 0. Only the turns that begin after ``part_chars`` characters go on in further
    parts, so that no row and no task has to hold a runaway conversation. A turn is never cut.

    A null role or text is empty, and rows without a ``conv_id`` form one conversation. Rows without a ``turn``
    come last; ties go by role, then by a hash of the text. Repeated rows are repeated turns. Other columns are
    ignored, and no rows give no rows.
    """
    source = turns.select(
        "conv_id",
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column().alias("text"),
    )
    rendered = _render_with_minimal_escaping(source, template).withColumns(
        {"unnumbered": F.col("turn").isNull(), "text_hash": F.xxhash64("text")}
    )
    placed = with_preceding_aggregates(
        rendered,
        ["conv_id"],
        ["unnumbered", "turn", "role", "text_hash"],
        total={"before": F.length("rendered")},
    )
    text_start = F.col("before") + F.instr(
        F.substr("rendered", F.lit(len(template.turn_start) + 1)), template.role_end
    )
    turn = F.struct(
        "before",
        "rendered",
        F.xxhash64("role", "text").alias("source_hash"),
        F.col("role").isin(*loss_roles).alias("learned"),
        (text_start - 1 + len(template.turn_start + template.role_end)).alias("start"),
        (
            F.col("before")
            + F.length("rendered")
            - len(template.turn_end + template.separator)
        ).alias("end"),
    )
    parts = placed.groupBy(
        "conv_id", F.expr(f"before div {part_chars}").alias("part")
    ).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.min("before").alias("origin"),
        F.count_if(F.col("escaping") > int(EscapeLevel.NOTHING)).alias("escaped_turns"),
    )
    spans = F.transform(
        F.filter("turns", lambda one: one["learned"]),
        lambda one: F.struct(
            *((one[edge] - F.col("origin")).alias(edge) for edge in ("start", "end"))
        ),
    )
    return parts.withColumn("formatted", F.concat_ws("", "turns.rendered")).select(
        "conv_id",
        "part",
        _assemble_and_verify(template).alias("formatted"),
        spans.alias("loss_spans"),
        "escaped_turns",
    )


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted text, as an array of unescaped ``role`` and ``text``.

    The text is cut before every control string, and a turn is a piece that opens one followed by a piece that
    closes one. That takes one pass and no backtracking.
    """
    any_control = "|".join(
        "".join(f"\\x{{{ord(char):x}}}" for char in control)
        for control in template.text_controls
    )
    pieces = F.split(formatted, f"(?={any_control})")

    def enclosed(piece: Column, following: Column) -> Column:
        closed = following.startswith(template.turn_end)
        body = F.substr(piece, F.lit(len(template.turn_start) + 1))
        return F.when(piece.startswith(template.turn_start) & closed, body)

    def as_turn(body: Column) -> Column:
        role = F.substring_index(body, template.role_end, 1)
        text = F.substr(body, F.length(role) + len(template.role_end) + 1)
        return F.struct(
            unescape(role, template).alias("role"),
            unescape(text, template).alias("text"),
        )

    bodies = F.zip_with(pieces, F.filter(pieces, lambda _, place: place > 0), enclosed)
    return F.transform(
        F.filter(bodies, lambda body: body.contains(template.role_end)), as_turn
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = CHATML
) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"]),
            template,
        ),
    )


def unescape(content: Column, template: ChatTemplate = CHATML) -> Column:
    """Undo any level of escaping. The backslash comes last, so that what it uncovers is not unescaped again."""
    for char in (*_get_punctuation(template.role_controls), "\\"):
        content = F.replace(content, F.lit(_escape_char(char)), F.lit(char))
    return content


def _render_with_minimal_escaping(
    source: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Add ``escaping`` and ``rendered``: the mildest rendering of each turn that parses back to that turn."""
    expected = F.array(F.struct("role", "text"))

    def attempt(level: EscapeLevel) -> Column:
        return F.struct(
            F.lit(int(level)).alias("escaping"),
            _render_turn(template, level).alias("rendered"),
        )

    *milder, strongest = EscapeLevel
    proved = [
        F.when(
            parse_turns(_render_turn(template, level), template) == expected,
            attempt(level),
        )
        for level in milder
    ]
    return source.withColumn("mildest", F.coalesce(*proved, attempt(strongest))).select(
        *source.columns, "mildest.*"
    )


def _assemble_and_verify(template: ChatTemplate) -> Column:
    """The assembled text, once it has parsed back to all of its source turns; otherwise the job fails."""
    recovered = F.transform(
        parse_turns(F.col("formatted"), template),
        lambda one: F.xxhash64(one["role"], one["text"]),
    )
    problem = F.format_string(
        "conversation %s does not parse back under this template", "conv_id"
    )
    return F.when(
        recovered == F.col("turns.source_hash"), F.col("formatted")
    ).otherwise(F.raise_error(problem))


def _render_turn(template: ChatTemplate, level: EscapeLevel) -> Column:
    return F.concat(
        F.lit(template.turn_start),
        _escape(F.col("role"), template.role_controls, level),
        F.lit(template.role_end),
        _escape(F.col("text"), template.text_controls, level),
        F.lit(template.turn_end + template.separator),
    )


def _escape(content: Column, controls: tuple[str, ...], level: EscapeLevel) -> Column:
    conflicts = {
        EscapeLevel.NOTHING: (),
        EscapeLevel.CONTROL_STRINGS: controls,
        EscapeLevel.ALSO_LOOKALIKE_ESCAPES: (_ESCAPE_PREFIX, *controls),
        EscapeLevel.ALL_CONTROL_PUNCTUATION: (
            _ESCAPE_PREFIX,
            *_get_punctuation(controls),
        ),
    }
    for conflict in conflicts[level]:
        content = F.replace(
            content, F.lit(conflict), F.lit(_escape_char(conflict[0]) + conflict[1:])
        )
    return content


def _get_punctuation(controls: tuple[str, ...]) -> list[str]:
    return sorted(
        {char for control in controls for char in control if not char.isalnum()}
    )


def _escape_char(char: str) -> str:
    return f"{_ESCAPE_PREFIX}{ord(char):04x}"
