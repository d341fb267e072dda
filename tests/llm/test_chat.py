import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from ledgerloom.llm.queries import compute_chat_digests
from tests.llm.support import create_df

# All chat turns in this file are synthetic test data.
DDL = "conv_id long, turn long, role string, text string"
HASH_MARK_TEMPLATE = ChatTemplate(
    turn_start="###", role_end=":", turn_end="##$", separator="", reserved=()
)


def parse_formatted_chats(formatted, template=CHATML):
    turns = parse_turns(F.col("formatted"), template).alias("turns")
    masked = extract_masked_texts(
        F.col("formatted"), F.col("loss_spans"), template
    ).alias("masked")
    return formatted.select("*", turns, masked).orderBy("conv_id", "part").collect()


def test_plain_turns_are_rendered_without_escaping(spark):
    rows = [(1, 1, "assistant", "Hi 😀 a<b \\n"), (1, 0, "user", "Hello")]
    [row] = format_conversations(create_df(spark, rows, DDL)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀 a<b \\n<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Hi 😀 a<b \\n"
    ]
    assert row.escaped_turns == 0


@pytest.mark.parametrize("template", [CHATML, HASH_MARK_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    fragments = [
        *template.role_controls,
        "<|",
        "|>",
        "\\",
        "\\u",
        "\\u003c",
        "\\u005c",
        "u0023",
        "#",
        "$",
        "é😀",
        " ",
    ]
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (
                rng.choice(["assistant", "user", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    results = parse_formatted_chats(
        format_conversations(create_df(spark, rows, DDL), template), template
    )
    assert [[tuple(turn) for turn in row.turns] for row in results] == chats
    assert [row.masked for row in results] == [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]
    assert all(
        row.formatted.count(template.turn_end) == 4
        and "<|endoftext|>" not in row.formatted
        for row in results
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
    ]
    rows.append((None, 0, "x", "y"))
    turns = create_df(spark, rows, DDL).withColumns(
        {"rendered": F.lit(1), "before": F.lit("x"), "formatted": F.lit(2)}
    )
    actual = {
        row.conv_id: [tuple(turn) for turn in row.turns]
        for row in parse_formatted_chats(format_conversations(turns))
    }
    assert actual == {
        None: [("x", "y")],
        1: [("", ""), ("user", "b"), ("user", "b"), ("user", "last")],
    }
    assert format_conversations(turns.limit(0)).count() == 0


def test_oversized_conversation_is_split_and_digest_covers_all_parts(spark):
    messages = [
        ("assistant" if turn % 2 else "user", f"turn {turn} é") for turn in range(3000)
    ]
    messages[7] = ("assistant", "long " * 200_000)
    formatted = format_conversations(
        create_df(spark, [(5, n, *message) for n, message in enumerate(messages)], DDL),
        part_chars=4000,
    )
    parts = parse_formatted_chats(formatted)
    assert (
        len(parts) > 20
        and [tuple(turn) for part in parts for turn in part.turns] == messages
    )

    [digest] = compute_chat_digests(formatted).collect()
    loss_text = "".join(text for role, text in messages if role == "assistant")
    assert (
        digest.turns_sha256
        == hashlib.sha256(
            "".join(f"{r}\n{t}\n" for r, t in messages).encode()
        ).hexdigest()
    )
    assert (digest.n_turns, digest.loss_chars) == (3000, len(loss_text))
    assert digest.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_rejects_template_with_unescapable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="user:")
