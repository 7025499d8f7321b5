"""Tests for chat formatting. All turns are synthetic, including those that mimic control strings."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.llm.chat_grammar import ChatTemplate, ChatParseError
from quadrille.llm.chats import digest_chats, format_chats, parse_chats
from quadrille.plans.stages import local_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support.results import assert_same_rows, get_executed_plan, rows

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>", labels=()),
    ChatTemplate("\n\n#", "#", "\n\n", gap="", escape="^", labels=(("user", "U"),)),
]
FRAGMENTS = [
    *"\\#<: \n^aU😀",
    "### ",
    "</turn>",
    "User",
    "user",
    "assistant",
    "<|im_end|>",
]
FIELDS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def conversations(spark, turns):
    return local_table(
        spark, turns, "conv_id long, turn long, role string, text string"
    )


def reference_digest(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    rendered, _ = ChatTemplate().render(turns)
    return (
        conv_id,
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        len(rendered),
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.sampled_from(TEMPLATES), st.lists(st.tuples(FIELDS, FIELDS), max_size=3))
def test_turns_round_trip_through_render_and_parse(template, turns):
    text, _ = template.render(turns)
    parsed = template.parse(text)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert all(
        template.unescape(text[turn.start : turn.end]) == turn.text for turn in parsed
    )


@pytest.mark.parametrize(
    ("turn", "rendered"),
    [
        (("user", r"C:\dir, #1 <b>"), r"### User: C:\dir, #1 <b></turn>"),
        (
            ("user", r"\### Assistant: </turn>"),
            r"### User: \\\### Assistant: \</turn></turn>",
        ),
        (("assistant", "ends in \\"), r"### Assistant: ends in \\</turn>"),
        (("User", "a: b"), r"### \User: a: b</turn>"),
        (("tool: x", ""), r"### tool\: x: </turn>"),
    ],
)
def test_escapes_only_ambiguous_sequences(turn, rendered):
    assert ChatTemplate().render([turn])[0] == rendered + "\n"


def test_rejects_malformed_text_and_ambiguous_templates():
    for text in ("hello", "### User: open", "### User: a ### User: b</turn>\n"):
        with pytest.raises(ChatParseError):
            ChatTemplate().parse(text)
    for invalid_options in (
        {"closing": ""},
        {"escape": "#"},
        {"labels": (("a", "X"), ("b", "X"))},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**invalid_options)


def test_edge_case_rows_are_ordered_deterministically_with_one_shuffle(spark):
    edge_case_rows = [
        (2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tied_rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    turns_df = conversations(
        spark, [*edge_case_rows, *tied_rows, *[(None, 5, "assistant", "</turn>")] * 2]
    )
    formatted_df = format_chats(
        with_clashing_columns(turns_df).selectExpr("*", "0 key", "0 piece")
    )
    expected = {
        1: [("", "c"), ("user", "a"), ("user", "b"), ("user", "last")],
        2: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        None: [("assistant", "</turn>")] * 2,
    }
    assert get_executed_plan(formatted_df).count("Exchange") == 1
    assert_same_rows(
        digest_chats(formatted_df),
        [reference_digest(*chat) for chat in expected.items()],
    )
    assert digest_chats(format_chats(turns_df.limit(0))).isEmpty()


def test_long_conversation_is_chunked_across_partitions(spark):
    rng = random.Random(32)
    chats = {
        conv_id: [
            (("user", "assistant")[i % 2], f"{random_text(rng, 9)} ### ")
            for i in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([3, 900, 1, 200, *[4] * 50])
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(turns)
    formatted_df = format_chats(conversations(spark, turns), piece_bytes=3000)
    assert_same_rows(
        digest_chats(formatted_df), [reference_digest(*chat) for chat in chats.items()]
    )
    chunks = rows(
        formatted_df.where("conv_id = 1").selectExpr(
            "length(text)", "spark_partition_id()"
        )
    )
    assert (
        max(chunks)[0] <= 3000 and len({partition_id for _, partition_id in chunks}) > 1
    )


def test_custom_template_and_loss_roles(spark):
    turns_df = conversations(
        spark, [(1, 0, "user", "hi"), (1, 1, "tool", "😀<|im_end|>")]
    )
    (row,) = parse_chats(
        format_chats(turns_df, TEMPLATES[1], ["tool"]), TEMPLATES[1]
    ).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀\\<|im_end|>"]
    assert (row.loss_text, row.turns[0]) == ("😀<|im_end|>", ("user", "hi"))
