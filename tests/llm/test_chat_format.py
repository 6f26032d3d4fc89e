"""Round-trip tests for synthetic chat turns, especially those containing template control strings."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import tiny_batches, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm.chat_format import format_chats, audit_formatted_chats
from threadtally.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate
from threadtally.llm.queries import SCHEMAS

# A trailing # in the text overlaps with this template's closing delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"user": ("#U", "##"), "assistant": ("#A", "##")}, ("#(", "#)", "##")
)
TEXT_FRAGMENTS = [
    *"<>[]/\\#{}x \n🙂",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[/ROLE]",
    "\\x{3c}",
    "#U",
    "s>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS)
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE])
@given(turns=TURNS)
def test_render_and_parse_round_trip(template, turns):
    text, spans, _ = template.render(turns)
    assert template.parse(text) == (turns, spans)


@given(text=TEXTS)
def test_escapes_control_strings_in_text(text):
    rendered, [(start, end)], _ = INSTRUCTION_TEMPLATE.render([("user", text)])
    assert not any(
        control in rendered[start:end] for control in ["<s>", "</s>", "[INST]"]
    )


def test_escapes_only_conflicting_turns(spark):
    rows = [
        (1, 0, "user", r"a\b [c] <d>"),
        (1, 1, "assistant", "🙂</s>[INST] ok [/INST]"),
    ]
    (part,) = format_chats(create_df(spark, SCHEMAS["conversations"], rows)).collect()
    assert (
        part.text
        == r"[INST]a\b [c] <d>[/INST][RESP]🙂\x{3c}/s>\x{5b}INST] ok \x{5b}/INST]</s>"
    )
    assert part.loss_spans == [(30, len(part.text) - 4)] and part.n_escaped == 1


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate({"user": ("<u", "<u>")}, ("(", "|", ")"))


def test_long_and_edge_case_conversations_round_trip(spark):
    ordered_turns = {
        1: [(n - 20, ["user", "assistant"][n % 2], f"{n}</s>") for n in range(90)],
        2: [(0, "assistant", "b"), (0, "user", "a"), (0, "user", "a"), (5, None, None)],
        3: [(7, "tool", "é" * 500_000), *[(None, "assistant", "[/TURN]")] * 20],
        None: [(0, "assistant", "")],
    }
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    with tiny_batches(spark):
        turns = with_conflicting_columns(
            create_df(spark, SCHEMAS["conversations"], rows)
        )
        parts = format_chats(turns, part_turns=8)
        assert (
            max(
                len(INSTRUCTION_TEMPLATE.parse(part.text)[0])
                for part in parts.collect()
            )
            == 8
        )
        assert_same_rows(
            collect_tuples(audit_formatted_chats(parts).drop("formatted_chars")),
            expected,
        )


def test_is_whole_is_set_only_for_single_part_conversations(spark):
    turn_ids = {
        1: [0, 1, 2, 3],
        2: [3, 4],
        3: [0] * 5,
        4: [9, 10],
        5: [0, None],
        None: [None],
    }
    rows = [
        (conv_id, turn, None, None)
        for conv_id, turns in turn_ids.items()
        for turn in turns
    ]
    parts = format_chats(create_df(spark, SCHEMAS["conversations"], rows), part_turns=4)
    expected = [
        (1, True),
        (4, True),
        (None, True),
        *[(2, False), (3, False), (5, False)] * 2,
    ]
    assert_same_rows(collect_tuples(parts.select("conv_id", "is_whole")), expected)
    counts = [(conv_id, len(turns)) for conv_id, turns in turn_ids.items()]
    assert_same_rows(
        collect_tuples(audit_formatted_chats(parts).select("conv_id", "n_turns")),
        counts,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatted_chats(
            format_chats(create_df(spark, SCHEMAS["conversations"], []))
        ).collect()
        == []
    )
