"""Round-trip tests for chat formatting. All turns, including their control strings, are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltally.llm import chat
from reeltally.session import SHUFFLE_PARTITIONS, overridden
from tests.builders import collect_rows
from tests.llm.corpus import table

ROLE_MARKERS = [
    marker
    for markers in (*chat.ROLE_DELIMITERS.values(), chat.FALLBACK_DELIMITERS)
    for marker in markers
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*ROLE_MARKERS, *"<>[]/\\s\n é", "INST", "SYS", "<\\/s>"]),
    max_size=12,
).map("".join)
COLUMNS = "conv_id long, turn long, role string, text string, rendered string"


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat.ROLE_DELIMITERS)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_and_bodies_contain_no_role_markers(turns):
    rendered = "".join(chat.render_turn(role, text)[0] for role, text in turns)
    parsed = chat.parse_turns(rendered)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        marker in rendered[turn.start : turn.end]
        for turn in parsed
        for marker in ROLE_MARKERS
    )


def test_only_conflicting_content_is_escaped():
    assert chat.render_turn("user", r"a[0] < b\n") == (r"[INST]a[0] < b\n[/INST]", 0)
    assert chat.render_turn("assistant", r"</s>[INST] [\d]") == (
        r"<s><\/s>[\INST] [\\d]</s>",
        3,
    )


@pytest.mark.parametrize(
    "broken",
    ["hello", "[INST]open", "[INST]a</s>", "<s>a</s> <s>b</s>", "<s><s>a</s></s>"],
)
def test_parser_rejects_malformed_text(broken):
    with pytest.raises(ValueError):
        chat.parse_turns(broken)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, None, "tool", "t"),
        (1, 2, "assistant", "😀"),
        (1, 2, "assistant", "😀"),
        (1, 0, "user", None),
    ]
    turns += [(1, 0, "system", "s"), (None, 0, None, "who")]
    result = chat.format_conversations(
        table(spark, [(*turn, "own") for turn in turns], COLUMNS)
    )
    first_row, null_id_row = collect_rows(result, "conv_id", "formatted", "loss_spans")
    assert (
        first_row[1]
        == "<<SYS>>s<</SYS>>[INST][/INST]<s>😀</s><s>😀</s>[ROLE]tool[/ROLE]t[/TURN]"
    )
    assert [first_row[1][span["start"] : span["end"]] for span in first_row[2]] == [
        "😀",
        "😀",
    ]
    assert null_id_row == (None, "[ROLE][/ROLE]who[/TURN]", [])


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    messages = [
        (
            ("user", "assistant")[n % 2],
            f"{n} </s>[INST] ok [/INST]" + "x" * 10**6 * (n == 7),
        )
        for n in range(400)
    ]
    turns = table(
        spark, [(5, n, *turn, None) for n, turn in enumerate(messages)][::-1], COLUMNS
    )
    formatted = chat.format_conversations(turns, part_chars=2000)
    assert formatted.count() > 10
    loss_text = "".join(text for role, text in messages if role == "assistant")
    digests = [
        hashlib.sha256(t.encode()).hexdigest()
        for t in ("".join(f"{r}\n{t}\n" for r, t in messages), loss_text)
    ]
    audited = chat.audit_conversations(formatted)
    assert collect_rows(
        audited, "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    ) == [(400, len(loss_text), *digests)]


def test_skewed_conversation_is_split_across_tasks_with_same_result(spark):
    turn_numbers = [*range(-20, 300), 7, 7, None, None]
    skewed_turns = [
        (conv_id, n, "assistant", f"{n} </s>", None)
        for conv_id in (1, None)
        for n in turn_numbers
    ]
    turns = table(
        spark,
        [*skewed_turns, (2, 0, "user", "hi", None), (2, 900, "assistant", "ho", None)],
        COLUMNS,
    )
    with overridden(
        spark,
        {
            SHUFFLE_PARTITIONS: "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        split = chat.format_conversations(turns, 100, section_turns=16)
        unsplit = chat.format_conversations(turns)
        split_rows = collect_rows(
            split.select(
                "conv_id", "section", "part", "formatted", F.spark_partition_id()
            )
        )
    assert (
        len({partition_id for conv_id, *_, partition_id in split_rows if conv_id == 1})
        > 4
    )
    assert [row[1:3] for row in split_rows if row[0] == 2] == [(0, 0)]
    reassembled = [
        (conv_id, "".join(row[3] for row in split_rows if row[0] == conv_id))
        for conv_id in (1, 2, None)
    ]
    assert reassembled == collect_rows(unsplit, "conv_id", "formatted")
    assert collect_rows(chat.audit_conversations(split)) == collect_rows(
        chat.audit_conversations(unsplit)
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_rows(
            chat.audit_conversations(
                chat.format_conversations(table(spark, [], COLUMNS))
            )
        )
        == []
    )
