"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest

from crewledger.llm.chat import (
    BLOCK_TURNS,
    INSTRUCT,
    ChatTemplate,
    Role,
    format_chats,
    filter_valid_conversations,
)
from crewledger.llm.queries import read_corpus_table, compute_transcript_digests
from crewledger.sources.workspace import scratch_table
from tests.explaining import get_plan
from tests.llm.corpus import sample_rows, table, with_colliding_columns
from tests.sessions import get_dirty_sample_dir


def turns(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def collect_formatted_chats(spark, rows, template=INSTRUCT):
    return (
        format_chats(turns(spark, rows), template)
        .orderBy("conv_id", "segment")
        .collect()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_adds_role_markers_and_trains_only_on_assistant_turns(spark):
    rows = [
        (1, 2, "assistant", "Blue."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Sky?"),
    ]
    segments = collect_formatted_chats(spark, rows)
    assert (
        "".join(row.text for row in segments)
        == "<s><<SYS>>Be brief.<</SYS>>[INST]Sky?[/INST][ANSWER]Blue.</s>"
    )
    assert [row.text for row in segments if row.loss] == ["Blue."]
    assert [(row.segment, row.error) for row in segments] == [
        (i, None) for i in range(9)
    ]
    closing_loss_segments = collect_formatted_chats(
        spark, rows, replace(INSTRUCT, train_on_closing=True)
    )
    assert [row.text for row in closing_loss_segments if row.loss] == ["Blue.", "</s>"]


def test_state_machine_reports_each_error_type(spark):
    chats = [
        "user assistant",
        "assistant",
        "user user assistant",
        "user assistant user",
        "user tool assistant",
    ]
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, roles in enumerate(chats)
        for turn, role in enumerate(roles.split())
    ]
    errors = {
        (row.conv_id, row.segment // 3, row.error)
        for row in collect_formatted_chats(spark, rows)
        if row.error
    }
    assert errors == {
        (1, 0, "bad_start"),
        (2, 1, "bad_transition"),
        (3, 2, "unfinished"),
        (4, 1, "unknown_role"),
    }
    assert {
        row.conv_id
        for row in filter_valid_conversations(
            format_chats(turns(spark, rows))
        ).collect()
    } == {0}


@pytest.mark.parametrize("escape", [INSTRUCT.escape, "\\", "$"])
def test_adversarial_texts_are_escaped_and_round_trip(spark, escape):
    template = replace(INSTRUCT, escape=escape)
    rng = random.Random(1)
    fragments = [*template.markers, escape, "<", "[", "/s>", "INST]", "\n", "$1", "😀"]
    messages = [
        (rng.choice([*template.roles, "[TEXT]"]), "".join(rng.choices(fragments, k=6)))
        for _ in range(200)
    ]
    segments = collect_formatted_chats(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)], template
    )
    assert not any(
        marker in row.text for row in segments[1::3] for marker in template.markers
    )
    transcript = "".join(row.text for row in segments)
    assert (
        list(template.parse([transcript]))
        == list(template.parse(transcript))
        == messages
    )


def test_state_is_preserved_across_blocks_of_long_conversation(spark):
    num_turns = 3 * BLOCK_TURNS + 2
    segments = collect_formatted_chats(
        spark,
        [
            (1, turn - 300, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(num_turns)
        ],
    )
    assert [row.text for row in segments[1::3]] == [
        str(turn) for turn in range(num_turns)
    ]
    assert [(row.segment, row.error) for row in segments] == [
        (i, None) for i in range(3 * num_turns)
    ]


def test_transcript_digests_reshuffle_only_long_conversations(spark, tmp_path):
    lengths = {conv_id: 2 for conv_id in range(20)} | {20: 2 * BLOCK_TURNS + 2}
    messages = [
        (("user", "assistant")[turn % 2], str(turn))
        for turn in range(max(lengths.values()))
    ]
    rows = [
        (conv_id, turn, *messages[turn])
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    turns(spark, rows).repartition(3).write.parquet(f"{tmp_path}/turns")
    segments = format_chats(spark.read.parquet(f"{tmp_path}/turns"))
    lines = [f"{role}\n{text}\n" for role, text in messages]
    expected = [
        (conv_id, length, sha256("".join(lines[:length])))
        for conv_id, length in lengths.items()
    ]
    colocated_df = compute_transcript_digests(segments)
    repartitioned_df = compute_transcript_digests(
        scratch_table(segments.repartition(5))
    )
    for digests in (colocated_df, repartitioned_df):
        assert sorted(row[:3] for row in digests.collect()) == expected
    final_plan = get_plan(colocated_df).partition("== Initial Plan ==")[0]
    reshuffled = [
        "Exchange" in subplan
        for subplan in re.findall(r"(?s)MapInArrow(.*?)Generate", final_plan)
    ]
    assert reshuffled == [False, True] and "ReusedExchange" in final_plan


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "user", "z"),
        (None, 0, None, None),
        (None, 1, "user", long_text),
        *[(None, 1, "user", "a")] * 2,
    ]
    (digest,) = compute_transcript_digests(
        format_chats(with_colliding_columns(turns(spark, rows)))
    ).collect()
    assert digest[:4] == (
        None,
        5,
        sha256(f"\n\nuser\na\nuser\na\nuser\n{long_text}\nuser\nz\n"),
        0,
    )
    assert compute_transcript_digests(format_chats(turns(spark, []))).count() == 0


def test_sample_conversations_round_trip(spark):
    chats = defaultdict(list)
    for row in sample_rows("conversations"):
        chats[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )
    digests = compute_transcript_digests(
        format_chats(read_corpus_table(spark, get_dirty_sample_dir(), "conversations"))
    ).collect()
    assert len(digests) == len(chats)
    for digest in digests:
        messages = [turn[2:] for turn in sorted(chats[digest.conv_id])]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert digest[1:5] == (
            len(messages),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


@pytest.mark.parametrize(
    "role",
    [
        Role("<u>", "</u>", ("tool",)),
        Role("<u>", "||", ()),
        Role("[ROLE]u", "</u>", ()),
    ],
)
def test_rejects_ambiguous_templates(role):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": role}, ("user",))
