"""Test conversation repair against an exhaustive search over edits. All conversations defined here are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.repair import plan_repairs, repair_reports, repaired_turns
from crewledger.llm.role_edits import (
    FAULTS,
    Costs,
    RoleEditor,
    select_block_paths,
    get_closing_paths,
)
from crewledger.sources.workspace import scratch_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import sample_rows, table, with_colliding_columns

COLUMNS = "conv_id long, turn long, role string, text string"
SYMBOLS = st.tuples(st.sampled_from("suuaat"), st.sampled_from([None, None, *FAULTS]))
RUN = st.builds(lambda symbol, length: [symbol] * length, SYMBOLS, st.integers(1, 11))
RUNS = st.lists(RUN, max_size=5).map(lambda runs: sum(runs, []))
COSTS = st.builds(
    Costs, *[st.integers(0, 5)] * 2, st.integers(1, 5), st.integers(0, 5)
) | st.just(Costs())


def search(symbols, costs=Costs()):
    """Return the minimum cost, its edit codes and the resulting role initials, using uniform-cost search.

    Ties are broken by the lexicographic order of the edit codes.
    """
    frontier, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, position, initials = heapq.heappop(frontier)
        if position == len(symbols) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, initials
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        steps = [(costs.insert, "I", 0, role) for role in "ua"]
        for initial, fault in symbols[position : position + 1]:
            steps.append((costs.delete, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated if fault else 0
                steps += [
                    (penalty, "K", 1, initial or "?"),
                    *((costs.rerole + penalty, "R", 1, role) for role in "ua"),
                ]
        for step_cost, edit_code, consumed, initial in steps:
            heapq.heappush(
                frontier,
                (
                    cost + step_cost,
                    audit + edit_code,
                    position + consumed,
                    initials + initial,
                ),
            )


def reference_repair(rows):
    """Return the repair report and repaired (role, text) pairs for one conversation's (turn, role, text) rows."""
    filled_rows = [
        (turn, *(" " if value is None else value for value in message))
        for turn, *message in rows
    ]
    messages = [
        row[1:]
        for row in sorted(
            filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
        )
    ]
    faults = []
    for i, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        fault_flags = (
            not stripped,
            (role, text) in messages[:i],
            not stripped.endswith((".", "!", "?")),
        )
        faults.append(
            next(
                (fault for fault, detected in zip(FAULTS, fault_flags) if detected),
                None,
            )
        )
    cost, audit, initials = search(
        [(role[:1], fault) for (role, _), fault in zip(messages, faults)]
    )
    message_iter, repaired = iter(messages), []
    for edit_code in audit:
        role, text = (None, "") if edit_code == "I" else next(message_iter)
        if edit_code != "D":
            repaired.append(
                (
                    (
                        role
                        if edit_code == "K"
                        else {"u": "user", "a": "assistant"}[initials[len(repaired)]]
                    ),
                    text,
                )
            )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[:1] + curr[:1] not in ("su", "ua", "au")
        for (prev, _), (curr, _) in pairwise(messages)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gaps if gaps < 2**63 else None,
        *map(faults.count, FAULTS),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), repaired


@settings(deadline=None, max_examples=300)
@given(RUNS, COSTS)
def test_edits_have_minimum_cost_with_lexicographic_tie_break(symbols, costs):
    edits = RoleEditor(costs).edits(symbols)
    assert (
        sum(edit.cost for edit in edits),
        "".join(edit.letter for edit in edits),
    ) == search(symbols, costs)[:2]
    assert [edit.row for edit in edits if edit.letter != "I"] == list(
        range(len(symbols))
    )


@settings(deadline=None)
@given(st.lists(RUNS.filter(len), min_size=1, max_size=4), COSTS)
def test_blockwise_edits_match_unsplit_edits(blocks, costs):
    editor = RoleEditor(costs)
    *block_paths, closing_path = select_block_paths(
        [*map(editor.crossings, blocks), get_closing_paths(editor)]
    )
    edits = [
        edit
        for block, path in zip(blocks, block_paths)
        for edit in editor.edits(block, path.entry, path.exit)
    ]
    expected = editor.edits(sum(blocks, []))
    assert [edit.letter for edit in edits + editor.edits([], closing_path.entry)] == [
        edit.letter for edit in expected
    ]


def test_long_run_caches_one_matrix_power_per_bit():
    editor = RoleEditor(Costs())
    assert (
        "".join(edit.letter for edit in editor.edits([("u", None)] * 20_000))
        == "KR" * 10_000
    )
    assert len(editor._powers) == (20_000).bit_length()


def make_edge_case_rows():
    rng = random.Random(5)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "admin",
        "tool",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "Yes.",
        "Why? \n",
        "cut of",
        "Done!\x85",
        "\xa0",
    ]
    texts += ["é" * 70 + suffix for suffix in ("a.", "b.")]

    def make_row(conv_id):
        text = rng.choice(texts) if rng.random() < 0.5 else f"Said {rng.random()}."
        return conv_id, rng.choice([None, *range(-3, 30)]), rng.choice(roles), text

    rows = [
        make_row(conv_id)
        for conv_id in [None, *range(-60, -2)]
        for _ in range(rng.randint(1, 25))
    ]
    rows += [
        (-1, -(2**63), "user", "word " * 200_000 + "."),
        (-1, 2**63 - 1, "assistant", "." + " " * 200_000),
    ]
    rows += [(-2, turn, "user", "") for turn in range(9)]
    return rows + [tuple(record.values()) for record in sample_rows("conversations")]


@pytest.mark.parametrize("block_rows", [256, 4, 1])
def test_reports_and_turns_match_reference_for_any_block_size(spark, block_rows):
    rows = make_edge_case_rows()
    conv_ids = {row[0] for row in rows} | {-99}
    reference = {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in conv_ids
    }
    plans = scratch_table(
        plan_repairs(
            with_colliding_columns(table(spark, COLUMNS, rows)), block_rows=block_rows
        )
    )
    assert plans.selectExpr("max(size(rows))").first()[0] <= block_rows
    reports = repair_reports(
        plans,
        table(spark, "conv_id long", [(conv_id,) for conv_id in [*conv_ids, -99]]),
    )
    assert_same_rows(
        collect_rows(reports),
        [(conv_id, *report) for conv_id, (report, _) in reference.items()],
    )
    expected = [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in reference.items()
        for i, turn in enumerate(turns)
    ]
    assert_same_rows(
        collect_rows(repaired_turns(plans).drop("edit", "source_turn")), expected
    )


def test_conversation_with_null_turn_numbers_is_split_into_blocks(spark):
    turns = spark.range(3000).selectExpr(
        "1L AS conv_id", "bigint(NULL) AS turn", "'user' AS role", "id || '.' AS text"
    )
    plans = scratch_table(plan_repairs(turns))
    assert plans.count() > 3000 / 256
    assert repair_reports(plans).select("illegal", "cost", "audit").first() == (
        2999,
        4500,
        "KR" * 1500,
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "assistant", "Hello."),
        (1, 1, "user", "Help?"),
        (1, 1, "user", "Help?"),
        (1, 4, "user", "Of cour"),
    ]
    plans = plan_repairs(table(spark, COLUMNS, rows))
    assert repair_reports(plans).first()[1:-1] == (2, 0, 1, 1, 2, 13, "IKKDR")
    assert sorted(collect_rows(repaired_turns(plans).drop("conv_id"))) == [
        (0, "user", "", "I", None),
        (1, "assistant", "Hello.", "K", 0),
        (2, "user", "Help?", "K", 1),
        (3, "assistant", "Of cour", "R", 4),
    ]


def test_empty_input_produces_no_repairs(spark):
    plans = plan_repairs(table(spark, COLUMNS, []))
    assert repair_reports(plans).collect() == repaired_turns(plans).collect() == []
