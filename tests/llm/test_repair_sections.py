"""Test that splitting a conversation too long for one task into sections does not change its repair."""

import random

import pytest

from crewledger.llm import repair, role_edits
from crewledger.llm.role_edits import FAULTS, Costs, RoleEditor
from tests.comparing import collect_rows
from tests.explaining import intermediate_sizes


@pytest.mark.parametrize(
    "costs", [Costs(), Costs(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_merged_block_paths_match_unsplit_paths_including_tie_order(costs):
    def sort_by_entry(paths):
        return sorted(paths, key=lambda path: path.entry)

    rng, editor = random.Random(8), RoleEditor(costs)
    symbols = [
        (initial, fault)
        for initial in "suuaat"
        for fault in (None, None, None, *FAULTS)
    ]
    for _ in range(300):
        blocks = [
            rng.choices(symbols, k=rng.randint(1, 4)) for _ in range(rng.randint(1, 5))
        ]
        merged_paths = role_edits.merge_block_paths(
            [editor.crossings(block) for block in blocks]
        )
        assert sort_by_entry(merged_paths) == sort_by_entry(
            editor.crossings([symbol for block in blocks for symbol in block])
        )


def test_skewed_conversation_is_processed_in_bounded_sections(spark):
    # Synthetic turns with random roles; some are blank, duplicated or truncated.
    rng = random.Random(9)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["system", "user", "assistant"]),
            rng.choice([f"{turn}.", f"{turn}", "", "Again."]),
        )
        for conv_id, length in ((1, 400), (None, 60), (2, 9), (3, 2))
        for turn in range(length)
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    unsplit_plans = repair.plan_repairs(turns, block_rows=len(rows))
    with intermediate_sizes() as sizes:
        sectioned_plans = repair.plan_repairs(turns, block_rows=3, section_blocks=8)
    assert sizes[-1] <= 8 < sizes[-2]
    for transform in (repair.repair_reports, repair.repaired_turns):
        assert sorted(collect_rows(transform(sectioned_plans)), key=repr) == sorted(
            collect_rows(transform(unsplit_plans)), key=repr
        )
