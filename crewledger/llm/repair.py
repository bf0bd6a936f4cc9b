"""Repair malformed conversations so that an optional system turn is followed by pairs of user and assistant turns.

A conversation of up to ``block_rows`` rows is aggregated into a single row and repaired in place. A longer one is split
into blocks of at most that size, distributed across tasks. Each block computes its minimum-cost paths, these small
summaries are chained, and each block then reconstructs its part of the optimal repair. Conversations with more than
``section_blocks`` blocks are chained recursively by section, so no task handles more blocks than that. The results are
identical either way, and the text is never passed to the role editor.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.llm import role_edits
from crewledger.llm.expressions import MAX_ID, WORD_PATTERN, let
from crewledger.llm.frames import lookup_join, expand_struct, anti_join
from crewledger.llm.role_edits import (
    BLANK,
    DUPLICATE,
    FAULTS,
    TRUNCATED,
    Costs,
    BlockPath,
    RoleEditor,
)
from crewledger.llm.workers import make_batch_udf_with_setup
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.workspace import scratch_table

BLOCK_ROWS = 256
SECTION_BLOCKS = 4096
VALID_ROLE_PAIRS = ("su", "ua", "au")

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_EDITS_TYPE = "array<struct<letter: string, row: int, role: string, cost: long>>"
_BLOCK_PATHS_TYPE = "array<struct<entry: int, exit: int, cost: long, turns: long>>"
_BOUNDS_SCHEMA = "block long, entry int, exit int, first_turn long"
_SINGLE_BLOCK_BOUNDS = ("0 AS entry", "int(NULL) AS exit", "0L AS first_turn")
_METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def plan_repairs(
    turns: DataFrame,
    costs: Costs = Costs(),
    block_rows: int = BLOCK_ROWS,
    section_blocks: int = SECTION_BLOCKS,
) -> DataFrame:
    """Compute the minimum-cost repair plan for each conversation in ``conv_id, turn, role, text``.

    The result is the input to :func:`repaired_turns` and :func:`repair_reports`.

    Rows are ordered by turn (nulls first), then role, then text. Each row is labelled with the first fault that
    applies: *blank* (only whitespace), *duplicate* (same role and text as an earlier row) or *truncated* (does not end
    in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted. Roles are compared by their initial. Cost
    ties are broken lexicographically by edit letter: Delete, Insert (an empty turn), Keep, Rerole.

    A null role or text is treated as a single space, and rows with a null ``conv_id`` form one conversation. Repeated
    rows count as duplicates, long texts are not truncated, other columns are ignored, and empty input yields no plans.
    """
    if block_rows < 1 or section_blocks < 2:
        raise ValueError(
            "A block needs one row or more, and a section two blocks or more"
        )
    cleaned_cols = (
        F.coalesce(F.make_valid_utf8(name), F.lit(" ")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select("conv_id", F.col("turn").cast("long"), *cleaned_cols)
    row_counts = rows.groupBy("conv_id").count()
    long_convs = broadcast_if_small(row_counts.where(F.col("count") > block_rows))
    join_key = {"conv_id": F.col("conv_id")}
    blocks = _as_single_block(anti_join(rows, long_convs, join_key))
    if not long_convs.isEmpty():
        long_rows = lookup_join(rows, long_convs, join_key, "long", "left_semi")
        blocks = blocks.unionByName(
            _split_into_blocks(long_rows, costs, block_rows, section_blocks)
        )
    edits_udf = _make_editor_udf(
        rows,
        costs,
        _EDITS_TYPE,
        lambda editor, symbols, block: editor.edits(
            symbols, block["entry"], block["exit"]
        ),
    )
    return blocks.withColumn("edits", edits_udf("entry", "exit")).drop("entry", "exit")


def repaired_turns(plans: DataFrame) -> DataFrame:
    """Return the repaired ``conv_id, turn, role, text``, renumbered from 0, with ``edit`` and ``source_turn``."""
    exploded = plans.select("conv_id", "first_turn", F.posexplode(_repaired_turns()))
    return exploded.selectExpr("conv_id", "first_turn + pos AS turn", "col.*")


def repair_reports(
    plans: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report the faults and edits per ``conv_id``. Entries of ``conversations`` with no rows get an empty report.

    ``gaps`` counts missing turn numbers (null on 64-bit overflow), each fault column counts the rows with that fault,
    and ``illegal`` counts adjacent rows with an invalid role transition. ``audit`` is the sequence of edit letters and
    ``cost`` is their total cost. ``repaired_sha256`` is the hash of the ``role:text`` lines; SHA-256 cannot be computed
    in parallel, so blocks are streamed through it in order.
    """
    initials = _role_initials()
    turn_numbers = F.array_distinct(F.array_compact("rows.turn"))
    lines = F.transform(
        _repaired_turns(), lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    metrics = {
        "gaps": F.array_max(turn_numbers).cast("decimal(20)")
        - F.array_min(turn_numbers)
        + 1
        - F.size(turn_numbers),
        **{
            fault: F.expr(f"size(filter(rows.fault, own -> own = '{fault}'))")
            for fault in FAULTS
        },
        "illegal": let(initials, _count_invalid_role_pairs),
        "cost": F.aggregate(
            "edits.cost", F.lit(0).cast("long"), lambda total, cost: total + cost
        ),
    }
    blocks = plans.select(
        "conv_id",
        *(
            F.coalesce(value, F.lit(0)).try_cast("long").alias(name)
            for name, value in metrics.items()
        ),
        F.array_join("edits.letter", "").alias("audit"),
        F.array_join(lines, "\n").alias("lines"),
        "block",
        F.struct(F.element_at("rows.turn", 1), F.element_at(initials, 1)).alias(
            "first_row"
        ),
        F.struct(F.element_at("rows.turn", -1), F.element_at(initials, -1)).alias(
            "last_row"
        ),
    )
    report_cols = ("conv_id", *_METRIC_COLUMNS, "audit")
    single_block_reports = blocks.where("block IS NULL").select(
        *report_cols, F.sha2("lines", 256).alias("repaired_sha256")
    )
    reports = single_block_reports.union(
        _merge_block_reports(blocks.where("block IS NOT NULL"), single_block_reports)
    )
    if conversations is None:
        return reports
    joined = skew_join(
        conversations.select("conv_id").distinct(),
        reports,
        ["conv_id"],
        "left",
        null_safe=True,
    )
    defaults = {
        **dict.fromkeys(_METRIC_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    is_missing = F.isnull("audit")
    return joined.withColumns(
        {
            name: F.when(is_missing, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )


def _role_initials() -> Column:
    return F.transform("rows.role", lambda role: F.substring(role, 1, 1))


def _count_invalid_role_pairs(initials: Column) -> Column:
    return F.size(
        F.filter(
            initials,
            lambda initial, i: ~F.concat(F.get(initials, i - 1), initial).isin(
                *VALID_ROLE_PAIRS
            ),
        )
    )


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    text = row["text"]
    fault = (
        F.when(~text.rlike(WORD_PATTERN), BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~text.rlike(_SENTENCE_END_PATTERN), TRUNCATED)
    )
    return row.withField("fault", fault)


def _repaired_turns() -> Column:
    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        role = F.coalesce(edit["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        fields = {
            "role": role,
            "text": text,
            "edit": edit["letter"],
            "source_turn": row["turn"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(
        F.filter("edits", lambda edit: edit["letter"] != "D"), build_turn
    )


def _make_editor_udf(
    rows: DataFrame, costs: Costs, result_type: str, block_fn: Callable[..., list]
) -> Callable[..., Column]:
    """Build a UDF that calls ``block_fn(editor, symbols, block)`` for each block, reusing one editor per task.

    ``block`` is a dict that includes the columns passed to the UDF.
    """
    arrow_type = to_arrow_schema(rows.select(F.lit(None).cast(result_type)).schema)[
        0
    ].type

    def setup() -> Callable[[pa.Array], pa.Array]:
        editor = RoleEditor(costs)
        return lambda blocks: pa.array(
            [
                block_fn(editor, list(zip(block["initials"], block["faults"])), block)
                for block in blocks.to_pylist()
            ],
            arrow_type,
        )

    batch_udf = make_batch_udf_with_setup(rows.sparkSession, result_type, setup)
    symbol_cols = _role_initials().alias("initials"), F.col("rows.fault").alias(
        "faults"
    )
    return lambda *columns: batch_udf(F.struct(*symbol_cols, *columns))


def _as_single_block(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single block with a null block ID."""

    def dedup_key(row: Column) -> Column:
        return F.array(row["role"], row["text"])

    def flag_faults(dedup_keys: Column) -> Column:
        return F.transform(
            "rows",
            lambda row, i: _with_fault(
                row, F.array_position(dedup_keys, dedup_key(row)) <= i
            ),
        )

    grouped = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
    )
    flagged = expand_struct(
        grouped,
        F.struct(let(F.transform("rows", dedup_key), flag_faults).alias("rows")),
    )
    return flagged.selectExpr("*", "bigint(NULL) AS block", *_SINGLE_BLOCK_BOUNDS)


def _split_into_blocks(
    rows: DataFrame, costs: Costs, block_rows: int, section_blocks: int
) -> DataFrame:
    """Split conversations into numbered blocks, each with its entry and exit state in the optimal repair."""
    partitioned = rows.repartitionByRange(
        "conv_id", "turn", "role", F.substring("text", 1, 64)
    )
    sorted_rows = partitioned.sortWithinPartitions(*rows.columns).withColumn(
        "place", F.monotonically_increasing_id()
    )
    indexed = scratch_table(
        sorted_rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    dedup_cols = ["conv_id", "role", "digest"]
    occurrences = indexed.groupBy(*dedup_cols).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    row = _with_fault(F.struct("turn", "role", "text"), F.col("place") > F.col("first"))
    blocks = scratch_table(
        skew_join(
            indexed,
            occurrences.where("first < last"),
            dedup_cols,
            "left",
            null_safe=True,
        )
        .groupBy("conv_id", F.expr(f"place div {block_rows:d} AS stretch"))
        .agg(
            F.min("place").alias("block"),
            F.collect_list(F.struct("place", row.alias("row"))).alias("rows"),
        )
        .select("conv_id", "block", F.sort_array("rows")["row"].alias("rows"))
    )
    paths_udf = _make_editor_udf(
        rows,
        costs,
        _BLOCK_PATHS_TYPE,
        lambda editor, symbols, _: editor.crossings(symbols),
    )
    summaries = blocks.select("conv_id", "block", paths_udf().alias("crossings"))
    return blocks.join(
        _compute_block_bounds(summaries, costs, block_rows, section_blocks), "block"
    )


def _compute_block_bounds(
    summaries: DataFrame, costs: Costs, block_span: int, section_blocks: int
) -> DataFrame:
    """Compute the entry state, exit state and first turn number of each block in the optimal repair.

    The rows of a block lie within ``block_span`` positions. A section is summarised like a block and takes the ID of
    its first block, so joining on that ID attaches the section's bounds to the block where its chain starts.
    """

    def sort_and_parse_paths(table: pa.Table) -> tuple[pa.Table, list[list[BlockPath]]]:
        table = table.sort_by("block")
        return table, [
            [BlockPath(**path) for path in block]
            for block in table["crossings"].to_pylist()
        ]

    def summarise_section(section: pa.Table) -> pa.Table:
        section, block_paths = sort_and_parse_paths(section)
        merged_paths = pa.array(
            [role_edits.merge_block_paths(block_paths)], section["crossings"].type
        )
        return (
            section.select(["conv_id", "block"])
            .slice(0, 1)
            .append_column("crossings", merged_paths)
        )

    def resolve_bounds(section: pa.Table) -> pa.Table:
        section, block_paths = sort_and_parse_paths(section)
        entry, exit_state, first_turn = (
            section[name][0].as_py() for name in ("entry", "exit", "first_turn")
        )
        if exit_state is None:
            *selected, _ = role_edits.select_block_paths(
                [*block_paths, role_edits.get_closing_paths(RoleEditor(costs))], entry
            )
        else:
            selected = role_edits.select_block_paths(block_paths, entry, exit_state)
        return pa.table(
            {
                "block": section["block"],
                "entry": pa.array([path.entry for path in selected], pa.int32()),
                "exit": pa.array(
                    [*(path.exit for path in selected[:-1]), exit_state], pa.int32()
                ),
                "first_turn": list(
                    accumulate(
                        (path.turns for path in selected[:-1]), initial=first_turn
                    )
                ),
            }
        )

    if (
        summaries.groupBy("conv_id")
        .count()
        .where(F.col("count") > section_blocks)
        .isEmpty()
    ):
        return (
            summaries.selectExpr("*", *_SINGLE_BLOCK_BOUNDS)
            .groupBy("conv_id")
            .applyInArrow(resolve_bounds, _BOUNDS_SCHEMA)
        )
    section_span = min(block_span * section_blocks, MAX_ID)
    with_section = scratch_table(
        summaries.selectExpr("*", f"block div {section_span:d} AS section")
    )
    sections = scratch_table(
        with_section.groupBy("conv_id", "section").applyInArrow(
            summarise_section, with_section.drop("section").schema
        )
    )
    with_section_bounds = with_section.join(
        _compute_block_bounds(sections, costs, section_span, section_blocks),
        "block",
        "left",
    )
    return with_section_bounds.groupBy("conv_id", "section").applyInArrow(
        resolve_bounds, _BOUNDS_SCHEMA
    )


def _merge_block_reports(blocks: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge block reports into one per conversation, including gaps and invalid role pairs at block boundaries."""
    schema = template_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_blocks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_combine_reports(conv_blocks)}], arrow_schema
            )

    return (
        blocks.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(merge_partition, schema)
    )


def _combine_reports(blocks: Iterator[dict]) -> dict:
    totals = dict.fromkeys(_METRIC_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = ""
    prev_row = None
    for block in blocks:
        for name in _METRIC_COLUMNS:
            totals[name] += 2**63 if block[name] is None else block[name]
        if prev_row:
            (prev_turn, prev_role), (turn, role) = (
                prev_row.values(),
                block["first_row"].values(),
            )
            totals["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            totals["illegal"] += prev_role + role not in VALID_ROLE_PAIRS
        if block["lines"]:
            digest.update((separator + block["lines"]).encode())
            separator = "\n"
        audits.append(block["audit"])
        prev_row = block["last_row"]
    gaps = totals["gaps"] if totals["gaps"] < 2**63 else None
    return {
        **totals,
        "gaps": gaps,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
