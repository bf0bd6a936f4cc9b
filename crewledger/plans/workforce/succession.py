"""Position succession history and the chains of moves triggered by vacancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.operators.graph import aggregate_downstream_edges
from crewledger.operators.joins import skew_join
from crewledger.operators.sequences import with_previous_row
from crewledger.plans.compensation.people import exclude_ended_versions
from crewledger.sources.workspace import scratch_table


def find_handovers(assignments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each handover of a position from one person to the next, with the number of days it was vacant."""
    tenures = (
        exclude_ended_versions(assignments, rules)
        .filter(
            "position_id IS NOT NULL AND party_id IS NOT NULL AND effective_start_date <= effective_end_date"
        )
        .groupBy("position_id", "party_id")
        .agg(
            F.expr("min(effective_start_date) AS taken_on"),
            F.expr("max(effective_end_date) AS left_on"),
        )
    )
    return (
        with_previous_row(tenures, ["position_id"], ["taken_on", "party_id"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "position_id",
            "party_id",
            "taken_on",
            "previous.party_id AS previous_party_id",
            "previous.left_on AS vacated_on",
            "greatest(datediff(taken_on, previous.left_on) - 1, 0) AS vacant_days",
        )
    )


def compute_vacancy_chains(handovers: DataFrame) -> DataFrame:
    """For each handover, count the handovers triggered as people move into vacated positions, including itself.

    Each graph node is a (person, date) move, and each handover is an edge from the move that vacated a
    position to the move that filled it. A person who leaves and takes many positions at once is
    therefore a single node, which avoids creating an edge for every pair of positions.
    """
    edges = scratch_table(
        handovers.selectExpr(
            "position_id",
            "taken_on",
            "struct(previous_party_id AS party_id, vacated_on + 1 AS day) AS src",
            "struct(party_id, taken_on AS day) AS dst",
        )
    )
    internal_moves = edges.selectExpr("dst AS src", "true AS set_off").distinct()
    return skew_join(
        aggregate_downstream_edges(edges, "taken_on"), internal_moves, ["src"], "left"
    ).selectExpr(
        "position_id",
        "dst.party_id",
        "links_reached AS chain_length",
        "highest AS last_taken_on",
        "set_off IS NULL AS starts_chain",
    )
