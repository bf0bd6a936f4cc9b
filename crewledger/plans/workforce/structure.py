"""Workforce aggregates by budget unit, department, budget position and legal entity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql
from crewledger.functions.rows import fingerprint
from crewledger.functions.text import split_distinct_tokens
from crewledger.operators.graph import find_reachable_pairs
from crewledger.operators.rollups import roll_up
from crewledger.operators.temporal import DateBins, flatten_intervals_by_max
from crewledger.plans.compensation.people import exclude_ended_versions
from crewledger.plans.ledger.movements import Movements
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.sources.lookups import filter_lookups
from crewledger.sources.schemas import level_columns

HIERARCHIES = {"main": level_columns(), "altern": level_columns("_altern")}

# HyperLogLog sketches at this precision have a standard error of 0.8%.
HLL_PRECISION = 14


def roll_up_budget_hierarchies(snapshots: DataFrame, months: DataFrame) -> DataFrame:
    """Roll up headcount, headcount delta and distinct people to every node of both budget hierarchies, per period.

    A path ends at its first null level. Rows are shuffled with a hash of each path instead of its ten
    level names, which are joined back after the rows have been aggregated to a few per unit.
    """
    paths = {
        name: f"array({', '.join(levels)}, NULL)"
        for name, levels in HIERARCHIES.items()
    }
    path_hashes = {
        name: f"xxhash64('{name}', {fingerprint(levels)})"
        for name, levels in HIERARCHIES.items()
    }
    stack_args = ", ".join(
        f"'{name}', {path_hashes[name]}, {paths[name]}" for name in HIERARCHIES
    )
    path_depth_expr = (
        "int(array_position(transform(levels, name -> name IS NULL), true)) - 1"
    )
    nodes = (
        snapshots.selectExpr(
            f"stack({len(HIERARCHIES)}, {stack_args}) AS (hierarchy, unit, levels)"
        )
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {path_depth_expr})) AS depth")
        .selectExpr(
            "*",
            "IF(depth = 0, NULL, array_join(slice(levels, 1, depth), ' / ')) AS unit_path",
        )
    )
    deltas = Movements(
        SnapshotValidation(snapshots, months),
        carry=[f"array({', '.join(path_hashes.values())}) AS units"],
    ).deltas
    node_keys = ("hierarchy", "depth", "unit_path")
    totals = roll_up(
        deltas.selectExpr("*", "IF(is_reversal, NULL, party_id) AS person"),
        member="person",
        leaf=["units"],
        to_nodes=lambda leaves: leaves.selectExpr("*", "explode(units) AS unit").join(
            nodes, "unit"
        ),
        node=node_keys,
        within=["period_name"],
        sums=["actual_headcount", "delta"],
    )
    return totals.selectExpr(
        "period_name",
        *node_keys,
        "CAST(actual_headcount AS DECIMAL(22,4)) AS headcount",
        "CAST(delta AS DECIMAL(22,4)) AS delta",
        "members AS people",
    )


def roll_up_departments(active_assignments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each department's root and depth (null if it leads to a cycle) and its direct and subtree assignment counts."""
    departments = filter_lookups(lookups, "DEPARTMENT").selectExpr(
        "lookup_id AS src", "parent_id AS dst"
    )
    parent_edges = departments.join(
        departments.selectExpr("src AS dst"), "dst", "left_semi"
    )
    self_edges = departments.selectExpr("src", "src AS dst", "0 AS hops")
    ancestors = (
        find_reachable_pairs(parent_edges).filter("src <> dst").unionByName(self_edges)
    )
    roots = ancestors.join(parent_edges.selectExpr("src AS dst"), "dst", "left_anti")
    direct_counts = active_assignments.groupBy("department_id").agg(
        F.expr("count(DISTINCT assignment_id) AS own")
    )
    subtree_counts = roll_up(
        active_assignments,
        member="assignment_id",
        leaf=["department_id"],
        to_nodes=lambda leaves: leaves.join(ancestors, F.expr("department_id = src")),
        node=["dst"],
    )
    return (
        departments.selectExpr("src AS department_id")
        .join(
            roots.selectExpr("src AS department_id", "dst AS root_id", "hops AS depth"),
            "department_id",
            "left",
        )
        .join(direct_counts, "department_id", "left")
        .join(
            subtree_counts.withColumnRenamed("dst", "department_id"),
            "department_id",
            "left",
        )
        .selectExpr(
            "department_id",
            "root_id",
            "depth",
            "coalesce(own, 0) AS own_assignments",
            "coalesce(members, 0) AS total_assignments",
        )
    )


def compute_position_occupancy(valid_snapshots: DataFrame) -> DataFrame:
    """Compute funded periods, people and headcount per budget position, splitting rows evenly across their positions."""
    position_shares = (
        valid_snapshots.withColumn("positions", split_distinct_tokens("bp_list"))
        .selectExpr(
            "*",
            "try_divide(double(greatest(actual_headcount, 0)), array_size(positions)) AS share",
        )
        .selectExpr(
            "period_name", "party_id", "share", "explode(positions) AS budget_position"
        )
        .groupBy("budget_position", "party_id", "period_name")
        .agg(F.expr("sum(share) AS share"))
    )
    is_first_occurrence = "row_number() OVER (PARTITION BY budget_position, party_id ORDER BY period_name) = 1"
    return (
        position_shares.selectExpr(
            "*", f"party_id IS NOT NULL AND {is_first_occurrence} AS first_seen"
        )
        .groupBy("budget_position", "period_name")
        .agg(
            F.expr("count(party_id) AS present"),
            F.expr("count_if(first_seen) AS seen"),
            F.expr("sum(share) AS share"),
        )
        .groupBy("budget_position")
        .agg(
            F.expr("count(*) AS periods_funded"),
            F.expr("sum(seen) AS people"),
            F.expr("max(present) AS peak_people"),
            F.expr("sum(share) AS headcount_months"),
        )
    )


def month_end_population(
    assignments: DataFrame,
    months: DataFrame,
    end_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count distinct assignments, distinct logins and FTEs per legal entity at each month end up to ``end_date``.

    Versions are merged into non-overlapping intervals per assignment and per login, then aggregated
    by interval bounds. Only the aggregates are exploded into months, not the per-person rows.
    """
    start_date = rules.first_period_start
    interval_keys = ["legal_entity_id", "assignment_id", "login"]
    intervals = exclude_ended_versions(assignments, rules).selectExpr(
        "legal_entity_id",
        "rep_salary_rate",
        f"trunc(greatest(effective_start_date, {date_sql(start_date)}), 'MM') AS valid_from",
        f"trunc(least(effective_end_date, {date_sql(end_date)}) + 1, 'MM') - 1 AS valid_to",
        "stack(2, assignment_id, NULL, NULL, login) AS (assignment_id, login)",
    )
    single_bin = DateBins(start_date, start_date, days=1)
    return (
        flatten_intervals_by_max(
            intervals, interval_keys, "rep_salary_rate", single_bin
        )
        .groupBy("legal_entity_id", "valid_from", "valid_to")
        .agg(
            F.expr("count(assignment_id) AS assignments"),
            F.expr("count(login) AS logins"),
            F.expr("sum(nvl2(assignment_id, rep_salary_rate, NULL)) AS fte"),
        )
        .selectExpr(
            "*",
            "explode(sequence(valid_from, valid_to, INTERVAL 1 MONTH)) AS mth_start_dt",
        )
        .join(months, "mth_start_dt", "left_semi")
        .groupBy(F.expr("last_day(mth_start_dt) AS mth_end_dt"), "legal_entity_id")
        .agg(
            F.expr("sum(assignments) AS assignment_count"),
            F.expr("sum(logins) AS login_count"),
            F.expr("CAST(coalesce(sum(fte), 0) AS DECIMAL(22,4)) AS fte"),
        )
    )


def estimate_people_by_unit(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct people per budget unit and year; a null key marks the total over that dimension.

    One HyperLogLog sketch is built per unit and year, and the totals are computed by merging those sketches.
    """
    return (
        snapshots.filter("party_id IS NOT NULL AND bo_id IS NOT NULL")
        .groupBy("bo_id", "year_id")
        .agg(F.hll_sketch_agg("party_id", HLL_PRECISION).alias("sketch"))
        .cube("bo_id", "year_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )
