"""Graph algorithms over a table of directed edges from ``src`` to ``dst``.

All algorithms support cycles and paths of any length. Non-branching chains are traversed by pointer
jumping, using one row per node and a logarithmic number of iterations. Each iteration checkpoints its
state to shared storage and releases the previous checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import skew_join
from crewledger.sources.workspace import IterationCheckpoint, scratch_table

# Path doubling between branch nodes continues only while it produces at most this many rows per edge.
MAX_PATHS_PER_EDGE = 16


def find_reachable_pairs(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure by path doubling, with the minimum ``hops`` from each ``src`` to each ``dst``."""
    state = IterationCheckpoint()
    pairs = state.advance(edges.selectExpr("src", "dst", "1 AS hops").distinct())
    max_hops = 1
    while not (frontier := pairs.filter(f"hops = {max_hops}")).isEmpty():
        pairs = state.advance(
            _keep_shortest_paths(pairs.unionByName(_extend_paths(frontier, pairs)))
        )
        max_hops *= 2
    return pairs


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Return each ``src`` with every reachable sink ``dst`` (no outgoing edges) and the minimum ``hops`` to it.

    Each edge is first extended to the next branch node or sink. Sinks are then propagated backwards
    between branch nodes, so the state stays within a constant factor of the input and output sizes.
    """
    distinct_edges = scratch_table(edges.select("src", "dst").distinct())
    out_degrees = distinct_edges.groupBy(F.expr("src AS dst")).agg(
        F.expr("count(*) AS exits")
    )
    steps = skew_join(distinct_edges, out_degrees, ["dst"], "left")
    chains = _follow_chains(
        steps.selectExpr(
            "src", "dst", "1 AS hops", "exits <=> 1 AS open", "exits IS NULL AS arrived"
        )
    )
    to_sinks, to_branches = (
        chains.filter(condition).select("src", "dst", "hops")
        for condition in ("arrived", "NOT arrived AND NOT open")
    )
    branch_nodes = out_degrees.filter("exits > 1").selectExpr("dst AS src")
    branch_sinks = _propagate_shortest_paths(
        *(
            skew_join(paths, branch_nodes, ["src"], "left_semi")
            for paths in (to_sinks, to_branches)
        )
    )
    return _keep_shortest_paths(
        to_sinks.unionByName(_extend_paths(to_branches, branch_sinks))
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with a representative node of its weakly connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its neighbour
    with the lowest hash, so each iteration shrinks the graph by a constant fraction regardless of topology.
    """
    state = IterationCheckpoint()
    edges = state.advance(_to_undirected_edges(input_edges))
    contractions = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, neighbour)"
        )
        representative = F.expr(
            f"min_by(neighbour, xxhash64(neighbour, {len(contractions)})) AS component"
        )
        contractions.append(
            scratch_table(neighbours.groupBy("node").agg(representative))
        )
        for endpoint in ("src", "dst"):
            joined = skew_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = state.advance(_to_undirected_edges(edges))

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("src AS node", "dst AS component")
    )
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        relabelled = skew_join(contraction, final_labels, ["component"], "left")
        labels = relabelled.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def aggregate_downstream_edges(edges: DataFrame, value_col: str) -> DataFrame:
    """Add to each edge the count (``links_reached``) and maximum value (``highest``) of the edges reachable from it.

    Both include the edge itself, and parallel edges count separately. Double counting is only possible in
    the *core*: nodes downstream of a branch node or on a cycle. Totals are accumulated backwards along each
    chain in linear space, and the transitive closure is computed only among the core's *junctions*, where
    paths diverge or converge.
    """
    nodes = edges.groupBy("src").agg(
        F.expr("count(*) AS hops"), F.expr(f"max({value_col}) AS peak")
    )
    non_sink_edges = skew_join(
        edges.select("src", "dst"), nodes.selectExpr("src AS dst"), ["dst"], "left_semi"
    )
    non_sink_edges = scratch_table(non_sink_edges.distinct())
    core = scratch_table(_find_core_nodes(non_sink_edges))
    junctions = core.filter("junction").select("src")

    # A chain ends at the next junction or, if it starts outside the core, where it enters the core.
    dst_flags = core.selectExpr("src AS dst", "junction AS junction_ahead")
    non_junctions = nodes.join(core, "src", "left").filter("junction IS NOT TRUE")
    steps = non_junctions.join(
        skew_join(non_sink_edges, junctions, ["src"], "left_anti"), "src", "left"
    )
    is_open_sql = "dst IS NOT NULL AND junction <=> junction_ahead AS open"
    steps = skew_join(steps, dst_flags, ["dst"], "left")
    chains = _follow_chains(
        steps.selectExpr("src", "dst", "hops", "peak", is_open_sql, "src AS last")
    )

    # Each chain in the core starts from a single junction, its origin, and is reachable whenever that junction is.
    junction_edges = skew_join(
        non_sink_edges, junctions, ["src"], "left_semi"
    ).selectExpr("src AS origin", "dst AS src")
    branches = scratch_table(skew_join(junction_edges, chains, ["src"], "left"))
    junction_graph = branches.selectExpr(
        "origin AS src", "IF(last IS NULL, src, dst) AS dst"
    ).filter("dst IS NOT NULL")
    pairs = (
        find_reachable_pairs(junction_graph)
        .filter("src <> dst")
        .drop("hops")
        .union(junctions.select("src", "src"))
    )
    weights = _aggregate_by_source(
        nodes.join(junctions, "src").union(branches.select("origin", "hops", "peak"))
    )
    junction_totals = _aggregate_by_source(
        skew_join(pairs, weights.withColumnRenamed("src", "dst"), ["dst"])
    )

    return_paths = pairs.selectExpr("dst AS origin", "src AS exit", "true AS looped")
    core_chains = skew_join(
        chains, branches.select("last", "origin"), ["last"]
    ).withColumn("exit", F.col("dst"))
    core_chains = skew_join(
        core_chains, return_paths, ["origin", "exit"], "left"
    ).withColumn("hops", F.expr("IF(looped, 0, hops)"))
    core_totals = scratch_table(
        _add_downstream_totals(core_chains, junction_totals)
        .select("src", "hops", "peak", "origin", "exit")
        .union(junction_totals.select("src", "hops", "peak", "src", "src"))
    )
    non_core_totals = _add_downstream_totals(
        chains.join(core, "src", "left_anti"), core_totals
    )
    totals = core_totals.unionByName(non_core_totals, allowMissingColumns=True)

    annotated = skew_join(edges, core_totals.select("src", "origin"), ["src"], "left")
    annotated = skew_join(
        annotated, core_totals.selectExpr("src AS dst", "exit"), ["dst"], "left"
    )
    with_cycle_flag = skew_join(annotated, return_paths, ["origin", "exit"], "left")
    edge_totals = _add_downstream_totals(
        with_cycle_flag.selectExpr(
            "*", "IF(looped, 0, 1) AS hops", f"{value_col} AS peak"
        ),
        totals,
    )
    return edge_totals.selectExpr(
        *edges.columns, "hops AS links_reached", "peak AS highest"
    )


def _follow_chains(steps: DataFrame) -> DataFrame:
    """Extend each ``open`` step by the only step from its ``dst``, until it is closed or known to lead into a cycle.

    ``hops`` is summed and ``peak`` is the maximum; other columns come from the last step. The loop stops
    once an iteration closes no step, because no later iteration could.
    """
    merge_exprs = {
        "src": "src",
        "hops": "hops + ahead.hops",
        "peak": "greatest(peak, ahead.peak)",
    }
    select_exprs = [
        f"{merge_exprs.get(name, f'ahead.{name}')} AS {name}" for name in steps.columns
    ]
    state = IterationCheckpoint()
    steps = state.advance(steps)
    prev_open_count = None
    open_count = steps.filter("open").count()
    while open_count not in (0, prev_open_count):
        extended = skew_join(
            steps.filter("open"),
            steps.selectExpr("src AS dst", "struct(*) AS ahead"),
            ["dst"],
        )
        steps = state.advance(
            steps.filter("NOT open").unionByName(extended.selectExpr(*select_exprs))
        )
        prev_open_count = open_count
        open_count = steps.filter("open").count()
    return steps


def _propagate_shortest_paths(sink_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest paths made of any number of ``edges`` followed by one of the ``sink_paths``."""
    path_state = IterationCheckpoint()
    stride_state = IterationCheckpoint()
    unit_strides = _keep_shortest_paths(edges).selectExpr("*", "0 AS fewer")
    zero_strides = edges.selectExpr(
        "src", "src AS dst", "0 AS hops", "1 AS fewer"
    ).distinct()
    paths = path_state.advance(_keep_shortest_paths(sink_paths))
    strides = stride_state.advance(unit_strides.union(zero_strides))
    max_rows = MAX_PATHS_PER_EDGE * strides.filter("fewer = 0").count()
    can_double = True
    path_stats = None
    while max_rows and path_stats != (
        path_stats := paths.selectExpr("count(*)", "sum(hops)").first()
    ):
        paths = path_state.advance(
            _keep_shortest_paths(
                paths.unionByName(_extend_paths(strides.filter("fewer = 0"), paths))
            )
        )
        if (
            can_double := can_double
            and 0 < _estimate_self_join_rows(strides) <= max_rows
        ):
            strides = stride_state.advance(_double_strides(strides))
    stride_state.release()
    return paths


def _double_strides(strides: DataFrame) -> DataFrame:
    """Compose strides (paths with a fixed edge count) into strides of twice as many edges, or one ``fewer``.

    A stride is pruned if one with fewer edges is at least as short, since no shortest path needs it. On a
    chain with shortcuts only the few farthest-reaching strides remain, so doubling can continue.
    """
    prefixes = strides.selectExpr(
        "src AS origin", "dst AS src", "hops AS hops_before", "fewer AS fewer_before"
    )
    best_stride = F.expr(
        "min(struct(hops_before + hops AS hops, -fewer_before - fewer AS more)) AS best"
    )
    joined = (
        skew_join(prefixes, strides, ["src"]).groupBy("origin", "dst").agg(best_stride)
    )
    return joined.selectExpr(
        "origin AS src", "dst", "best.hops", "-best.more AS fewer"
    ).filter("fewer <= 1")


def _estimate_self_join_rows(paths: DataFrame) -> float:
    """Return the number of rows produced by self-joining ``paths`` on ``dst = src``."""
    endpoints = paths.selectExpr(
        "stack(2, dst, 1D, 0D, src, 0D, 1D) AS (node, entering, leaving)"
    )
    pair_counts = endpoints.groupBy("node").agg(
        F.expr("sum(entering) * sum(leaving) AS pairs")
    )
    return pair_counts.selectExpr("coalesce(sum(pairs), 0)").first()[0]


def _find_core_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``src`` that is a branch node, downstream of one or on a cycle, with a ``junction`` flag.

    Every cycle contains at least one junction.
    """
    branch_nodes = scratch_table(
        edges.groupBy("src").count().filter("count > 1").select("src")
    )
    jump_state = IterationCheckpoint()
    core_state = IterationCheckpoint()
    jumps = jump_state.advance(skew_join(edges, branch_nodes, ["src"], "left_anti"))
    core = branch_nodes.union(
        skew_join(edges, branch_nodes, ["src"], "left_semi").select("dst")
    )

    # Each doubling of the jump length shrinks the set of targets, until only nodes on cycles remain.
    target_count = None
    while (
        target_count != (target_count := jumps.select("dst").distinct().count())
        and target_count
    ):
        core = core_state.advance(
            core.union(jumps.join(core, "src", "left_semi").select("dst")).distinct()
        )
        doubled_jumps = skew_join(
            jumps, jumps.selectExpr("src AS dst", "dst AS further"), ["dst"]
        )
        jumps = jump_state.advance(doubled_jumps.selectExpr("src", "further AS dst"))
    cycle_nodes = jumps.selectExpr("dst AS src").distinct()
    core = core.union(cycle_nodes).distinct()

    merge_nodes = (
        skew_join(edges, core, ["src"], "left_semi")
        .groupBy("dst")
        .count()
        .filter("count > 1")
        .select("dst")
    )
    cycles = connected_components(skew_join(edges, cycle_nodes, ["src"], "left_semi"))
    cycle_representatives = cycles.select("component").union(
        edges.filter("src = dst").select("src")
    )
    junctions = (
        branch_nodes.union(merge_nodes)
        .union(cycle_representatives)
        .distinct()
        .selectExpr("src", "true AS junction")
    )
    return core.join(junctions, "src", "left").fillna({"junction": False})


def _aggregate_by_source(df: DataFrame) -> DataFrame:
    return df.groupBy("src").agg(
        F.expr("sum(hops) AS hops"), F.expr("max(peak) AS peak")
    )


def _add_downstream_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Combine each row's ``hops`` and ``peak`` with the totals of its ``dst``, if any."""
    dst_totals = totals.selectExpr(
        "src AS dst", "hops AS hops_ahead", "peak AS peak_ahead"
    )
    updated_cols = {
        "hops": F.expr("hops + coalesce(hops_ahead, 0)"),
        "peak": F.expr("greatest(peak, peak_ahead)"),
    }
    return (
        skew_join(df, dst_totals, ["dst"], "left")
        .withColumns(updated_cols)
        .drop("hops_ahead", "peak_ahead")
    )


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Concatenate each path with every suffix that starts at the path's ``dst``."""
    prefixes = paths.selectExpr("src AS origin", "dst AS src", "hops AS hops_before")
    return skew_join(prefixes, suffixes, ["src"]).selectExpr(
        "origin AS src", "dst", "hops_before + hops AS hops"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("src", "dst").agg(F.expr("min(hops) AS hops"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
