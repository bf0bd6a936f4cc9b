"""Near-duplicate vector detection by cosine similarity, using binary codes to prefilter candidate pairs.

1. Identical vectors are deduplicated into one node with a copy count, and each node is quantised to a binary code.
2. Each label's nodes are hashed into cells by an LSH layout fitted to them (:mod:`crewledger.llm.vector_cells`), so a
   close pair almost always shares a cell. An oversized cell is split into blocks; each pair of blocks is a tile.
3. Only the codes are shuffled to the tiles. Their confidence bounds select the few nodes that may have a match there.
4. Those nodes' vectors are joined in and the candidate pairs are verified exactly. A tile emits link counts and a
   spanning forest rather than the pairs, so its output is no larger than its input.
"""

import math
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from crewledger.llm.binary_codes import Quantiser, code_dtype, may_reach_threshold
from crewledger.llm.forests import merge_links
from crewledger.llm.lots import to_list_array
from crewledger.llm.vector_cells import LshLayout, fit_layout
from crewledger.operators.graph import connected_components
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.workspace import scratch_table

_GROUP_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_GROUP_KEYS, "region", "hash_table", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "left_block", "right_block"]
_LAYOUT_SCHEMA = "centroids array<array<double>>, tables long, cuts long, width double"
_INDEX_ENTRY_SCHEMA = "code binary, regions array<int>, cells array<int>"


@dataclass(frozen=True)
class CosineSearchConfig:
    """Search settings. Vectors are linked when their cosine similarity is at least ``threshold``.

    The LSH cells and the confidence bounds each miss a pair exactly at the threshold with probability at most ``miss``,
    regardless of table size, and closer pairs far more rarely. ``block_rows`` bounds the memory of a task. Each label's
    layout is fitted to at most ``sample_rows`` of its vectors, which affects only performance.
    """

    threshold: float = 0.98
    miss: float = 1e-6
    block_rows: int = 2048
    seed: int = 0
    sample_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss < 1 and self.block_rows > 0):
            raise ValueError(
                "threshold and miss must lie between 0 and 1, and block_rows must be positive"
            )

    @property
    def reach(self) -> float:
        """The search radius: the Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)


def find_near_duplicate_vectors(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id, embedding, label``.

    Rows are linked if they have the same label and length and their double-precision cosine similarity reaches the
    threshold. ``component_id`` is the smallest ``vec_id`` in the connected component, and the row with that id is kept.
    A row with a null label, or a vector that is null, empty, zero or has a null or non-finite element, has no links.
    Duplicate rows count as separate vectors, and null ids are ignored when choosing ``component_id``. Other columns are
    ignored, and empty input gives an empty result.
    """
    embedding = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(embedding, lambda x: F.abs(x) < math.inf)
        & F.exists(embedding, lambda x: x != 0)
    )
    join_key = F.struct(
        F.xxhash64("label", embedding).alias("high"),
        F.hash("label", embedding).alias("low"),
    ).alias("key")
    nodes = assign_node_ids(vectors.filter(is_valid))
    index = build_index(nodes, config)

    tiles = replicate_to_tiles(index, config.block_rows)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _prefilter_tile(tile, config), tiles.drop("code").schema
    )
    with_vectors = candidates.join(index.drop(*_GROUP_KEYS, "regions"), "node").groupBy(
        *_TILE_KEYS
    )
    verified = with_vectors.applyInArrow(
        lambda tile: _verify_pairs(tile, config), "node long, root long, links long"
    )
    matches = scratch_table(verified)

    linked_nodes = (
        nodes.select(join_key, "node", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(matches.selectExpr("node AS src", "root AS dst")),
            "node",
            "left",
        )
        .selectExpr(
            "key",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    all_rows = scratch_table(
        vectors.select("vec_id", F.when(is_valid, join_key).alias("key")).join(
            linked_nodes, "key", "left"
        )
    )
    linked_rows = all_rows.filter("n_links > 0")
    component_ids = linked_rows.groupBy("component").agg(
        F.min("vec_id").alias("component_id")
    )
    return (
        skew_join(linked_rows, component_ids, ["component"])
        .select("vec_id", "n_links", "component_id")
        .union(all_rows.filter("n_links IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def assign_node_ids(vectors: DataFrame) -> DataFrame:
    """Materialise each distinct ``label, embedding`` with its ``copies`` count, ``dimensions`` and a ``node`` id."""
    distinct = vectors.groupBy("label", "embedding").agg(F.count("*").alias("copies"))
    new_columns = {
        "dimensions": F.size("embedding"),
        "node": F.monotonically_increasing_id(),
    }
    return scratch_table(distinct.withColumns(new_columns))


def build_index(nodes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Materialise each node with its ``code``, ``regions`` and ``cells``, skipping single-node groups.

    Each label's layout is fitted to a sample in a single task, then cogrouped with each block of the label's nodes.
    """
    sizes = (
        nodes.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("size")).filter("size > 1")
    )
    with_sizes = nodes.join(broadcast_if_small(sizes), _GROUP_KEYS).withColumn(
        "draw", F.pmod(F.xxhash64("embedding"), "size")
    )
    sample = with_sizes.filter(
        (F.col("size") > config.block_rows) & (F.col("draw") < config.sample_rows)
    )
    layouts = sample.groupBy(*_GROUP_KEYS).applyInArrow(
        lambda group: _fit_layout(group, config), _extend_schema(sizes, _LAYOUT_SCHEMA)
    )
    block_layouts = layouts.withColumn(
        "block", F.expr(f"explode(sequence(0, (size - 1) div {config.block_rows:d}))")
    )
    blocks = with_sizes.selectExpr(
        *nodes.columns, f"draw div {config.block_rows:d} AS block"
    )
    cogrouped = blocks.groupBy(*_GROUP_KEYS, "block").cogroup(
        block_layouts.drop("size").groupBy(*_GROUP_KEYS, "block")
    )
    return scratch_table(
        cogrouped.applyInArrow(
            lambda block, layout: _encode_nodes(block, layout, config),
            _extend_schema(nodes, _INDEX_ENTRY_SCHEMA),
        )
    )


def replicate_to_tiles(index: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each node's code to every tile that includes its ``block``; ``resident`` flags its primary region."""
    by_region = index.withColumn("region", F.explode("regions")).selectExpr(
        "*", "region = array_max(regions) AS resident"
    )
    cells = F.posexplode("cells").alias("hash_table", "cell")
    members = by_region.select(
        *_GROUP_KEYS, "region", cells, "resident", "node", "code"
    )
    sizes = (
        members.groupBy(*_CELL_KEYS).agg(F.count("*").alias("size")).filter("size > 1")
    )
    n_blocks = F.ceil(F.col("size") / block_rows)
    return (
        members.join(broadcast_if_small(sizes), _CELL_KEYS)
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "left_block": F.least("block", "other"),
                "right_block": F.greatest("block", "other"),
            }
        )
        .select(*_TILE_KEYS, "block", "resident", "node", "code")
    )


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *DataType.fromDDL(fields_ddl)]).toNullable()


def _fit_layout(sample: pa.Table, config: CosineSearchConfig) -> pa.Table:
    n_blocks = sample["size"][0].as_py() / config.block_rows
    layout = fit_layout(
        _to_unit_vectors(sample.sort_by("draw")[: config.sample_rows]),
        n_blocks,
        config.reach,
        config.miss,
    )
    fields = {**asdict(layout), "centroids": layout.centroids.tolist()}
    group_columns = {name: sample[name][:1] for name in (*_GROUP_KEYS, "size")}
    return pa.table(group_columns | {name: [value] for name, value in fields.items()})


@lru_cache(maxsize=8)
def _get_quantiser(dimensions: int, seed: int) -> Quantiser:
    return Quantiser(dimensions, seed)


def _encode_nodes(
    nodes: pa.Table, layout_table: pa.Table, config: CosineSearchConfig
) -> pa.Table:
    """Add each node's ``code``, ``regions`` and ``cells``. A label without a fitted layout uses a single cell."""
    codes, regions, cells = (
        pa.array([], pa.binary()),
        *[pa.array([], pa.list_(pa.int32()))] * 2,
    )
    if len(nodes):
        unit_vectors = _to_unit_vectors(nodes)
        (fields,) = layout_table.drop_columns([*_GROUP_KEYS, "block"]).to_pylist() or [
            {"centroids": unit_vectors[:1]}
        ]
        layout = LshLayout(**fields | {"centroids": np.array(fields["centroids"])})
        codes = pa.array(
            [
                code.tobytes()
                for code in _get_quantiser(unit_vectors.shape[1], config.seed).encode(
                    unit_vectors
                )
            ]
        )
        region_mask = layout.regions(unit_vectors, config.reach)
        regions = to_list_array(
            np.append(0, region_mask.sum(axis=1).cumsum()),
            np.nonzero(region_mask)[1].astype(np.int32),
        )
        cells = to_list_array(
            np.arange(len(unit_vectors) + 1) * layout.tables,
            layout.cells(unit_vectors, config.seed).ravel(),
        )
    passthrough = {name: nodes[name] for name in nodes.column_names if name != "block"}
    return pa.table(passthrough | {"code": codes, "regions": regions, "cells": cells})


def _find_candidate_pairs(
    tile: pa.Table, config: CosineSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices on each side of a tile and a mask of the pairs that the bounds cannot rule out.

    Pairs of two non-resident nodes are skipped because they are compared in another region.
    """
    codes = np.frombuffer(
        b"".join(tile["code"].to_pylist()), code_dtype(tile["dimensions"][0].as_py())
    )
    block_ids = [tile[side][0].as_py() for side in ("left_block", "right_block")]
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block_id) for block_id in block_ids
    )
    is_candidate = may_reach_threshold(
        codes[left], codes[right], config.threshold, config.miss
    )
    is_resident = tile["resident"].to_numpy()
    is_candidate &= is_resident[left, None] | is_resident[right]
    if block_ids[0] == block_ids[1]:
        nodes = tile["node"].to_numpy()
        is_candidate &= nodes[left, None] < nodes[right]
    return left, right, is_candidate


def _prefilter_tile(tile: pa.Table, config: CosineSearchConfig) -> pa.Table:
    left, right, is_candidate = _find_candidate_pairs(tile, config)
    return tile.drop_columns("code").take(
        np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    )


def _verify_pairs(tile: pa.Table, config: CosineSearchConfig) -> pa.Table:
    """Verify candidate pairs exactly, counting each pair only in the first hash table in which it shares a cell."""
    left, right, linked = _find_candidate_pairs(tile, config)
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for earlier_cells in cells.T[: tile["hash_table"][0].as_py()]:
        linked &= earlier_cells[left, None] != earlier_cells[right]
    rows = linked.any(axis=1)
    columns = linked.any(axis=0)
    left = left[rows]
    right = right[columns]
    linked = linked[np.ix_(rows, columns)]

    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    linked &= (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= config.threshold
    )

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    link_counts[left] += linked @ copies[right]
    link_counts[right] += copies[left] @ linked
    for start in range(0, len(left), 256):
        rows, columns = np.nonzero(linked[start : start + 256])
        merge_links(roots, left[start + rows], right[columns])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    matrix = _to_scaled_matrix(table["embedding"].combine_chunks())
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, each scaled by a power of two so its norm cannot overflow or underflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
