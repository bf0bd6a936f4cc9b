"""Tests that packed runs round-trip and that the task count scales with the number of hash partitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm import lots, packing

COUNTS = st.integers(0, 2**63 - 1) | st.sampled_from(
    [128**power + offset for power in range(9) for offset in (-1, 0)]
)
LINES = st.binary().map(lambda line: line.replace(b"\n", b""))


def pack_as_sliced_arrays(pack_fn, runs, to_array):
    """Pack the runs into a chunked array of slices of a larger array, which is how a task receives them."""
    packed = pack_fn(
        np.cumsum([0, *map(len, runs)]),
        to_array([value for run in runs for value in run]),
    )
    return pa.chunked_array([packed[:1], packed[1:]])


def split_by_offsets(offsets, values):
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(COUNTS)))
def test_counts_round_trip_in_bulk_and_per_run(runs):
    packed = pack_as_sliced_arrays(packing.pack_counts, runs, np.int64)
    assert packing.unpack_counts(packed).tolist() == [
        count for run in runs for count in run
    ]
    assert [
        packing.unpack_counts(packed[i : i + 1]).tolist() for i in range(len(runs))
    ] == runs


def test_small_counts_take_one_byte():
    packed = pack_as_sliced_arrays(packing.pack_counts, [[0, 127], [], [300]], np.int64)
    assert packed.to_pylist() == [b"\x00\x7f", b"", b"\xac\x02"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.sampled_from([np.uint32, np.uint64]),
)
def test_keys_round_trip(runs, dtype):
    offsets, keys = packing.unpack_keys(
        pack_as_sliced_arrays(packing.pack_keys, runs, dtype), dtype
    )
    assert split_by_offsets(offsets, keys.tolist()) == runs


@settings(deadline=None, database=None)
@given(st.lists(st.lists(LINES, min_size=1)))
def test_lines_round_trip(runs):
    offsets, lines = packing.unpack_lines(
        pack_as_sliced_arrays(
            packing.pack_lines, runs, lambda values: pa.array(values, pa.binary())
        )
    )
    assert split_by_offsets(offsets, lines.to_pylist()) == runs


def test_task_count_scales_with_hash_partitions_above_session_default(spark):
    df = spark.range(640).selectExpr("id AS part")
    task_sizes_df = (
        lots.repartition_for_grouping(df, "part", 640)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert task_sizes_df.count() == 640 // lots.PARTITIONS_PER_TASK
    assert (
        max(row["count"] for row in task_sizes_df.collect())
        < 2 * lots.PARTITIONS_PER_TASK
    )
    assert lots.repartition_for_grouping(df, "part", 3) is df
