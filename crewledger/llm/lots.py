"""Store a corpus as shards of dictionary-encoded tokens, to count its n-grams without a row per occurrence.

A *shard* (identified by the ``lot`` column) holds a few megabytes of text. It pre-aggregates its n-grams and sends
their keys to hash partitions in *shuffle blocks*, one per partition. Each partition computes a result for each block,
and the results are cogrouped with their source shard. However frequent an n-gram is, it is shuffled once per shard, and
the texts are read and tokenised only once.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.expressions import to_valid_utf8
from crewledger.llm.packing import pack_counts, pack_keys
from crewledger.llm.workers import limit_arrow_batch_size
from crewledger.sources.workspace import releasing_shuffles, scratch_table

SHARD_BYTES = 8 * 1024 * 1024

# A hash partition holds 5 to 10 MB of shuffle blocks. A task processes about this many partitions, one at a time.
PARTITIONS_PER_TASK = 16

# Marks the end of a text or text segment. This byte never occurs in valid UTF-8.
END_TOKEN = b"\xff"

_SHARD_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_words", pa.int64()),
        ("n_ends", pa.int64()),
        ("words", pa.binary()),
        ("tokens", pa.binary()),
    ]
)
_SHUFFLE_BLOCK_SCHEMA = "lot long, kind string, part int, keys binary, counts binary"

# Per-row overhead counted towards the shard size, so that a run of empty texts also fills a shard.
_ROW_BYTES = 64

# A row may hold megabytes and readers load a whole row group at once, so check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(SHARD_BYTES),
    "parquet.page.size.row.check.min": "1",
    "compression": "zstd",
}


class TokenShard:
    """A decoded row of :func:`write_token_shards`: its vocabulary ``words``, and its ``tokens`` as indices into it."""

    def __init__(self, row: dict):
        self.id = row["lot"]
        self.kind = row["kind"]
        self.doc_ids = row["doc_ids"]
        self.words = zstandard.decompress(row["words"]).split(b" ")
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"]), np.uint8
        ).reshape(4, -1)
        self.tokens = np.ascontiguousarray(byte_planes.T).view("<i4").ravel()
        self.is_end = self.tokens == self.words.index(END_TOKEN)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )[self.tokens]

    def parcels(
        self,
        partition_ids: np.ndarray,
        keys: np.ndarray | pa.Array,
        counts: np.ndarray,
        pack: Callable = pack_keys,
    ) -> pa.RecordBatch:
        """Build one shuffle block per hash partition. ``partition_ids`` gives each key's partition and must ascend."""
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        offsets = np.append(starts, len(partition_ids))
        return pa.record_batch(
            {
                "lot": np.full(len(starts), self.id),
                "kind": pa.repeat(self.kind, len(starts)),
                "part": partition_ids[starts].astype(np.int32),
                "keys": pack(offsets, keys),
                "counts": pack_counts(offsets, counts),
            }
        )


def write_token_shards(
    docs: DataFrame, doc_id: Column, kind: Column, delimiters: bytes, shard_bytes: int
) -> DataFrame:
    """Lowercase ASCII letters in each ``text``, split on ASCII whitespace, and write the tokens in shards by ``kind``.

    :data:`END_TOKEN` follows each text and replaces each byte in ``delimiters``. A null text is treated as empty, and a
    text longer than ``shard_bytes`` is not split. Each shard has a unique id ``lot``, its ``doc_ids`` in order,
    ``n_words`` and ``n_ends``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    normalised_bytes = (
        bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
    )
    translation_table = bytes(
        END_TOKEN[0] if byte in delimiters else normalised_bytes[byte]
        for byte in range(256)
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, sizes, total_bytes = {}, {}, 0
        for batch in batches:
            for row_id, row_kind, text in zip(*batch.to_pydict().values()):
                buffers.setdefault(row_kind, []).append((row_id, text))
                sizes[row_kind] = sizes.get(row_kind, 0) + len(text) + _ROW_BYTES
                total_bytes += len(text) + _ROW_BYTES
                to_flush = (
                    list(sizes)
                    if total_bytes >= 4 * shard_bytes
                    else [row_kind] if sizes[row_kind] >= shard_bytes else []
                )
                for shard_kind in to_flush:
                    total_bytes -= sizes.pop(shard_kind)
                    yield _pack_shard(
                        shard_kind, buffers.pop(shard_kind), translation_table
                    )
        for shard_kind, rows in buffers.items():
            yield _pack_shard(shard_kind, rows, translation_table)

    texts = docs.select(
        doc_id.cast("long"), kind, to_valid_utf8("text").cast("binary")
    ).toDF("doc_id", "kind", "text")
    shards = texts.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
    return scratch_table(
        shards.withColumn("lot", F.monotonically_increasing_id()),
        _LARGE_ROW_WRITE_OPTIONS,
    )


def shuffle_and_reduce(
    shards: DataFrame,
    map_fn: Callable[[TokenShard], pa.RecordBatch],
    n_parts: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Map each shard to shuffle blocks, apply ``reduce_fn`` to each hash partition, and materialise the results."""

    def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            map_fn(TokenShard(row)) for batch in batches for row in batch.to_pylist()
        )

    shuffle_blocks = repartition_for_grouping(
        shards.mapInArrow(map_shards, _SHUFFLE_BLOCK_SCHEMA), "part", n_parts
    )
    results = shuffle_blocks.groupBy("part").applyInArrow(reduce_fn, result_schema)
    with releasing_shuffles(shards.sparkSession):
        return scratch_table(results, _LARGE_ROW_WRITE_OPTIONS)


def cogroup_with_results(
    shards: DataFrame,
    results: DataFrame,
    n_parts: int,
    finalise_fn: Callable[[TokenShard, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``finalise_fn`` to each shard and its results, sorted by partition. Shards without results are skipped."""

    def process_shard(shard: pa.Table, shard_results: pa.Table) -> pa.Table:
        if not (shard.num_rows and shard_results.num_rows):
            return schema.empty_table()
        return finalise_fn(
            TokenShard(*shard.to_pylist()), shard_results.sort_by("part")
        ).cast(schema)

    grouped_shards, grouped_results = (
        repartition_for_grouping(df, "lot", n_parts).groupBy("lot")
        for df in (shards, results)
    )
    return grouped_shards.cogroup(grouped_results).applyInArrow(
        process_shard, from_arrow_schema(schema)
    )


def repartition_for_grouping(df: DataFrame, key: str, n_parts: int) -> DataFrame:
    """Repartition by ``key`` if needed to bound task size when grouping about ``n_parts`` hash partitions of data.

    Adaptive query execution coalesces small partitions but never splits those of a grouping, so a large corpus needs an
    explicit repartition.
    """
    n_tasks = n_parts // PARTITIONS_PER_TASK
    has_enough_partitions = n_tasks <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df if has_enough_partitions else df.repartition(n_tasks, key)


def extend_ngram_keys(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram key with the hash of the next token to get the (n+1)-gram key."""
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes


def get_partition_ids(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Return each key's hash partition. It is monotonic in the key, and leaves the low 32 bits to distinguish keys."""
    return ((keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(
        np.int64
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _pack_shard(
    kind: str, rows: list[tuple[int | None, bytes]], translation_table: bytes
) -> pa.RecordBatch:
    doc_ids, texts = zip(*rows)
    normalised_text = (
        END_TOKEN.join([*texts, b""])
        .translate(translation_table)
        .replace(END_TOKEN, b" " + END_TOKEN + b" ")
    )
    encoded = (
        pc.split_pattern(pa.array([normalised_text], pa.large_binary()), b" ")
        .flatten()
        .dictionary_encode()
    )
    words, tokens = (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )
    tokens = tokens[tokens != words.index(b"")].astype("<i4")
    n_ends = np.count_nonzero(tokens == words.index(END_TOKEN))
    # Frequent words tend to appear first and get small ids, whose high bytes compress well when stored contiguously.
    byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
    compressed = (
        zstandard.compress(payload, 1) for payload in (b" ".join(words), byte_planes)
    )
    return pa.record_batch(
        [
            [value]
            for value in (kind, doc_ids, len(tokens) - n_ends, n_ends, *compressed)
        ],
        _SHARD_SCHEMA,
    )
