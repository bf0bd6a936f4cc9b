"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tests.sessions import get_dirty_sample_dir

# Column names that the operators use internally, plus two that require quoting.
COLLIDING_COLUMNS = (
    *"_work _WORK_ place version spans size quality copies term group decoded".split(),
    "a.b",
    "c d",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    struct_type = DataType.fromDDL(schema)
    struct_array = pa.array(list(rows), pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), struct_type)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``COLLIDING_COLUMNS``, each with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(
    df: DataFrame, but: tuple[str, ...] = ()
) -> None:
    """Assert that the :func:`with_colliding_columns` columns are unchanged, except the overwritten ones in ``but``."""
    row = df.first()
    assert len(df.columns) == len(set(df.columns))
    assert all(row[name] == name for name in COLLIDING_COLUMNS if name not in but)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def sample_rows(table_name: str) -> list[dict]:
    """Read the rows of one table from the dirtiest sample dataset."""
    return pq.read_table(f"{get_dirty_sample_dir()}/{table_name}.parquet").to_pylist()


def reference_connected_components(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{i} for i in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    return [min(ids[i] for i in component) for component in components]
