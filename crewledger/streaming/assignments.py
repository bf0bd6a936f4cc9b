"""Maintain the latest version of each assignment from a stream whose versions may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from crewledger.functions.dates import date_sql
from crewledger.operators.temporal import first_per_key
from crewledger.sources.schemas import ASSIGNMENTS
from crewledger.streaming.batches import COMPACTION_INTERVAL
from crewledger.streaming.upserts import UpsertTable

# The latest version sorts highest on these columns. They cover every non-key column, so the result is deterministic.
VERSION_ORDER = (
    "effective_start_date",
    "effective_end_date",
    "assignment_status_type_id",
    "department_id",
    "login",
)
CURRENT_SCHEMA = StructType(
    [ASSIGNMENTS[name] for name in ("assignment_id", *VERSION_ORDER)]
)


class CurrentAssignments:
    """Upserts each assignment's latest version into ``table``, the only state. A batch writes only its latest rows."""

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self.table = UpsertTable(
            spark, root, CURRENT_SCHEMA, "0", _get_latest_versions, compact_every
        )

    def writer(self, versions: DataFrame, as_of: date) -> DataStreamWriter:
        """Return a stream writer that upserts versions starting on or before ``as_of`` and covering at least a day."""
        started_df = versions.filter(
            f"effective_start_date <= least(effective_end_date, {date_sql(as_of)})"
        )
        return self.table.writer(started_df.select(*CURRENT_SCHEMA.names))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    newest_first = [F.desc_nulls_last(name) for name in VERSION_ORDER]
    return first_per_key(versions, ["assignment_id"], newest_first)
