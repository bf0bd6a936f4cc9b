"""Helpers for named conditions, shared by the plans that apply them and the audits that report failures."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_pass(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions)


def first_failure(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is false or null, or null if all pass."""
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(name)
            for name, condition in conditions.items()
        )
    )
