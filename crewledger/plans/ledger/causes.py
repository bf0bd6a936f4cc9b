"""Classify the cause of each headcount movement and flag positions as new or replacement."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.text import split_distinct_tokens

PERSON_PERIOD_KEY = ("party_id", "period_name")
STATUS_FLAGS = ("is_intern", "is_maternity", "is_outstaff")
PROFILE_MEASURES = (*STATUS_FLAGS, "headcount")

# Display labels for cause codes. Existing reports filter on these exact strings, including
# the Latin "c" in the first transfer label and the final Latin "a" in the second.
CAUSE_LABELS = {
    "hire": "найм",
    "termination": "увольнение",
    "manual_load": "изменения по ручным загрузкам",
    "intern_to_staff": "найм стажера",
    "staff_to_intern": "увольнение в стажеры",
    "leave_start": "уход в декрет",
    "leave_return": "выход из декрета",
    "outstaff_to_staff": "найм из Outstaff",
    "staff_to_outstaff": "увольнение в Outstaff",
    "headcount_change": "изменение численности",
    "transfer_with_budget": "перевод c бюджетом",
    "transfer_without_budget": "перевод без бюджетa",
}
SUFFIX_LABELS = {"new": "новый", "replacement": "замена"}

# SQL predicate per cause, over a person's previous and current profiles. The first match wins; null never matches.
CAUSE_RULES = {
    "termination": "live_rows_now IS NULL",
    "hire": "live_rows_before IS NULL",
    "intern_to_staff": "is_intern_before > 0 AND is_intern_now = 0",
    "staff_to_intern": "is_intern_before = 0 AND is_intern_now > 0",
    "leave_start": "is_maternity_before = 0 AND is_maternity_now > 0",
    "leave_return": "is_maternity_before > 0 AND is_maternity_now = 0",
    "outstaff_to_staff": "is_outstaff_before > 0 AND is_outstaff_now = 0",
    "staff_to_outstaff": "is_outstaff_before = 0 AND is_outstaff_now > 0",
    "headcount_change": "headcount_before <> headcount_now",
    "transfer_with_budget": "same_budget",
    "transfer_without_budget": "true",
}


def build_person_profiles(df: DataFrame) -> DataFrame:
    """Aggregate live rows by person and period into summed flags, headcount and sorted budget positions."""
    return (
        _explode_budget_positions(df)
        .filter("party_id IS NOT NULL AND live")
        .groupBy("period_name", "party_id")
        .agg(
            *(
                F.expr(f"sum({name}) FILTER (WHERE counted) AS {name}")
                for name in ("live_rows", *PROFILE_MEASURES)
            ),
            F.expr(
                "nullif(array_join(sort_array(collect_set(budget_position)), ';'), '') AS budget_positions"
            ),
        )
    )


def compare_profiles(mover_rows: DataFrame) -> DataFrame:
    """Return one row per movement with ``_before`` and ``_now`` values of each profile measure, plus ``same_budget``.

    ``same_budget`` is true if every budget position appears in both periods, and null if there are no
    positions. Checking each position separately avoids collecting an array, however many rows a
    person has.
    """
    aggregations = {
        f"{name}_{suffix}": f"sum({name}) FILTER (WHERE counted AND {condition})"
        for name in ("live_rows", *PROFILE_MEASURES)
        for suffix, condition in (("before", "NOT is_now"), ("now", "is_now"))
    }
    return (
        _explode_budget_positions(mover_rows)
        .groupBy(*PERSON_PERIOD_KEY, "net_delta", "budget_position")
        .agg(
            F.expr("min(is_now) <> max(is_now) AS kept"),
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items()),
        )
        .groupBy(*PERSON_PERIOD_KEY, "net_delta")
        .agg(
            F.expr(
                "bool_and(kept) FILTER (WHERE budget_position IS NOT NULL) AS same_budget"
            ),
            *(F.expr(f"sum({name}) AS {name}") for name in aggregations),
        )
    )


def classify_moves(comparisons: DataFrame) -> DataFrame:
    """Assign a cause to each movement using :data:`CAUSE_RULES`."""
    branches = " ".join(
        f"WHEN {condition} THEN '{cause}'" for cause, condition in CAUSE_RULES.items()
    )
    return comparisons.selectExpr(
        "period_name", "party_id", f"CASE {branches} END AS cause", "net_delta"
    )


def compute_replacement_flags(
    df: DataFrame, months: DataFrame, position_statuses: DataFrame
) -> DataFrame:
    """Flag each person and period as ``new`` or ``replacement`` from their position statuses at month end.

    The flag is ``replacement`` if any status code mentions a replacement or if all codes are null.
    Statuses are pre-aggregated to the longest interval per start month and replacement indicator, so
    the join fan-out per row is bounded by the number of months.
    """
    status_intervals = position_statuses.groupBy(
        "assignment_id",
        "position_id",
        F.expr("last_day(date_from) AS first_month_end"),
        F.expr("contains(upper(bp_status_code), 'REPLACEMENT') AS replaces"),
    ).agg(F.expr("max(date_to) AS date_to"))
    return (
        df.filter("party_id IS NOT NULL")
        .select(*PERSON_PERIOD_KEY, "assignment_id", "position_id")
        .join(months.select("period_name", "mth_end_dt"), "period_name")
        .join(status_intervals, ["assignment_id", "position_id"])
        .filter("mth_end_dt >= first_month_end AND mth_end_dt <= date_to")
        .groupBy(*PERSON_PERIOD_KEY)
        .agg(F.expr("IF(bool_or(replaces) IS FALSE, 'new', 'replacement') AS flag"))
        .select("period_name", "party_id", "flag")
    )


def label_manual_loads(entries: DataFrame) -> DataFrame:
    """Set the cause to ``manual_load`` on rows with a non-zero delta and no ``party_id``."""
    return entries.withColumn(
        "cause", F.expr("IF(party_id IS NULL AND delta <> 0, 'manual_load', cause)")
    )


def cause_label(cause_col: str) -> Column:
    """Map a cause code and its optional suffix to the Russian label."""
    code, suffix = (F.expr(f"split_part({cause_col}, ' ', {part})") for part in (1, 2))
    label = F.concat_ws(
        " ", _translate(code, CAUSE_LABELS), _translate(suffix, SUFFIX_LABELS)
    )
    return F.when(code.isNotNull(), label)


def suffix_label(flag_col: str) -> Column:
    """Map ``new`` or ``replacement`` to its Russian label."""
    return _translate(F.col(flag_col), SUFFIX_LABELS)


def translate_cause(cause_col: str, *, labels: bool) -> Column:
    """Convert a stored cause and suffix to labels or codes. Already converted or unknown values are unchanged."""
    pattern = (
        f"(?s)^(.*?)(?: ({'|'.join([*SUFFIX_LABELS, *SUFFIX_LABELS.values()])}))?\\z"
    )

    def translate_group(group: int, code_to_label: Mapping[str, str]) -> Column:
        value = F.regexp_extract(cause_col, pattern, group)
        return F.coalesce(
            _translate(
                value,
                (
                    code_to_label
                    if labels
                    else dict(zip(code_to_label.values(), code_to_label))
                ),
            ),
            value,
        )

    suffix = translate_group(2, SUFFIX_LABELS)
    return F.concat(
        translate_group(1, CAUSE_LABELS),
        F.when(suffix != "", " ").otherwise(""),
        suffix,
    )


def _translate(key: Column, labels: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), key
    )


def _explode_budget_positions(df: DataFrame) -> DataFrame:
    """Explode live rows by budget position, marking only the first copy as ``counted`` to avoid double counting.

    Rows with a null ``data_type`` are still compared between periods, but are not live and are excluded from profiles.
    """
    positions = F.when(F.col("live"), split_distinct_tokens("bp_list"))
    return (
        df.selectExpr(
            "*",
            "data_type IS NOT NULL AS live",
            "1 AS live_rows",
            "actual_headcount AS headcount",
        )
        .select("*", F.posexplode_outer(positions).alias("place", "budget_position"))
        .selectExpr("*", "live AND coalesce(place, 0) = 0 AS counted")
    )
