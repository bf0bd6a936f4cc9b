"""Employees in scope for the report, their main assignments and the resulting reporting currencies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.text import parse_date, parse_integer
from crewledger.operators.joins import skew_join
from crewledger.operators.temporal import first_per_key, filter_valid_at
from crewledger.sources.lookups import filter_lookups, build_lookup_dimension

MAIN_PROFILE_COLUMNS = ("login", "main_assignment_id", "main_currency", "rate_type")
ROSTER_KEYS = ("login", "assignment_id", "person_id", "party_id")


def get_versions_on(assignments: DataFrame, as_of_date: date) -> DataFrame:
    """Return the assignment versions valid on ``as_of_date``, regardless of status."""
    return filter_valid_at(
        assignments, as_of_date, "effective_start_date", "effective_end_date"
    )


def exclude_ended_versions(
    assignments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter out versions whose status marks the assignment as ended."""
    return assignments.filter(
        ~F.col("assignment_status_type_id").isin(list(rules.ended_status_ids))
    )


def get_active_assignments(
    assignments: DataFrame, as_of_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the assignment versions that are valid on ``as_of_date`` and not in an ended status."""
    return exclude_ended_versions(get_versions_on(assignments, as_of_date), rules)


def with_reportable_flag(
    df: DataFrame, lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``reportable`` flag that is false for rows with a null or excluded login.

    A null login in the exclusion list makes every row non-reportable, matching SQL NOT IN semantics.
    """
    excluded_logins = (
        filter_lookups(lookups, "EXCLUDED_LOGIN")
        .filter(F.col("attribute1") == rules.exclusion_scope)
        .selectExpr("lookup_code AS login", "true AS excluded")
        .distinct()
    )
    is_reportable = (
        F.expr("login IS NOT NULL AND excluded IS NULL")
        & ~excluded_logins.filter("login IS NULL").exists()
    )
    return (
        df.join(excluded_logins, "login", "left")
        .withColumn("reportable", is_reportable)
        .drop("excluded")
    )


def get_contract_labels(
    contract_versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's display number, signing date and planned end date from its earliest version."""
    sort_columns = (
        "effective_start_date",
        "reference",
        "attribute_category",
        "attribute1",
        "attribute2",
    )
    has_dates = F.expr("attribute_category = 'TD'")
    return (
        first_per_key(
            contract_versions,
            ["contract_id"],
            [F.asc_nulls_last(name) for name in sort_columns],
        )
        .withColumns(
            {
                "sign_date": F.when(
                    has_dates, parse_date("attribute1", rules.date_format)
                ),
                "planned_end": F.when(
                    has_dates, parse_date("attribute2", rules.date_format)
                ),
            }
        )
        .selectExpr(
            "*",
            "date_format(coalesce(sign_date, effective_start_date), 'dd.MM.yyyy') AS dated",
        )
        .selectExpr(
            "contract_id",
            "concat_ws('', '№ ', reference, ' от ', dated) AS contract_number",
            "sign_date",
            "planned_end",
        )
    )


def get_group_priorities(lookups: DataFrame) -> DataFrame:
    """Return the ``priority`` of each business group; lower values take precedence."""
    groups = filter_lookups(lookups, "BUSINESS_GROUP")
    return groups.select(
        F.expr("lookup_id AS business_group_id"),
        parse_integer("attribute1").alias("priority"),
    )


def resolve_main_assignments(
    assignments: DataFrame, lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``priority`` and keep ``main_asg_flag`` set only in each employee's highest-priority business group.

    The source flags a main assignment in every business group an employee works for.
    """
    rank_sql = (
        "struct(priority, assignment_id)" if rules.break_main_ties else "priority"
    )
    ranked = assignments.join(
        get_group_priorities(lookups), "business_group_id", "left"
    ).fillna({"priority": rules.default_priority})
    min_ranks = (
        ranked.filter("main_asg_flag = 'Y'")
        .groupBy("login")
        .agg(F.expr(f"min({rank_sql}) AS best"))
    )
    return (
        skew_join(ranked, min_ranks, ["login"], "left")
        .withColumn(
            "main_asg_flag",
            F.expr(f"IF(main_asg_flag = 'Y' AND {rank_sql} = best, 'Y', 'N')"),
        )
        .drop("best")
    )


def assignment_roster(
    resolved_assignments: DataFrame,
    contract_versions: DataFrame,
    lookups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich assignments with contract, legal entity and job names, filling missing names with a placeholder.

    Rows where ``has_details`` is false have no details to look up, so their names stay null.
    """
    contracts = get_contract_labels(contract_versions, rules).withColumnRenamed(
        "contract_number", "asg_contract_number"
    )
    legal_entities = build_lookup_dimension(
        lookups, "LEGAL_ENTITY", "legal_entity_id", "asg_legal_entity_name"
    )
    id_columns = [
        "login",
        "assignment_id",
        "assignment_number",
        "person_id",
        "party_id",
    ]
    label_columns = ["asg_contract_number", "asg_legal_entity_name", "asg_job_name"]
    return (
        skew_join(resolved_assignments, contracts, ["contract_id"], "left")
        .join(legal_entities, "legal_entity_id", "left")
        .join(
            build_lookup_dimension(lookups, "JOB", "job_id", "asg_job_name"),
            "job_id",
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(name, F.when(F.col("has_details"), rules.missing_name))
                for name in label_columns
            }
        )
        .select(*id_columns, *label_columns, "priority", "main_asg_flag")
    )


def get_main_assignments(resolved_assignments: DataFrame) -> DataFrame:
    """Return the ``login`` and ``main_assignment_id`` of every row flagged as a main assignment."""
    return resolved_assignments.filter("main_asg_flag = 'Y'").selectExpr(
        "login", "assignment_id AS main_assignment_id"
    )


def get_currency_terms(
    salary_details: DataFrame, as_of_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each assignment's currency and exchange rate type on ``as_of_date``, for joining to main assignments."""
    return (
        filter_valid_at(salary_details, as_of_date, "from_day_dt", "to_day_dt")
        .selectExpr(
            "assignment_id AS main_assignment_id",
            "rep_currency_id AS main_currency",
            "user_conversion_type AS rate_type",
        )
        .fillna({"rate_type": rules.default_rate_type})
    )


def join_held_assignments(
    assignments: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join distinct profiles to every assignment their login ever held, to include pay from ended assignments."""
    held_assignments = (
        exclude_ended_versions(assignments, rules)
        .select("login", "assignment_id")
        .distinct()
    )
    return held_assignments.join(profiles, "login")
