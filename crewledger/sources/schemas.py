"""Declared schemas of the source tables. Columns are resolved by name, never by position."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(15, 8)
QUANTITY = DecimalType(12, 4)

HIERARCHY_DEPTH = 10
SEGMENT_COUNT = 12


def record(**columns: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + record(**columns).fields)


def level_columns(suffix: str = "") -> list[str]:
    """Return the level name columns of a budget hierarchy, top level first."""
    return [f"level{depth}_name{suffix}" for depth in range(1, HIERARCHY_DEPTH + 1)]


ASSIGNMENTS = record(
    assignment_id=LONG,
    login=TEXT,
    person_id=LONG,
    party_id=LONG,
    assignment_number=TEXT,
    effective_start_date=DATE,
    effective_end_date=DATE,
    assignment_status_type_id=INT,
    assignment_status_name=TEXT,
    main_asg_flag=TEXT,
    position_id=LONG,
    contract_id=LONG,
    business_group_id=LONG,
    legal_entity_id=LONG,
    department_id=LONG,
    job_id=LONG,
    grade_id=LONG,
    rep_salary_rate=QUANTITY,
    hire_date=DATE,
    irc_flag=INT,
    people_group_id=INT,
)

CONTRACT_VERSIONS = record(
    contract_id=LONG,
    effective_start_date=DATE,
    reference=TEXT,
    attribute_category=TEXT,
    attribute1=TEXT,
    attribute2=TEXT,
)

SALARY_DETAILS = record(
    assignment_id=LONG,
    login=TEXT,
    mth_id=INT,
    from_day_dt=DATE,
    to_day_dt=DATE,
    universal_salary_amount=MONEY,
    rep_currency_id=TEXT,
    conversion_rate=RATE,
    salary_amount=MONEY,
    main_rep_currency_id=TEXT,
    user_conversion_type=TEXT,
)

PAYMENTS = record(
    assignment_id=LONG,
    payment_day_dt=DATE,
    amount=MONEY,
    currency_id=TEXT,
    element_group_name_ru=TEXT,
    element_name_ru=TEXT,
    tax=TEXT,
    insert_date=TIMESTAMP_NTZ,
)

REVIEWS = record(
    subject_login=TEXT,
    review_start_date=DATE,
    status=TEXT,
    salary_after_review_val=MONEY,
    bonus_absolute=MONEY,
    bonus_rsu=MONEY,
)

EQUITY_GRANTS = record(
    grant_id=TEXT,
    holder_login=TEXT,
    entity_id=TEXT,
    class_code=TEXT,
    grant_price=RATE,
    grant_currency=TEXT,
    grant_status=TEXT,
    declared=TEXT,
    schedules=ArrayType(
        record(
            schedule_status=TEXT,
            date_to=DATE,
            tranches=ArrayType(record(schedule_date=DATE, schedule_amount=QUANTITY)),
        )
    ),
    deals=ArrayType(record(deal_date=DATE, grant_id_to=TEXT)),
)

LOANS = record(
    loan_id=LONG,
    person_id=LONG,
    assignment_id=LONG,
    loan_type_id=LONG,
    loan_contract_number=TEXT,
    loan_contr_day_dt=DATE,
    additional_agreement_day_dt=DATE,
    loan_amount=MONEY,
    currency_id=TEXT,
    loan_month=INT,
    repayments=ArrayType(record(payment_num=INT, saldo_main_amount=MONEY)),
)

HEADCOUNT_SNAPSHOTS = record(
    mth_id=INT,
    mth_desc_us=TEXT,
    mth_end_dt=DATE,
    party_id=LONG,
    login=TEXT,
    full_name=TEXT,
    mth_start_dt=DATE,
    assignment_id=LONG,
    position_name=TEXT,
    position_num=TEXT,
    bp_status_code=TEXT,
    payment_type_name=TEXT,
    year_id=INT,
    location_name_ru=TEXT,
    position_grade_level=TEXT,
    profession=TEXT,
    assign_job_name=TEXT,
    assign_pay_basis_name=TEXT,
    assign_staff_rate=QUANTITY,
    product_value=TEXT,
    product_name=TEXT,
    leaf_dep_name=TEXT,
    dep_name_l2=TEXT,
    department_concat_hier=TEXT,
    **{
        f"segment{number}{part}": TEXT
        for number in range(1, SEGMENT_COUNT + 1)
        for part in ("", "_name")
    },
    actual_headcount=QUANTITY,
    bo_concat_hier=TEXT,
    bp_list=TEXT,
    bo_id=LONG,
    **dict.fromkeys(reversed(level_columns()), TEXT),
    bo_concat_hier_altern=TEXT,
    bo_id_altern=LONG,
    **dict.fromkeys(reversed(level_columns("_altern")), TEXT),
    data_type=TEXT,
    is_maternity=INT,
    is_intern=INT,
    is_outstaff=INT,
    status=TEXT,
    position_id=LONG,
    payment_type=TEXT,
    ch_assignment_status=TEXT,
    num_info1=QUANTITY,
    num_info9=QUANTITY,
    num_info10=QUANTITY,
    num_info2=QUANTITY,
    insert_date=TIMESTAMP_NTZ,
    period_name=TEXT,
    replacement=TEXT,
    concat_key=TEXT,
)

POSITION_STATUSES = record(
    assignment_id=LONG,
    position_id=LONG,
    bp_status_code=TEXT,
    date_from=DATE,
    date_to=DATE,
)

FX_RATES = record(
    legal_entity_convert_type=TEXT,
    from_currency_id=TEXT,
    to_currency_id=TEXT,
    conversion_day=DATE,
    conversion_day_to=DATE,
    rate=RATE,
)

LOOKUPS = record(
    lookup_id=LONG,
    lookup_type=TEXT,
    language=TEXT,
    lookup_code=TEXT,
    meaning=TEXT,
    description=TEXT,
    attribute1=TEXT,
    parent_id=LONG,
    start_date_active=DATE,
    end_date_active=DATE,
)

GL_PERIODS = record(
    period_name=TEXT,
    period_set_name=TEXT,
    period_year=INT,
    period_num=INT,
    adjustment_period_flag=TEXT,
    start_date=DATE,
    end_date=DATE,
    statuses=ArrayType(
        record(application_id=INT, closing_status=TEXT, last_update_date=TIMESTAMP_NTZ)
    ),
    loaded_at=TIMESTAMP_NTZ,
)

SCHEMAS = {
    "assignments": ASSIGNMENTS,
    "contract_versions": CONTRACT_VERSIONS,
    "salary_details": SALARY_DETAILS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "equity_grants": EQUITY_GRANTS,
    "loans": LOANS,
    "headcount_snapshots": HEADCOUNT_SNAPSHOTS,
    "position_statuses": POSITION_STATUSES,
    "fx_rates": FX_RATES,
    "lookups": LOOKUPS,
    "gl_periods": GL_PERIODS,
}

# Some warehouses store loan repayments and these assignment columns in separate tables.
DETAIL_COLUMNS = (
    "assignment_number",
    "contract_id",
    "legal_entity_id",
    "job_id",
    "business_group_id",
)
_DETAIL_KEY_COLUMNS = (
    "assignment_id",
    "login",
    "effective_start_date",
    "effective_end_date",
)
FLAT_SCHEMAS = {
    "assignment_details": StructType(
        [ASSIGNMENTS[name] for name in (*_DETAIL_KEY_COLUMNS, *DETAIL_COLUMNS)]
    ),
    "loan_repayments": record(
        loan_id=LONG, assignment_id=LONG, payment_num=INT, saldo_main_amount=MONEY
    ),
}

# Columns the ledger derives for each snapshot row. A source may supply them for periods that cannot be compared.
DERIVED_FIELDS = record(cause=TEXT, gl_actual_headcount_delta=QUANTITY)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def get_expected_schema(table: str, actual: StructType) -> StructType:
    """Return the required columns of ``table`` plus any optional columns present in ``actual``."""
    optional = [
        field
        for field in DERIVED_FIELDS
        if table == "headcount_snapshots" and field.name in actual.names
    ]
    return StructType((SCHEMAS | FLAT_SCHEMAS)[table].fields + optional)


def validate_schema(table: str, actual: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any columns of ``table`` that are missing or have the wrong type."""
    errors = []
    for field in get_expected_schema(table, actual):
        if field.name not in actual.names:
            errors.append(f"{table}.{field.name} is missing")
        elif not _is_compatible_type(actual[field.name].dataType, field.dataType):
            actual_type = actual[field.name].dataType.simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{table}.{field.name} is {actual_type}, expected {expected_type}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Compare types, ignoring nullability, nested field order and extra nested fields."""
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return all(
            f.name in actual.names
            and _is_compatible_type(actual[f.name].dataType, f.dataType)
            for f in expected
        )
    return actual == expected
