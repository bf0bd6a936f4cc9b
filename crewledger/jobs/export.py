"""Export the compensation report as one JSON statement per employee for the staff self-service portal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crewledger.functions.dates import date_sql
from crewledger.plans.compensation.report import INCOME_COMPONENTS, CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.sources.schemas import DATE, INT, LONG, MONEY, QUANTITY, TEXT, record
from crewledger.sources.stores import list_folder
from crewledger.sources.workspace import job_scratch, scratch_table

JOB_ENTRY_SCHEMA = record(
    assignment_id=LONG,
    assignment_number=TEXT,
    asg_legal_entity_name=TEXT,
    asg_job_name=TEXT,
    asg_contract_number=TEXT,
    main_asg_flag=TEXT,
    asg_salary=MONEY,
    asg_currency=TEXT,
    asg_rate=QUANTITY,
)
PAY_ENTRY_SCHEMA = record(
    basis=TEXT,
    year_nr=INT,
    window_start=DATE,
    window_end=DATE,
    component=TEXT,
    vest_legal_entity_name=TEXT,
    amount=MONEY,
)
STATEMENT_SCHEMA = record(
    login=TEXT,
    main_currency=TEXT,
    jobs=ArrayType(JOB_ENTRY_SCHEMA),
    pay=ArrayType(PAY_ENTRY_SCHEMA),
)


def build_employee_statements(run: CompensationRun) -> DataFrame:
    """Build one :data:`STATEMENT_SCHEMA` row per in-scope login, with distinct jobs and pay by window and component.

    Vesting has one entry per issuer, and zero amounts are omitted. Both arrays are built before the report's
    job-by-issuer fan-out, so the amounts in a window sum to the employee's income.
    """
    incomes, roster = run.together("person_incomes", "paid_roster")
    distinct_jobs = roster.select(
        "login", F.struct(*JOB_ENTRY_SCHEMA.names).alias("job")
    ).distinct()
    jobs = distinct_jobs.groupBy("login").agg(
        F.expr("sort_array(collect_list(job)) AS jobs")
    )
    pay = F.expr(_pay_entries_sql(run.clock)).cast(STATEMENT_SCHEMA["pay"].dataType)
    return incomes.join(jobs, "login").select(
        "login", "main_currency", "jobs", pay.alias("pay")
    )


class StatementExport:
    """Reads and writes statements as UTF-8 JSON Lines in ``base_dir/statements``, leaving other paths untouched."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.path = f"{base_dir}/statements"

    def write(self, run: CompensationRun) -> None:
        """Overwrite any previous export with the statements from ``run``, including null fields and empty arrays.

        Statements are materialised before the overwrite, so a failure reading the sources leaves the old export intact.
        """
        if unexpected_files := sorted(
            name
            for name in list_folder(self._spark, self.path)
            if not _is_export_file(name)
        ):
            raise ValueError(
                f"{self.path} holds {unexpected_files[0]}, which is not part of an export"
            )
        with job_scratch(self._spark):
            statements = scratch_table(build_employee_statements(run))
            statements.write.json(
                self.path, "overwrite", "none", encoding="UTF-8", ignoreNullFields=False
            )

    def read(self) -> DataFrame:
        """Read the exported statements, failing on malformed lines."""
        return self._spark.read.json(self.path, STATEMENT_SCHEMA, mode="FAILFAST")

    def entries(self) -> DataFrame:
        """Explode the export into one row per array element.

        ``section`` names the source array (``jobs`` or ``pay``), and the other array's columns are null.
        """
        jobs = "transform(jobs, job -> named_struct('section', 'jobs', 'job', job, 'line', NULL))"
        pay = "transform(pay, line -> named_struct('section', 'pay', 'job', NULL, 'line', line))"
        exploded_df = self.read().selectExpr(
            "login", "main_currency", f"inline(concat({jobs}, {pay}))"
        )
        return exploded_df.select(
            "login", "main_currency", "section", "job.*", "line.*"
        )


def _is_export_file(name: str) -> bool:
    return name.startswith("part-") and name.endswith(".json")


def _pay_entries_sql(calendar: ReportCalendar) -> str:
    """Build the SQL that converts a login's maps of per-window totals to an array of :data:`PAY_ENTRY_SCHEMA`."""
    windows = ", ".join(
        f"struct({index} AS place, '{window.basis}' AS basis, {window.year_nr} AS year_nr, "
        f"{date_sql(window.start)} AS first_day, {date_sql(window.end)} AS last_day)"
        for index, window in enumerate(calendar.windows)
    )
    cash = ", ".join(
        f"struct('{component}' AS name, string(NULL) AS issuer, {component} AS sums)"
        for component in INCOME_COMPONENTS
        if component != "vest"
    )
    equity = "transform(issuers, i -> struct('vest' AS name, i.vest_legal_entity_name AS issuer, i.vest_le AS sums))"
    entry = "struct(w.basis, w.year_nr, w.first_day, w.last_day, part.name, part.issuer, part.sums[w.place] AS amount)"
    window_entries = f"transform(concat(array({cash}), coalesce({equity}, array())), part -> {entry})"
    return f"filter(flatten(transform(array({windows}), w -> {window_entries})), entry -> entry.amount <> 0)"
