"""Assemble the compensation report from the transformations in this package."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql
from crewledger.operators.joins import (
    broadcast_if_small,
    join_with_multiplicity,
    fan_out_join,
    checkpoint_and_check_size,
    skew_join,
)
from crewledger.operators.temporal import first_per_key, flatten_intervals_by_max
from crewledger.plans.compensation import (
    currency,
    equity,
    loans,
    people,
    salary,
    variable_pay,
)
from crewledger.plans.compensation.windows import (
    WINDOW_BASES,
    ZERO_AMOUNT_SQL,
    ReportCalendar,
    expand_window_columns,
    get_window_dates,
)
from crewledger.plans.steps import LockedCachedProperty
from crewledger.sources.schemas import DETAIL_COLUMNS
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import checkpoint, run_concurrently

INCOME_COMPONENTS = ("salary", *variable_pay.CATEGORIES, *loans.LOAN_KINDS, "vest")


class CompensationRun:
    """The DataFrames of a single report run, each built lazily on first access and then reused.

    DataFrames that are read more than once are checkpointed, and independent branches run concurrently.

    Tied main assignments and duplicate source rows cause join fan-out, which inflates amounts. The report
    preserves this behavior, but represents it as a weight on a single row instead of as duplicate rows.
    """

    def __init__(
        self, tables: Warehouse, calendar: ReportCalendar, rules: Rules = DEFAULT_RULES
    ):
        self.tables = tables
        self.clock = calendar
        self.rules = rules

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_date: date,
        rules: Rules = DEFAULT_RULES,
    ) -> CompensationRun:
        """Create a run with all ten windows from a folder of source tables."""
        return cls(
            Warehouse.from_folder(spark, data_dir),
            ReportCalendar.at(run_date, rules),
            rules,
        )

    def only(self, basis: str, *year_numbers: int) -> CompensationRun:
        """Return a new run restricted to the given windows, which reads only the fact rows within them."""
        return type(self)(
            self.tables, self.clock.only(basis, *year_numbers), self.rules
        )

    def together(self, *step_names: str) -> list[DataFrame]:
        """Build the named steps concurrently and return their DataFrames."""
        return run_concurrently(
            self.tables.spark, *(partial(getattr, self, name) for name in step_names)
        )

    @LockedCachedProperty
    def current_versions(self) -> DataFrame:
        """Assignment versions valid on any day from the report date to the run date; checkpointed."""
        start_sql = date_sql(self.clock.report_date)
        end_sql = date_sql(self.clock.run_date)
        overlap_condition = (
            f"effective_start_date <= {end_sql} AND effective_end_date >= {start_sql}"
        )
        versions = (
            self.tables["assignments"].filter(overlap_condition).drop("position_id")
        )
        return checkpoint(
            people.with_reportable_flag(versions, self.tables["lookups"], self.rules)
        )

    @LockedCachedProperty
    def current_salary_rows(self) -> DataFrame:
        """Salary rows valid on the report date; checkpointed."""
        salary_rows = salary.get_salaries_on(
            self.tables["salary_details"], self.clock.report_date
        )
        return checkpoint(salary_rows.drop("mth_id", "salary_amount"))

    @LockedCachedProperty
    def covered(self) -> DataFrame:
        """Assignment rows in scope for the report: active on the report date, with a reportable login."""
        return people.get_active_assignments(
            self.current_versions, self.clock.report_date, self.rules
        ).filter("reportable")

    @LockedCachedProperty
    def population(self) -> DataFrame:
        """Distinct logins in scope for the report."""
        return self.covered.select("login").distinct()

    @LockedCachedProperty
    def detailed(self) -> DataFrame:
        """:attr:`covered` with ``has_details`` set to true, since each row already contains its assignment details."""
        return self.covered.withColumn("has_details", F.lit(True))

    @LockedCachedProperty
    def elected(self) -> DataFrame:
        """:attr:`detailed` projected to the roster columns, with main assignments resolved; checkpointed."""
        assignments = self.detailed.select(
            *people.ROSTER_KEYS, *DETAIL_COLUMNS, "has_details", "main_asg_flag"
        )
        return checkpoint(
            people.resolve_main_assignments(
                assignments, self.tables["lookups"], self.rules
            )
        )

    @LockedCachedProperty
    def roster(self) -> DataFrame:
        """:attr:`elected` enriched with contract, legal entity and job names."""
        contract_versions = self.tables["contract_versions"]
        lookups = self.tables["lookups"]
        return people.assignment_roster(
            self.elected, contract_versions, lookups, self.rules
        )

    @LockedCachedProperty
    def profiles(self) -> DataFrame:
        """Distinct main assignments, currencies and rate types per login, with their row counts in ``copies``."""
        resolved_assignments, salary_rows = self.together(
            "elected", "current_salary_rows"
        )
        currency_terms = people.get_currency_terms(
            salary_rows, self.clock.report_date, self.rules
        )
        return join_with_multiplicity(
            people.get_main_assignments(resolved_assignments),
            currency_terms,
            ["main_assignment_id"],
        )

    @LockedCachedProperty
    def targets(self) -> DataFrame:
        """Target currencies and rate types per login, with ``main_assignments`` and ``profile_rows`` as weights.

        Every pay component joins to this DataFrame, so it is checkpointed and broadcast if small enough.
        """
        weights = F.expr("count(*) AS main_assignments"), F.expr(
            "sum(copies) AS profile_rows"
        )
        return broadcast_if_small(
            self.profiles.groupBy("login", "main_currency", "rate_type").agg(*weights)
        )

    @LockedCachedProperty
    def owners(self) -> DataFrame:
        """:attr:`targets` joined to each assignment whose payments are included in the report."""
        return people.join_held_assignments(
            self.tables["assignments"], self.targets, self.rules
        )

    @LockedCachedProperty
    def rates(self) -> DataFrame:
        """Deduplicated exchange rates."""
        return currency.deduplicate_rates(self.tables["fx_rates"])

    @LockedCachedProperty
    def prices(self) -> DataFrame:
        """Share price intervals."""
        return equity.build_price_book(self.tables["lookups"], self.rules)

    @LockedCachedProperty
    def categories(self) -> DataFrame:
        """Mapping of variable pay elements to categories."""
        return variable_pay.get_pay_categories(self.tables["lookups"])

    @LockedCachedProperty
    def reviews(self) -> DataFrame:
        """Active pay reviews used in the forecast."""
        return salary.get_active_reviews(
            self.tables["reviews"], self.clock.run_date, self.rules
        )

    @LockedCachedProperty
    def payments(self) -> DataFrame:
        """Eligible variable payments, classified by category."""
        return variable_pay.classify_payments(
            self.tables["payments"], self.categories, self.clock, self.rules
        )

    @LockedCachedProperty
    def grants(self) -> DataFrame:
        """Eligible equity grants, not yet filtered to the report population."""
        return equity.filter_eligible_grants(
            self.tables["equity_grants"], self.tables["lookups"], self.rules
        )

    @LockedCachedProperty
    def tranches(self) -> DataFrame:
        """Vesting tranches for the logins in :attr:`population`."""
        in_scope_grants = skew_join(
            self.grants, self.population, ["login"], "left_semi"
        )
        return equity.get_vesting_tranches(in_scope_grants, self.clock, self.rules)

    @LockedCachedProperty
    def targeted_tranches(self) -> DataFrame:
        """Vesting tranches with their holder's :attr:`targets`, joined before grants are exploded into tranches."""
        return equity.get_vesting_tranches(
            self.grants.join(self.targets, "login"), self.clock, self.rules
        )

    @LockedCachedProperty
    def income_loans(self) -> DataFrame:
        """Loans treated as income, not yet filtered to the report population."""
        classified_loans = loans.classify_loans(
            self.tables["loans"], self.tables["lookups"], self.clock, self.rules
        )
        return loans.with_latest_balances(classified_loans)

    @LockedCachedProperty
    def borrowers(self) -> DataFrame:
        """Assignment rows whose loans are included in the report."""
        assignments = self.current_versions
        lookups = self.tables["lookups"]
        return loans.borrowers(
            assignments, self.population, lookups, self.clock, self.rules
        )

    @LockedCachedProperty
    def daily_loans(self) -> DataFrame:
        """Loans per borrower and day, with their weights."""
        return loans.daily_loans(self.income_loans)

    @LockedCachedProperty
    def borrower_logins(self) -> DataFrame:
        """Mapping of borrowers to logins, with weights and target currencies; checkpointed."""
        return broadcast_if_small(loans.borrower_logins(self.borrowers, self.targets))

    def variable_pay_entries(self, date_col: Column) -> DataFrame:
        """Aggregate variable pay by ``date_col``, convert it to the main currency and append forecast bonuses."""
        totals = variable_pay.aggregate_payments(self.payments, date_col)
        converted_payments = variable_pay.convert_payments(
            totals, self.owners, self.rates, self.clock, self.rules
        )
        return variable_pay.append_review_bonuses(converted_payments, self.reviews)

    @LockedCachedProperty
    def salary_sums(self) -> DataFrame:
        """Salary totals per login for each window."""
        salary_rows = salary.get_salaries_between(
            self.tables["salary_details"], self.clock.first_day, self.clock.last_day
        )
        return salary.sum_salaries_by_window(salary_rows, self.reviews, self.clock)

    @LockedCachedProperty
    def variable_pay_sums(self) -> DataFrame:
        """Variable pay totals per login for each window."""
        entries = self.variable_pay_entries(self.clock.segment_start("payment_day_dt"))
        return variable_pay.variable_pay_sums(entries, self.clock)

    @LockedCachedProperty
    def vesting_sums(self) -> DataFrame:
        """Vesting totals per login for each window, with a nested breakdown by issuer."""
        valued_tranches = equity.value_tranches(
            self.targeted_tranches, self.prices, self.clock.bins
        )
        return equity.sum_vesting_by_person(
            equity.vesting_sums(valued_tranches, self.rates, self.clock, self.rules),
            self.clock,
        )

    @LockedCachedProperty
    def loan_sums(self) -> DataFrame:
        """Loan totals per login for each window."""
        return loans.loan_sums(
            self.daily_loans, self.borrower_logins, self.rates, self.clock, self.rules
        )

    @LockedCachedProperty
    def person_sums(self) -> DataFrame:
        """All window totals, one row per in-scope login. Inputs are partitioned by login, so joins avoid a shuffle."""
        sums, *component_dfs = self.together(
            "population",
            "salary_sums",
            "variable_pay_sums",
            "loan_sums",
            "vesting_sums",
        )
        for component_df in component_dfs:
            sums = sums.join(component_df, "login", "left")
        return sums

    @LockedCachedProperty
    def person_incomes(self) -> DataFrame:
        """:attr:`person_sums` with ``main_currency``, taking the first alphabetically if a login has several."""
        sums, targets = self.together("person_sums", "targets")
        return sums.join(
            targets.groupBy("login").agg(F.expr("min(main_currency) AS main_currency")),
            "login",
            "left",
        )

    @LockedCachedProperty
    def paid_roster(self) -> DataFrame:
        """:attr:`roster` left-joined to each assignment's salary, currency and working rate, one row per match."""
        salaries = salary.get_assignment_salaries(
            self.current_salary_rows, self.current_versions, self.clock.report_date
        )
        checkpointed_salaries, is_small = checkpoint_and_check_size(
            salaries.withColumnRenamed("assignment_id", "paid_id")
        )
        if is_small:
            return self.roster.join(
                F.broadcast(checkpointed_salaries),
                F.expr("assignment_id = paid_id"),
                "left",
            )
        return fan_out_join(
            self.roster,
            checkpointed_salaries,
            F.expr("assignment_id = paid_id"),
            ["paid_id"],
        )

    def total_income(self) -> DataFrame:
        """Return one row per in-scope login and window, with the eight income components and their total."""
        windows = self.clock.windows
        stack_args = ", ".join(
            f"{index}, '{window.basis}', {window.year_nr}"
            for index, window in enumerate(windows)
        )
        return (
            self.person_incomes.selectExpr(
                "*", f"stack({len(windows)}, {stack_args}) AS (place, basis, year_nr)"
            )
            .selectExpr(
                "login",
                "basis",
                "year_nr",
                "main_currency",
                *(
                    f"coalesce({component}[place], {ZERO_AMOUNT_SQL}) AS {component}"
                    for component in INCOME_COMPONENTS
                ),
            )
            .selectExpr(
                "*", f"CAST({' + '.join(INCOME_COMPONENTS)} AS DECIMAL(18,2)) AS income"
            )
        )

    def report(self) -> DataFrame:
        """Build the 131-column report, with one row per active assignment and equity issuer.

        An employee's totals are repeated on each of their rows and must not be summed across rows; use
        :meth:`total_income` for that.
        """
        roster, sums = self.together("paid_roster", "person_sums")
        current_salaries = salary.compute_current_salaries(
            self.current_salary_rows, self.clock.report_date
        )
        person_totals = sums.join(
            current_salaries.withColumnRenamed("salary", "current_salary"),
            "login",
            "left",
        )
        return (
            skew_join(roster, person_totals, ["login"], "left")
            .selectExpr("*", "inline_outer(issuers)")
            .selectExpr(*_report_columns(self.clock))
        )


class DeduplicatedCompensationRun(CompensationRun):
    """A run that counts every amount once, used to measure how much source duplicates inflate the report."""

    def __init__(self, original_run: CompensationRun):
        deduplicated_tables = {
            name: original_run.tables[name].distinct()
            for name in ("salary_details", "payments")
        }
        super().__init__(
            original_run.tables.replacing(**deduplicated_tables),
            original_run.clock,
            original_run.rules,
        )
        self.as_reported = original_run

    @LockedCachedProperty
    def profiles(self) -> DataFrame:
        """Profiles deduplicated to the first row per login."""
        sort_order = [
            F.asc_nulls_last(name)
            for name in ("main_assignment_id", "main_currency", "rate_type")
        ]
        return first_per_key(
            self.as_reported.profiles, ["login"], sort_order
        ).withColumn("copies", F.lit(1))

    @LockedCachedProperty
    def rates(self) -> DataFrame:
        """Exchange rates with overlapping intervals resolved to the highest rate on each day."""
        return flatten_intervals_by_max(
            self.as_reported.rates, currency.RATE_KEY, "rate", self.clock.bins
        )

    @LockedCachedProperty
    def prices(self) -> DataFrame:
        """Share prices with overlapping intervals resolved to the highest price on each day."""
        return flatten_intervals_by_max(
            self.as_reported.prices, ["class_code"], "price", self.clock.bins
        )

    @LockedCachedProperty
    def categories(self) -> DataFrame:
        """One category per element, in order of precedence: bonus, other, piecerate."""
        return self.as_reported.categories.groupBy("element_name").agg(
            F.expr("min(category) AS category")
        )

    @LockedCachedProperty
    def daily_loans(self) -> DataFrame:
        """Daily loans with ``copies`` reset to 1, so each loan is counted once."""
        return self.as_reported.daily_loans.withColumn("copies", F.lit(1))

    @LockedCachedProperty
    def borrowers(self) -> DataFrame:
        """Borrowers deduplicated by borrower key and login."""
        return self.as_reported.borrowers.select(
            *loans.BORROWER_KEY, "login"
        ).distinct()

    @LockedCachedProperty
    def current_versions(self) -> DataFrame:
        """Assignment versions reused from the original run."""
        return self.as_reported.current_versions


def _report_columns(calendar: ReportCalendar) -> list[str]:
    def income_sql(index: int) -> str:
        return " + ".join(
            f"coalesce({component}[{index}], {ZERO_AMOUNT_SQL})"
            for component in INCOME_COMPONENTS
        )

    return [
        "login",
        "assignment_id",
        "assignment_number",
        "asg_salary",
        "asg_currency",
        f"{date_sql(calendar.report_date)} AS report_date",
        "asg_rate",
        "asg_legal_entity_name",
        "asg_job_name",
        "asg_contract_number",
        "main_asg_flag",
        "person_id",
        "party_id",
        "current_salary AS salary",
        "main_asg_currency",
        *expand_window_columns(["salary"], calendar),
        *(
            column
            for basis in WINDOW_BASES
            for column in expand_window_columns(
                variable_pay.CATEGORIES, calendar, basis
            )
        ),
        *expand_window_columns(loans.LOAN_KINDS, calendar),
        "vest_legal_entity_name",
        *expand_window_columns(["vest_le", "vest"], calendar),
        *(
            f"CAST({income_sql(index)} AS DECIMAL(18,2)) AS {w.column('income')}"
            for index, w in enumerate(calendar.windows)
        ),
        *(
            f"{date_sql(day)} AS {name}"
            for name, day in get_window_dates(calendar).items()
        ),
    ]
