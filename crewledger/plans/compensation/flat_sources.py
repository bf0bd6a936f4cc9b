"""The compensation report for a warehouse that stores assignment details and loan repayments in separate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.operators.joins import fan_out_join, skew_join
from crewledger.plans.compensation import loans, people
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.plans.steps import LockedCachedProperty
from crewledger.sources.schemas import DETAIL_COLUMNS
from crewledger.sources.warehouse import Warehouse, conform_to_schema
from crewledger.sources.workspace import checkpoint


class FlatSourceCompensation(CompensationRun):
    """A compensation run that also reads the ``assignment_details`` and ``loan_repayments`` tables.

    An assignment produces one row per detail row valid on the report date, which supplies its number, contract, legal
    entity, job and priority. Assignments with no matching detail row are kept, with null details. A loan counts for
    every assignment of its borrower that repays it, based on that assignment's latest repayment.
    """

    @classmethod
    def of(
        cls,
        tables: Warehouse,
        details: DataFrame,
        repayments: DataFrame,
        calendar: ReportCalendar,
        rules: Rules = DEFAULT_RULES,
    ) -> "FlatSourceCompensation":
        """Create a run from a warehouse and the two flat tables, validating both against their declared schemas."""
        flat_tables = {"assignment_details": details, "loan_repayments": repayments}
        return cls(
            tables.replacing(
                **{
                    name: conform_to_schema(name, df)
                    for name, df in flat_tables.items()
                }
            ),
            calendar,
            rules,
        )

    @LockedCachedProperty
    def detailed(self) -> DataFrame:
        """In-scope assignments joined to the detail rows of in-scope logins, regardless of status; checkpointed."""
        current_details = people.get_versions_on(
            self.tables["assignment_details"], self.clock.report_date
        )
        details = skew_join(
            current_details, self.population, ["login"], "left_semi"
        ).selectExpr("assignment_id AS detailed_id", *DETAIL_COLUMNS)
        assignments = self.covered.drop(*DETAIL_COLUMNS)
        joined = fan_out_join(
            assignments, details, F.expr("assignment_id = detailed_id"), ["detailed_id"]
        )
        return checkpoint(
            joined.withColumn("has_details", F.isnotnull("detailed_id")).drop(
                "detailed_id"
            )
        )

    @LockedCachedProperty
    def income_loans(self) -> DataFrame:
        """Loans that count as income, with one row per repaying assignment and latest balance."""
        classified_loans = loans.classify_loans(
            self.tables["loans"], self.tables["lookups"], self.clock, self.rules
        )
        latest_repayments = get_latest_repayments(
            self.tables["loan_repayments"]
        ).filter("saldo_main_amount IS NOT NULL")
        balances = latest_repayments.selectExpr(
            "loan_id", "assignment_id", "array(saldo_main_amount) AS balances"
        )
        return classified_loans.drop("assignment_id", "repayments").join(
            balances, "loan_id"
        )


def get_latest_repayments(repayments: DataFrame) -> DataFrame:
    """Return the repayments with the highest ``payment_num`` per loan and assignment, keeping ties."""
    keys = ["loan_id", "assignment_id"]
    max_payment_nums = repayments.groupBy(*keys).agg(
        F.expr("max(payment_num) AS payment_num")
    )
    return skew_join(repayments, max_payment_nums, [*keys, "payment_num"], "left_semi")
