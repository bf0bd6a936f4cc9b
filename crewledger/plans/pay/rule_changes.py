"""Impact analysis showing whose report figures would change under proposed rules, before they are adopted."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.text import text_sql
from crewledger.plans.compensation.report import INCOME_COMPONENTS, CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import checkpoint

EXAMPLE_RULE_FILES = tuple(
    Path(__file__).with_name("rule_sets") / f"{name}.json"
    for name in ("codes", "dates")
)

_COMPARED_FIELDS = ("contract", "main_currency", *INCOME_COMPONENTS)


def rule_change_impact(
    tables: Warehouse,
    run_date: date,
    rule_files: Iterable[str | Path],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each rules file (``rule_set``), return the logins whose metrics differ from the baseline ``rules``.

    ``changes`` is ``population`` if the login appears on only one side; otherwise it lists the fields that
    differ in any window. ``old_income`` and ``new_income`` are totals over the five rolling years.
    """
    proposed_rule_sets = [
        (Path(path).stem, Rules.from_file(path)) for path in rule_files
    ]
    baseline = checkpoint(_compute_login_metrics(tables, run_date, rules, "old"))
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_FIELDS
    )
    comparisons = (
        baseline.join(
            _compute_login_metrics(tables, run_date, proposed_rules, "new"),
            "login",
            "full",
        ).selectExpr(
            f"{text_sql(name)} AS rule_set",
            "login",
            f"IF(old IS NULL OR new IS NULL, 'population', concat_ws(',', {changed_fields_sql})) AS changes",
            "old.income AS old_income",
            "new.income AS new_income",
        )
        for name, proposed_rules in proposed_rule_sets
    )
    return reduce(DataFrame.union, comparisons).filter("changes <> ''")


def _compute_login_metrics(
    tables: Warehouse, run_date: date, rules: Rules, alias: str
) -> DataFrame:
    """Return one struct per login with its income components by window and a hash of its distinct contract numbers."""
    run = CompensationRun(tables, ReportCalendar.at(run_date, rules), rules)
    contract_hashes = run.roster.groupBy("login").agg(
        F.expr("bit_xor(DISTINCT xxhash64(asg_contract_number)) AS contract")
    )
    component_exprs = (
        f"sort_array(collect_list(struct(basis, year_nr, {component}))).{component} AS {component}"
        for component in INCOME_COMPONENTS
    )
    incomes = (
        run.total_income()
        .groupBy("login")
        .agg(
            F.expr("min(main_currency) AS main_currency"),
            F.expr(
                "CAST(sum(income) FILTER (WHERE basis = 'eff') AS DECIMAL(28,2)) AS income"
            ),
            *map(F.expr, component_exprs),
        )
    )
    return incomes.join(contract_hashes, "login").selectExpr(
        "login", f"struct({', '.join(_COMPARED_FIELDS)}, income) AS {alias}"
    )
