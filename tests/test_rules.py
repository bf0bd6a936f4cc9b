"""Tests for loading rules files and for the impact of rule changes on the report."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from crewledger import Rules
from crewledger.functions.text import parse_date
from crewledger.plans.compensation.report import INCOME_COMPONENTS
from crewledger.plans.pay.queries import rule_change_impact
from crewledger.statements import SqlStatements
from tests.building import make_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.sessions import get_dirty_sample_dir

# The overrides in each example rules file, expressed as string replacements in the SQL statements.
SQL_REPLACEMENTS = {
    "codes": {
        "assignment_status_type_id <> 3": "assignment_status_type_id NOT IN (3, 8)",
        "'Курс ЦБ РФ'": "'Плановый'",
        "= 'Budgetary Control Bonus'": "IN ('Budgetary Control Bonus', 'Benefits')",
        "43500000) // 87000000": "42500000) // 85000000",
        "people_group_id BETWEEN 10 AND 12": "people_group_id IN (10, 11, 12, 14)",
    },
    "dates": {
        r"\d{4}-\d{2}-\d{2}": r"\d{2}\.\d{2}\.\d{4}",
        "try_cast(t AS DATE)": "try_strptime(trim(t), '%d.%m.%Y')::DATE",
        "schedule.date_to = DATE '4000-01-01'": "schedule.date_to = DATE '9999-12-31'",
    },
}


@pytest.fixture
def read(tmp_path):
    def load_rules(json_text):
        (tmp_path / "rules.json").write_text(json_text)
        return Rules.from_file(tmp_path / "rules.json")

    return load_rules


def compute_sql_results(replacements):
    def run_query(name):
        sql = SqlStatements()[name]
        for old, new in replacements.items():
            sql = sql.replace(old, new)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    values_by_login = defaultdict(lambda: defaultdict(set))
    incomes = defaultdict(int)
    with connect_duckdb(get_dirty_sample_dir()) as conn:
        for row in run_query("assignment_roster"):
            values_by_login[row["login"]]["contract"].add(row["asg_contract_number"])
        for row in run_query("total_income"):
            incomes[row["login"]] += row["income"] * (row["basis"] == "eff")
            for name in ("main_currency", *INCOME_COMPONENTS):
                values_by_login[row["login"]][name].add(
                    (row["basis"], row["year_nr"], row[name])
                )
    return dict(values_by_login), dict(incomes)


def test_rules_file_overrides_only_specified_settings(read):
    rules = read(
        '{"staff_groups": [1], "net_factor": 0.85, "max_date": "9999-12-31", "break_main_ties": true}'
    )
    assert rules == Rules(
        staff_groups=(1,),
        net_factor=Decimal("0.85"),
        max_date=date.max,
        break_main_ties=True,
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("colour", "1"),
        ("staff_groups", "10"),
        ("staff_groups", '["ten"]'),
        ("default_priority", "true"),
        ("net_factor", '"most"'),
        ("net_factor", "0"),
        ("max_date", '"31.12.9999"'),
        ("date_format", '"MM/yyyy"'),
    ],
)
def test_invalid_setting_is_named_in_error(read, name, value):
    with pytest.raises(ValueError, match=name):
        read(f'{{"{name}": {value}}}')


def test_parse_date_accepts_only_configured_format(spark):
    df = make_df(
        spark,
        "day string",
        zip([" 29.02.2024 ", "30.02.2024", "2024-02-29", "1.2.2024", "29x02x2024"]),
    )
    assert collect_rows(df.select(parse_date("day", "dd.MM.yyyy"))) == [
        (date(2024, 2, 29),),
        *[(None,)] * 4,
    ]


def test_rule_change_impact_matches_diff_of_original_and_modified_sql_results(spark):
    old_values, old_incomes = compute_sql_results({})
    expected = []
    for rule_set, replacements in SQL_REPLACEMENTS.items():
        new_values, new_incomes = compute_sql_results(replacements)
        for login in old_values.keys() | new_values.keys():
            in_both = login in old_values and login in new_values
            changes = (
                ",".join(
                    field
                    for field in old_values[login]
                    if old_values[login][field] != new_values[login][field]
                )
                if in_both
                else "population"
            )
            expected += [
                (
                    rule_set,
                    login,
                    changes,
                    old_incomes.get(login),
                    new_incomes.get(login),
                )
            ] * bool(changes)
    assert {row[0] for row in expected} == set(SQL_REPLACEMENTS)
    assert_same_rows(
        collect_rows(rule_change_impact(spark, get_dirty_sample_dir())), expected
    )
