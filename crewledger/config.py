"""Business codes and policy flags, centralised so they can be overridden for another warehouse."""

import json
import re
from dataclasses import dataclass, fields
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import get_args, get_origin

# Default as-of time for the named queries, which never read the system clock.
DEFAULT_RUN_TIME = datetime(2025, 7, 15, 6, 0)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()

# Sentinel end date that the warehouse uses for open-ended date ranges.
OPEN_END_DATE = date(4000, 1, 1)

# The ``data_type`` of a ledger row that reverses a row no longer present in the snapshot.
REVERSAL_TYPE = "сторно"


@dataclass(frozen=True)
class Rules:
    """Source system codes and the business rules applied to them."""

    # Assignments.
    ended_status_ids: tuple[int, ...] = (3,)
    exclusion_scope: str = "all"
    default_priority: int = 100
    missing_name: str = "Нет данных"

    # Format of date strings in contracts, and the end date that marks a vesting schedule as current.
    date_format: str = "yyyy-MM-dd"
    max_date: date = OPEN_END_DATE

    # Currency conversion.
    default_rate_type: str = "Курс ЦБ РФ"
    group_currency: str = "RUB"

    # Variable pay and pay reviews.
    variable_pay_groups: tuple[str, ...] = ("Budgetary Control Bonus",)
    excluded_tax_code: str = "A"
    announced_status: str = "announced"

    # Equity. The void statuses are LIKE patterns, so an underscore matches any character.
    void_status_patterns: tuple[str, ...] = ("%DELETED%", "%NOT_AGREED%")
    market_class_marker: str = "202"

    # Loans. They are paid net of tax, and ``net_factor`` is the net-to-gross ratio.
    signup_loan: str = "Sign up"
    two_year_signup_loan: str = "Sign up (2 года)"
    retention_loan: str = "Retention"
    net_factor: Decimal = Decimal("0.87")
    staff_groups: tuple[int, ...] = (10, 11, 12)
    ended_status_name: str = "Назнач. прекращ."

    # The accounting calendar, and the applications whose period statuses drive a refresh.
    calendar_name: str = "Бухгалтерский"
    ledger_applications: tuple[int, ...] = (801, 101)
    first_period_start: date = date(2012, 1, 1)

    # Number past years relative to the report date, so that a January run includes window 1.
    number_years_from_report_date: bool = False
    # Break priority ties between main assignments by keeping the lowest id.
    break_main_ties: bool = False
    # Keep rows that have no exchange rate, with a null amount, instead of dropping them.
    keep_unconverted: bool = False
    # Assign the cause ``manual_load`` to changed ledger rows with no associated person.
    label_manual_loads: bool = False
    # Store ledger causes as the Russian labels familiar to downstream users instead of as codes.
    cause_labels: bool = False
    # Number of published report versions to retain, including the current one; 0 retains all.
    editions_kept: int = 0

    def __post_init__(self) -> None:
        if sorted(re.findall("yyyy|MM|dd|[A-Za-z0-9]", self.date_format)) != [
            "MM",
            "dd",
            "yyyy",
        ]:
            raise ValueError(
                "date_format must hold yyyy, MM and dd once each, and otherwise only separators"
            )
        if not (
            self.net_factor.is_finite()
            and 0 < self.net_factor <= 1
            and self.net_factor * 10_000 % 1 == 0
        ):
            raise ValueError(
                "net_factor must be above 0 and at most 1, with four decimals at most"
            )
        if self.editions_kept < 0 or self.editions_kept == 1:
            raise ValueError("editions_kept must be 0 for all, or else 2 or more")

    @classmethod
    def from_file(cls, path: str | Path) -> "Rules":
        """Load rules from a JSON file. Omitted settings keep their defaults, and dates must be yyyy-MM-dd."""
        settings = json.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        if not isinstance(settings, dict):
            raise ValueError(f"{path} must hold a JSON object of settings")
        field_types = {field.name: field.type for field in fields(cls)}
        if unknown := settings.keys() - field_types.keys():
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown))}"
            )
        return cls(
            **{
                name: _parse_setting(name, value, field_types[name])
                for name, value in settings.items()
            }
        )


def _parse_setting(name: str, value: object, expected_type: type) -> object:
    if get_origin(expected_type) is tuple and isinstance(value, list):
        return tuple(
            _parse_setting(name, item, get_args(expected_type)[0]) for item in value
        )
    if type(value) is expected_type:
        return value
    try:
        return {date: date.fromisoformat, Decimal: Decimal}[expected_type](str(value))
    except (KeyError, ValueError, ArithmeticError):
        raise ValueError(f"The setting {name} cannot be {value!r}") from None


DEFAULT_RULES = Rules()
