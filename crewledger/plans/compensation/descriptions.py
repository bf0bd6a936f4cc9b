"""Table and column descriptions for the published report."""

from crewledger.plans.compensation.windows import (
    WINDOW_BASES,
    PAST_YEARS,
    WINDOW_DATE_LAYOUT,
    ReportWindow,
)

TABLE_DESCRIPTION = (
    "Total compensation, one row per active assignment and issuer of equity. "
    "A person's sums repeat on each of their rows and must not be added across rows."
)

_STATIC_COLUMN_DESCRIPTIONS = {
    "login": "The employee's login",
    "assignment_id": "Id of the assignment",
    "assignment_number": "Personnel number of the assignment",
    "asg_salary": "Monthly salary of the assignment on the report date, in its own currency",
    "asg_currency": "Currency in which the assignment is paid",
    "report_date": "Last day of the month before the run; staff and salaries are taken on it",
    "asg_rate": "Share of full time that the assignment takes",
    "asg_legal_entity_name": "Legal entity that employs the person on this assignment",
    "asg_job_name": "Job title of the assignment",
    "asg_contract_number": "Number and date of the employment contract",
    "main_asg_flag": "Y if the assignment sets the person's main currency, else N",
    "person_id": "Id of the person within the assignment's business group",
    "party_id": "Id of the person across business groups",
    "salary": "Monthly salary over all assignments on the report date, in the main currency",
    "main_asg_currency": "The person's main currency",
    "vest_legal_entity_name": "Legal entity that issued the equity on this row",
}
_MEASURE_DESCRIPTIONS = {
    "salary": "Salary, with announced raises",
    "bonus": "Bonuses, paid or announced",
    "piecerate": "Piece-rate pay",
    "other": "Other variable pay",
    "signup": "Sign-on loans, before tax",
    "signup2": "Deferred two-year sign-on loans, before tax",
    "retention": "Retention loans, before tax and never forecast",
    "vest_le": "Value of equity vesting from this row's issuer",
    "vest": "Value of equity vesting from all issuers",
    "income": "Total of salary, variable pay, loans and equity",
}


def _describe_window(window: ReportWindow) -> str:
    years_back = window.year_nr - 1
    if window.basis == "eff":
        recent_labels = (
            "the twelve months after the report date",
            "the twelve months up to the report date",
        )
        older_label = f"the twelve months that ended {12 * years_back} months before the report date"
    else:
        recent_labels = (
            "the run's calendar year after the report date",
            "the run's calendar year up to the report date",
        )
        older_label = f"the run's calendar year minus {years_back}"
    return (
        recent_labels[window.year_nr]
        if window.year_nr < len(recent_labels)
        else older_label
    )


def _describe_columns() -> dict[str, str]:
    descriptions = dict(_STATIC_COLUMN_DESCRIPTIONS)
    for window in (
        ReportWindow(basis, year_nr)
        for basis in WINDOW_BASES
        for year_nr in range(PAST_YEARS + 1)
    ):
        window_label = _describe_window(window)
        for measure, measure_label in _MEASURE_DESCRIPTIONS.items():
            descriptions[window.column(measure)] = (
                f"{measure_label}, in the main currency, over {window_label}"
            )
        for prefix, basis, bound in WINDOW_DATE_LAYOUT:
            if basis == window.basis:
                descriptions[f"{prefix}_{window.number}"] = (
                    f"The {bound} of {window_label}"
                )
    return descriptions


COLUMN_DESCRIPTIONS = _describe_columns()
