"""Report calendar and aggregation of monetary amounts by report window.

A run has one forecast window, numbered 0, and four historical windows on each of two bases: ``eff`` windows are
rolling 12-month periods and ``cal`` windows are calendar years truncated at the report date. Window bounds are
inlined as literals, so they can be pushed down to the scans and fact tables never need a join to a window table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql
from crewledger.functions.money import cents
from crewledger.operators.temporal import DateBins

WINDOW_BASES = ("eff", "cal")
PAST_YEARS = 4
ZERO_AMOUNT_SQL = "CAST(0 AS DECIMAL(18,2))"

# (column prefix, basis, bound) for each group of window date columns at the end of the report.
WINDOW_DATE_LAYOUT = (
    ("scal", "cal", "start"),
    ("seff_beg", "eff", "start"),
    ("seff_end", "eff", "end"),
)

_ONE_DAY = timedelta(days=1)
_NO_WINDOW = -1


@dataclass(frozen=True)
class ReportWindow:
    """One of the ten windows reported per measure. Its dates are ``None`` if it does not apply to the run."""

    basis: str
    year_nr: int
    start: date | None = None
    end: date | None = None

    @property
    def number(self) -> str:
        """The year suffix used in column names; ``01`` for the forecast window."""
        return str(self.year_nr or "01")

    def column(self, measure: str) -> str:
        """Return the column name for ``measure`` in this window."""
        return f"{measure}_{self.basis}_sum_{self.number}"


@dataclass(frozen=True)
class ReportCalendar:
    """Reporting dates and windows derived from a run date.

    Attributes:
        report_date: The last day of the month before the run; the as-of date for staff and salaries.
        horizon_start: The first day of the oldest rolling window.
        first_day: Start of the fact date range required by ``windows``, which ends on ``last_day``.
    """

    run_date: date
    report_date: date
    horizon_start: date
    first_day: date
    last_day: date
    windows: tuple[ReportWindow, ...]

    @classmethod
    def at(cls, run_date: date, rules: Rules = DEFAULT_RULES) -> ReportCalendar:
        """Build the calendar for a run. Years are numbered from the run year, so January runs have no window 1."""
        run_month = run_date.replace(day=1)
        report_date = run_month - _ONE_DAY
        first_year_nr = (
            1
            if rules.number_years_from_report_date
            else 1 + run_date.year - report_date.year
        )

        def add_years(years: int) -> date:
            return run_month.replace(year=run_month.year + years)

        ranges = {
            ("eff", 0): (run_month, add_years(1) - _ONE_DAY),
            ("cal", 0): (run_month, date(run_month.year, 12, 31)),
        }
        for offset in range(PAST_YEARS):
            year = report_date.year - offset
            ranges["eff", first_year_nr + offset] = (
                add_years(-offset - 1),
                add_years(-offset) - _ONE_DAY,
            )
            ranges["cal", first_year_nr + offset] = (
                date(year, 1, 1),
                min(date(year, 12, 31), report_date),
            )
        windows = tuple(
            ReportWindow(basis, year_nr, *ranges.get((basis, year_nr), ()))
            for basis in WINDOW_BASES
            for year_nr in range(PAST_YEARS + 1)
        )
        return cls(
            run_date,
            report_date,
            add_years(-PAST_YEARS),
            add_years(-PAST_YEARS),
            add_years(1) - _ONE_DAY,
            windows,
        )

    def only(self, basis: str, *year_nrs: int) -> ReportCalendar:
        """Return a copy restricted to the given windows, so facts outside them are pruned at scan time."""
        selected = tuple(
            w
            for w in self.windows
            if w.basis == basis and (not year_nrs or w.year_nr in year_nrs)
        )
        bounds = [
            day for window in selected for day in (window.start, window.end) if day
        ] or [self.report_date]
        return replace(
            self, windows=selected, first_day=min(bounds), last_day=max(bounds)
        )

    @property
    def bins(self) -> DateBins:
        """Date bins for daily rate and price lookups."""
        return DateBins(self.first_day, self.last_day, days=8)

    def segment_start(self, date_col: str) -> Column:
        """Return the latest window boundary on or before ``date_col``, or null if there is none.

        All dates between two boundaries belong to the same windows, so facts can be pre-aggregated
        by this date before they are converted or attributed to a person.
        """
        boundaries = {
            boundary
            for w in self.windows
            if w.start
            for boundary in (w.start, w.end + _ONE_DAY)
        }
        branches = (
            f"WHEN {date_col} >= {date_sql(boundary)} THEN {date_sql(boundary)}"
            for boundary in sorted(boundaries | {self.first_day}, reverse=True)
        )
        return F.expr(f"CASE {' '.join(branches)} END")


def sum_by_window(
    entries: DataFrame,
    measures: Sequence[str],
    calendar: ReportCalendar,
    *,
    per: Sequence[str] = (),
    finish: Callable[[str], str] = cents,
) -> DataFrame:
    """Sum entries (``login``, ``measure``, ``pay_date``, ``amount``) by login, ``per`` columns and window.

    Each measure becomes a map from the window's index in ``calendar.windows`` to its sum, which keeps
    downstream joins narrow; :func:`expand_window_columns` expands it into columns. ``finish`` is applied
    once to each exact sum. Entries are pre-aggregated by date segment to a few rows per login, so
    all downstream steps and joins can reuse one partitioning by login without skew.
    """
    keys = ("login", *per)

    def window_index_sql(basis: str) -> str:
        branches = (
            f"IF(pay_date >= {date_sql(window.start)} AND pay_date <= {date_sql(window.end)}, {index}, NULL)"
            for index, window in enumerate(calendar.windows)
            if window.basis == basis
        )
        return f"coalesce({', '.join(branches)}, {_NO_WINDOW})"

    indexes_sql = ", ".join(
        map(
            window_index_sql, dict.fromkeys(window.basis for window in calendar.windows)
        )
    )
    map_template = "map_from_entries(collect_list(struct(place, total)) FILTER (WHERE measure = '{0}')) AS {0}"
    return (
        entries.groupBy(
            *keys, "measure", calendar.segment_start("pay_date").alias("pay_date")
        )
        .agg(F.expr("sum(amount) AS amount"))
        .repartition("login")
        .selectExpr("*", f"explode(array({indexes_sql})) AS place")
        .groupBy(*keys, "measure", "place")
        .agg(F.expr(f"{finish('sum(amount)')} AS total"))
        .groupBy(*keys)
        .agg(*(F.expr(map_template.format(measure)) for measure in measures))
    )


def expand_window_columns(
    measures: Sequence[str], calendar: ReportCalendar, basis: str | None = None
) -> list[str]:
    """Return SQL expressions that expand :func:`sum_by_window` maps into one column per window, defaulting to 0."""
    return [
        f"coalesce({measure}[{index}], {ZERO_AMOUNT_SQL}) AS {window.column(measure)}"
        for measure in measures
        for index, window in enumerate(calendar.windows)
        if basis in (None, window.basis)
    ]


def get_window_dates(calendar: ReportCalendar) -> dict[str, date | None]:
    """Return the report's trailing date columns: calendar window starts, and rolling window starts and ends."""
    return {
        f"{prefix}_{window.number}": getattr(window, bound)
        for prefix, basis, bound in WINDOW_DATE_LAYOUT
        for window in calendar.windows
        if window.basis == basis
    }


def build_report_windows(run_dates: DataFrame) -> DataFrame:
    """Build the ten windows and the horizon for each ``run_date``, including window 5 for January runs."""
    return (
        run_dates.selectExpr(
            "run_date",
            "trunc(run_date, 'MM') AS run_month",
            f"explode(sequence(0, {PAST_YEARS})) AS back",
        )
        .selectExpr(
            "*",
            "run_month - 1 AS report_date",
            "year(run_month - 1) - back + 1 AS past_year",
        )
        .selectExpr(
            "*",
            """stack(2,
                'eff', add_months(run_month, -12 * back), add_months(run_month, 12 - 12 * back) - 1,
                'cal', IF(back = 0, run_month, make_date(past_year, 1, 1)),
                       IF(back = 0, make_date(year(run_month), 12, 31),
                                    least(make_date(past_year, 12, 31), report_date))
               ) AS (basis, window_start, window_end)""",
        )
        .selectExpr(
            "run_date",
            "basis",
            "IF(back = 0, 0, year(run_date) - past_year + 1) AS year_nr",
            "report_date",
            "window_start",
            "window_end",
            f"add_months(run_month, -12 * {PAST_YEARS}) AS horizon_start",
            "add_months(run_month, 12) - 1 AS horizon_end",
        )
    )
