"""Registry of named queries from all packages, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.jobs import queries as jobs
from crewledger.plans.audits import queries as audits
from crewledger.plans.compensation import queries as compensation
from crewledger.plans.ledger import queries as ledger
from crewledger.plans.models import queries as models
from crewledger.plans.pay import queries as pay
from crewledger.plans.workforce import queries as workforce

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ledger, compensation, jobs, pay, workforce, audits, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
