"""Workforce analytics on Spark: a headcount movement ledger and a total compensation report."""

from crewledger.config import Rules
from crewledger.sources.warehouse import Warehouse

__all__ = ["Rules", "Warehouse"]
