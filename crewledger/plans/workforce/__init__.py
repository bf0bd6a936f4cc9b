"""Workforce analyses built on the ledger: flows, structure, tenure and succession."""
