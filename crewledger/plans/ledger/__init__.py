"""Headcount movement ledger: row-level diffs between monthly snapshots, with the cause of each change."""
