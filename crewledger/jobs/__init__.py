"""Batch jobs that write data: snapshot loading, ledger refresh, report publishing and income backfill."""
