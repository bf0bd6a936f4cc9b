"""Structured Streaming jobs.

Each job's ``writer(feed)`` returns a stream writer, so the caller chooses the trigger. Late data is
never dropped and batches are idempotent, so a job stopped at any point resumes without losing or
duplicating rows.
"""
