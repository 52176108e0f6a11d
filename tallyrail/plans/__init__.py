"""Batch jobs: replays, lookups, recovery, audits, reports, risk checks and graph analyses."""
