"""Warehouse orchestration: launch jobs from their config records, and validate sources before the jobs run."""
