"""Batch jobs that modify stored tables. Each can be safely interrupted and rerun."""
