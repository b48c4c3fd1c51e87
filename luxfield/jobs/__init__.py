"""Batch jobs that keep tables up to date. Each job is safe to rerun after an interruption."""
