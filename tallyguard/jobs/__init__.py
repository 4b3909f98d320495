"""Batch jobs that build and maintain stored tables. Every job is safe to rerun."""
