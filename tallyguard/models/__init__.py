"""Scoring and clustering models trained on transaction data."""
