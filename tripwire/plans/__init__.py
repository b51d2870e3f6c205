"""Whole jobs over a data folder: rule evaluation, per-device analytics, summaries, reports."""
