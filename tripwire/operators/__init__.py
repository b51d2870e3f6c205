"""Condition tables, event and profile matching, and the running-state engine."""
